"""Writing small input tables, and comparing results regardless of row order."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from rosterlake import model
from rosterlake.operators import sizing

INPUT_TABLES = (
    model.GAMES,
    model.CORRECTIONS,
    model.ROSTER_ADDRESSES,
    model.LIST_LINES,
    model.PAGE_FETCHES,
    model.CHARACTER_RECORDS,
    model.RECORD_FILES,
    *(part.staged for part in model.LOAD_ORDER),
    *(part.loaded for part in model.LOAD_ORDER),
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


@contextmanager
def as_if_large():
    """Make the smallest input go the way of a large one."""
    with patch.multiple(
        sizing, ONE_TASK_BYTES=-1, ONE_FILE_BYTES=-1, SMALLEST_SPLIT_BYTES=1
    ):
        yield


def make_timestamp(seconds):
    """An instant counted from an hour before a UTC week ends."""
    return datetime(2025, 1, 12, 23, tzinfo=UTC) + timedelta(seconds=seconds)


def game(game_id, layout=model.INFOBOX_REGION, **settings):
    return {
        "game_id": game_id,
        "database_name": "studio",
        "schema_name": f"game_{abs(game_id)}",
        "layout": layout,
        "second_dim": "faction" if layout.endswith("faction") else "region",
        "wiki_url": f"https://wiki{game_id}.example/wiki/",
    } | settings


def make_fetch(fetch_id, game_id, title, seconds=None, **answer):
    """A fetch that was served, at as many seconds as its id unless told otherwise."""
    url = f"https://wiki{game_id}.example/wiki/{title}"
    fetched_at = make_timestamp(fetch_id if seconds is None else seconds)
    return {
        "fetch_id": fetch_id,
        "game_id": game_id,
        "url": url,
        "fetched_at": fetched_at,
        "status": 200,
    } | answer


def make_character_page(name, **fields):
    """A made-up page with a complete infobox. A field that is given as None is left out."""
    fields = {
        "gender": "Female",
        "nation": "North",
        "releaseDate": "May 2, 2021",
    } | fields
    boxes = (
        f'<div data-source="{key}"><div>{value}</div></div>'
        for key, value in fields.items()
        if value is not None
    )
    return f"<h1>{name}</h1>{''.join(boxes)}"


def write_table(path, table, rows):
    """Rows are tuples in column order or dicts; what they leave out is null."""
    rows = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    schema = pa.schema(
        [(name, _ARROW_TYPES[kind]) for name, kind in table.types.items()]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder, **rows_by_table):
    assert set(rows_by_table) <= {table.name for table in INPUT_TABLES}
    for table in INPUT_TABLES:
        write_table(
            f"{folder}/{table.name}.parquet", table, rows_by_table.get(table.name, [])
        )
    return str(folder)


def read_table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def list_parquet_files(folder, name):
    return set(Path(folder, f"{name}.parquet").rglob("*.parquet"))


def run_sql(folder, sql, **replacements):
    """Run DuckDB SQL on the tables in `folder`, or on Arrow tables given in their place."""
    with duckdb.connect() as connection:
        for name, rows in replacements.items():
            connection.register(name, rows)
        for file in Path(folder).glob("*.parquet"):
            if file.stem not in replacements:
                connection.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(sql).to_arrow_table()


def to_multiset(rows):
    """The rows of a DataFrame, an Arrow table or an iterable of tuples, as a multiset."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_rows_equal(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:5]}\nmissing: {missing[:5]}"
