"""Row-by-row Python reference implementations of jobs not expressible in SQL, using the stdlib HTML and CSV parsers."""

import csv
import io
from collections import defaultdict, namedtuple
from datetime import timedelta
from functools import cache
from html.parser import HTMLParser
from itertools import count, groupby
from types import SimpleNamespace

import pyarrow as pa

from rosterlake.plans.clean_sql import RECORD_VERDICTS, with_verdicts
from rosterlake.plans.refresh_sql import MERGED_FACTS
from rosterlake.plans.transform_sql import rebuilt_star_cte
from tests.support import read_table, run_sql

SPACES = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
)
VOID_TAGS = {"br", "img", "meta", "hr", "input", "link"}

Area = namedtuple("Area", ["cell", "rows", "columns"])


def strip(text):
    return None if text is None else text.strip(SPACES)


def first(*values):
    return next((value for value in values if value is not None), None)


class Element:
    def __init__(self, tag, attributes):
        self.tag = tag
        self.attributes = {name: value or "" for name, value in attributes}
        self.children = []

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child.walk()

    def all(self, tag):
        return [
            node
            for node in self.walk()
            if isinstance(node, Element) and node.tag == tag
        ]

    def texts(self):
        return [node for node in self.walk() if isinstance(node, str)]

    def text(self):
        return "".join(self.texts())


class Document(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = Element(None, [])
        self.path = [self.root]
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attributes):
        element = Element(tag, attributes)
        self.path[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.path.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.path):
            while self.path.pop().tag != tag:
                pass
        self.handle_comment("")

    def handle_comment(self, data):
        self.path[-1].children.append(None)

    def handle_data(self, data):
        siblings = self.path[-1].children
        if self.path[-1].tag not in ("script", "style"):
            siblings.append(
                siblings.pop() + data
                if siblings and isinstance(siblings[-1], str)
                else data
            )

    def heading(self):
        return first(*(strip(element.text()) for element in self.root.all("h1")))

    def main_title(self):
        for span in self.root.all("span"):
            if "mw-page-title-main" in span.attributes.get("class", "").split():
                return strip(span.text())
        return None

    def fields(self):
        field_divs = {
            div.attributes.get("data-source"): div
            for div in reversed(self.root.all("div"))
        }
        value_divs = {
            name: div.all("div")[0]
            for name, div in field_divs.items()
            if name is not None and div.all("div")
        }
        return {
            name: (strip(div.text()), "\n".join(div.texts()).split("\n")[0])
            for name, div in value_divs.items()
        }

    def table_rows(self):
        return [
            (body_no, row_no, [cell.text() for cell in row.all("td")])
            for body_no, body in enumerate(self.root.all("tbody"), 1)
            for row_no, row in enumerate(body.all("tr"))
            if row_no and row.all("td")
        ]


class Fetch(SimpleNamespace):
    def __init__(self, row):
        super().__init__(**row)
        self.readable = self.status == 200 and self.html is not None
        self.document = Document(self.html if self.readable else "")
        self.fields = self.document.fields()

    def value(self, *names):
        return first(*(self.fields[name][0] for name in names if name in self.fields))

    def line(self, *names):
        return first(*(self.fields[name][1] for name in names if name in self.fields))


@cache
class ReferenceModel:
    def __init__(self, folder):
        self.games = {
            row["game_id"]: SimpleNamespace(**row)
            for row in read_table(folder, "games")
        }
        rows_by_id = {
            row["fetch_id"]: row for row in read_table(folder, "page_fetches")
        }
        self.fetches = sorted(
            map(Fetch, rows_by_id.values()),
            key=lambda fetch: (fetch.fetched_at, fetch.fetch_id),
        )
        self.lines = defaultdict(list)
        self.latest = defaultdict(dict)
        for row in sorted(
            read_table(folder, "list_lines"), key=lambda row: row["line_id"]
        ):
            self.lines[row["game_id"]].append(row["line"])
        for fetch in self.fetches:
            self.latest[fetch.game_id][fetch.url] = fetch

    def with_layout(self, prefix):
        return [game for game in self.games.values() if game.layout.startswith(prefix)]

    def is_blocked(self, game):
        return any(
            fetch.status in (403, 429) for fetch in self.latest[game.game_id].values()
        )

    def usable(self, game):
        return (
            {}
            if self.is_blocked(game)
            else {url: f for url, f in self.latest[game.game_id].items() if f.readable}
        )

    def listed(self, game):
        return [
            (line, game.wiki_url + line.replace(" ", "_"))
            for line in self.lines[game.game_id]
        ]

    def listed_pages(self, game):
        pages = self.usable(game)
        return [(line, pages[url]) for line, url in self.listed(game) if url in pages]

    def roster(self, game, target_body_no):
        """Yield each row's cell count and a function that looks up cell text by positive or negative index."""
        listings = [
            page for page in self.usable(game).values() if page.listing_no is not None
        ]
        for page in sorted(listings, key=lambda page: (page.listing_no, page.url)):
            for body_no, _, cells in page.document.table_rows():
                if body_no == target_body_no:
                    yield len(cells), {
                        index: cells[index] for index in range(-len(cells), len(cells))
                    }.get

    def gender_list(self, game):
        return [
            tuple(map(strip, line.split("-")))
            for line in self.lines[game.game_id]
            if line.count("-") == 1
        ]

    def records(self, game):
        return list(getattr(self, f"_{game.layout}", lambda game: [])(game))

    def _infobox_region(self, game):
        for line, page in self.listed_pages(game):
            is_player = line == game.player_name
            gender = first(page.value("gender"), "" if is_player else None)
            region = (
                page.value("nation")
                if is_player
                else page.value("nation", "birthplace")
            )
            yield page.document.heading(), default_if_empty(
                gender, "Any"
            ), default_if_empty(region), default_if_empty(page.line("releaseDate"))

    def _infobox_faction(self, game):
        for _, page in self.listed_pages(game):
            faction = page.value("faction")
            faction = (
                strip(faction[: len(faction) // 2 + 1])
                if faction
                else default_if_empty(faction)
            )
            yield page.document.main_title(), default_if_empty(
                page.value("gender"), "Any"
            ), faction, default_if_empty(page.line("releaseDate"))

    def _listing_region(self, game):
        for _, get_cell in self.roster(game, 1):
            name = strip(get_cell(1))
            region = strip(get_cell(-4))
            region = "Unknown" if region == "None" else region
            yield name, roster_gender(game, name, get_cell(-3)), region, strip(
                default_if_empty(get_cell(-2))
            )

    def _listing_faction(self, game):
        pages = self.usable(game)
        for _, get_cell in self.roster(game, 1):
            name = strip(get_cell(0))
            page = pages.get(character_url(game, name))
            faction, release_date = (
                page and page.value(field) for field in ("faction", "release_date")
            )
            yield name, roster_gender(game, name, get_cell(2)), faction, release_date

    def _ragged_listing(self, game):
        genders = dict(self.gender_list(game))
        for n_cells, get_cell in self.roster(game, 2):
            texts = get_cell(2), get_cell({5: -1, 6: -1, 7: -2}.get(n_cells, -3))
            name, region = (text and strip(text).replace("\n", "") for text in texts)
            yield name, (
                "Male" if is_marked(game, name) else genders.get(name, "Male")
            ), region, strip(default_if_empty(get_cell(-1)))


def default_if_empty(text, default="Unknown"):
    return default if text == "" else text


def roster_gender(game, name, cell_text):
    if name is not None and name == game.player_name:
        return "Any"
    return (strip(cell_text or "").split(" ") + [None])[1]


def character_url(game, name):
    return game.wiki_url + "_".join(
        "%26" if word == "and" else word for word in name.split(" ")
    )


def is_marked(game, name):
    return None not in (name, game.male_marker) and game.male_marker in name


def page_titles(folder):
    successful_fetches = [
        fetch for fetch in ReferenceModel(folder).fetches if fetch.status == 200
    ]
    return [
        (fetch.fetch_id, fetch.document.heading(), fetch.document.main_title())
        for fetch in successful_fetches
    ]


def infobox_fields(folder):
    return [
        (fetch.fetch_id, name, *texts)
        for fetch in ReferenceModel(folder).fetches
        for name, texts in fetch.fields.items()
    ]


def listing_cells(folder):
    return [
        (fetch.fetch_id, body_no, row_no, cell_no, len(cells), text)
        for fetch in ReferenceModel(folder).fetches
        if fetch.listing_no is not None
        for body_no, row_no, cells in fetch.document.table_rows()
        for cell_no, text in enumerate(cells, 1)
    ]


def listing_grid(folder):
    model = ReferenceModel(folder)
    ragged_game_ids = {game.game_id for game in model.with_layout("ragged")}
    for fetch in model.fetches:
        bodies = fetch.document.root.all("tbody")
        if (
            fetch.game_id not in ragged_game_ids
            or fetch.listing_no is None
            or len(bodies) < 2
        ):
            continue
        header, *rows = bodies[1].all("tr")
        column_titles = dict(
            enumerate((strip(cell.text()) for cell in header.all("th")), 1)
        )
        active_areas = []
        for row_no, row in enumerate(rows, 1):
            active_areas = [area for area in active_areas if row_no in area.rows]
            for cell in row.all("td"):
                start_col = next(
                    column
                    for column in count(1)
                    if not any(column in area.columns for area in active_areas)
                )
                spans = [
                    cell.attributes.get(name, "") for name in ("rowspan", "colspan")
                ]
                rowspan, colspan = (
                    max(int(span), 1) if span.isdigit() else 1 for span in spans
                )
                active_areas.append(
                    Area(
                        cell,
                        range(row_no, row_no + rowspan),
                        range(start_col, start_col + colspan),
                    )
                )
            for column in {column for area in active_areas for column in area.columns}:
                area = next(area for area in active_areas if column in area.columns)
                is_spanned = (row_no, column) != (area.rows[0], area.columns[0])
                yield fetch.fetch_id, row_no, column, column_titles.get(column), strip(
                    area.cell.text()
                ), is_spanned


def extracted_records(folder, layout=""):
    model = ReferenceModel(folder)
    return [
        (game.game_id, ordinal, *record)
        for game in model.with_layout(layout)
        for ordinal, record in enumerate(model.records(game), 1)
    ]


def extraction_outcomes(folder):
    model = ReferenceModel(folder)
    for game in model.games.values():
        records = model.records(game)
        n_skipped = sum(
            fetch.status not in (200, 403, 429)
            for fetch in model.latest[game.game_id].values()
        )
        outcome = "blocked" if model.is_blocked(game) else "staged"
        yield game.game_id, outcome, len(records), sum(
            None in record for record in records
        ), n_skipped


def defaulted_genders(folder):
    model = ReferenceModel(folder)
    for game in model.with_layout("ragged"):
        names, entries = [
            record[0] for record in model.records(game)
        ], model.gender_list(game)
        for name in set(names) - {None} - set(dict(entries)):
            if not is_marked(game, name):
                suggested_gender = {
                    listed_name.lower(): gender for listed_name, gender in entries
                }.get(name.lower())
                yield game.game_id, name, names.count(name), names.index(
                    name
                ) + 1, suggested_gender


def gender_conflicts(folder):
    model = ReferenceModel(folder)
    for game in model.with_layout("listing_faction"):
        pages = model.usable(game)
        for ordinal, (name, listing_gender, *_) in enumerate(model.records(game), 1):
            page = pages.get(character_url(game, name))
            page_gender = page and page.value("gender")
            if (
                name != game.player_name
                and listing_gender
                and page_gender
                and listing_gender.lower() != page_gender.lower()
            ):
                yield game.game_id, ordinal, name, page.url, listing_gender, page_gender


def added_list_lines(folder):
    model = ReferenceModel(folder)
    for game in model.with_layout("infobox"):
        known_urls = {url for _, url in model.listed(game)} | {game.wiki_url}
        pages = [
            page for page in model.usable(game).values() if page.listing_no is None
        ]
        pages = [page for page in pages if "releaseDate" in page.fields]
        new_urls = sorted(
            page.url
            for page in pages
            if page.url.startswith(game.wiki_url) and page.url not in known_urls
        )
        for line_no, url in enumerate(new_urls, len(model.listed(game)) + 1):
            yield game.game_id, url, url.removeprefix(game.wiki_url).replace(
                "_", " "
            ), line_no


def linked_pages(folder):
    model = ReferenceModel(folder)
    for game in model.with_layout("infobox"):
        pages = model.usable(game)
        depths = {url: 0 for line, url in model.listed(game) if line}
        queue = list(depths)
        for url in queue:
            for link in pages[url].document.root.all("a") if url in pages else []:
                href = link.attributes.get("href", "")
                target_url = game.wiki_url + href.removeprefix("/wiki/").split("#")[0]
                if href.startswith("/wiki/") and target_url not in depths:
                    depths[target_url] = depths[url] + 1
                    queue.append(target_url)
                    yield game.game_id, target_url, depths[
                        target_url
                    ], target_url in pages


def field_history(folder):
    fetches_by_page = defaultdict(list)
    for fetch in ReferenceModel(folder).fetches:
        if fetch.fields:
            fetches_by_page[fetch.game_id, fetch.url].append(fetch)
    for page_key, fetches in fetches_by_page.items():
        for field in {name for fetch in fetches for name in fetch.fields}:
            runs = [
                (value, list(run))
                for value, run in groupby(fetches, lambda fetch: fetch.value(field))
            ]
            end_times = [run[0].fetched_at for _, run in runs[1:]] + [None]
            intervals = [
                (value, run[0].fetched_at, valid_to, len(run))
                for (value, run), valid_to in zip(runs, end_times)
            ]
            versions = [interval for interval in intervals if interval[0] is not None]
            yield from (
                (*page_key, field, version_no, *version)
                for version_no, version in enumerate(versions, 1)
            )


def layout_drift(folder):
    required_fields = {
        "infobox_region": ["gender", "nation", "releaseDate"],
        "infobox_faction": ["gender", "faction", "releaseDate"],
        "listing_faction": ["faction", "release_date"],
    }
    model = ReferenceModel(folder)
    missing_flags = defaultdict(list)
    for fetch in model.fetches:
        if fetch.readable and fetch.listing_no is None and fetch.game_id in model.games:
            week_start = fetch.fetched_at.date() - timedelta(fetch.fetched_at.weekday())
            present_fields = {
                "nation" if name == "birthplace" else name for name in fetch.fields
            }
            for field in required_fields.get(model.games[fetch.game_id].layout, []):
                missing_flags[fetch.game_id, week_start, field].append(
                    field not in present_fields
                )
    for key, flags in missing_flags.items():
        missing_rate = sum(flags) / len(flags)
        yield *key, len(flags), sum(flags), missing_rate, missing_rate > 0.5


def newest_page_fields(folder):
    latest_fetches = {
        (f.game_id, f.url): f
        for f in ReferenceModel(folder).fetches
        if f.fields and f.listing_no is None
    }
    for page_key, fetch in latest_fetches.items():
        labels = fetch.value("gender"), fetch.value("nation", "birthplace", "faction")
        release_date = fetch.line("releaseDate", "release_date")
        yield *page_key, fetch.fetch_id, fetch.fetched_at, fetch.document.heading(), *labels, release_date


def file_records(folder):
    null_values = {"", "None", "NA", "N/A", "null", "nan", "#N/A", "<NA>"}
    for file in read_table(folder, "record_files"):
        rows = [
            row for row in csv.reader(io.StringIO(file["content"], newline="")) if row
        ]
        for record_no, row in enumerate(rows[1:], 1):
            is_well_formed = len(row) == len(rows[0])
            record = dict(reversed(list(zip(rows[0], row)))) if is_well_formed else {}
            columns = [
                "name",
                "gender",
                "region" if "region" in record else "faction",
                "release_date",
            ]
            values = [
                None if record.get(column) in null_values else record.get(column)
                for column in columns
            ]
            yield file["file_id"], record_no, file["game_id"], *values, is_well_formed


def facts_from_pages(folder):
    records = [(game_id, *values) for game_id, _, *values in extracted_records(folder)]
    return _query_rebuilt_star(folder, records, RECORD_VERDICTS)


def facts_from_files(folder):
    records = [record[2:-1] for record in sorted(file_records(folder)) if record[-1]]
    return _query_rebuilt_star(folder, records, with_verdicts("FROM character_records"))


def facts_after_merge(previous_folder, folder):
    """Return the facts and their merge actions after merging the pages in `folder` into the previous star schemas."""
    existing, incoming = (
        [(row[0], *row[2:]) for row in extracted_records(path)]
        for path in (previous_folder, folder)
    )
    cte_by_table = {
        "gender_dim": "genders",
        "affiliation_dim": "affiliations",
        "character_info": "facts",
    }
    star_tables = {
        table: _query_rebuilt_star(folder, existing, RECORD_VERDICTS, cte)
        for table, cte in cte_by_table.items()
    }
    star_tables["character_info"] = star_tables["character_info"].drop_columns(
        ["gender", "affiliation"]
    )
    return run_sql(
        folder,
        MERGED_FACTS,
        character_records=_to_records_table(incoming),
        **star_tables,
    )


def _query_rebuilt_star(folder, records, validation_sql, cte="facts"):
    return run_sql(
        folder,
        f"{rebuilt_star_cte(validation_sql)} SELECT * FROM {cte}",
        character_records=_to_records_table(records),
    )


def _to_records_table(records):
    columns = [
        "record_id",
        "game_id",
        "name",
        "gender",
        "affiliation",
        "release_date",
        "staged_at",
    ]
    return pa.Table.from_pylist(
        [
            dict(zip(columns, (record_id, *record, 0)))
            for record_id, record in enumerate(records)
        ]
    )


def task_deliveries(folder):
    extracted = [record[0] for record in extracted_records(folder)]
    loaded = facts_from_pages(folder)["game_id"].to_pylist()
    tasks = [
        ("extract", extracted, 1),
        ("clean", extracted, 2),
        ("transform", loaded, 1),
        ("load", loaded, 1),
    ]
    for game_id in ReferenceModel(folder).games:
        for task, game_ids, attempts in tasks:
            yield game_id, task, game_ids.count(game_id), attempts
