"""Small test corpora. All texts are synthetic, and the malformed ones are intentional."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rosterlake.session import create_local_dataframe

WORD = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c\n",
    "one",
    "one",
    "\nIt's  ONE, two;three.\n\n  four \n",
    "ΟΔΟΣ İstanbul ǅ ß é ́x Å",
    "no break em   　wide\u0085next \x1c\x1d ​ ﻿",
    "日本語のテキスト 👩‍👩‍👧 \U0010ffff \x00 nul",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>  <|endoftext|>.",
    "we'll 've 'S x's' 12345 3.14 a.,b !!! ...",
    "crlf\r\nline\r\n",
]

# Names that collide with the operators' intermediate or output columns, plus one that needs quoting.
CLASHING_COLUMN_NAMES = (
    "row doc version line line_no line_numbers id group component count size block result sketch n_members host rule "
    "shape n_lines toxicity kept taken ids others copies _salt odd.name"
).split()


def split_words(text):
    return WORD.findall(text or "")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_words(rng, n_words, vocabulary=5000):
    return [f"w{int(vocabulary ** rng.random())}x" for _ in range(n_words)]


def prose(seed, n_words):
    """Generate random text of mostly distinct words, split into sentences and lines."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeiounrstlmé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 3, 1])[0] for word in words
    ).strip()


def documents(spark, rows):
    """Create a documents DataFrame from texts or from tuples of `doc_id`, `text` and an optional `source`."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_local_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("theirs") for name in CLASHING_COLUMN_NAMES})


def read_sample_rows(sample_dir, table="documents"):
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()


def is_native(df):
    return not re.search(
        "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
    )
