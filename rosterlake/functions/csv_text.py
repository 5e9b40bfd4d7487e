"""Parse CSV text stored in a column.

Spark's CSV reader expects files that share a header. Here each value is a whole file with its own header.
The patterns use possessive quantifiers, so they run in linear time and constant stack space for any file size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values treated as null in record files, whether or not they are quoted.
NULL_TOKENS = ("", "None", "NA", "N/A", "null", "nan", "#N/A", "<NA>")

# Quoting only applies at the start of a field. Quotes elsewhere and unterminated quotes are literal text.
_QUOTED = r'(?:"(?:[^"]++|"")*+")?+'
_FIELD = _QUOTED + r"(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?=[^\n])(?!\r\n){_FIELD}(?:,{_FIELD})*+"


def split_records(content: Column | str) -> Column:
    """Split CSV text into records on unquoted LF or CRLF, skipping empty lines."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 0)


def split_fields(record: Column | str) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_QUOTED}[^,]*+)"), 1
    )


def unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def null_if_missing(value: Column) -> Column:
    return F.when(~value.isin(*NULL_TOKENS), value)
