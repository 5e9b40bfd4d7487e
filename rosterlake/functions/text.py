"""Column expressions for text cleaning. They propagate nulls and never fail on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))
WHITE_SPACE_RUN = r"\p{IsWhite_Space}++"


def trim(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def single_line(text: Column | str) -> Column:
    """Trim the text and remove embedded line feeds."""
    return F.replace(trim(text), F.lit("\n"), F.lit(""))


def has_content(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return F.regexp_like(text, F.lit(r"\P{IsWhite_Space}"))


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def default_if_empty(text: Column, default: str) -> Column:
    """Replace empty strings with `default`. Nulls are preserved because missing and empty values are distinct."""
    return F.when(text == "", default).otherwise(text)


def drop_remark(text: Column | str) -> Column:
    """Drop everything from the first '(' onward: 'Night Guild (formerly)' becomes 'Night Guild'."""
    return trim(F.substring_index(text, "(", 1))


def cut_after_year(text: Column | str) -> Column:
    """Truncate after the year: 'May 2, 2021 (Version 1.2)' becomes 'May 2, 2021'. Return null if there is no comma."""
    comma_pos = F.instr(text, ",")
    return F.when(comma_pos > 0, F.left(text, comma_pos + len(" yyyy")))


def second_word(text: Column | str) -> Column:
    """Return the second space-delimited token: 'Tall Female' becomes 'Female'. Repeated spaces yield empty tokens."""
    return F.get(F.split(trim(text), " "), 1)


def first_half(text: Column | str) -> Column:
    """Undo the doubling of an emblem's caption and its link: 'Red Hares Red Hares' becomes 'Red Hares'."""
    return trim(F.left(text, F.shiftright(F.length(text), 1) + 1))


def text_shape(text: Column | str) -> Column:
    """Build a format mask by collapsing runs of letters, digits and whitespace: 'Sept 5, 2023' becomes 'a 9, 9'."""
    masked = F.regexp_replace(text, r"[\p{L}\p{M}]++", "a")
    return F.regexp_replace(
        F.regexp_replace(masked, r"\p{Nd}++", "9"), WHITE_SPACE_RUN, " "
    )


def fold_name(text: Column | str) -> Column:
    """Normalize a name's case and whitespace, preserving accents."""
    return F.trim(F.regexp_replace(F.lower(text), WHITE_SPACE_RUN, " "))
