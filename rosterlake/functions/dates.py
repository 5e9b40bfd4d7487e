"""Wiki date parsing, and UTC date arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.functions.text import WHITE_SPACE_RUN

_YEAR = "(?!0000)[0-9]{4}"

# Supported release date formats, as (full-match regex, Spark datetime pattern).
# A space matches any run of whitespace.
DATE_FORMATS = {
    "long": ("[A-Za-z]{3,9} [0-9]{1,2}, " + _YEAR, "MMMM d, yyyy"),
    "day_first": ("[0-9]{1,2} [A-Za-z]{3,9} " + _YEAR, "d MMMM yyyy"),
    "short": ("[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}", "d-MMM-yy"),
}

# Two-digit years at or above the pivot belong to the 1900s. Spark parses them all as 20xx.
_TWO_DIGIT_YEAR_PIVOT = "69"

# Roster placeholder for the release date of an announced character.
TBA_MARKER = "TBA"


def parse_date(text: Column | str, *forms: str) -> Column:
    """Parse `text` with the date formats named in `forms` (default: all). Return null if none matches."""
    return F.coalesce(
        *(
            _parse_with_format(text, format_name)
            for format_name in forms or DATE_FORMATS
        )
    )


def date_form(text: Column | str) -> Column:
    """Return the name of the format that `text` matches, without checking that the date is valid."""
    return F.coalesce(
        *(
            F.when(_matches_pattern(text, regex), name)
            for name, (regex, _) in DATE_FORMATS.items()
        )
    )


def parse_iso_date(text: Column | str) -> Column:
    """Parse strict yyyy-MM-dd dates. A plain cast would also accept '2022-07' or a time component."""
    return F.when(
        _matches_pattern(text, _YEAR + "-[0-9]{2}-[0-9]{2}"), F.try_to_date(text)
    )


def _matches_pattern(text: Column | str, regex: str) -> Column:
    return F.regexp_like(
        text, F.lit(r"\A" + regex.replace(" ", WHITE_SPACE_RUN) + r"\z")
    )


def _parse_with_format(text: Column | str, format_name: str) -> Column:
    regex, date_pattern = DATE_FORMATS[format_name]
    if format_name == "short":
        month_offset = F.when(
            F.right(text, F.lit(2)) >= _TWO_DIGIT_YEAR_PIVOT, -100 * 12
        ).otherwise(0)
        date = F.add_months(F.try_to_date(text, date_pattern), month_offset)
    else:
        date = F.try_to_date(F.regexp_replace(text, WHITE_SPACE_RUN, " "), date_pattern)
    return F.when(_matches_pattern(text, regex), date)


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Floor `timestamp` to the start of its tumbling window of size `duration`, aligned to the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_microseconds(duration)))
    )


def utc_day(timestamp: Column | str) -> Column:
    day = timedelta(days=1)
    return F.date_from_unix_date(
        (F.unix_seconds(period_start(timestamp, day)) / day.total_seconds()).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    return F.trunc(utc_day(timestamp), "week")
