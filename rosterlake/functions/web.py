"""Column expressions for page URLs and HTTP responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTTP status codes for successful, blocked, redirected and not-found requests.
HTTP_OK = 200
BLOCKED_STATUSES = (403, 429)
REDIRECT_STATUSES = (301, 302)
HTTP_NOT_FOUND = 404

# Pages are keyed by game and URL. Fetches are ordered by timestamp, with the id as a tiebreaker.
PAGE_KEY = ("game_id", "url")
FETCH_ORDER = ("fetched_at", "fetch_id")


def is_http_ok() -> Column:
    return F.col("status") == HTTP_OK


def is_blocked() -> Column:
    return F.col("status").isin(*BLOCKED_STATUSES)


def has_page_content() -> Column:
    """Check whether a fetch returned page HTML. Error response bodies do not count."""
    return is_http_ok() & F.col("html").isNotNull()


def route() -> Column:
    """Classify a fetch as 'ok', 'blocked' or 'skipped' (any other status, or no response)."""
    return F.when(is_http_ok(), "ok").when(is_blocked(), "blocked").otherwise("skipped")


def extract_host(url: Column | str) -> Column:
    """Extract the host from a URL. Spark's parse_url would reject the unescaped characters in page titles."""
    return F.regexp_extract(url, "^[^/]*//([^/]*)", 1)


def build_page_url(wiki_url: Column | str, title: Column | str) -> Column:
    """Build the URL for a page title, without trimming or escaping it."""
    return F.concat(wiki_url, F.replace(title, F.lit(" "), F.lit("_")))


def roster_page_url(wiki_url: Column | str, name: Column | str) -> Column:
    """Build the page URL for a roster name. Roster tables use 'and' where page titles use '&'."""
    return build_page_url(
        wiki_url, F.regexp_replace(name, "(?<![^ ])and(?![^ ])", "%26")
    )


def extract_page_title(wiki_url: Column | str, url: Column | str) -> Column:
    """Extract the page title from a URL. Return an empty string for URLs outside the wiki."""
    title = F.replace(F.substr(url, F.length(wiki_url) + 1), F.lit("_"), F.lit(" "))
    return F.when(F.startswith(url, wiki_url), title).otherwise("")


def link_target(wiki_url: Column | str, href: Column) -> Column:
    """Resolve an internal wiki link to its page URL. Return null for any other link."""
    prefix = "/wiki/"
    url = F.concat(wiki_url, F.substr(href, F.lit(len(prefix) + 1)))
    return F.when(href.startswith(prefix), F.substring_index(url, "#", 1))
