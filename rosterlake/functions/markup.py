"""Extract structured data from the HTML of a wiki page.

This is the only per-row Python in the extraction, because Spark SQL cannot match nested tags or decode character
references. It runs inside Arrow batches (see `operators.pages`), and everything downstream is native Spark.

No DOM tree is built. A single regex skips to the next target element and captures its content, so Python overhead is
per target element rather than per tag. Tags are matched individually only for malformed or deeply nested markup.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import islice

from rosterlake.functions.text import WHITE_SPACE

# The CSS class of the page title element, and the attribute that holds an infobox field's name.
_TITLE_CLASS = "mw-page-title-main"
_FIELD_ATTRIBUTE = "data-source"

# HTML void elements, which have no end tag.
_VOID_ELEMENTS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Table row and column indices are 32-bit integers.
_MAX_POSITION = 2**31 - 1

_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE
_NAME = r"[a-z][^\s/>]*+"
_NAME_END = r"(?![^\s/>])"
_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|)[^>=]*+)*+"""

# A lookahead on the first two letters rejects most tags without trying the full list.
_VOID_PREFIX = "".join(
    f"[{''.join(name[index] for name in _VOID_ELEMENTS)}]" for index in (0, 1)
)
_VOID_NAME = rf"(?={_VOID_PREFIX})(?:{'|'.join(_VOID_ELEMENTS)}){_NAME_END}"

# Matches what follows the '<' in markup with no elements or text: comments, scripts, styles and declarations.
_IGNORED_MARKUP = "|".join(
    [
        r"!--.*?(?:-->|\Z)",
        *(
            rf"{name}{_NAME_END}{_ATTRIBUTES}(?<!/)>.*?(?:</{name}\s*>|\Z)"
            for name in ("script", "style")
        ),
        r"(?:[!?]|/(?![a-z]))[^>]*+>?",
    ]
)
# A lookahead on the first character rejects most tags without trying these alternatives.
_IGNORED_MARKUP = rf"(?=[!?/s])(?:{_IGNORED_MARKUP})"
_MARKUP = re.compile(rf"<(?:/\w++>|{_IGNORED_MARKUP}|/?{_NAME}{_ATTRIBUTES}>?)", _FLAGS)
_TAG = re.compile(rf"<(?:{_IGNORED_MARKUP}|(/?)({_NAME})({_ATTRIBUTES})>?)", _FLAGS)
_BEFORE_PARAGRAPH = re.compile(rf"(?=<p{_NAME_END})", _FLAGS)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


def _build_nested_pattern(depth: int) -> str:
    """Build a regex for well-formed content nested up to `depth` levels."""
    tag = rf"{_IGNORED_MARKUP}|{_VOID_NAME}{_ATTRIBUTES}>"
    if depth:
        tag += rf"|(?P<level{depth}>{_NAME}){_ATTRIBUTES}(?<!/)>{_build_nested_pattern(depth - 1)}</(?P=level{depth})>"
    return rf"[^<]*+(?>(?:<(?!/)(?:{tag})[^<]*+)*)"


def _compile_element_pattern(name: str) -> re.Pattern:
    """Compile a regex that scans to the next `name` start tag or EOF, capturing attributes and well-formed content."""
    skipped = rf"[^<]*+(?:(?!<{name}{_NAME_END})(?:{_MARKUP.pattern}|<)[^<]*+)*+"
    content = rf"(?<!/>)(?=({_build_nested_pattern(4)})</{name}>)"
    return re.compile(
        rf"{skipped}(?:<{name}({_ATTRIBUTES})>?(?:{content})?|\Z)", _FLAGS
    )


_NEXT_ELEMENT = {
    name: _compile_element_pattern(name)
    for name in ("a", "div", "h1", "p", "span", "tbody", "td", "th", "tr")
}

# Fast path for the most common field markup: a container div, an optional label and a value of flat inline elements.
# It matches through the next such value, captures the field name and value, and stops before any other div.
_SIMPLE_ATTRIBUTES = rf'(?: (?!{_FIELD_ATTRIBUTE})[a-z-]++="[^"]*+")*+'
_INLINE = "|".join(
    rf"{name}{_SIMPLE_ATTRIBUTES}>[^<]*+</{name}>"
    for name in ("a", "b", "h3", "i", "small", "span")
)
_FLAT_CONTENT = rf"[^<]*+(?:<(?:{_INLINE}|br/?>)[^<]*+)*+"
_NON_DIV_MARKUP = rf'</\w++>|<[a-ce-rt-z]\w*+(?: \w++="[^"]*+")*+>|(?i:(?!<div{_NAME_END})(?:{_MARKUP.pattern}|<))'
_NEXT_SIMPLE_FIELD = re.compile(
    rf"[^<]*+(?:(?:{_NON_DIV_MARKUP})[^<]*+)*+"
    rf'(?:<div{_SIMPLE_ATTRIBUTES} {_FIELD_ATTRIBUTE}="([^"&]*+)"{_SIMPLE_ATTRIBUTES}>'
    rf"{_FLAT_CONTENT}<div{_SIMPLE_ATTRIBUTES}>({_FLAT_CONTENT})</div>|)",
    re.ASCII | re.DOTALL,
)


def elements(
    html: str,
    name: str,
    attr_substring: str = "",
    nested: bool = True,
    position: int = 0,
) -> Iterator[tuple[str, str]]:
    """Yield (attributes, content) for each `name` element with `attr_substring` in its attributes, in document order.

    If `nested` is false, skip elements inside an earlier match. The search starts at `position`.
    """
    next_element = _NEXT_ELEMENT[name].match
    marker = attr_substring or f"<{name}"
    content_ends, previous_end = None, 0
    # Markup without the marker has no target element and can be skipped. Lowercasing never shortens a string.
    last_marker_pos = html.lower().rfind(marker)
    while position <= last_marker_pos:
        match = next_element(html, position)
        attributes, content = match.group(1, 2)
        if attributes is None:
            return
        start = position = match.end()
        if content and marker not in content.lower():
            position += len(content)
        if attr_substring in attributes.lower() and (nested or start > previous_end):
            if content is None:
                content_ends = content_ends or _find_content_ends(html)
                content = html[start : content_ends[start]]
            previous_end = start + len(content)
            yield attributes, content


def _find_content_ends(html: str) -> dict[int, int]:
    """Map each element's content start offset to its end offset. Unclosed elements end with their parent or at EOF."""
    content_ends = {}
    open_elements = []
    open_count = Counter()
    for tag in _TAG.finditer(html):
        slash, name, attributes = tag.groups()
        if name is None:
            continue
        name = name.lower()
        if slash:
            closed_name = None
            while open_count[name] and closed_name != name:
                closed_name, start = open_elements.pop()
                open_count[closed_name] -= 1
                content_ends[start] = tag.start()
        elif name in _VOID_ELEMENTS or (
            attributes.endswith("/") and _ATTRIBUTE.sub("_", attributes).endswith("/")
        ):
            content_ends[tag.end()] = tag.end()
        else:
            open_elements.append((name, tag.end()))
            open_count[name] += 1
            content_ends[tag.end()] = len(html)
    return content_ends


def get_attribute(attributes: str, name: str, default: str | None = "") -> str | None:
    for attr_name, double_quoted, single_quoted, unquoted in reversed(
        _ATTRIBUTE.findall(attributes)
    ):
        if attr_name.lower() == name:
            return unescape(double_quoted or single_quoted or unquoted)
    return default


def extract_text_nodes(content: str) -> list[str]:
    nodes = filter(None, _MARKUP.split(content))
    return list(map(unescape, nodes) if "&" in content else nodes)


def text(content: str) -> str:
    if "&" in content:
        return "".join(extract_text_nodes(content))
    return _MARKUP.sub("", content) if "<" in content else content


def extract_trimmed_text(content: str) -> str:
    return text(content).strip(WHITE_SPACE)


def extract_inner_html(html: str, name: str) -> list[str]:
    return [content for _, content in elements(html, name)]


def heading(html: str) -> str | None:
    return next(
        (extract_trimmed_text(content) for _, content in elements(html, "h1")), None
    )


def main_title(html: str) -> str | None:
    for attributes, content in elements(html, "span", "class"):
        if _TITLE_CLASS in get_attribute(attributes, "class").split():
            return extract_trimmed_text(content)
    return None


def fields(html: str) -> list[tuple]:
    """Return (field, (value, first line)) for each infobox field's first occurrence, unless it has no inner div."""
    entries, seen = [], {None}
    for field, value in _iter_infobox_fields(html):
        if field not in seen and value is not None:
            nodes = extract_text_nodes(value) or [""]
            entries.append(
                (
                    field,
                    ("".join(nodes).strip(WHITE_SPACE), nodes[0].partition("\n")[0]),
                )
            )
        seen.add(field)
    return entries


def _iter_infobox_fields(html: str) -> Iterator[tuple[str | None, str | None]]:
    """Yield (field name, inner div content), using the single-match fast path until it reaches an unsupported div."""
    position = 0
    last_marker_pos = html.lower().rfind(_FIELD_ATTRIBUTE)
    while position <= last_marker_pos:
        match = _NEXT_SIMPLE_FIELD.match(html, position)
        position = match.end()
        if match[2] is None:
            for attributes, content in elements(
                html, "div", _FIELD_ATTRIBUTE, position=position
            ):
                yield get_attribute(attributes, _FIELD_ATTRIBUTE, None), next(
                    elements(content, "div"), (None, None)
                )[1]
            return
        yield match.groups()


def table_rows(html: str) -> list[tuple]:
    """Return (tbody number, row number, cell texts) for each non-header row with at least one data cell."""
    return [
        (body_no, row_no, cells)
        for body_no, body in enumerate(extract_inner_html(html, "tbody"), 1)
        for row_no, row in enumerate(extract_inner_html(body, "tr")[1:], 1)
        if (cells := [text(cell) for _, cell in elements(row, "td")])
    ]


def roster_headers(html: str) -> list[str]:
    return [
        extract_trimmed_text(cell)
        for row in islice(_iter_roster_rows(html), 1)
        for cell in extract_inner_html(row, "th")
    ]


def roster_cells(html: str) -> list[tuple]:
    """Return (first column, last column, top row, bottom row, text) for each cell below the second tbody's header."""
    rows = list(_iter_roster_rows(html))[1:]
    cells, active_spans = [], []
    for top_row, row in enumerate(rows, 1):
        active_spans = [cell for cell in active_spans if cell[3] >= top_row]
        pending_spans = sorted(active_spans, reverse=True)
        first_col = 1
        for attributes, content in elements(row, "td"):
            while pending_spans and pending_spans[-1][0] <= first_col:
                first_col = max(first_col, pending_spans.pop()[1] + 1)
            last_col = min(
                first_col + _parse_cell_span(attributes, "colspan") - 1, _MAX_POSITION
            )
            bottom_row = min(
                top_row + _parse_cell_span(attributes, "rowspan") - 1, len(rows)
            )
            if first_col <= last_col:
                cells.append(
                    (
                        first_col,
                        last_col,
                        top_row,
                        bottom_row,
                        extract_trimmed_text(content),
                    )
                )
                active_spans.append(cells[-1])
            first_col = last_col + 1
    return cells


def _iter_roster_rows(html: str) -> Iterator[str]:
    return (
        row
        for _, body in islice(elements(html, "tbody"), 1, 2)
        for _, row in elements(body, "tr")
    )


def _parse_cell_span(attributes: str, name: str) -> int:
    """Parse a colspan or rowspan (default 1). Only 11 digits are read, since that already exceeds `_MAX_POSITION`."""
    match = attributes and re.fullmatch(
        r"\s*0*([1-9][0-9]{0,10})[0-9]*\s*", get_attribute(attributes, name)
    )
    return int(match[1]) if match else 1


def links(html: str) -> list[str]:
    return sorted(
        {
            get_attribute(attributes, "href")
            for attributes, _ in elements(html, "a", "href")
        }
        - {""}
    )


def prose(html: str) -> str:
    """Return all paragraph text, separated by newlines. Text inside nested unclosed paragraphs appears only once."""
    outer_paragraphs = (content for _, content in elements(html, "p", nested=False))
    return "\n".join(
        text(_BEFORE_PARAGRAPH.sub("\n", content)) for content in outer_paragraphs
    )


# Page parts that a job can request, each mapped to its extractor function and Spark type.
EXTRACTORS = {
    "heading": (heading, "string"),
    "main_title": (main_title, "string"),
    "fields": (fields, "map<string, struct<value: string, first_line: string>>"),
    "table_rows": (
        table_rows,
        "array<struct<body_no: int, row_no: int, cells: array<string>>>",
    ),
    "roster_headers": (roster_headers, "array<string>"),
    "roster_cells": (
        roster_cells,
        "array<struct<first: int, last: int, top: int, bottom: int, cell_text: string>>",
    ),
    "links": (links, "array<string>"),
    "prose": (prose, "string"),
}
