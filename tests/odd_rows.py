"""Generate small input tables that consist mostly of edge cases.

All names, pages and files are synthetic, and the malformed markup and text are intentional.
Covers negative, sparse and 64-bit ids, duplicate rows, references to unknown games, and tied timestamps.
"""

import csv
import io
import random
from datetime import date

from rosterlake.model import (
    INFOBOX_FACTION,
    INFOBOX_REGION,
    LISTING_FACTION,
    LISTING_REGION,
    RAGGED_LISTING,
)
from tests.support import make_timestamp, game

GAMES = [
    game(1, INFOBOX_REGION, player_name="Hero"),
    game(2, INFOBOX_FACTION),
    game(-3, LISTING_REGION, player_name="Hero", database_name="other studio"),
    game(4, LISTING_FACTION, player_name="Hero", database_name="other studio"),
    game(
        5,
        RAGGED_LISTING,
        anchor_name="Ada",
        stop_name="Zed",
        male_marker="Sir",
        database_name="007",
    ),
    game(2**40, RAGGED_LISTING, anchor_name="Ada", database_name="007"),
    game(7, INFOBOX_REGION, database_name="blocked"),
    game(8, "wall_chart", database_name="unknown_layout"),
    game(9, INFOBOX_FACTION, database_name="without_data"),
]
BLOCKED_GAME, UNKNOWN_GAME = 7, 99
GAME_IDS = [settings["game_id"] for settings in GAMES[:-1]] + [UNKNOWN_GAME]

PAGE_NAMES = [
    "Ada",
    "ada",
    "Hero",
    "Zed",
    "Bo and Cy",
    "Sandy",
    "Sir Öd",
    "Kit-Kat",
    "ミカ",
]
PAGE_NAMES += [f"Extra {n}" for n in range(9)]
NAMES = [*PAGE_NAMES, "Ada", "Ada", " Ada", "ADA\xa0", "Bo  and\tCy"]
NAMES += ['Jo, the "Bold"', "two\nlines", "cr\r\nlf\r", "\\", "None", "", None]
GENDERS = [
    "Female",
    "Female",
    "Female",
    "Male",
    "Male",
    "Male",
    "female",
    "Male ",
    "Any",
    "Unknown",
    "",
    None,
]
AFFILIATIONS = [
    *[
        "North Reach",
        "North Reach",
        "north reach",
        "North Reac",
        "Norh Reac",
        "North Reach (old)",
        "South Reach",
    ],
    *[
        "ﬀ",
        "\U0001f701",
        "\U0001f701 Isle",
        "\U0001f702 Isle",
        "Z",
        "(x)",
        "None",
        "　",
        "",
        None,
    ],
]
DATES = [
    *[
        "May 2, 2021",
        "May 2, 2021",
        "MAY  02,\xa02021",
        "June 30, 2031 (beta)",
        "February 29, 2020",
        "January 1, 0001",
    ],
    *[
        "2-May-21",
        "2-may-21",
        "31-Dec-68",
        "1-Jan-69",
        "2 May 2021",
        "13 January 2025 (soon)",
        "10 October 1582",
    ],
    *[
        "February 30, 2021",
        "Sept 5, 2023",
        "May 2, 2021\n",
        " 2 May 2021",
        "May 2, 0000",
        "May ２, 2021",
        "2-June-21",
    ],
    *["TBA", "TBA (maybe)", "Unknown", "a,b", "", None],
]
FIELDS = ["gender", "nation", "birthplace", "faction", "releaseDate", "release_date"]
FIELD_TEMPLATES = [
    *['<div data-source="{0}"><h3>Label</h3><div>{1}</div></div>'] * 6,
    "<DIV title='a > b' DATA-SOURCE='{0}'><div> <b>{1}</b><br/>later&nbsp;</DIV></div>",
    "<div data-source={0}><div><div class=icon></div>{1}<!-- <div>no</div> -->\nmore &amp; more</div></div>",
    '<div data-source="{0}"><div><span>{1}</span> <a>{1}</div></div>',
    '<div data-source="{0}"><div><script>"</div>"</script></i>{1} < 3</div></div>',
    '<div data-source="{0}">{1}</div><div data-source="{0}"><div>second box</div></div>',
    '<section><div data-source="{0}"><div>{1}</section>',
    '<!-- <div data-source="{0}"><div>{1}</div></div> -->',
    "",
]


def generate_tables(seed):
    rng = random.Random(seed)
    tables = {
        "games": GAMES,
        "corrections": _shuffle_and_assign_ids(rng, _generate_corrections(rng)),
        "list_lines": _shuffle_and_assign_ids(rng, _generate_list_lines(rng)),
        "page_fetches": _add_duplicates(
            rng, _shuffle_and_assign_ids(rng, _generate_fetches(rng))
        ),
        "character_records": _add_duplicates(
            rng,
            _shuffle_and_assign_ids(rng, [_generate_record(rng) for _ in range(900)]),
        ),
        "record_files": _shuffle_and_assign_ids(
            rng, [(rng.choice(GAME_IDS), _generate_record_file(rng)) for _ in range(40)]
        ),
        "staged_facts": _shuffle_and_assign_ids(rng, _generate_staged_facts(rng)),
        "character_info": _generate_loaded_facts(rng),
    }
    for name, labels in (("gender", GENDERS), ("affiliation", AFFILIATIONS)):
        members = [
            (game_id, member, rng.choice(labels))
            for game_id in GAME_IDS[1:]
            for member in (-1, 1, 2, 3, 2**35)
        ]
        staged = [
            (*member[:2], rng.choice([member[2]] * 30 + labels)) for member in members
        ] + [(1, 1, "Female")]
        invalid_rows = [
            (4, None, "no id"),
            (4, 1, "same id"),
            (UNKNOWN_GAME, 2, None),
            (2, 8, "fresh"),
        ]
        tables |= {
            f"{name}_dim": members,
            f"staged_{name}s": _shuffle_and_assign_ids(rng, staged + invalid_rows),
        }
    return tables


def _shuffle_and_assign_ids(rng, rows):
    """Shuffle the rows and prepend ids that form consecutive runs separated by large gaps."""
    rows = rng.sample(rows, len(rows))
    rows_with_ids = []
    row_id = -(2**42)
    for row in rows:
        row_id += rng.choice([1] * 12 + [70_000, 70_000, 2**41])
        rows_with_ids.append((row_id, *row))
    return rng.sample(rows_with_ids, len(rows_with_ids))


def _add_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 30


def _generate_record(rng):
    values = (
        rng.choice(choices)
        for choices in (NAMES, GENDERS, AFFILIATIONS, DATES + DATES[:13])
    )
    return (
        rng.choice(GAME_IDS + [2**40] * 3),
        *values,
        make_timestamp(rng.choice([0, 3599, 3600, 90_000])),
    )


def _generate_corrections(rng):
    return [
        (
            rng.choice([5, 5, 2**40, 2**40, 1, UNKNOWN_GAME]),
            rng.choice(["Ada", "Hero", "Renamed", "Renamed", "Sandy", None]),
            rng.choice(["North Reach", None]),
            rng.choice([2021, 1969, None, None]),
            rng.choice(["name", "name", "gender", "affiliation", "release_date"]),
            rng.choice(["Renamed", "Female", "North Reach"]),
        )
        for _ in range(20)
    ]


def _generate_list_lines(rng):
    listed_names = [*PAGE_NAMES[:9], "Ada", "", "Zed ", "Nobody"]
    name_lines = [
        (game_id, name)
        for game_id in (1, 2, 7, 8, UNKNOWN_GAME)
        for name in listed_names
    ]
    templates = [
        "{0} - {1}",
        "{0} - {1}",
        "\xa0{0}-{1}\t",
        "{0} – {1}",
        "{0} -",
        "- {1}",
        "",
    ]
    gender_list_names = [*PAGE_NAMES[:9], "EXTRA 1"]
    gender_lines = [
        (
            rng.choice([5, 2**40]),
            rng.choice(templates).format(
                rng.choice(gender_list_names), rng.choice(GENDERS[:8])
            ),
        )
        for _ in range(70)
    ]
    return name_lines + gender_lines


def _generate_fetches(rng):
    fetches = []
    for game_id in GAME_IDS:
        wiki_url = f"https://wiki{game_id}.example/wiki/"
        pages = [
            (wiki_url + name.replace(" ", "_"), None)
            for name in [*PAGE_NAMES, "Bo %26 Cy", ""]
        ]
        pages += [
            (wiki_url + "Roster?b", 1),
            (wiki_url + "Roster?a", 1),
            (wiki_url + "Roster?c", -2),
        ]
        pages += [("https://elsewhere.example/x", None)]
        for url, listing_no in pages:
            for status in rng.choices(
                [200, 200, 200, 403, 429, 500, None], k=rng.randrange(5)
            ):
                seconds = rng.choice(
                    [
                        0,
                        4.999999,
                        5,
                        300,
                        600,
                        600.000001,
                        1200.000001,
                        3400,
                        3599,
                        3600,
                        3603,
                    ]
                )
                fetches.append(
                    (
                        game_id,
                        url,
                        listing_no,
                        make_timestamp(seconds),
                        status,
                        "Reason",
                        None,
                        _generate_page_body(rng, listing_no),
                    )
                )
            status = rng.choice(
                [200] * 12 + [404, 302, None] + [429] * 5 * (game_id == BLOCKED_GAME)
            )
            last_fetched_at = make_timestamp(3604 + rng.randrange(4000))
            fetches.append(
                (
                    game_id,
                    url,
                    listing_no,
                    last_fetched_at,
                    status,
                    None,
                    None,
                    _generate_page_body(rng, listing_no),
                )
            )
        redirect_urls = [f"{wiki_url}Moved_{n}" for n in range(12)]
        for n, url in enumerate(redirect_urls):
            target = rng.choice(
                [redirect_urls[n - 1]] * 9
                + [url, wiki_url + "Ada", wiki_url + "Zed", wiki_url + "Nowhere"]
            )
            fetches.append(
                (
                    game_id,
                    url,
                    None,
                    make_timestamp(rng.randrange(9000)),
                    rng.choice([301, 302]),
                    "Moved",
                    target,
                    None,
                )
            )
    return fetches


def _generate_page_body(rng, listing_no):
    if listing_no is not None:
        return f"<h1>Roster</h1><table><tr><td>no body</td></tr></table>{_generate_html_table(rng)}{_generate_html_table(rng)}"
    name = rng.choice(PAGE_NAMES)
    title = rng.choice(
        [f'<h1>\n<span class="big mw-page-title-main">{name}</span></h1>'] * 6
        + [f"<H1><span class='mw-page-title-main-hint'>d&#39;</span>{name}</H1>"]
        + ["<h1></h1>", "<style><h1>no</h1></style>"]
    )
    values = [
        GENDERS,
        AFFILIATIONS,
        AFFILIATIONS,
        AFFILIATIONS,
        DATES[:6] + [""],
        DATES[:6] + [""],
    ]
    fields = "".join(
        rng.choice(FIELD_TEMPLATES).format(field, rng.choice(texts) or "")
        for field, texts in zip(FIELDS, values)
    )
    targets = rng.sample(
        [*PAGE_NAMES[8:], "Sir &#xD6;d", "Unwritten#Story", "100%25"], rng.randrange(3)
    )
    links = "".join(
        f'<a href="/wiki/{target.replace(" ", "_")}">link</a>' for target in targets
    )
    page = f"<!DOCTYPE html><html>{title}<aside>{fields}</aside><p>Some prose.</p>{links}<a href='//wiki/x'></a></html>"
    return rng.choice([page] * 12 + [page.split("</div>")[0], "", None])


def _generate_html_table(rng):
    texts = [
        PAGE_NAMES[:11],
        ["Tall Female", "* Male", "a  b", "None", "", " "],
        DATES[:12] + ["TBA"],
    ]
    spans = [""] * 12 + [
        " colspan=2",
        ' ROWSPAN="3"',
        " rowspan='99' colspan=2",
        " colspan=0",
        " rowspan=x",
    ]
    templates = ["{0}", "{0}", " <b>{0}</b>&nbsp;\n", "<img src=x>{0}<!-- <td> -->"]

    def generate_cell():
        text = rng.choice(rng.choice(texts))
        return f"<td{rng.choice(spans)}>{rng.choice(templates).format(text)}</td>"

    def generate_row():
        return (
            "<tr><th>side</th>"
            + "".join(
                generate_cell() for _ in range(rng.choice([0, 2, 3, 4, 5, 6, 7, 8]))
            )
            + "</tr>"
        )

    header = "<tr><th> One</th><th colspan=2>Two</th><td rowspan=2>x</td></tr>"
    return f"<table><TBODY>{header}{''.join(generate_row() for _ in range(25))}</table>"


def _generate_record_file(rng):
    header = rng.choice(
        [["", "name", "gender", "region", "release_date"]] * 3
        + [["", "Unnamed: 0", "release_date", "faction", "gender", "name"]]
        + [["faction", "name", "region", "name"], ["name"]]
    )
    choices = {
        "name": NAMES + ["N/A"],
        "gender": GENDERS + ["nan"],
        "release_date": DATES + DATES[:13],
    }
    content = io.StringIO()
    line_end = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        content,
        lineterminator=line_end,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerows([[]] * rng.randrange(2) + [header])
    for _ in range(rng.choice([0, 15, 15, 15])):
        row = [rng.choice(choices.get(column, AFFILIATIONS)) for column in header]
        writer.writerow(rng.choice([row] * 8 + [row[1:], row + [""], []]))
    return rng.choice(
        [content.getvalue()] * 6
        + [content.getvalue().removesuffix(line_end)] * 3
        + [""]
    )


def _generate_loaded_facts(rng):
    dates = [date(2021, 5, 2), date(2021, 5, 2), date(2020, 2, 29), date(2019, 12, 31)]
    dates += [date(2017, 1, 1), date(2021, 5, 9)]
    choices = (NAMES[:-1], [1, 2, 3, 77], [-1, 1, 2, 77], dates)
    return [
        (game_id, index * 3 - 9, *map(rng.choice, choices))
        for game_id in GAME_IDS[1:]
        for index in range(1 if game_id == 8 else 25)
    ] + [(2, 1000, "Twin", 1, 1, date(2021, 5, 2))]


def _generate_staged_facts(rng):
    valid_rows = [
        (game_id, index, "Ada", 1, 1, "2021-05-02")
        for game_id in (1, 2, -3, 2**40)
        for index in range(9)
    ]
    dates = ["2021-05-02"] * 12 + ["2021-02-30", "2021-5-2", "2021-05-02 ", "2021-05"]
    dates += ["0000-01-01", "0001-01-01", "", None]
    dim_ids = [1, 1, 1, 2, 2, 2**35, 77, None]
    invalid_rows = [
        (
            game_id,
            *map(rng.choice, ([*range(12), None], NAMES, dim_ids, dim_ids, dates)),
        )
        for game_id in (4, 5, UNKNOWN_GAME)
        for _ in range(50)
    ]
    return valid_rows + invalid_rows + [(2, 1000, "Twin", 1, 1, "2021-05-02")]
