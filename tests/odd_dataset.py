"""A small edge-case dataset for tests. All values, including the corrupt ones, are synthetic.

The value lists differ in length, so cycling through them together produces varied combinations.
"""

import itertools
import json
from pathlib import Path

from cinelake.sources.dataset import TABLES, table_path
from tests.support import (
    timestamp_at,
    append_parquet_file,
    make_message,
    make_page,
    make_record,
)

MAX_INT64 = 2**63 - 1
ABSENT = object()
NBSP = "\N{NO-BREAK SPACE}"
CLAPPER = "\N{CLAPPER BOARD}"
# Sorts before CLAPPER by code point, but after it in UTF-16.
FULLWIDTH_A = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"

RATINGS = [
    7.25,
    7,
    "6.5",
    " 8 ",
    "1e1",
    0,
    None,
    ABSENT,
    "",
    "7,5",
    "NaN",
    "7f",
    True,
    [7],
    {},
]
RUNTIMES = [
    ABSENT,
    45,
    45.7,
    -3.9,
    "45",
    None,
    2**31 - 1,
    2**31,
    1e30,
    "45.7",
    "",
    False,
    {"m": 1},
]
TITLES = ["Plain", "", None, ABSENT, " NA ", FULLWIDTH_A + CLAPPER, 'a "b", c\\', 1917]
VALID_DATES = ["2020-02-29", "1999-01-01"]
DATES = [
    *VALID_DATES,
    "2023-02-29",
    "2017-3-4",
    "2019",
    "",
    None,
    ABSENT,
    "2020-01-01\n",
]
SUMMARIES = [
    "<p>A &amp; <b>b</b>",
    "a < b > c",
    f"{NBSP}<p> </p>",
    "<> <x",
    None,
    ABSENT,
    "x\r\ny",
]
GENRE_IDS = [
    [21, 34],
    [21, 21, 999],
    ["021", None, -1, "Drama", ""],
    [],
    None,
    ABSENT,
    "21",
    ["x"],
]
GENRE_CODES = [
    ["21", "34"],
    ["21", "021", "999", "0999"],
    [None, "-1", "", "34 ", "9" * 30],
    [],
    None,
    ["x"],
]
GENRE_NAMES = [
    ["Drama", f" Drama{NBSP}"],
    ["", None, "21", "drama"],
    [],
    None,
    [CLAPPER, FULLWIDTH_A],
]
GENRE_TEXTS = [
    *[
        None,
        "",
        " ",
        "Drama",
        " Drama ,War",
        ", Drama",
        "Drama, ",
        "Unknown",
        f"{NBSP}War\t",
    ],
    *["[]", "[ ]", "[Drama]", "['Drama'", "['']", "['a' 'b']", "['it\\'s']"],
    *["['Drama', ' War']", ' ["a, b", "it\'s"] ', "[21, 999, -1]", "['21', 34]"],
]
UNDECODABLE = [
    None,
    b"",
    b"null",
    b"42",
    b'[{"id": 1, "_source": "tmdb"}]',
    b'{"id": 1, "_source": "tm',
    b'{"id": 1, "_source": "tmdb", "x": "\xe9"}',
    b'{"id": 1, "_source": "tmdb"} trailing',
    b'{"id": 1, "_source": "tmdb"}{"id": 2}',
    b"{'id': 1, '_source': 'tmdb'}",
]
PAYLOADS = [
    ("api", '{"genres": [{"id": 21, "name": "A"}, {"id": 21, "name": " B"}]}'),
    ("api", '{"genres": [{"id": 21, "name": "A"}, {"id": 5, "name": null}]}'),
    ("api", '{"genres": [{"id": 21, "name": "A"}, {"id": "5", "name": "B"}]}'),
    ("api", '{"genres": [{"id": 21, "name": "A"}, null]}'),
    ("api", '{"genres": [{"id": 21}]}'),
    ("api", '{"21": "A"}'),
    ("api", None),
    ("file", '{"21": "A", "-3": null, "021": "C", "4": "D", "4": "E"}'),
    ("file", '{"21": "A", "1.5": "B"}'),
    ("file", '["A"]'),
    ("other", '{"21": "A"}'),
]


def write_dataset(directory: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every dataset table as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in TABLES.items():
        append_parquet_file(
            Path(table_path(str(directory), name)), tables.get(name, []), schema
        )
    return str(directory)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    malformed = [(100, "[1]"), (101, '{"title": "cut'), (7, "null")]
    invalid_source = [(102, '{"id": 5, "_source": 1}')]
    movies = [
        (n, json.dumps(make_record(n, _id="m", **make_movie(n)))) for n in range(8, 100)
    ]
    html = SUMMARIES + ["<<a>b>", "<a\nb>c<", ""]
    return {
        "feed_pages": build_edge_case_pages(),
        "raw_messages": build_edge_case_messages(),
        "lake_movies": movies + malformed + invalid_source,
        "lake_shows": [
            (n, json.dumps(make_record(n, "tvmaze", 1e6, **make_show(n))))
            for n in range(8, 100)
        ],
        "media": build_edge_case_media(),
        "title_sheet": build_edge_case_sheet(),
        "sheet_files": [(1, "id,title\r\nx,y")],
        "synopses": [
            (1, timestamp_at(0), None),
            (2, timestamp_at(1), "a b"),
            (2, timestamp_at(1), "a b"),
            (3, timestamp_at(2), ""),
        ],
        "eval_log": build_edge_case_eval_log(),
        "genre_names": [(21, "Drama"), (34, "Comedy"), (-1, "Negative")],
        "genre_payloads": [(n, *payload) for n, payload in enumerate(PAYLOADS)],
        "filter_choices": build_edge_case_choices(),
        "pages": [(n, None, pick_text(html, n)) for n in range(9)],
    }


def pick(values: list, index: int):
    return values[index % len(values)]


def pick_text(values: list, index: int) -> str | None:
    return pick(
        [value for value in values if value is None or isinstance(value, str)], index
    )


def drop_absent_fields(**fields) -> dict:
    return {key: value for key, value in fields.items() if value is not ABSENT}


def make_movie(n: int) -> dict:
    return drop_absent_fields(
        title=pick(TITLES, n),
        release_date=pick(DATES, n),
        genre_ids=pick(GENRE_IDS, n // 2),
        vote_average=pick(RATINGS, n),
        overview=pick(SUMMARIES, n),
        runtime=pick(RUNTIMES, n),
        Runtime=pick(["long", ABSENT, ABSENT], n),
    )


def make_show(n: int) -> dict:
    return drop_absent_fields(
        name=pick(TITLES, n),
        premiered=pick(DATES, n),
        genres=pick(GENRE_NAMES, n),
        rating=pick(
            [drop_absent_fields(average=pick(RATINGS, n))] * 4 + [7, None, ABSENT], n
        ),
        summary=pick(SUMMARIES, n),
        runtime=pick(RUNTIMES, n),
        network=pick([{"id": 1, "name": None}, {"country": "x"}, ABSENT], n),
    )


def build_edge_case_messages() -> list[tuple]:
    """Build raw messages with tied and out-of-order extraction and send timestamps.

    Movie 7 is a hot key, accounting for a third of the valid messages.
    """
    rows = []
    for n in range(150):
        source, fields = pick(
            [
                ("tmdb", make_movie(n)),
                ("tvmaze", make_show(n)),
                ("tmdb", make_movie(n // 3)),
            ],
            n,
        )
        raw_id = (
            7
            if n % 3 == 2
            else pick([*range(20), -4, MAX_INT64, 3_000_000_000], n // 2)
        )
        extracted_at = pick([n * 7 % 40 * 9000.5, 86_400, None, n], n // 2)
        value = make_record(
            raw_id,
            source,
            extracted_at,
            **fields,
            **drop_absent_fields(_id=pick(["x", ABSENT], n // 5)),
        )
        offset_with_gaps = n + n // 25 * 70
        sent_at = n * 37 % 50 * 150 + n // 60 * 80_000
        rows.append(make_message(offset_with_gaps, value, n % 2, sent_at))
    edge_case_values = [
        *UNDECODABLE,
        *[{}, {"id": 6}, {"ID": 5, "_source": "tmdb"}],
        *[make_record(raw_id) for raw_id in ("5", 5.0, None, True, MAX_INT64 + 1)],
        *[make_record(5, source) for source in ("TMDB", "tvmaze ", None)],
        *[
            make_record(5, stamp=None, _extracted_at=extracted_at, vote_average=1)
            for extracted_at in (
                "2025",
                None,
                "2025-09-02T01:00:00+02:00",
                "0001-01-01T00:00:00Z",
            )
        ],
    ]
    rows += [
        make_message(60 + n, value, 2, sent=200_000 + n * 301)
        for n, value in enumerate(edge_case_values)
    ]
    republished = [
        make_message(900 + n, row[-1], 3, sent=n) for n, row in enumerate(rows[::12])
    ]
    return rows + republished + rows[::7]


def build_edge_case_pages() -> list[tuple]:
    """Build crawls covering each stop condition, most with valid pages after the stopping point."""

    def make_movies(start: int) -> list[dict]:
        return [{"id": n % 9, **make_movie(n)} for n in range(start, start + 12)]

    def make_shows(start: int) -> list[dict]:
        return [{"id": n % 9, **make_show(n)} for n in range(start, start + 12)]

    edge_case_ids = [
        {},
        {"id": None},
        {"id": "3"},
        {"id": 3.0},
        {"id": MAX_INT64, "_source": "x", "_id": 1},
    ]
    rows = [
        make_page(0, make_movies(0)),
        make_page(1, make_movies(3), status=399),
        make_page(2, edge_case_ids),
        make_page(4, make_movies(9)),
        make_page(0, make_shows(0), "tvmaze"),
        make_page(1, [{"id": 1}], "tvmaze"),
        make_page(2, make_shows(5), "tvmaze"),
        make_page(1, make_shows(7), "tvmaze", crawl=2),
        make_page(0, '{"results": []}', "tvmaze", crawl=3),
        make_page(0, make_shows(20), "tvmaze", crawl=2**40, fetched=0.25),
        make_page(1, "[{}]", "other"),
    ]
    failed_responses = [(None, None), (make_movies(0), 503), (make_movies(0), None)]
    unusable_bodies = [
        None,
        [],
        "<html>",
        "[{}]",
        '{"results": {}}',
        '{"results": [{}',
        [{"id": 1}, None],
    ]
    for crawl, (body, status) in enumerate(
        failed_responses + [(body, 200) for body in unusable_bodies], start=10
    ):
        rows += [
            make_page(1, make_movies(crawl * 5), crawl=crawl, fetched=crawl % 3),
            make_page(2, body, crawl=crawl, status=status),
            make_page(3, make_movies(crawl), crawl=crawl, fetched=99),
        ]
    return rows + rows[::4]


def make_media_fields(n: int, genres) -> tuple:
    source, media_type = pick([("tmdb", "movie"), ("tvmaze", "tvshow")], n)
    date = pick_text(VALID_DATES + DATES + ["1499-12-28", "2041-06-01"], n // 2)
    rating = pick([0.0, 10.0, 6.5, 0.3, 7.25, 6.4999, 10.0], n)
    title = pick_text(TITLES, n)
    summary = pick_text(SUMMARIES, n)
    return (
        f"{source}_{n // 2}",
        title,
        media_type,
        date,
        genres,
        rating,
        summary,
        n % 3,
        source,
    )


def build_edge_case_media() -> list[tuple]:
    genre_lists = [
        pick(pick([GENRE_CODES, GENRE_NAMES], n), n // 2) for n in range(140)
    ]
    return [
        (*make_media_fields(n, genres), f"s{n}") for n, genres in enumerate(genre_lists)
    ]


def build_edge_case_sheet() -> list[tuple]:
    rows = [make_media_fields(n, pick(GENRE_TEXTS, n // 2)) for n in range(80)]
    mostly_null_rows = [
        ("bare", *[None] * 3, genres, *[None] * 4) for genres in (None, "[21]")
    ]
    return rows + rows[::9] + mostly_null_rows


def build_edge_case_eval_log() -> list[tuple]:
    rows = [
        (
            run,
            epoch,
            n,
            pick(["A", "B", "a", None, ""], n),
            pick(predictions, n * epoch),
        )
        for run, predictions in enumerate([["A", "B"], ["A", None, "C"], ["C"]])
        for epoch in (1, 2, 3)
        for n in range(20 // epoch)
    ]
    unlabelled = [(0, 4, 1, None, "A"), (9, 1, 1, None, None)]
    return rows + rows[::5] + unlabelled


def build_edge_case_choices() -> list[tuple]:
    ratings = [0.0, 0.3, 6.45, 6.5, 10.5]
    genre_lists = [
        [],
        ["Drama"],
        ["Comedy", "Drama", "Drama", "999"],
        [""],
        ["Opera"],
        [None, "Drama"],
    ]
    year_ranges = [
        (None, None),
        (2000, None),
        (1999, 1999),
        (2020, 1999),
        (2031, 2**31 - 1),
        (-5, 1899),
    ]
    combinations = itertools.product(ratings, genre_lists, year_ranges)
    return [
        (n, rating, genres, *year_range)
        for n, (rating, genres, year_range) in enumerate(combinations)
    ]
