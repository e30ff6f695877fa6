"""Generators for small random tables with many ties, nulls, duplicates and boundary values.

All names, texts and malformed lines are synthetic. Values are drawn from small pools so that rows often
collide, and duplicates of a post may differ in any field.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.rows import parse_utc

_NAMES = [
    "Ana",
    "ana",
    "bia_2",
    "Caio",
    "duda",
    "Edu",
    "fabi",
    "gil",
    "hugo",
    "Íris",
    "",
    None,
]
_PLACES = [
    "Recife, PE",
    " recife ",
    "São Paulo",
    "são paulo,SP",
    "Natal",
    ", BA",
    " ",
    "",
    None,
]
_COUNTS = [0, 1, 7, 999, 1000, 40_000, 2**31 - 1, -1, -(2**31), None]
_HASHTAGS = [
    "GRIPE",
    "GRIPE",
    "GRIPE",
    "COVID19",
    "COVID19",
    "ASMA",
    "SAÚDE",
    "007",
    "",
    "A b/+%25=c",
]
_TEXT_FRAGMENTS = [
    *[
        "#gripe",
        "#Gripe",
        "#GRIPE,",
        "(#asma)",
        "#covid19",
        "#covid19",
        "#pneumonia",
        "#sinusite",
    ],
    *[
        "#gripezinha",
        "novo#gripe",
        "#asma#gripe",
        "##asma",
        "&#39;",
        "𝐚#gripe",
        "😷#asma",
        "#gripé",
    ],
    *[
        "#saúde",
        "#saúde",
        "#007",
        "#febre #tosse",
        "#chá #mel #limão",
        "#𝐚",
        "#ｚ",
        "#",
        "#_",
    ],
    *[
        "gripe",
        "fantasma",
        "ASMA!",
        "febre",
        "remédio",
        "tosse seca",
        "dor\nforte",
        "ok",
        '"aspas"',
    ],
    *[
        "@ana",
        "@Bia_2",
        "@caio",
        "(@duda)",
        "@edu@gil",
        "eu@correio.example",
        "@@hugo",
        "é@fabi",
    ],
    *[
        "https://WWW.Jornal.example./a",
        "HTTP://b.example",
        "http://cortado.exam…",
        "https:///",
        "ftp://c",
    ],
]
_BASE_TIMESTAMPS = [
    *[
        "2023-06-30T23:59:59",
        "2023-07-01T00:00:00",
        "2023-10-15T02:30:00",
        "2023-12-31T23:45:00",
    ],
    *[
        "2024-01-01T00:00:00",
        "2024-01-08T00:00:00",
        "2024-02-29T23:30:00",
        "2024-04-01T00:00:00",
    ],
    *["2024-06-30T23:30:00", "1969-12-31T23:20:00.500000"],
]
_OFFSET_SECONDS = [
    0,
    0,
    0.000001,
    60,
    899,
    900,
    900.000001,
    1800,
    1800.000001,
    3600,
    5400,
    21_600,
    86_400,
]
_DELAYS = [-1.5, 0, 30, 600.25, 86_400, 86_400.000001, 40 * 86_400]
_BAD_LINES = [
    *[
        None,
        "",
        " \t",
        "{",
        '{"id": 1',
        "[]",
        '[{"id": 1}]',
        "7",
        "null",
        '{"id": 1} {"id": 2}',
        "{'id': 1}",
    ],
    *[
        "{}",
        '{"id": null}',
        '{"id": "1"}',
        '{"id": 1.5}',
        '{"id": 9223372036854775808}',
        '{"user": 3}',
    ],
    *[
        '{"id": 1, "user": {"friends_count": 2147483648}}',
        '{"id": 1, "created_at": "2024-02-30T00:00:00Z"}',
    ],
    *[
        '{"id": 1, "created_at": "2024-02-03T00:00:00"}',
        '{"id": 1, "created_at": 1700000000}',
    ],
]
_KEYWORDS = [
    "gripe",
    " #Gripe ",
    "ASMA",
    "saúde",
    "007",
    "nada",
    "##asma",
    "dor forte",
    "gripe\n",
    "",
    None,
]
_BOUNDS = [
    None,
    "2024-01-01",
    " 2023-07-01 ",
    "2024-02-30",
    "2024-1-1",
    "0",
    "040",
    "90",
    "-3",
    "9" * 20,
    "",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of all six tables, keyed by table name."""
    rng = Random(seed)
    requests = [
        {"keyword": keyword, "lower_bound": bound}
        for keyword in _KEYWORDS
        for bound in _BOUNDS
    ]
    keyed_run_dates = [date(2024, month, 1) for month in (7, 8, 9)]
    return {
        "raw_posts": _generate_archive(rng),
        "post_lines": _generate_json_lines(rng),
        "search_pages": [_generate_page(rng, page_id) for page_id in range(30)],
        "search_requests": [
            request | {"request_id": request_id}
            for request_id, request in enumerate(requests)
        ],
        "landing_posts": _add_duplicates(
            rng, [_generate_landing_row(rng) for _ in range(500)]
        ),
        "landing_keyed": [
            _generate_landing_row(rng)
            | {
                "post_id": rng.randrange(-2, 25),
                "run_date": rng.choice(keyed_run_dates),
            }
            for _ in range(300)
        ],
    }


def _generate_archive(rng: Random) -> list[dict]:
    posts = [
        _generate_post(rng, post_id)
        for post_id in [-(2**63), -1, *range(160), 2**63 - 1]
    ]
    posts += [
        _generate_repost(rng, rng.choice(posts), rng.randrange(100, 260))
        for _ in range(90)
    ]
    campaign = {"full_text": "vacine-se #gripe"}
    for post_id in range(300, 345):
        posts.append(
            _generate_post(rng, post_id)
            | campaign
            | {"created_at": _random_timestamp(rng, _BASE_TIMESTAMPS[3:5])}
        )
    posts += [
        _replace_random_field(rng, original, _generate_post(rng, original["id"]))
        for original in rng.sample(posts, 80)
    ]

    rows_by_key = {}
    for row in posts:
        fetched_at = (row["created_at"] or _random_timestamp(rng)) + timedelta(
            seconds=rng.choice(_DELAYS)
        )
        rows_by_key[row["id"], fetched_at] = row | {"fetched_at": fetched_at}
    rows = list(rows_by_key.values())
    return rng.sample(rows, len(rows)) + rng.sample(rows, 30)


def _generate_post(rng: Random, post_id: int | None) -> dict:
    author = {
        "id": _random_user_id(rng),
        "screen_name": rng.choice(_NAMES),
        "description": rng.choice(["mãe", None]),
        "location": rng.choice(_PLACES),
    }
    if rng.random() < 0.4:
        author = {
            "id": 1,
            "screen_name": "Ana",
            "description": None,
            "location": "Natal",
        }
    for counter in ("friends_count", "followers_count", "statuses_count"):
        author[counter] = rng.choice(_COUNTS)
    return {
        "id": post_id,
        "created_at": _maybe_null(rng, _random_timestamp(rng)),
        "lang": rng.choice(["pt"] * 8 + ["PT", "es", None]),
        "full_text": _maybe_null(rng, _text(rng)),
        "user": _maybe_null(rng, author),
    }


def _generate_repost(rng: Random, original: dict, post_id: int) -> dict:
    name = (original["user"] or {}).get("screen_name") or "ana"
    text = original["full_text"] or ""
    quote = rng.choice([text, text, f"{text}…", f"{text[: rng.randrange(9)]}…"])
    return _generate_post(rng, post_id) | {"full_text": f"RT @{name.upper()}: {quote}"}


def _generate_json_lines(rng: Random) -> list[dict]:
    valid_lines = [
        json.dumps(_generate_post(rng, rng.randrange(40)), default=datetime.isoformat)
        for _ in range(80)
    ]
    valid_lines += [
        '{"id": 5}',
        ' {"extra": [1], "created_at": "2023-12-31T23:30:00.25-03:00", "id": -6} ',
    ]
    valid_lines += [
        '{"id": 7, "full_text": {"a":[1,true]}, "lang": 12, "user": {"location": false}}'
    ]
    return [
        {"line_id": line_id, "file_name": f"{line_id % 3}.jsonl", "json_text": text}
        for line_id, text in enumerate(valid_lines + _BAD_LINES + valid_lines[:5])
    ]


def _generate_page(rng: Random, page_id: int) -> dict:
    posts = [
        _maybe_null(rng, _generate_post(rng, _maybe_null(rng, rng.randrange(12))))
        for _ in range(4)
    ]
    return {
        "page_id": page_id,
        "search_id": rng.randrange(5),
        "keyword": rng.choice(["gripe", "Saúde", ""]),
        "run_date": date(2024, 1, 1),
        "page_no": rng.choice([-1, 0, 1, 2, 3, 7]),
        "posts": rng.choice([posts, posts, posts, [], [None], None]),
    }


def _generate_landing_row(rng: Random) -> dict:
    day = date(2023, 12, 10) + timedelta(
        days=rng.choice([rng.randrange(100), 60, 61, 75])
    )
    text = rng.choice(
        [_text(rng), _text(rng), f"RT @{rng.choice(_NAMES)}: viral\n#gripe"]
    )
    counters = ("following_count", "follower_count", "user_post_count")
    return {name: rng.choice(_COUNTS) for name in counters} | {
        "user_id": _random_user_id(rng),
        "post_text": _maybe_null(rng, text),
        "created_date": _maybe_null(rng, day),
        "screen_name": rng.choice(_NAMES),
        "user_description": rng.choice(["mãe", " ", None]),
        "user_location": rng.choice(_PLACES),
        "hashtag": rng.choice(_HASHTAGS),
        "run_date": rng.choice(
            [date(2023, 10, 1), date(2024, 1, 1), date(2024, 3, 1), date(2024, 6, 1)]
        ),
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    near_duplicates = [
        _replace_random_field(rng, row, _generate_landing_row(rng))
        for row in rng.sample(rows, 100)
    ]
    return rows + near_duplicates + rng.sample(rows, 50)


def _replace_random_field(rng: Random, row: dict, source_row: dict) -> dict:
    field = rng.choice(list(row))
    return row | {field: source_row[field]}


def _text(rng: Random) -> str:
    return " ".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randrange(9)))


def _random_timestamp(
    rng: Random, base_timestamps: list[str] = _BASE_TIMESTAMPS
) -> datetime:
    return parse_utc(rng.choice(base_timestamps)) + timedelta(
        seconds=rng.choice(_OFFSET_SECONDS)
    )


def _random_user_id(rng: Random) -> int | None:
    return _maybe_null(
        rng, rng.choice([1, 1, 1, -5, 2**53 + 1, 2**53, rng.randrange(40)] + [2, 3, 4])
    )


def _maybe_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.07 else value
