"""Randomly generated edge-case tables. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

KNOWN_CODES = [
    "RTM0BASE",
    "NA",
    "0012",
    "A",
    "a",
    "\xdc1",
    "\U0001d4b3",
    "\uff21",
    "A B",
    'Q"1',
    "C,1",
    "",
    " PAD ",
]
SENT_CODES = [*KNOWN_CODES[:11], " A", "A\t", "\xa0NA\u3000", "", " ", None]
UNKNOWN_CODES = ["rtm0base", "12", "\ufeffA", "\u200bA"]
DAYS = [
    "0001-01-01",
    "1582-10-10",
    "1899-12-31",
    "1969-12-28",
    "1969-12-31",
    "1970-01-01",
    "1990-01-01",
    "2023-02-28",
    "2023-03-01",
    "2023-12-31",
    "2024-02-28",
    "2024-02-29",
    "2024-03-01",
    "2024-09-29",
    "2024-09-30",
    "2024-12-28",
    "2024-12-30",
    "2024-12-31",
    "2025-01-01",
    "2025-01-31",
    "9999-12-31",
]
TIMESTAMPS = [
    "2025-01-31 23:54:00",
    "2025-01-31 23:59:59.999999",
    "2025-02-01 00:00:00",
    "2025-02-01 00:00:00.000001",
    "2025-02-01 00:06:00",
    "2025-02-28 18:30:00",
]
STORED_VALUES = [
    None,
    0,
    1,
    1,
    -2.5,
    "0.000001",
    "999999999999.999999",
    "-999999999999.999999",
]
NUMBERS = [
    1.0,
    1.0,
    1.0000004,
    1.0000005,
    -2.5,
    -0.0,
    4e-7,
    -5e-7,
    999999999999.9999,
    1e12,
    -1e12,
    1e300,
    None,
]
NUMBER_TEXTS = [
    "1",
    "1",
    "-2.5",
    "+5.",
    ".5",
    "1.2e+03",
    "1E-7",
    "0.0000005",
    "1.23456750",
    "007",
    " 3\xa0",
    "9.99e14",
    "1e999",
    "..",
    "n/a",
    "NA",
    "N/A",
    "",
    "inf",
    "nan",
    "1d",
    "1f",
    "0x10",
    "1_0",
    "1,000",
    "4.5%",
    "\u0663",
    ".",
    "e5",
    "1 2",
]
DATE_TEXTS = [
    [
        "31 Dec 2024",
        "1 jan 2025",
        "29 FEB 2024",
        "31  Jan\t2025",
        "30 Feb 2024",
        "001 Jan 2025",
        "1 Jan 25",
    ],
    ["31/12/2024", "1/1/2025", "01/03/2024", "29/2/2023", "12/31/2024", "10/10/1582"],
    ["31-12-2024", "1-1-2025", "0-1-2025"],
    [
        "2024-12-31",
        "2025-01-01",
        "2025-1-1",
        "2024-13-01",
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
    ],
    ["31 December 2024", "1 JANUARY 2025", "30 Sept 2024", "31 April 2024"],
    ["31 May 2024", "31 March 2024"],
    ["soon", "", "2024-12-31 10:00:00"],
]
DATE_BOUNDS = [
    None,
    "now",
    " now ",
    "NOW",
    "",
    "01/Jan/1900",
    " 29/feb/2024 ",
    "31/DEC/2024",
    "1/Jan/2024",
    "30/Feb/2024",
]
HEADERS = {
    "DATE,SERIES,VALUE": "dsv",
    ' date , Series ,"value"': "dsv",
    "VALUE,NOTE,DATE,SERIES,DATE": "vndsn",
    '"Remark, long",SERIES,VALUE,DATE': "nsvd",
    "Period,Code,Reading": "dsv",
    "UPDATED,SERIES ID,V A L U E S,": "dsvn",
    "DATE,\u017fER\u0131ES,VALUE": "dsv",
    '"DATE,SERIES",VALUE': "dsv",
    "DATE;SERIES;VALUE": "dsv",
}
NOTES = [
    "",
    " \t",
    "\ufeff",
    "\ufeff \ufeff",
    " \ufeff ",
    "\x1f",
    "Note",
    "One, two",
    "One, two, three",
    "<b>1 Jan 2025",
]
LINE_BREAKS = [
    "\n",
    "\r\n",
    "\r",
    "\n\r",
    "\v",
    "\f",
    "\x1c",
    "\x1e",
    "\x85",
    "\u2028",
    "\u2029",
]
NON_TABULAR_BODIES = [
    None,
    "",
    " \r\n\ufeff",
    "Try later",
    '{"error": 1, "text": "no, no"}',
    "\n\xa0<!DOCTYPE html>\n<p>",
    "\ufeff<!doctype>",
    "\ufeff<HTML>",
    "\U0001d4b3" * 1995 + "<head>",
    "\U0001d4b3" * 1996 + "<head>",
    " " * 3000 + "x<html>",
]


def _random_ids(rng: Random, count: int) -> list[int]:
    """Return shuffled unique ids, including the minimum and maximum int64 values."""
    ids = [-(2**63), 2**63 - 1, *range(-70, count - 72)]
    rng.shuffle(ids)
    return ids


def _random_code(rng: Random, unknown_rate: float) -> str | None:
    return rng.choice(UNKNOWN_CODES if rng.random() < unknown_rate else SENT_CODES)


def _format_csv_field(rng: Random, text: str) -> str:
    needs_quotes = "," in text or '"' in text or rng.random() < 0.1
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _random_body(rng: Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(NON_TABULAR_BODIES)
    header, layout = rng.choice(list(HEADERS.items()))
    # Oversample the parseable values at the start of each list.
    dates = [
        text
        for texts in rng.sample(DATE_TEXTS, rng.randint(1, 2))
        for text in texts + texts[:2] * 3
    ]
    numbers = NUMBER_TEXTS + NUMBER_TEXTS[:11] * 4
    lines = [
        *rng.choices(NOTES, k=rng.randint(0, 3)),
        *["Note"] * rng.choice([0] * 20 + [198, 199, 200]),
        header,
    ]
    for _ in range(rng.randint(0, 12)):
        values = {
            "d": rng.choice(dates),
            "s": _random_code(rng, 0.03) or "",
            "v": rng.choice(numbers),
            "n": "2 Jan 2025",
        }
        fields = [_format_csv_field(rng, values[kind]) for kind in layout]
        line = ",".join(rng.choice([fields] * 8 + [fields[:2], [*fields, ""]]))
        lines.append(
            rng.choice([line] * 8 + [f"\ufeff{line} \ufeff", rng.choice(NOTES)])
        )
    return (
        "".join(line + rng.choice(LINE_BREAKS) for line in lines[:-1])
        + lines[-1]
        + rng.choice(["", "\r\n"])
    )


def _random_series_attributes(rng: Random) -> tuple:
    return (
        rng.choice(["Rate", " rate ", "(pending)", "", "Prices"]),
        rng.choice(["Bank", "bank", "Office"]),
        rng.choice(["percent", "percent", "Percent", "index", None]),
        rng.choice(
            [
                "daily",
                " Weekly ",
                "MONTHLY",
                "quarterly",
                "annual",
                "\tdaily",
                "irregular",
                None,
            ]
        ),
        rng.choice([None, "", "Revised"]),
    )


def _random_facts(rng: Random) -> list[tuple]:
    recent_dates = [
        str(date(2024, 12, 31) - timedelta(days=offset)) for offset in range(800)
    ]
    return [
        (
            code,
            date_id,
            rng.choice(STORED_VALUES),
            rng.choice([None, *DAYS[8:]]),
            rng.choice([None, *TIMESTAMPS]),
        )
        for code, size in zip(
            [*KNOWN_CODES[:-1], "ORPHAN"],
            [8, 0, 1, 2, 300, 40, 40, 8, 8, 8, 8, 8, 8],
            strict=True,
        )
        for date_id in sorted(
            {*rng.sample(DAYS[2:], min(size, 6)), *rng.sample(recent_dates, size // 2)}
        )
    ]


def _random_entry(rng: Random, entry_id: int) -> tuple:
    fields = [
        rng.choice(KNOWN_CODES + ["NEW1", "NEW2", "NEW3", "12"]),
        *_random_series_attributes(rng),
    ]
    if rng.random() < 0.1:
        fields[rng.randrange(3)] = None
    return (
        entry_id,
        rng.randrange(30),
        rng.choice(["update", "nothing", "nothing", "UPDATE"]),
        *fields,
    )


def _random_request(rng: Random, request_id: int) -> tuple:
    codes = ",".join(_random_code(rng, 0.1) or "" for _ in range(rng.randint(0, 5)))
    return (
        request_id,
        rng.choice(TIMESTAMPS),
        rng.choice([codes] * 9 + [None]),
        *rng.choices(DATE_BOUNDS, k=2),
        "manual",
    )


def _random_payload(rng: Random, payload_id: int) -> tuple:
    request_id = rng.choice([0, rng.randrange(200), rng.randrange(200)])
    status = rng.choice([200] * 9 + [None, 399, 400, 599, 600])
    return (
        payload_id,
        request_id,
        rng.randint(1, 2),
        rng.randint(1, 3),
        rng.choice(TIMESTAMPS),
        status,
        _random_body(rng),
    )


def _random_staged_row(rng: Random, row_id: int) -> tuple:
    is_hot_key = rng.random() < 1 / 3
    key = (
        ("RTM0BASE", "2024-12-31")
        if is_hot_key
        else (_random_code(rng, 0.02), rng.choice([None, *DAYS]))
    )
    value = rng.choice([*NUMBERS, float("nan"), float("-inf")])
    return (
        row_id,
        rng.randrange(150),
        rng.choice(TIMESTAMPS),
        *key,
        value,
        rng.choice([None, "2025-01-31"]),
    )


def _random_upload_row(rng: Random, row_id: int) -> tuple:
    def random_date_text() -> str | None:
        date_text = rng.choice(DAYS) + rng.choice(
            ["", "", "\n", " 23:59:59", "T00:00:00", " 10:00", "Z"]
        )
        return rng.choice(
            [date_text] * 8 + [None, "", "2023-02-29", "2024-1-5", "spring"]
        )

    value = rng.choice(
        [
            *NUMBER_TEXTS,
            None,
            "999999999999.9999994",
            "999999999999.9999995",
            "\\",
            "1\r\n",
        ]
    )
    return (
        row_id,
        rng.randrange(5),
        rng.choice(TIMESTAMPS),
        _random_code(rng, 0.1),
        random_date_text(),
        value,
        random_date_text(),
    )


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table. Keys are unique where required; no other constraints are guaranteed."""
    rng = Random(seed)
    staged = [_random_staged_row(rng, row_id) for row_id in _random_ids(rng, 1500)]
    return {
        "dim_series": [(code, *_random_series_attributes(rng)) for code in KNOWN_CODES],
        "dim_date": [(date_id, rng.choice([None, 1900])) for date_id in DAYS[4:16]],
        "fact_observation": _random_facts(rng),
        "series_metadata": [
            _random_entry(rng, entry_id) for entry_id in _random_ids(rng, 80)
        ],
        "watchlist": [
            (_random_code(rng, 0.1), rng.choice([None, "rates", "prices"]))
            for _ in range(60)
        ]
        + [("ORPHAN",)],
        "fetch_requests": [
            _random_request(rng, request_id) for request_id in range(-20, 180)
        ],
        "fetch_payloads": [
            _random_payload(rng, payload_id) for payload_id in _random_ids(rng, 600)
        ],
        "staged_observations": staged + rng.choices(staged, k=150),
        "backfill_rows": [
            _random_upload_row(rng, row_id) for row_id in _random_ids(rng, 900)
        ],
    }
