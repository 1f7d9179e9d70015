"""Small edge-case source tables with nulls, ties, duplicates, orphaned foreign keys, hot keys and unusual text.

All people, providers and malformed JSON are synthetic test data.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from random import Random

HOT_INVOICE = 1
HOT_ENCOUNTER = 1
HOT_MEMBER = 1
HOT_PROVIDER = 7

PROVIDERS = [HOT_PROVIDER] * 6 + [1, 2, 3, 4, 5, 6, 8, 9, -3, 99, None]
SERVICE_TYPES = [
    "OUTPATIENT",
    "outpatient ",
    "INPATIENT",
    "PHARMACY",
    "LABORATORY",
    "DENTAL",
    "OPTICAL",
    "",
    None,
]
NAMES = ["Aspirin"] * 8 + [
    *(
        " aspirin ",
        "X-ray",
        "x-ray",
        "Zinc",
        "café",
        "café",
        "Ａ",
        "\U0001f48a",
        "\tgauze",
        "",
        " ",
        None,
    ),
    *(
        '5" tape, roll',
        "back\\slash\\",
        "two\nlines",
        "two\r\nlines",
        "cr\ronly",
        "#hash",
        "Null",
        '"',
        "long " * 999,
    ),
]
NUMBERS = [
    0.0,
    -0.0,
    -4.25,
    0.004,
    -0.004,
    0.125,
    10.0,
    1e9,
    math.nan,
    math.inf,
    -math.inf,
    None,
]
STATUSES = ["ACTIVE", "active", "ACTIVE ", "EXPIRED", "LOST", "", None]
CARD_TYPES = ["CHIP", "chip", "VIRTUAL", "", None]

# Month and quarter boundaries, exact 30- and 365-day intervals, and times skipped or repeated by DST.
EDGE_TIMES = [
    datetime(1970, 1, 1),
    datetime(2023, 7, 2),
    datetime(2023, 7, 3),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 4, 9, 2, 30),
    datetime(2024, 6, 30, 23, 59, 59, 999_999),
    datetime(2024, 7, 1),
    datetime(2024, 7, 31),
    datetime(2024, 7, 31, 0, 0, 0, 1),
    datetime(2024, 10, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 31, 23, 59, 59),
    None,
]

FIELD_VALUES = {
    "id": [
        1,
        2,
        "2",
        " 003 ",
        4,
        5,
        "6",
        7,
        8,
        9,
        -4,
        5.5,
        "x7",
        "",
        "1" * 19,
        999,
        True,
        None,
    ],
    "name": [
        "Ada Oke",
        " ada \t OKE",
        'Bo, "B"\nLund',
        "Null",
        "Zoë",
        "",
        " ",
        12,
        {"first": "Cy"},
        None,
    ],
    "gender": ["F", "female ", "M", "Male", "x", "", False, None],
    "payer_code": [276, "276", " 276", "", " ", "K1", [1, "a"], None],
    "birth_date": ["1980-01-01", "1980-01-01 ", "", 1980, None],
    "TO_SKIP": ["VALUE_TO_SKIP", "value_to_skip", "", 0, {"TO_SKIP": None}, None],
    "LAST_UPDATE": [
        {"_seconds": 1711846799, "_nanoseconds": 999_999_999},
        {"_seconds": 1711846800, "_nanoseconds": 0},
        {"_seconds": 1729989000, "_nanoseconds": 1500},
        {"_seconds": 4_000_000_001, "_nanoseconds": 0},
        {"_seconds": "5", "_nanoseconds": 0},
        {"_seconds": 5.5, "_nanoseconds": 0},
        {"_seconds": 5},
        "2024-01-01",
        17,
        None,
    ],
    "Name": ["other"],
    "a.b c": [1, [], {}],
}
EDGE_CASE_DOCUMENTS = [
    "",
    "null",
    "[]",
    '[{"id": 1}]',
    "7",
    '"text"',
    '{"id": 1',
    '{"id": 1} tail',
    "{'id': 1}",
    "{}",
]


def board_entry(code, name, entry_id="1") -> dict:
    """Build the board entry for one provider."""
    return {
        "id": entry_id,
        "name": code,
        "column_values": [{"id": "c", "text": name, "title": "Name", "type": "text"}],
    }


def board_body(*boards: list) -> str:
    """Build a JSON response body with one board per list of entries."""
    return json.dumps({"data": {"boards": [{"items": entries} for entries in boards]}})


def _random_time(rng: Random) -> datetime | None:
    if rng.random() < 0.4:
        return rng.choice(EDGE_TIMES)
    return datetime(2023, 1, 1) + timedelta(minutes=rng.randrange(2 * 365 * 24 * 60))


def _random_number(rng: Random) -> float | None:
    return (
        rng.choice(NUMBERS)
        if rng.random() < 0.3
        else round(rng.lognormvariate(2, 1), 2)
    )


def _random_foreign_key(rng: Random, hot_key: int, max_key: int) -> int | None:
    return rng.choices([hot_key, None, rng.randint(1, max_key)], [5, 1, 9])[0]


def _random_invoice_values(rng: Random) -> tuple:
    provider = rng.choice(PROVIDERS)
    service_type = rng.choice(SERVICE_TYPES)
    return (
        provider,
        service_type,
        _random_time(rng),
        _random_time(rng),
        _random_foreign_key(rng, HOT_ENCOUNTER, 130),
        _random_number(rng),
    )


def _random_card(rng: Random) -> tuple:
    card_id = rng.choice([*range(1, 60), None])
    member_id = rng.choice([*range(1, 36), HOT_MEMBER, None])
    return card_id, member_id, rng.choice(STATUSES), rng.choice(CARD_TYPES)


def _random_change(rng: Random, change_id: int) -> tuple:
    op = rng.choice("IUUUDd")
    changed_at = datetime(2025, 3, 9) + timedelta(minutes=20 * rng.randrange(15))
    received_at = changed_at + timedelta(
        seconds=rng.choice([-0.5, 0, 5, 3600, 3600.9, 3601, 400_000])
    )
    values = (None,) * 6 if op == "D" and change_id % 2 else _random_invoice_values(rng)
    return (
        change_id,
        op,
        changed_at,
        received_at,
        _random_foreign_key(rng, HOT_INVOICE, 215) or 2,
        *values,
    )


def _random_document(rng: Random) -> str:
    field_probs = {"id": 0.9, "name": 0.9, "birth_date": 0.9, "TO_SKIP": 0.3}
    fields = {
        key: rng.choice(values)
        for key, values in FIELD_VALUES.items()
        if rng.random() < field_probs.get(key, 0.6)
    }
    return json.dumps(fields, ensure_ascii=rng.random() < 0.5)


def _random_responses(rng: Random) -> list[tuple]:
    def random_entries() -> list:
        return [
            board_entry(str(code), rng.choice(["North", "North", None]))
            for code in rng.sample(range(10), 7)
        ]

    edge_case_entries = [
        *[
            board_entry(str(code), f"Clinic {code}", str(100 + code))
            for code in (1, 2, 3, 4, HOT_PROVIDER)
        ],
        *[board_entry(" 007 ", "Second listing", None), board_entry("-3", "", "x")],
        board_entry("2", "Clinic 2", "102"),
        *[
            board_entry("", "Blank"),
            board_entry("5a", "Junk"),
            board_entry("\t6", "Tab"),
            board_entry(None, "None"),
        ],
        *[{"id": "9", "name": "+8", "column_values": []}, {"name": "5"}, None],
    ]
    bodies = [
        *[board_body(random_entries()) for _ in range(4)],
        *[
            None,
            board_body([]),
            '{"data": {"boards": []}}',
            board_body(random_entries()),
        ],
        board_body(edge_case_entries, random_entries()),
        *[
            '{"errors": ["busy"]}',
            board_body(edge_case_entries)[:-9],
            '{"data": {"boards": [{"items": "none"}]}}',
        ],
    ]
    days = [40, 200, 200, 300, 320, 400, 420, 547, 600, 700, 710, 720]
    return [
        (50 - n, datetime(2023, 1, 1) + timedelta(day), body)
        for n, (day, body) in enumerate(zip(days, bodies))
    ]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every source table. Only the database tables' primary keys are guaranteed to be valid."""
    rng = Random(seed)

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(rows + rows[::6], len(rows + rows[::6]))

    def make_line(line_id: int) -> tuple:
        name = rng.choice(NAMES)
        quantity = rng.choice([1.0, 1.0, 2.0, 0.5, _random_number(rng)])
        return (
            line_id,
            _random_foreign_key(rng, HOT_INVOICE, 210),
            rng.choice(PROVIDERS),
            name,
            quantity,
            _random_number(rng),
        )

    def make_encounter(encounter_id: int) -> tuple:
        code = rng.choice(["VS-1", "", None])
        return (
            encounter_id,
            rng.choice(PROVIDERS),
            code,
            _random_time(rng),
            _random_foreign_key(rng, HOT_MEMBER, 40),
        )

    invoices = [(n, *_random_invoice_values(rng)) for n in range(2, 201)]
    lines = [make_line(n) for n in range(1, 901)]
    documents = EDGE_CASE_DOCUMENTS + [_random_document(rng) for _ in range(150)]
    return {
        "invoices": [
            (
                HOT_INVOICE,
                HOT_PROVIDER,
                "INPATIENT",
                None,
                datetime(2024, 7, 31),
                2,
                5.0,
            ),
            *invoices,
            *[(1000 + invoice_id, *values) for invoice_id, *values in invoices[:25]],
        ],
        "invoice_lines": lines
        + [
            (-n, 1000 + invoice_id, *rest)
            for n, invoice_id, *rest in lines
            if invoice_id in range(2, 20)
        ],
        "encounters": [
            (HOT_ENCOUNTER, HOT_PROVIDER, "VS-1", datetime(2024, 7, 1), HOT_MEMBER),
            (2, 1, "VS-2", datetime(2024, 7, 1), HOT_MEMBER),
            *map(make_encounter, range(3, 121)),
        ],
        "cards": with_duplicates(
            [(1, HOT_MEMBER, "LOST", "CHIP"), *[_random_card(rng) for _ in range(70)]]
        ),
        "card_updates": with_duplicates(
            [(*_random_card(rng), rng.choice(EDGE_TIMES[-3:])) for _ in range(300)]
        ),
        "beneficiaries": [
            (f"{rng.choice('AMUZa é💊Ａ')}{n or ''}", doc)
            for n, doc in enumerate(documents)
        ],
        "board_responses": _random_responses(rng),
        "invoice_changes": with_duplicates(
            [_random_change(rng, n) for n in range(1, 121)]
        ),
        "invoice_outcomes": with_duplicates(
            [
                (
                    rng.randint(1, 220),
                    _random_time(rng),
                    rng.choice([True, True, False, None]),
                )
                for _ in range(220)
            ]
        ),
        "invoice_entries": with_duplicates(
            [(rng.randint(1, 220), _random_time(rng)) for _ in range(100)]
        ),
    }


def make_learnable_tables() -> dict[str, list[tuple]]:
    """Generate edge-case tables with a signal: finite prices depend on the name, and dental invoices are rejected."""
    tables, rng = make_edge_case_tables(), Random(4)

    def reprice(name: str | None, price: float | None) -> float | None:
        is_invalid = price is None or not math.isfinite(price)
        return (
            price
            if is_invalid
            else round(10 * NAMES.index(name) + rng.uniform(-5, 5), 2)
        )

    lines = [
        (*keys, name, quantity, reprice(name, price))
        for *keys, name, quantity, price in tables["invoice_lines"]
    ]
    outcomes = [
        (invoice_id, None, service != "DENTAL")
        for invoice_id, _, service, *_ in tables["invoices"]
    ]
    return tables | {"invoice_lines": lines, "invoice_outcomes": outcomes}
