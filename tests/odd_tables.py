"""Small edge-case tables that satisfy only the minimum schema constraints.

All values are synthetic, and many are intentionally corrupted. The data is skewed: one invoice,
one store and one feed key each account for about a third of the rows in their table.
"""

from datetime import date, datetime, timedelta
from random import Random

from tests.support import CLEAN_SALE
from tillhouse.schemas import (
    DIMENSION_TEXT_COLUMNS,
    DIMENSIONS,
    LOOKUP_KINDS,
    OPEN_END_DATE,
    SALE_FIELDS,
)

TEXTS = {
    "branch": ["A", "B", "a", "AB", " ", "", "𝔸x"],
    "city": [
        "Harwick",
        "harwick ",
        "Harwik",
        "Ölmstad",
        "O\u0308lmstad",
        "",
        "Greater Harwick by the Sea",
        "a,b\n",
    ],
    "customer_type": ["Loyalty", "Walk-in", "Loyalty gold", "Loyalty gone"],
    "gender": ["Female", "Male", ""],
    "product_line": [
        "Bakery",
        'Screens to 32"',
        "Tea, coffee",
        "～",
        "😀",
        "x" * 255 + "a",
        "x" * 255 + "b",
    ],
    "payment": ["Cash", "Debit card", "Credit card", "cash", "NULL"],
}
NUMBERS = ["12.", ".5", "-0", "0", "+2.5E1", " 7\t", "nan", "-Inf", "1e300"]
NUMBERS += ["1e400", "1e-400", "1,5", "1.5d", "", "50.01"]
QUANTITIES = ["-3", "+004", "0", " 2\n", "2147483647", "2147483648", "7.0", "３", ""]
DATES = [
    "2022-3-13",
    "11/06/2022",
    "12/31/2068",
    "2018-12-31",
    "1/1/1970",
    "2/29/2023",
    "13/1/2022",
    "2022",
    "",
]
TIMES = [
    "2:30",
    "24:00",
    "12:00 am",
    "12:30PM",
    "23:59:59.9999996",
    "1:30:00.5",
    "24:00:01",
    "13:08 PM",
    "noon",
    "",
]
PRICES = [
    12.5,
    1.005,
    2.675,
    0.001,
    0.0,
    -0.0,
    -4.25,
    1 / 3,
    99.995,
    1e10,
    1e300,
    float("nan"),
    float("inf"),
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    lookups = [
        (lookup_id, kind, _maybe_null(rng, rng.choice(TEXTS[kind])[:10]))
        for kind in LOOKUP_KINDS
        for lookup_id in range(1, 7)
    ]
    return {
        "raw_sales": [
            {
                "row_id": row_id,
                "load_date": _random_date(rng, 2022, 40),
                **_random_raw_fields(rng),
            }
            for row_id in _ids(rng, 900)
        ],
        "sales_files": [
            (file_id, _random_date(rng, 2022, 5), _random_csv_content(rng))
            for file_id in _ids(rng, 40)
        ],
        "nds_lookup": lookups,
        "nds_branch": [
            (branch_id, rng.choice("AB"), _random_key(rng)) for branch_id in range(1, 7)
        ],
        "nds_sales": [
            (
                f"AC-{invoice_number:08d}",
                *(_random_key(rng) for _ in DIMENSIONS),
                *_random_measures(rng),
            )
            for invoice_number in rng.sample(range(900), 200)
        ],
        **{
            f"dim_{name}": _random_dimension_rows(rng, columns)
            for name, columns in DIMENSION_TEXT_COLUMNS.items()
        },
        "fact_sales": [_random_fact_row(rng, fact_id) for fact_id in _ids(rng, 1200)],
        "dim_feed": [
            row
            for feed_id in _ids(rng, 300)
            for row in [_random_feed_row(rng, feed_id)] * rng.choice([1, 1, 2])
        ],
    }


def _ids(rng: Random, count: int) -> list[int]:
    return rng.sample(range(-(2**61), 2**61), count)


def _maybe_null(rng: Random, value: object, null_probability: float = 0.06) -> object:
    return None if rng.random() < null_probability else value


def _random_key(rng: Random) -> int | None:
    """Return a foreign key: usually an existing ID, occasionally the next unassigned ID or null."""
    return rng.choice([*range(1, 7)] * 4 + [7, None])


def _random_date(rng: Random, year: int, days: int) -> date:
    return date(year, 6, 20) + timedelta(rng.randrange(days))


def _random_invoice_id(rng: Random) -> str | None:
    valid_id = f"AC-{rng.randrange(900):08d}"
    return rng.choice(
        [valid_id] * 5
        + ["0"] * 3
        + [rng.choice([valid_id + "x", "0  ", "", " ", None])]
    )


def _random_raw_fields(rng: Random) -> dict[str, str | None]:
    row = {
        **CLEAN_SALE,
        "invoice_id": _random_invoice_id(rng),
        **{name: rng.choice(TEXTS[name]) for name in TEXTS},
    }
    for name in rng.sample(SALE_FIELDS[1:], rng.randrange(5)):
        edge_cases = {
            "quantity": QUANTITIES,
            "date": DATES,
            "time": TIMES,
            **TEXTS,
        }.get(name, NUMBERS)
        row[name] = rng.choice([*edge_cases, None])
    return row


def _random_csv_content(rng: Random) -> str:
    def format_field(text: str | None) -> str:
        is_unquoted = text is None or (
            text and not set(text) & set('",\n') and rng.random() < 0.9
        )
        return text or "" if is_unquoted else '"' + text.replace('"', '""') + '"'

    line_end = rng.choice(["\n", "\r\n"])
    records = [
        ",".join(map(format_field, _random_raw_fields(rng).values()))
        for _ in range(rng.choice([0, 1, 5, 40]))
    ]
    ending = rng.choice([line_end] * 6 + ["", "", line_end * 2, ",", '"', "\r"])
    return rng.choice(
        [line_end.join([",".join(SALE_FIELDS), *records]) + ending] * 9 + [""]
    )


def _random_measures(rng: Random) -> tuple:
    elapsed = timedelta(
        rng.randrange(400), rng.randrange(86400), rng.choice([0, 500000])
    )
    timestamp = datetime(2020, 12, 1) + elapsed
    edge_cases = [
        datetime(1969, 12, 31, 23, 59, 58, 500000),
        datetime(2021, 3, 14, 2, 30),
        datetime(2069, 1, 1),
        None,
    ]
    return (
        rng.choice([timestamp] * 20 + edge_cases),
        rng.choice(PRICES),
        rng.choice([1, 2, 3, 0, -2, 200, 2**31 - 1, None]),
        rng.choice([7.25, 9.95, 100.0, float("nan"), None]),
    )


def _random_fact_row(rng: Random, fact_id: int) -> tuple:
    timestamp, *measures = _random_measures(rng)
    date_key = int(f"{_random_date(rng, 2020, 500):%Y%m%d}")
    dimension_keys = [rng.choice([*range(12)] * 3 + [99, None]) for _ in DIMENSIONS]
    dimension_keys[0] = rng.choice([dimension_keys[0], dimension_keys[0], 1])
    date_key = rng.choice([date_key] * 30 + [20210230, 20181231, 0, None])
    return (
        fact_id,
        date_key,
        timestamp,
        _random_invoice_id(rng),
        *dimension_keys,
        *measures,
    )


def _random_dimension_rows(rng: Random, text_columns: tuple[str, ...]) -> list[tuple]:
    dates = [
        date(1, 1, 1),
        date(2021, 1, 1),
        date(2021, 2, 5),
        date(2021, 2, 6),
        date(2021, 9, 9),
        None,
    ]
    versions = [
        (
            surrogate_key,
            _maybe_null(rng, rng.randrange(1, 6)),
            *(
                _maybe_null(rng, rng.choice(TEXTS[column][:4]))
                for column in text_columns
            ),
            rng.choice(dates),
            rng.choice([*dates, date(9999, 12, 31)] + [OPEN_END_DATE] * 7),
            rng.choice([True, True, False, None]),
        )
        for surrogate_key in range(1, 12)
    ]
    return [(0,), *versions]


def _random_feed_row(rng: Random, feed_id: int) -> tuple:
    dimension = rng.choice(["branch"] * 5 + [*DIMENSIONS, "city"])
    natural_id = rng.choice([1, 1, 1, 2, 3, rng.randrange(4, 12)])
    attributes = (rng.choice(TEXTS[dimension][:3]), rng.choice(TEXTS["city"][:2]))
    values = (_maybe_null(rng, value) for value in (natural_id, *attributes))
    return (feed_id, _random_date(rng, 2022, 6), dimension, *values)
