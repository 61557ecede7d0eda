"""Small marketplace tables with data quality issues. All IDs, names and corrupted text are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow.parquet as pq

from starwright.plans.marketplace import INPUT_SCHEMAS
from tests.support import to_arrow_table

SCHEMAS = {
    **INPUT_SCHEMAS,
    "orders": "o_orderkey bigint, o_orderdate timestamp_ntz",
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,"
        " l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,"
        " l_shipdate timestamp_ntz"
    ),
}

CITIES = ["vila d'orma-luz", "são brano", "porto zel", "porto zal", "porto zals", "vbr"]
DIRTY_CITIES = [
    None,
    "",
    " ",
    "\u00a0PORTO zel\t",
    "sa\u0303o brano",
    "km 14",
    "porto\nzel",
    "z" * 120,
    "casa 🏠",
    " VBR",
]
SELLER_CITIES = [
    "porto zel / aa",
    "porto zel\\aa",
    "vbr, aa",
    "vila d´orma-luz",
    "(x) vbr (y)",
    "12 / aa",
    "0000",
]
STATES = ["AA", "BB", "CC"]
ODD_STATES = [None, "", "aa", "BB ", "ZZ", "ABROAD"]
STATUSES = ["delivered"] * 5 + ["shipped", "canceled"]
DIRTY_STATUSES = [
    None,
    "",
    "Canceled",
    "canceled ",
    "unavailable",
    "left with the neighbour next door",
]
DIRTY_TIMESTAMPS = [
    *(
        None,
        None,
        None,
        "",
        "soon",
        "2017-02-30 10:00:00",
        "2017-05-05 24:00:00",
        "25/03/2017",
        "2017-5-5 10:00:00",
    ),
    *(
        "05/06/2017",
        "05/06/2017 08:00:00",
        "2017-05-06T08:00:00",
        "\t2017-05-06 ",
        "2017-05-06 08:00:00\n",
    ),
    *(
        "2017-03-12 02:30:00",
        "2017-11-05 01:30:00",
        "2015-12-31 23:59:59",
        "2019-01-01 00:00:00",
    ),
]
DIRTY_AMOUNTS = [None, math.nan, 0.0, -0.5, -80.0, 900.0, 25_000.0]
CATEGORIES = [
    ("home_goods", "home"),
    ("toys", "toys"),
    ("home_goods_2", "home_2"),
    (" Toys", None),
    ("jardim", "garden"),
    ("jardim", "garden"),
    ("música", "Music "),
    ("abcda", "toys"),
    ("abcdz", "last"),
]
DIRTY_CATEGORIES = [
    None,
    None,
    "",
    "home_good",
    "abcdx",
    "JARDIM",
    "pc_gamer",
    "pc_gamer",
    "only_once",
    "y" * 130,
]
MALFORMED_LINES = [
    "",
    "\r",
    " ",
    "a,b",
    'a,"b,c,d',
    '"a"x,b,c,d',
    'a"a,b,c,d',
    "a,b,c,d,e,f,g,h",
    ",,,",
    ",,,,,,",
]
SELLER_LINES = [
    's1,00123, vbr ,"A""A"',
    '"s2","NA","a,b",""\r',
    "s3,n/a,a\\,#N/A",
    "s4,1,a\rb,None",
    '#s5,1,a,"\\"',
]
ITEM_LINES = [
    "o1,1,p1,s1,2017-03-12 02:30:00,10.5,-2",
    '"o1","02","p1","NULL","2017-03-12","10,5",".5"\r',
    "o2, 1,p1,s1,NaN,1e3,5.",
    "o3,99999999999999999999,,s1,2017-02-30 10:00:00,+1,<NA>",
]


class _DirtyDataGenerator:
    """Generate mostly valid data with occasional dirty values and duplicate rows."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(
        self, clean_values: Sequence, dirty_values: Sequence, dirty_rate: float = 0.15
    ):
        return self.random.choice(
            dirty_values if self.random.random() < dirty_rate else clean_values
        )

    def ids(self, prefix: str, count: int) -> list[str]:
        """Generate IDs, including a few duplicates, an empty ID and an overlong ID."""
        unique_ids = [f"{prefix}{n}" for n in range(count)] + ["", prefix * 60]
        return unique_ids + self.random.sample(unique_ids, count // 8)

    def reference(self, prefix: str, count: int) -> str | None:
        return self.pick(
            [f"{prefix}{n}" for n in range(count)],
            [None, "", f"{prefix}1 ", "gone", prefix * 60],
            0.06,
        )

    def time(self, timestamp: datetime) -> str | None:
        return self.pick([str(timestamp)], DIRTY_TIMESTAMPS, 0.08)

    def order(self, order_id: str) -> tuple:
        purchased_at = datetime(2017, 3, 1) + timedelta(
            days=self.random.randrange(0, 500, 7)
        )
        hour_offsets = [
            0,
            *(
                self.pick([typical_hours], [-30, 0, 48, 300], 0.12)
                for typical_hours in (2, 48, 121, 240)
            ),
        ]
        timestamps = [
            self.time(purchased_at + timedelta(hours=offset)) for offset in hour_offsets
        ]
        return (
            order_id,
            self.reference("c", 40),
            self.pick(STATUSES, DIRTY_STATUSES),
            *timestamps,
        )

    def item(self, order_id: str, item_number: int) -> tuple:
        shipping_limit = datetime(2017, 3, 3) + timedelta(
            days=self.random.randrange(0, 500, 7)
        )
        amounts = [
            self.pick(
                [round(self.random.uniform(5, max_amount), 1), 20.0],
                DIRTY_AMOUNTS,
                0.08,
            )
            for max_amount in (90, 25)
        ]
        return (
            order_id,
            item_number,
            self.reference("p", 40),
            self.reference("s", 24),
            self.time(shipping_limit),
            *amounts,
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.sample(rows, len(rows) // 10)
        return self.random.sample(rows, len(rows))


def _generate_csv_lines() -> list[tuple]:
    seller_header = "seller_id,seller_zip_code_prefix,seller_city,seller_state"
    files = {
        ("a b+c%20=é.csv", "sellers"): [
            f"\ufeff{seller_header}\r",
            *SELLER_LINES,
            seller_header,
            *MALFORMED_LINES,
        ],
        ("_blank_header.csv", "sellers"): ["", *SELLER_LINES[:1] * 2],
        ("header_only.csv", "sellers"): [seller_header],
        ("items.csv", "order_items"): [
            "a,b,c,d,e,f,g",
            *MALFORMED_LINES,
            *ITEM_LINES,
            ITEM_LINES[0],
        ],
    }
    rows = [
        (name, n, feed, line)
        for (name, feed), lines in files.items()
        for n, line in enumerate(lines, start=1)
    ]
    return rows[::-1]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _DirtyDataGenerator(seed)

    def make_addresses(prefix: str, count: int, dirty_cities: Sequence) -> list[tuple]:
        """Generate random addresses, plus fixed rows that guarantee every dirty city and state appears."""
        keys = generator.ids(prefix, count)
        random_rows = [
            (
                key,
                generator.pick(CITIES, dirty_cities, 0.35),
                generator.pick(STATES, ODD_STATES),
            )
            for key in keys
        ]
        fixed_rows = [
            (f"{prefix}-odd{n}", *location)
            for n, location in enumerate(zip(dirty_cities, cycle(ODD_STATES)))
        ]
        return [
            (key, "00123", city, state) for key, city, state in random_rows + fixed_rows
        ]

    def make_product(product_id: str) -> tuple:
        category = generator.pick(
            [name for name, _ in CATEGORIES], DIRTY_CATEGORIES, 0.35
        )
        category = None if product_id.endswith("7") else category
        return (
            product_id,
            category,
            *(generator.pick(range(6), [None]) for _ in range(7)),
        )

    def make_order_update(update_id: int) -> tuple:
        changed_at = datetime(2018, 3, 10, 2, 30) + timedelta(
            days=generator.random.randrange(4)
        )
        sent_at = changed_at + timedelta(hours=generator.random.choice([0, 24, 25]))
        return (
            update_id,
            changed_at,
            sent_at,
            *generator.order(f"o{generator.random.randrange(110, 130)}"),
        )

    orders = [generator.order(order_id) for order_id in generator.ids("o", 120)]
    orders += [
        (*generator.order(f"o{100 + n}")[:-1], timestamp)
        for n, timestamp in enumerate(DIRTY_TIMESTAMPS)
    ]
    items = [
        generator.item(order_id, n + 1)
        for order_id in generator.ids("o", 124)
        for n in range(generator.random.randrange(5))
    ]
    ids_to_duplicate = {f"o{n}" for n in range(12)}
    order_date = datetime(1996, 1, 1)
    return {
        "raw_customers": generator.with_copies(
            [
                (key, "person", *rest)
                for key, *rest in make_addresses("c", 40, DIRTY_CITIES)
            ]
        ),
        "raw_sellers": generator.with_copies(
            [
                *make_addresses("s", 24, DIRTY_CITIES + SELLER_CITIES),
                ("s0", "1", "0000", "AA"),
            ]
        ),
        "raw_categories": [
            (line_number, *names)
            for line_number, names in enumerate(CATEGORIES, start=1)
        ][::-1],
        "raw_products": generator.with_copies(
            [make_product(key) for key in generator.ids("p", 40)]
        )
        + [("p0", "qqq", *[1] * 7)],
        "raw_orders": generator.with_copies(
            orders
            + [
                (f"twin {row[0]}", *row[1:])
                for row in orders
                if row[0] in ids_to_duplicate
            ]
        ),
        "raw_order_items": generator.with_copies(
            items
            + [
                (f"twin {row[0]}", *row[1:])
                for row in items
                if row[0] in ids_to_duplicate
            ]
        ),
        "order_updates": generator.with_copies(
            [make_order_update(update_id) for update_id in range(60)]
        ),
        "csv_lines": _generate_csv_lines(),
        "city_aliases": [
            (3, "VBR ", "Vila Brano"),
            (1, "vbr", "Old Name"),
            (2, "vila brano", "Never Applied"),
        ],
        "blocked_cities": ["0000", "0000", "nowhere"],
        "state_codes": STATES,
        "orders": [(1, order_date), (2, None)],
        "lineitem": [
            (1, 1, 1, 1, 1.0, 9.0, 0.0, 0.0, "A", "F", order_date),
            (
                1,
                1,
                1,
                None,
                0.0,
                math.nan,
                0.0,
                0.0,
                "A",
                None,
                order_date - timedelta(seconds=1),
            ),
            (1, 1, 1, None, 1.0, 9.0, 0.0, 0.0, "A", "F", None),
            (2, 1, 1, 1, 1.0, -9.0, 0.0, 0.0, "A", "F", datetime(2100, 1, 1)),
            (3, 1, 1, 1, 1.0, 9.0, 0.0, 0.0, "A", "F", order_date),
        ],
    }


def write(output_dir: Path, rows_by_table: Mapping[str, Sequence]) -> str:
    """Write the tables as Parquet files and return the output directory."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in rows_by_table.items():
        pq.write_table(
            to_arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
