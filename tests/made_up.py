"""Test data and generators. All names, addresses, emails and malformed values are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook import schemas

# Spaces inside the fields are deliberate.
SAMPLE_DELIVERY = {
    "customers": """ID,First,Last,City,State,Zip,Street,Unit,Email,Born
2,Ana,Ruiz,Austin,TX,73301,1 Oak St,4B,ana@example.com,3/7/1990
10, Bo ,Li,Austin,TX,73301-0001,2 Elm St,,bo@example.com,1985-12-01
11,Cy,,Holtsville,NY,501,3 Ash St, ,,0000-00-00
12,Di,Ng,TXVILLE,OK,74001,4 Fir St,,di@example.com,00/00/0000
13,Ed,Oz,Nowhere,,99999,5 Yew St,,ed@example.com,unknown
""",
    "products": """ID,Name,Price,Stock
1,Desk,"$4,500.00",5
2,"Lamp, 12"" shade",$ 19.99,
3,Sofa,"$9,000.01",-2
4,Rug,10,0
""",
    "orders": """Order,Customer,Ordered,Shipped
100,2,2024-01-05 09:30:00,2024-01-07
101,10,1/6/2024,1/7/2024 16:00:00
102,2,2024-02-01,
103,11,2/2/2024 08:00:00,2024-02-03 10:00:00
104,13,2024-03-01,3/2/2024
105,10,0000-00-00,Cancelled
""",
    "orderlines": "Order,Product\n100,1\n100,2\n101,1\n0101, 1\n102,3\n102,1\n103,2\n105,2\n,1\n104,\n",
}

# Expected table contents after loading SAMPLE_DELIVERY.
SAMPLE_SHOP = {
    schemas.CITY: [
        (501, "Holtsville", "NY"),
        (73301, "Austin", "TX"),
        (74001, "TXVILLE", "OK"),
        (99999, "Nowhere", None),
    ],
    schemas.CUSTOMER: [
        (
            2,
            "Ana",
            "Ruiz",
            "ana@example.com",
            "1 Oak St",
            "4B",
            None,
            date(1990, 3, 7),
            73301,
        ),
        (
            10,
            "Bo",
            "Li",
            "bo@example.com",
            "2 Elm St",
            None,
            None,
            date(1985, 12, 1),
            73301,
        ),
        (11, "Cy", None, None, "3 Ash St", None, None, None, 501),
        (12, "Di", "Ng", "di@example.com", "4 Fir St", None, None, None, 74001),
        (13, "Ed", "Oz", "ed@example.com", "5 Yew St", None, None, None, 99999),
    ],
    schemas.PRODUCT: [
        (1, "Desk", Decimal("4500.00"), 5),
        (2, 'Lamp, 12" shade', Decimal("19.99"), None),
        (3, "Sofa", Decimal("9000.01"), -2),
        (4, "Rug", Decimal("10.00"), 0),
    ],
    schemas.ORDERS: [
        (100, date(2024, 1, 5), date(2024, 1, 7), 2),
        (101, date(2024, 1, 6), date(2024, 1, 7), 10),
        (102, date(2024, 2, 1), None, 2),
        (103, date(2024, 2, 2), date(2024, 2, 3), 11),
        (104, date(2024, 3, 1), date(2024, 3, 2), 13),
        (105, None, None, 10),
    ],
    schemas.ORDERLINE: [
        (100, 1, 1),
        (100, 2, 1),
        (101, 1, 2),
        (102, 1, 1),
        (102, 3, 1),
        (103, 2, 1),
        (105, 2, 1),
    ],
}


def write_delivery(output_dir, **extra_rows):
    """Write the four sample CSV files, appending any `extra_rows` to the file of the same name."""
    output_dir.mkdir()
    for name, text in SAMPLE_DELIVERY.items():
        (output_dir / f"{name}.csv").write_text(text + extra_rows.get(name, ""))
    return str(output_dir)


def write_parquet(path, table, rows):
    schema = pa.schema(
        field for field in to_arrow_schema(table.schema) if field.name != "last_seq"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(output_dir, tables):
    for table, rows in tables.items():
        write_parquet(output_dir / f"{table.name}.parquet", table, rows)
    return str(output_dir)


def generate_edge_case_tables(seed):
    """Generate small versions of all twelve tables with many nulls, ties, duplicates, extremes and hot keys."""
    rng = random.Random(seed)
    live_tables = _generate_live_tables(rng)
    return {
        **live_tables,
        **_generate_change_feeds(rng, live_tables),
        **_generate_raw_tables(rng),
        schemas.BRANCH_LINES: _generate_branch_lines(rng),
    }


_NAMES = [
    "Moss grey Quorvane Standing Desk",
    "moss grey quorvane standing desk",
    'Lamp 12" \\ [😀]',
    "a\tb\n",
    "",
    None,
]
_PRICES = [
    *map(Decimal, ("0.00", "-5.25", "0.01", "100.00", "100.00", "4500.00", "9999.99")),
    None,
]
_QUANTITIES = [1, 1, 2, 2, 3, 50, 0, -2, 2**31 - 1, None]


def _skewed_choice(rng, values):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _with_duplicates(rng, rows):
    all_rows = rows + rng.choices(rows, k=len(rows) // 4)
    return rng.sample(all_rows, len(all_rows))


def _generate_live_tables(rng):
    choice = rng.choice
    locations = [
        ("Austin", "TX"),
        ("TXVILLE", "OK"),
        ("Waco", "tx"),
        (None, "TX"),
        ("Nowhere", None),
        ("", ""),
    ]
    cities = [
        (zip_code, *location)
        for zip_code, location in zip((73301, 0, 501, 99999, 12, 40000), locations)
    ]
    customer_ids = [*range(-1, 58), 2**62]
    customers = [
        (
            customer_id,
            choice(["Ana", "ANA ", "Anna", "Änne", "Bo", "", None]),
            choice(["Ruiz", "Ruis", " ruiz", "Li, Jr", "😀uiz", None]),
            _skewed_choice(
                rng,
                [
                    "none@example.com",
                    " ",
                    None,
                    *(f"U{n}@example.com " for n in range(25)),
                ],
            ),
            choice(
                [
                    f"{rng.randrange(15)} Oak St",
                    f" {rng.randrange(15)} OAK ST",
                    "",
                    None,
                ]
            ),
            choice([None, "", " ", " 4B", "4b"]),
            None,
            choice([date(1990, 3, 7), date(1990, 3, 7), date(1, 1, 1), None]),
            _skewed_choice(rng, [*(city[0] for city in cities), None]),
        )
        for customer_id in customer_ids
    ]
    product_ids = [*range(-1, 22), 2**40]
    products = [
        (
            product_id,
            choice(_NAMES),
            choice(_PRICES),
            choice([0, 3, 60, -4, 2**31 - 1, None]),
        )
        for product_id in product_ids
    ]
    order_dates = [
        date(2022, 12, 31) + timedelta(days=rng.randrange(730)) for _ in range(40)
    ]
    orders, line_keys = [(999, date(2025, 1, 2), None, 0)], set()
    for order_id in range(-1, 240):
        date_placed = _skewed_choice(rng, order_dates)
        date_shipped = date_placed + timedelta(days=choice([-1, 0, 1, 2, 2, 30]))
        buyer_id = choice([None, *[_skewed_choice(rng, customer_ids[3:])] * 9])
        orders.append(
            (
                order_id,
                choice([None, *[date_placed] * 9]),
                choice([None, date_shipped, date_shipped]),
                buyer_id,
            )
        )
        line_keys |= {
            (order_id, _skewed_choice(rng, product_ids[2:]))
            for _ in range(choice([0, 1, 2, 3, 4, 9]))
        }
    return {
        schemas.CITY: cities,
        schemas.CUSTOMER: customers,
        schemas.PRODUCT: products,
        schemas.ORDERS: orders,
        schemas.ORDERLINE: [
            (*line_key, choice(_QUANTITIES)) for line_key in sorted(line_keys)
        ],
    }


def _generate_change_feeds(rng, live_tables):
    choice = rng.choice
    product_ids = [5, 77, 78, *(product[0] for product in live_tables[schemas.PRODUCT])]

    def random_timestamp():
        offset = timedelta(
            minutes=choice([2, 5]) * rng.randrange(60),
            microseconds=choice([0, 0, 0, 1]),
        )
        return choice([None, *[datetime(2025, 1, 9) + offset] * 7])

    def random_line_key():
        new_key = _skewed_choice(rng, [7, 5000, *range(20)]), _skewed_choice(
            rng, product_ids[:16]
        )
        return choice(
            [new_key, new_key, choice(live_tables[schemas.ORDERLINE][:25])[:2]]
        )

    operations = [*["insert"] * 6, *["delete"] * 4, "INSERT", ""]
    changes = [
        (
            seq * 7,
            random_timestamp(),
            choice(operations),
            *random_line_key(),
            choice(_QUANTITIES),
        )
        for seq in range(-5, 200)
    ]
    updates = [
        (
            seq * 7,
            random_timestamp(),
            _skewed_choice(rng, product_ids[:-3]),
            choice(_NAMES),
            choice(_PRICES[3:]),
            choice([3, None]),
        )
        for seq in range(-5, 90)
    ]
    return {
        schemas.LINE_CHANGES: _with_duplicates(rng, changes),
        schemas.PRODUCT_UPDATES: _with_duplicates(rng, updates),
    }


def _generate_raw_tables(rng):
    def maybe_corrupt(value, *edge_cases):
        return (
            value if rng.random() < 0.85 else rng.choice([*edge_cases, "", " ", None])
        )

    def raw_key(number):
        return maybe_corrupt(
            str(number),
            f" 0{number} ",
            f"+{number}",
            f"{number}\t",
            f"{number}\n",
            "٣",
            "9" * 19,
            "1",
        )

    def raw_text(value, max_length):
        return maybe_corrupt(
            value,
            f" {value} ",
            "😀" * max_length,
            "x" * (max_length + 1),
            'a,"b"\\',
            "a\r\nb",
            " ",
            "\r",
        )

    def raw_date():
        edge_case_dates = [
            "2/29/2024",
            "2/29/2023",
            "2024-1-2",
            " 2024-01-02",
            "0000-01-01",
            "0001-01-01",
            "1/2/24",
            "00/00/0000",
        ]
        suffixed_dates = [
            "2024-01-02 23:59:59",
            "1/2/2024 24:00:00",
            "2024-01-02T10:00:00",
            "2024-01-02\r",
            "2024-01-02\n",
        ]
        return maybe_corrupt(
            rng.choice(["2024-01-05", "02/03/2024", *edge_case_dates, *suffixed_dates])
        )

    def raw_zip_code(number):
        return maybe_corrupt(
            str(number), f"00{number}-0417", "12a45", "1234 ", "123456x", "-1"
        )

    prices = [
        "$1,299.00",
        "19.995",
        "-$.005",
        "9999.994",
        "9999.995",
        "5.",
        "+3",
        "1e2",
        ".",
        "1 0",
        "1.2.3",
    ]
    customers = [
        (
            raw_key(n),
            raw_text("Ana", 32),
            raw_text("Li", 30),
            raw_text("Waco", 32),
            raw_text("TX", 4),
            raw_zip_code(500 + n // 2),
            raw_text("1 Oak St", 100),
            raw_text("4B", 50),
            raw_text("a@example.com", 128),
            raw_date(),
        )
        for n in range(80)
    ]
    products = [
        (
            raw_key(n),
            raw_text("Desk", 128),
            maybe_corrupt(rng.choice(prices)),
            maybe_corrupt("4", "-0", "+2147483647", "2147483648", "1.0"),
        )
        for n in range(60)
    ]
    orders = [
        (raw_key(n), raw_key(rng.randrange(85)), raw_date(), raw_date())
        for n in range(200)
    ]
    order_lines = [
        (raw_key(rng.randrange(205)), raw_key(_skewed_choice(rng, range(2, 63))))
        for _ in range(700)
    ]
    raw_tables = (
        schemas.RAW_CUSTOMERS,
        schemas.RAW_PRODUCTS,
        schemas.RAW_ORDERS,
        schemas.RAW_ORDERLINES,
    )
    return {
        table: _with_duplicates(rng, rows)
        for table, rows in zip(raw_tables, (customers, products, orders, order_lines))
    }


def _generate_branch_lines(rng):
    choice = rng.choice

    def random_array(make_element):
        return choice(
            [None, [], [make_element()], [make_element(), None, make_element()]]
        )

    def random_amount():
        return choice([0.1, 19.99, -3, None])

    def random_order():
        items = random_array(
            lambda: {
                "Product ID": 1,
                "Quantity": choice([2, None]),
                "Product Name": choice(_NAMES),
            }
        )
        return {
            "Order Total": random_amount(),
            "Order Date": choice(["2024-01-05", None]),
            "Items": items,
            "extra": [1],
        }

    def random_product():
        return {
            "total_revenue": random_amount(),
            "customers": random_array(
                lambda: {
                    "orders": random_array(lambda: {"Line Total": random_amount()})
                }
            ),
        }

    document_factories = {
        "Products": lambda: {
            "productName": choice(_NAMES),
            "currentPrice": random_amount(),
            "customers": random_array(dict),
        },
        "Customers": lambda: {
            "customer_name": choice(_NAMES),
            "Orders": random_array(random_order),
        },
        "Custom1": lambda: {
            "shipping_date": "2024-01-07",
            "orders": random_array(lambda: {"order_total": random_amount()}),
        },
        "Custom2": lambda: {
            "month": "2024-01",
            "products": random_array(random_product),
        },
        "customers": dict,
    }
    lines = [(0, 99, "Products", " ")]
    for line_id in range(1, 300):
        collection = choice(list(document_factories))
        doc = json.dumps(document_factories[collection]())
        malformed_docs = [
            doc[:-1],
            doc[: len(doc) // 2],
            doc + doc,
            f"{doc},{doc}",
            f"[{doc}]",
            "null",
            "",
            None,
            "{}",
        ]
        lines.append(
            (
                line_id,
                _skewed_choice(rng, range(40)),
                collection,
                choice([doc] * 30 + malformed_docs),
            )
        )
    return lines
