"""A small synthetic shop dataset covering edge cases.

The data is skewed: one customer has a third of the orders, and one row is duplicated hundreds of
times. The history spans the Unix epoch, and the cutoff has microsecond precision, with orders on
and adjacent to every boundary derived from it.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, time, timedelta
from pathlib import Path

from ebbtide.config import CHANNELS, COUNTRIES, SEGMENTS
from ebbtide.sources import schemas
from ebbtide.sources.schemas import Table
from tests.support import write_table

DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)
NAN = float("nan")
START = datetime(1968, 11, 1)
LATEST_ORDER_DATE = datetime(1971, 5, 30, 14, 30, 0, 250_001)
CUTOFF = LATEST_ORDER_DATE - 90 * DAY
GUEST_CUSTOMER_ID = 2**62
CUSTOMER_IDS = [-7, 0, *range(1, 260), GUEST_CUSTOMER_ID]
EDGE_CASE_STRINGS = [
    None,
    "",
    " gold ",
    "Gold",
    'a "b", c',
    "a\nb",
    "a\r\nb",
    "日本",
    "😀",
    "～",
    "\\",
]

CSV_LINE_TYPES = {"line_id": "bigint", "file_name": "string", "line": "string"}
TPCH_ORDERS = Table(
    "orders",
    {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_totalprice": "double",
        "o_orderdate": "timestamp_ntz",
    },
)


def write_edge_case_shop(output_dir: Path) -> None:
    """Write all edge-case shop tables to ``output_dir``."""
    rng = random.Random(5)
    customers = [
        _generate_profile(rng, customer_id)
        for customer_id in CUSTOMER_IDS
        if customer_id % 29 != 5
    ]
    products = [_generate_product(rng, product_id) for product_id in range(30)]
    orders = _generate_orders(rng)
    update_customer_ids = [None, *range(280)]
    updates = [
        {"update_id": n, **_generate_profile(rng, rng.choice(update_customer_ids))}
        for n in range(300)
    ]
    tpch_orders = [
        dict(
            zip(
                TPCH_ORDERS.columns,
                (n, o["customer_id"], o["total_value"], o["order_date"]),
            )
        )
        for n, o in enumerate(orders)
    ]
    write_table(output_dir, schemas.CUSTOMERS, customers)
    write_table(output_dir, schemas.PRODUCTS, products)
    write_table(output_dir, schemas.DELIVERED_ORDERS, orders)
    write_table(output_dir, schemas.PROFILE_UPDATES, updates + rng.sample(updates, 20))
    write_table(output_dir, schemas.FEATURE_REQUESTS, _generate_requests(rng, orders))
    write_table(output_dir, schemas.SCORE_LOG, _generate_scores(rng))
    write_table(output_dir, TPCH_ORDERS, tpch_orders)
    for name, table, records in [
        ("orders_csv", schemas.ORDERS, orders),
        ("customers_csv", schemas.CUSTOMERS, customers + updates[:20]),
        ("products_csv", schemas.PRODUCTS, products),
    ]:
        write_table(
            output_dir, Table(name, CSV_LINE_TYPES), _to_csv_lines(table, records)
        )


def write_empty_shop(output_dir: Path) -> None:
    """Write all shop tables with no rows."""
    base_tables = [
        schemas.DELIVERED_ORDERS,
        schemas.CUSTOMERS,
        schemas.PRODUCTS,
        TPCH_ORDERS,
    ]
    feed_tables = [schemas.PROFILE_UPDATES, schemas.FEATURE_REQUESTS, schemas.SCORE_LOG]
    csv_tables = [
        Table(f"{name}_csv", CSV_LINE_TYPES)
        for name in ("orders", "customers", "products")
    ]
    for table in base_tables + feed_tables + csv_tables:
        write_table(output_dir, table, [])


def _maybe_edge_case(rng: random.Random, default: object, edge_cases: list) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _random_timestamp(
    rng: random.Random, start: datetime = START, end: datetime = LATEST_ORDER_DATE
) -> datetime:
    ts = start + (end - start) * rng.random()
    return rng.choice([ts, ts.replace(microsecond=0), datetime.combine(ts, time.min)])


def _generate_profile(rng: random.Random, customer_id: int | None) -> dict:
    return {
        "customer_id": customer_id,
        "registration_date": _maybe_edge_case(
            rng,
            rng.choice([START, _random_timestamp(rng), _random_timestamp(rng)]),
            [None],
        ),
        "country": _maybe_edge_case(rng, rng.choice(COUNTRIES), EDGE_CASE_STRINGS),
        "segment": _maybe_edge_case(rng, rng.choice(SEGMENTS), EDGE_CASE_STRINGS),
        "marketing_channel": rng.choice(
            [*CHANNELS * 6, *EDGE_CASE_STRINGS, "x" * 5000]
        ),
        "birth_date": _maybe_edge_case(rng, datetime(1920, 2, 29), [None]),
        "last_profile_update": rng.choice(
            [None, START, CUTOFF, _random_timestamp(rng)]
        ),
    }


def _generate_product(rng: random.Random, product_id: int) -> dict:
    return {
        "product_id": product_id,
        "product_type": rng.choice(["books", "toys", "sports", None, "", "Toys"]),
        "base_price": rng.choice([14.0, 19.99, 250.5, None, NAN, 0.0]),
        "margin_group": rng.choice(["low", "medium", "high", None]),
    }


def _generate_orders(rng: random.Random) -> list[dict]:
    boundaries = [
        CUTOFF + n * 30 * DAY + t * TICK for n in range(-8, 3) for t in (-1, 0, 1)
    ]
    events = [(GUEST_CUSTOMER_ID, _random_timestamp(rng)) for _ in range(2000)] + [
        (GUEST_CUSTOMER_ID, boundary) for boundary in boundaries
    ]
    for customer_id in CUSTOMER_IDS[:-8]:
        start = _random_timestamp(rng)
        end = min(start + rng.choice([60, 200, 900, 900]) * DAY, LATEST_ORDER_DATE)
        n_orders = rng.choice(
            [1, 2, 3, (end - start).days // 12 + 1, (end - start).days // 12 + 1]
        )
        events += [
            (customer_id, _random_timestamp(rng, start, end)) for _ in range(n_orders)
        ]
    events += [(1000 + n, boundary) for n, boundary in enumerate(boundaries)]
    events += [
        (1100 + n, ts)
        for n, boundary in enumerate(boundaries)
        for ts in (START, boundary)
    ]
    events += [
        (1200 + t, START + n * (90 * DAY + t * TICK))
        for t in (-1, 0, 1)
        for n in range(3)
    ]
    events += [
        (1, LATEST_ORDER_DATE),
        (None, LATEST_ORDER_DATE + DAY),
        (2, None),
        (None, None),
    ]

    orders = [
        _generate_order(rng, order_id, *event) for order_id, event in enumerate(events)
    ]
    orders += [
        {**_generate_order(rng, -n, 1300, START + n * DAY), "total_value": None}
        for n in (1, 2)
    ]
    corrections = [
        {
            **order,
            "total_value": rng.choice([None, NAN, 5.25]),
            "quantity": rng.choice([0, -1]),
        }
        for order in rng.sample(orders, 60) * 2
    ]
    orders += (
        corrections + rng.sample(orders, 60) + [orders[-3]] * 2 + [orders[2100]] * 400
    )
    rng.shuffle(orders)
    return orders


def _generate_order(
    rng: random.Random,
    order_id: int,
    customer_id: int | None,
    order_date: datetime | None,
) -> dict:
    price = rng.randrange(1, 9000) / 100
    total = (
        1e6
        if rng.random() < 0.003
        else _maybe_edge_case(rng, price, [None, NAN, 0.0, -price])
    )
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "product_id": _maybe_edge_case(
            rng, rng.choice([0, rng.randrange(30)]), [None, 99]
        ),
        "order_date": order_date,
        "contract_date": rng.choice([None, datetime(1970, 4, 26, 2, 30)]),
        "quantity": _maybe_edge_case(rng, 1, [None, 0, -2, 7]),
        "price": _maybe_edge_case(rng, price, [None, NAN, 0.0]),
        "total_value": total,
        "holiday_flag": _maybe_edge_case(rng, 0, [None, 1, 9]),
        "seasonal_flag": _maybe_edge_case(rng, 1, [None, 0]),
        "loaded_at": (order_date or START)
        + _maybe_edge_case(rng, DAY / 24, [7 * DAY, 7 * DAY + TICK, 400 * DAY]),
    }


def _generate_requests(rng: random.Random, orders: list[dict]) -> list[dict]:
    lookups = [(GUEST_CUSTOMER_ID, _random_timestamp(rng)) for _ in range(100)]
    lookups += [(None, CUTOFF), (3, None), (9999, CUTOFF)]
    lookups += [
        (GUEST_CUSTOMER_ID, datetime(1970, 3, day, hour))
        for day in (1, 2)
        for hour in (0, 12)
    ]
    for order in rng.sample([order for order in orders if order["order_date"]], 200):
        offset = rng.choice(
            [0 * DAY, TICK, 30 * DAY, 60 * DAY + TICK, 90 * DAY, 300 * DAY]
        )
        lookups.append((order["customer_id"], order["order_date"] + offset))
    requests = [
        dict(zip(schemas.FEATURE_REQUESTS.columns, (request_id, *lookup)))
        for request_id, lookup in enumerate(lookups + lookups[:3])
    ]
    return requests + rng.sample(requests, 15)


def _generate_scores(rng: random.Random) -> list[dict]:
    boundary_scores = [
        0.0,
        0.05,
        0.1,
        0.3,
        3 * 0.1,
        0.4,
        0.5,
        0.6999996,
        0.7,
        7 * 0.1,
        0.1234565,
        1.0,
    ]
    all_ids = [*CUSTOMER_IDS, *range(1000, 1033), *range(1100, 1133), 9999]
    runs = [
        ("trees", CUTOFF - 240 * DAY, all_ids[:200], rng.random),
        ("trees", CUTOFF - 90 * DAY, all_ids[50:], rng.random),
        ("trees", CUTOFF, all_ids, lambda: rng.choice(boundary_scores)),
        ("trees", CUTOFF + TICK, all_ids, rng.random),
        ("Trees", datetime(1969, 12, 31), all_ids, lambda: 0.9 + rng.random() / 1e9),
        ('a/b=c, "d" 日本', CUTOFF, all_ids[:80], lambda: 0.5),
        ("strangers", CUTOFF, range(5000, 5004), rng.random),
        ("", CUTOFF, all_ids[:3], rng.random),
        ("regulars", CUTOFF, [GUEST_CUSTOMER_ID], lambda: 0.25),
        ("broken", CUTOFF, all_ids[:5], lambda: NAN),
    ]
    scores = [
        {
            "customer_id": customer_id,
            "churn_probability": _maybe_edge_case(
                rng, generate_score(), [None, NAN, -1.0, 37.5]
            ),
            "model_name": model_name,
            "cutoff": cutoff,
        }
        for model_name, cutoff, customer_ids, generate_score in runs
        for customer_id in customer_ids
    ]
    return scores + rng.sample(scores, 50)


def _to_csv_lines(table: Table, records: list[dict]) -> list[dict]:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, table.columns, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(records)
    lines = [*buffer.getvalue().splitlines(), "", "1,2"]
    return [
        {"line_id": n, "file_name": "part.csv", "line": line}
        for n, line in enumerate(lines)
    ]
