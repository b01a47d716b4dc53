"""A small shop dataset covering every edge case the schemas allow. All people and values are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import days_ago

GUEST_CUSTOMER_ID = 0

# Synthetic strings that are often corrupted when written to a file or database.
EDGE_CASE_STRINGS = (
    "",
    " ",
    "NULL",
    "null",
    "\\N",
    '""',
    '"',
    'say "hi", then',
    "back\\slash\\",
    '\\"',
    "  padded  ",
    "two\nlines",
    "dos\r\nlines",
    "lone\rreturn",
    "\n",
    "\ttab",
    "#hash",
    "nul\0byte",
    "next\x85line\u2028",
    "\ufeffmark",
    "Зорвана 🌿",
    "🌿" * 100,
)
COUNTRIES = (
    ("Ardovia",) * 6 + (None,) * 4 + ("ardovia", "Ardovia ", "", "Estrévia", "NULL")
)
CATEGORIES = ("Garden", "Garden", "garden", "Café", "", None)
PRICES = ("0.00", "0.01", "10.00", "10.00", "19.99", "-4.50", "99999999.99")
# Days before the as-of date, covering both sides of every threshold, future dates and large gaps.
AGES_IN_DAYS = (
    -20,
    -1,
    0,
    1,
    29,
    30,
    31,
    32,
    37,
    60,
    61,
    89,
    90,
    91,
    92,
    121,
    122,
    181,
    182,
    272,
    364,
    365,
    396,
    900,
)
# A nonexistent and an ambiguous local time in New York.
DST_TRANSITIONS = (datetime(2025, 3, 9, 2, 30), datetime(2025, 11, 2, 1, 59, 45))

# Feed values as (valid, deliberately invalid) pairs.
DATES = (
    ("2026-01-05", "2024-02-29", "1000-01-01", "1582-10-10", "9999-12-31"),
    (
        "2025-02-29",
        "0999-12-31",
        "2026-1-5",
        "2026-01-05\n",
        "2026-01-05 ",
        "２０２６-01-05",
        "",
    ),
)
INTEGERS = (
    ("1", "-0", "007", "0" * 40 + "3", "2147483647", "-2147483648"),
    ("2147483648", "+3", "3\n", " 3", "2.0", "٣", "-", "9" * 500, ""),
)
AMOUNTS = (
    ("10", "10.0", "-0.5", "00000010.00", "99999999.99"),
    ("100000000", "1.", ".5", "1.999", "1e3", "NaN", "12,50", "10\n", ""),
)


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    customers = _generate_customers(rng)
    products = _generate_products(rng)
    customer_ids = (
        [row[0] for row in customers[:90]] + [GUEST_CUSTOMER_ID] * 45 + [-77, 10**15]
    )
    product_ids = (
        [row[0] for row in products[:14]] + [row[0] for row in products[:4]] * 5 + [999]
    )
    orders = _generate_orders(
        rng, customer_ids, product_ids, {row[0]: row[3] for row in products}
    )

    def sample_value(values):
        valid, invalid = values
        return rng.choice(valid if rng.random() < 0.85 else (*invalid, None))

    emails = [
        convert_case(row[2])
        for row in customers[:30]
        for convert_case in (str, str.upper)
    ]
    emails += [
        f"n{accent}w{index}@shop.test"
        for index in range(40)
        for accent in ("e", "É", "é")
    ]
    order_ids = [row[0] for row in orders[:40]] + list(range(9000, 9100))
    row_generators = {
        "customer_feed": lambda: (
            sample_value((EDGE_CASE_STRINGS, ("🌿" * 101,))),
            sample_value((emails + ["none"] * 60 + ["", "none "], ("x" * 101,))),
            sample_value((COUNTRIES, ("c" * 51,))),
            sample_value(DATES),
        ),
        "product_feed": lambda: (
            sample_value((EDGE_CASE_STRINGS + ("n" * 150,), ("n" * 151,))),
            sample_value((CATEGORIES, ("c" * 101,))),
            sample_value(AMOUNTS),
            sample_value(INTEGERS),
        ),
        "order_feed": lambda: (
            *(
                sample_value((ids, ids[:3]))
                for ids in (order_ids, customer_ids, product_ids)
            ),
            *map(sample_value, (DATES, INTEGERS, AMOUNTS)),
        ),
    }
    lines = {
        name: _generate_feed_lines(rng, [generate_row() for _ in range(240)])
        for name, generate_row in row_generators.items()
    }
    # A feed line identical to an existing order is a no-op.
    lines["order_feed"].append(
        (999, 1, DST_TRANSITIONS[0], *orders[-1][:3], *map(str, orders[-1][3:6]))
    )

    timestamp = datetime(2026, 1, 2)
    labels = ("Customers", "Products", "Orders", "orders")
    counts = (20, 20, 0, 7, None)
    return {
        "shop_customers": customers,
        "shop_products": products,
        "shop_orders": orders,
        **lines,
        "load_manifests": [
            (rng.randrange(15), rng.choice(labels), rng.choice(counts))
            for _ in range(60)
        ],
        "customer_deletes": [
            (1, customer_id, timestamp)
            for customer_id in (GUEST_CUSTOMER_ID, 3, 3, 6, 330, -77, None)
        ],
        "product_deletes": [
            (rng.randrange(12), rng.choice([*range(20, 52, 2), 999, None]), timestamp)
            for _ in range(40)
        ],
        "dashboard_filters": [
            _generate_filter(rng, filter_id) for filter_id in range(70)
        ],
    }


def _generate_customers(rng):
    rows = []
    for index in range(120):
        customer_id = {1: -(2**63), 2: 2**63 - 1000, 3: 3, 4: 6}.get(index, 3 * index)
        email_template = rng.choice(
            (
                "p{}@shop.test",
                "P{}+tag@shop.tést",
                "p{}+a+b@shop.test",
                "p{}@shop+x.test",
                "p{}+x",
            )
        )
        registration_date = days_ago(
            rng.choice((-3, 0, 30, 31, 61, 92, 365, 400, 1100))
        )
        name = rng.choice(EDGE_CASE_STRINGS) if index % 2 else "Same Name"
        recorded_at = rng.choice(
            (None, *DST_TRANSITIONS, datetime(2025, 5, 5, 5, 5, 5, 123456))
        )
        rows.append(
            (
                customer_id,
                name,
                email_template.format(rng.randrange(60)),
                rng.choice(COUNTRIES),
                registration_date,
                recorded_at,
            )
        )
    return rows


def _generate_products(rng):
    column_choices = (
        EDGE_CASE_STRINGS,
        CATEGORIES,
        list(map(Decimal, PRICES)),
        (None, 0, -3, 7, 2**31 - 1),
    )
    return [(2 * index, *map(rng.choice, column_choices), None) for index in range(24)]


def _generate_orders(rng, customer_ids, product_ids, prices):
    rows = []
    for _ in range(700):
        product_id = rng.choice(product_ids)
        quantity = rng.choice((1, 1, 1, 2, 3, 0, -1))
        order_date = days_ago(rng.choice(AGES_IN_DAYS))
        amount = quantity * prices.get(product_id, Decimal("5.00"))
        if abs(amount) >= 10**8 or rng.random() < 0.1:
            amount = Decimal(rng.choice(("0.01", "10.01", "-99999999.99")))
        noon = datetime(order_date.year, order_date.month, order_date.day, 12)
        recorded_at = rng.choice(
            (
                noon,
                noon,
                noon + timedelta(days=33),
                datetime(2025, 12, 1),
                None,
                *DST_TRANSITIONS,
            )
        )
        rows.append(
            (
                rng.choice(customer_ids),
                product_id,
                order_date,
                quantity,
                amount,
                recorded_at,
            )
        )
        while recorded_at and rng.random() < 0.15:
            recorded_at += timedelta(
                seconds=rng.choice((0, 1, 59.5, 60, 60.000001, 61, 119))
            )
            rows.append((*rows[-1][:5], recorded_at))
    rows.append(
        (GUEST_CUSTOMER_ID, 0, date(2020, 2, 29), 2**31 - 1, Decimal("1.00"), None)
    )
    return [
        (order_id, *row)
        for order_id, row in zip(rng.sample(range(-500, 5000), len(rows)), rows)
    ]


def _generate_feed_lines(rng, rows):
    """Convert rows to shuffled feed lines, including duplicate deliveries and one heavily duplicated line."""
    timestamps = (
        *DST_TRANSITIONS,
        datetime(2026, 1, 5, 23, 59, 59, 999999),
        datetime(2026, 1, 6),
    )
    lines = [
        (line_id, line_id // 20, rng.choice(timestamps), *row)
        for line_id, row in enumerate(rows)
    ]
    lines += rng.choices(lines, k=30) + [lines[5]] * 100
    rng.shuffle(lines)
    return lines


def _generate_filter(rng, filter_id):
    countries = rng.choice(
        (
            None,
            None,
            [],
            [None],
            ["Ardovia", "Ardovia", None],
            ["", "ardovia"],
            ["Nowhere"],
        )
    )
    statuses = rng.choice(
        (None, None, [], ["active"], ["Active", "Active"], ["At Risk", None, "Churned"])
    )
    start_date, end_date = (
        rng.choice((None, None, days_ago(rng.choice(AGES_IN_DAYS)))) for _ in range(2)
    )
    return (
        filter_id,
        countries,
        statuses,
        rng.choice((None, None, 0, 2, 999)),
        start_date,
        end_date,
    )
