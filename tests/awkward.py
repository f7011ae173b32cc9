"""A small random library dataset sampled from edge cases, so ties, key conflicts and orphan rows are common.

All names, addresses and texts are synthetic, and the malformed JSON is intentional.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from carrel.sources.schemas import COLUMNS, LENDING_TABLES

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

IDS = [-3, 0, *range(1, 22), 2**40]
NAMES = [
    "Ada",
    "ada",
    " Ada",
    "Émile",
    "Юрий",
    "",
    'say "hi"\\',
    "two\r\nlines",
    "🌍",
    f"{NO_BREAK_SPACE}Ng\x1f",
]
EMAILS = [f"{name}@example.org" for name in ("A", " a", *"abcdefghijklmnopqrstuvw")]
GROUPS = [None, "", " ", "Law", "law", "Law ", "Music"]
TITLES = [
    *(
        "Applied Data",
        "applied data",
        "APPLIED DATA",
        " Applied Data",
        "Zebra Data",
        "Data",
        "data data data",
    ),
    *(
        "C++: A Tour",
        "Émile",
        "émile",
        "a\\b",
        "100% Trains",
        "snake_case (2nd ed.)",
        "Война и мир",
        "Atlas 🌍 of Tron",
    ),
    *(
        "",
        "!!!",
        "x",
        "two\nlines",
        "The Lantern Keepers of the Northern Coast",
        "Long " * 80 + "Tail",
    ),
]
SEARCH_TERMS = [
    *TITLES,
    *(
        None,
        " \t",
        "%",
        "_",
        "%_%__",
        "_" * 40,
        "d_ta",
        "a%d%a",
        "\\",
        "d-a-t-a",
        "c a tour",
        "ÉMILE",
        "мир",
        "🌍",
    ),
    *(
        f"{WIDE_SPACE}zebra data\x1c",
        "two_lines",
        "atlas _ of",
        "(2nd",
        "a.b",
        "long tail",
        "no such book",
        "No Such Book!",
    ),
    "The Lantern Keepers of the Northen Coast",
]
COVERS = [
    None,
    "",
    " ",
    "https://covers.example/none.png",
    *(f"https://covers.example/{n}.png" for n in range(8)),
]
RAW_BOOK_IDS = [
    "7",
    "7",
    "7",
    "7",
    "007",
    "1",
    "2",
    "3",
    "99",
    "abc",
    "",
    " 7",
    "7\n",
    "+7",
    "-3",
    "0",
    "9" * 25,
]
LIMITS = [
    None,
    None,
    "0",
    "1",
    " 7 ",
    "+2",
    "-2",
    "-250",
    "500",
    "",
    "ten",
    "2.5",
    "9" * 30,
    "-" + "9" * 30,
    "-0",
    "40",
]
DAYS = [
    date(2024, 2, 1) + timedelta(days)
    for days in (-800, -366, -365, -91, -90, -31, -30, -9, -2, -1, 0, 1, 20)
]

# The first timestamp falls in New York's daylight saving time gap.
TIMESTAMPS = [
    datetime(2023, 3, 12, 2, 29),
    datetime(2023, 7, 31, 23, 59),
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 1, 30),
]
TIME_GAPS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0.5, 60, 60.000001, 300, 360, 1800, 1800.000001, 3600, 9000)
]

EDGE_CASE_VALUES = [None, False, True, 0, 2015, 1.5, "", "  ", [], {}, ["x"], {"x": 1}]
EDGE_CASE_BODIES = [
    None,
    "",
    "{",
    '{"title": "cut',
    "null",
    "false",
    "0",
    '""',
    "[]",
    "{}",
    "7",
    '"text"',
    "true",
    "[[1]]",
    "{} x",
]
RATINGS = [
    1,
    2,
    3,
    4,
    5,
    5,
    4,
    3,
    0,
    6,
    -1,
    4.7,
    5.9,
    0.5,
    "4",
    " +03 ",
    "4.7",
    "",
    "five",
    True,
    False,
    None,
    [4],
    10**30,
]


class RandomDataGenerator(random.Random):
    """A random number generator with helpers for building test data."""

    def row(self, *pools):
        """Return a tuple with one random value from each pool."""
        return tuple(self.choice(pool) for pool in pools)

    def table(self, keys, *pools):
        """Return one row per key, sampling the remaining columns from the pools."""
        return [(key, *self.row(*pools)) for key in keys]

    def moment(self):
        """Return a timestamp that often equals another or differs from it by exactly 1 or 30 minutes."""
        return self.choice(TIMESTAMPS) + self.choice(TIME_GAPS)

    def spoiled(self, record, corruption_rate):
        """Drop about ``corruption_rate`` of a record's fields and replace a similar fraction with edge-case values."""
        retained = {
            name: value
            for name, value in record.items()
            if self.random() > corruption_rate
        }
        return {
            name: (
                value
                if self.random() > corruption_rate
                else self.choice(EDGE_CASE_VALUES)
            )
            for name, value in retained.items()
        }

    def body(self, value):
        """Serialize the value as JSON, occasionally returning an edge-case body instead."""
        text = json.dumps(
            value,
            default=lambda obj: float(obj) if isinstance(obj, Decimal) else str(obj),
        )
        return text if self.random() > 0.12 else self.choice(EDGE_CASE_BODIES)

    def delivered(self, feed):
        """Simulate at-least-once delivery by duplicating 20% of the feed's rows and shuffling."""
        with_duplicates = feed + self.sample(feed, len(feed) // 5)
        return self.sample(with_duplicates, len(with_duplicates))


def generate_edge_case_tables(seed=1):
    """Generate the rows of all tables and feeds, keyed by name."""
    rng = RandomDataGenerator(seed)
    feeds = {
        "book_payloads": _generate_book_payloads(rng),
        "review_requests": _generate_review_requests(rng),
        "lookup_requests": _generate_lookup_requests(rng),
        "desk_requests": _generate_desk_requests(rng),
        "import_rows": _generate_import_rows(rng),
        "handler_calls": [
            (
                key,
                *rng.row(
                    ["find", "show"],
                    [None, -150, 0, 50, 123450, 123449, 9],
                    [None] * 5 + ["", "a", "B\nb"],
                ),
            )
            + (rng.moment(),)
            for key in range(300)
        ],
    }
    texts = ["", NO_BREAK_SPACE, "Superb index!", "dull, DULL prose", 'a "quote"\\\n🌍']
    reviews = [
        (
            f"{key:024x}",
            *rng.row(RAW_BOOK_IDS, NAMES[:4], texts, [1, 2, 3, 4, 5, 5]),
            rng.moment(),
        )
        for key in range(1000)
    ]
    return {
        **_generate_lending_tables(rng),
        "reviews": reviews,
        **{name: rng.delivered(feed) for name, feed in feeds.items()},
    }


def _generate_lending_tables(rng, loans=150):
    amounts = [
        Decimal(text) for text in ("0.00", "0.10", "0.20", "7.50", "9999999999.99")
    ]
    reasons = [
        None,
        "",
        "Returned late",
        "Overdue (not returned)",
        "Manual late fee",
        "returned late",
        'torn\n"pages"',
    ]
    statuses = ["unpaid", "unpaid", "unpaid", "paid", "waived", "Unpaid"]
    return {
        "students": rng.table(rng.sample(IDS, 20), NAMES, GROUPS, EMAILS, [None, 1, 8]),
        "books": [
            (key, title, *rng.row([None, *NAMES], GROUPS, [None, 1400, 2100], COVERS))
            for key, title in zip(rng.sample(IDS, 22), [*TITLES, rng.choice(TITLES)])
        ],
        "librarians": rng.table(range(4), NAMES, EMAILS, ["morning", "evening"]),
        "loans": rng.table(
            range(-2, loans),
            IDS,
            IDS,
            [None, *range(5)],
            DAYS[:8],
            DAYS[5:],
            [None, None, *DAYS],
        ),
        "fines": rng.table(
            range(0, 200, 2), range(0, loans + 10, 2), amounts, DAYS, reasons, statuses
        ),
    }


def _generate_book_payloads(rng):
    def make_book(corruption_rate):
        values = rng.row(TITLES, NAMES, COVERS[3:], ["1999", " soon "], ["ignored"])
        return rng.spoiled(
            dict(
                zip(
                    ("title", "author", "image_url", "publication_year", "Title"),
                    values,
                )
            ),
            corruption_rate,
        )

    def make_books():
        return [
            make_book(0.05) if rng.random() > 0.05 else rng.choice(EDGE_CASE_VALUES)
            for _ in range(rng.randrange(6))
        ]

    routes = [
        rng.choice(["strict", "lenient", "bulk"] * 5 + ["other"]) for _ in range(250)
    ]
    return [
        (
            key,
            route,
            rng.body(
                make_books()
                if (route == "bulk") == (rng.random() > 0.1)
                else make_book(0.12)
            ),
            rng.moment(),
        )
        for key, route in enumerate(routes)
    ]


def _generate_review_requests(rng):
    def make_review():
        values = rng.row(
            [None, 0, "", " ", 7, 10**20, " 007 ", "abc"],
            SEARCH_TERMS,
            NAMES,
            RATINGS,
            NAMES,
        )
        return rng.spoiled(
            dict(zip(("book_id", "book_title", "reviewer", "rating", "text"), values)),
            0.04,
        )

    valid_ids = [f"{key:024x}" for key in (10, 11, 250, 5000)]
    review_ids = [
        *valid_ids,
        valid_ids[0].upper(),
        None,
        "",
        "xyz",
        valid_ids[1] + "\n",
        " " + valid_ids[2],
    ]
    add_requests = [
        (key, "add", rng.body(make_review()), None, rng.moment())
        for key in range(-5, 300)
    ]
    return add_requests + [
        (
            key,
            rng.choice(["delete"] * 9 + ["edit"]),
            None,
            rng.choice(review_ids),
            rng.moment(),
        )
        for key in range(300, 340)
    ]


def _generate_lookup_requests(rng):
    routes = ["search", "reviews", "average", "top"]
    book_ids = [None] * 30 + RAW_BOOK_IDS
    return [
        (
            key,
            *rng.row(routes, SEARCH_TERMS, book_ids, SEARCH_TERMS, LIMITS, LIMITS),
            rng.moment(),
        )
        for key in range(400)
    ]


def _generate_desk_requests(rng):
    kinds = ["checkout", "return", "pay", "late_fee"] * 40
    kinds += [
        "delete_student",
        "delete_book",
        "delete_loan",
        "delete_librarian",
        "enquiry",
    ]
    ids = [None, 999, *IDS]
    loan_ids = [None, *range(-3, 152)]
    pools = (
        kinds,
        ids,
        ids,
        [None, *range(5)],
        loan_ids,
        [None, 1, *range(0, 200, 2)],
        [None, None, *DAYS[:9]],
        [None, *DAYS[8:] * 3],
    )
    return [
        (seq, *rng.row(*pools, [None, *DAYS[:2]]), rng.moment())
        for seq in range(-5, 700)
    ]


def _generate_import_rows(rng):
    records = [("shelves", {"shelf_id": 1}), ("Students", {"student_id": 1})]
    for _ in range(2):
        for table, table_rows in _generate_lending_tables(rng, loans=60).items():
            records += [
                (table, rng.spoiled(dict(zip(COLUMNS[table], row)), 0.02))
                for row in table_rows
            ]
    edge_cases_by_column = {
        "year_of_study": [0, 9, 2**31, "1", 3.0],
        "publication_year": [1399, 2101],
        "shift": ["Morning", ""],
        "due_on": ["2023-02-30", "2023-2-3", "2024-02-03 ", "1500-02-28"],
        "amount": [-0.001, -0.005, 1.005, 9999999999.995, "1.00"],
        "fine_id": [2**63, -(2**63)],
    }
    for table in LENDING_TABLES:
        base_record = next(record for name, record in records if name == table)
        records += [
            (table, base_record | {column: value})
            for column in COLUMNS[table]
            for value in edge_cases_by_column.get(column, [])
        ]
    rng.shuffle(records)
    return [
        (key, table, rng.body(record)) for key, (table, record) in enumerate(records)
    ]
