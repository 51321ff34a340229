"""Generate a small retail dataset with hot keys, conflicting IDs and edge-case values.

All data is synthetic, including the email addresses and the corrupted text.
"""

import random
from datetime import date, datetime, timedelta

EDGE_CASE_TEXT = [
    None,
    "",
    " ",
    "   ",
    "\t",
    'say "hi", then\\',
    "two\nlines\r",
    " É📦 ",
    "￮",
    "null",
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "  ",
        "\t",
        "pending",
        "2025-02-30",
        "31/04/2025",
        "01/13/2025",
        "2025-3-7",
    ),
    *(
        "7/3/2025",
        "2025/03/07",
        " 2025-03-07",
        "2025-03-07\n",
        "2025-03-07 00:00:00",
        "20250307",
    ),
    *("1970-01-01", "2099-12-31", "29/02/2024", "29/02/2023"),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "\t",
        "$5.00",
        " $5,00 ",
        "5,00",
        "10%",
        "N/A",
        "1..2",
        ".",
        "-",
        "1e",
    ),
    *(
        "500E-2",
        " 12.50 ",
        "\t7\n",
        "+3",
        "4.",
        ".5",
        "-0",
        "0",
        "-20.25",
        "120",
        "100",
    ),
]
NOT_FINITE = ["NaN", "Infinity", "-Infinity"]
EDGE_CASE_QUANTITIES = [
    *(None, "", " ", "three", "1e2", "2.x", ".", "4000000000", "2147483648"),
    *("2.75", "-2.5", "3.0", ".5", "-.5", " 5 ", "+2", "-1", "0", "4."),
]
CATEGORIES = [
    "toys",
    "Toys",
    " TOYS ",
    "books",
    "Café",
    "café",
    "tools\t",
    "unknown",
    "a, b",
]
COUNTRIES = ["Aland", "Aland", "Aland", "aland", "Borea, North", "Île"]
TIERS = ["gold", "Gold", " GOLD ", "basic", "Élite"]
STATUSES = ["paid", "Paid", " delivered ", "cancelled"]
FILE_NAMES = ["a.csv", "b c.csv", "_hidden/é=%41.csv", "", "x" * 300]


class TableGenerator:
    """Generate the seven input tables. With ``complete_profiles`` they pass the quality gate."""

    def __init__(self, seed: int, complete_profiles: bool):
        self.random = random.Random(seed)
        self.complete_profiles = complete_profiles

    def tables(self) -> dict[str, list[tuple]]:
        customers = [self.customer(f"C{n}") for n in range(40)]
        customers += [self.customer(self.id("C", 40)) for _ in range(15)]
        if self.complete_profiles:
            customers += [
                (f"C{n}", None, "Zed", "basic", f"{n}@shop.example") for n in range(40)
            ]
        return {
            "raw_orders": self.with_copies([self.order() for _ in range(500)]),
            "raw_order_items": self.with_copies([self.item() for _ in range(1200)]),
            "raw_customers": self.with_copies(customers),
            "raw_returns": self.with_copies([self.refund() for _ in range(300)]),
            "order_updates": self.messages(
                [self.order() for _ in range(200)], timedelta(hours=1)
            ),
            "customer_updates": self.messages(
                [self.customer(self.id("C", 45), gaps=True) for _ in range(90)],
                timedelta(days=9),
            ),
            "order_file_lines": self.file_lines(),
        }

    def odd(self, default, edge_cases: list, rate: float = 0.08):
        return (
            self.random.choice(edge_cases) if self.random.random() < rate else default
        )

    def id(
        self, prefix: str, cardinality: int, hot_share: float = 0.3, known: bool = False
    ) -> str | None:
        number = (
            0
            if self.random.random() < hot_share
            else self.random.randrange(cardinality)
        )
        valid_id = f"{prefix}{number}"
        unmatched_ids = (
            [] if known else [valid_id.lower(), f"{valid_id} ", f"{prefix}-lost"]
        )
        return self.odd(valid_id, [None, "", "  ", *unmatched_ids], 0.05)

    def day(self) -> str | None:
        days_back = self.random.randrange(self.random.choice([40, 400, 1100]))
        day = date(2026, 1, 5) - timedelta(days=days_back)
        return self.odd(
            day.strftime(self.random.choice(["%Y-%m-%d", "%d/%m/%Y"])),
            EDGE_CASE_DATES,
            0.15,
        )

    def amount(self, limit: int) -> str | None:
        valid_amount = self.odd(
            f"{self.random.randrange(limit * 100) / 100:.2f}", ["10", "10.0"], 0.2
        )
        return self.odd(
            self.odd(valid_amount, EDGE_CASE_NUMBERS, 0.12), NOT_FINITE, 0.008
        )

    def text(self, choices: list[str], gaps: bool = True) -> str | None:
        return self.odd(
            self.random.choice(choices), EDGE_CASE_TEXT if gaps else EDGE_CASE_TEXT[2:]
        )

    def order(self) -> tuple:
        return (
            self.id("O", 400, hot_share=0.01),
            self.id("C", 40, known=self.complete_profiles),
            self.day(),
            self.text(STATUSES),
            self.amount(200),
            self.odd(
                self.random.choice(["0", "10", "12.5", "33.3", None]),
                EDGE_CASE_NUMBERS,
                0.15,
            ),
        )

    def item(self) -> tuple:
        return (
            self.id("L", 3000, hot_share=0.02),
            self.id("O", 400),
            self.id("P", 25, hot_share=0.15),
            self.odd(str(self.random.randint(1, 4)), EDGE_CASE_QUANTITIES, 0.12),
            self.odd(self.amount(30), ["1.005", "2.675", "900", "70000"], 0.03),
            self.text(CATEGORIES),
        )

    def customer(self, customer_id: str | None, gaps: bool = False) -> tuple:
        gaps = gaps or not self.complete_profiles
        email = f"user{self.random.randrange(200)}@mail.example"
        return (
            customer_id,
            self.day(),
            self.text(COUNTRIES, gaps),
            self.text(TIERS, gaps),
            self.text([email, f" {email.upper()} "], gaps),
        )

    def refund(self) -> tuple:
        reason = self.text(["broken", " Broken ", "too small", "unknown"])
        return (
            self.id("R", 900, 0.02),
            self.id("O", 400),
            self.day(),
            reason,
            self.amount(120),
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 8)
            + [rows[0]] * (len(rows) // 3)
        )
        self.random.shuffle(rows)
        return rows

    def messages(self, rows: list[tuple], interval: timedelta) -> list[tuple]:
        start = datetime(2026, 1, 1) - interval * len(rows)
        delays = [
            *(
                interval,
                2 * interval,
                40 * interval,
                timedelta(hours=5, microseconds=250_000),
            ),
            *(
                interval + timedelta(hours=24),
                interval + timedelta(hours=24, microseconds=1),
            ),
        ]
        return self.with_copies(
            [
                (
                    7 * n - 20,
                    start + n * interval - self.odd(timedelta(), delays, 0.3),
                    *row,
                )
                for n, row in enumerate(rows)
            ]
        )

    def csv_line(self) -> str:
        fields = [*self.order(), "extra", None][: self.odd(6, [1, 4, 5, 7, 8], 0.15)]
        sanitized_fields = [
            "".join(c for c in field or "" if c not in "\\\r\n") for field in fields
        ]
        return ",".join(
            (
                '"{}"'.format(field.replace('"', '\\"'))
                if set(field) & set(',"') or self.random.random() < 0.1
                else field
            )
            for field in sanitized_fields
        )

    def file_lines(self) -> list[tuple]:
        header = "Order,Account,Date,State,Gross,Rebate"
        records = [self.csv_line() for _ in range(150)] + [header, "", "  "] * 4
        files = {
            name: ["", header, *self.random.choices(records, k=50)]
            for name in FILE_NAMES
        }
        files |= {"header only.csv": [header], "blank.csv": ["", " "]}
        return [
            (name, line_number, line)
            for name, lines in files.items()
            for line_number, line in enumerate(lines, start=1)
        ]
