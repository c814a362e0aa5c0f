"""Generate a small bank dataset dense in edge cases. All names, numbers and malformed records are synthetic.

Key cardinality is low and timestamps are clustered, so ties and gaps exactly equal to a rule's window are
common. The dates include 2024-03-10, when the DST transition in New York skips the hour after 02:00.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from unicodedata import normalize

from tillwatch.functions.dates import OPEN_END

LOADED_FROM = datetime(2024, 3, 7, 22)
PENDING_DAYS = [
    date(2024, 3, 11),
    date(2024, 3, 12),
    date(2024, 3, 13),
    date(2024, 4, 1),
]
HEADER = "trans_id;transaction_date;amt;card_num;oper_type;oper_result;terminal"

_CLIENT_NAMES = [
    "Иванова",
    "ИВАНОВА",
    "Иваново",
    " Müller ",
    'Say "hi", x;y',
    "two\nlines",
    "cr\r\nlf\r",
    "a\\",
    "",
    None,
]
_CITIES = [
    "Omsk",
    "Omsk",
    "Omsk",
    "Tver",
    "Tver",
    "omsk",
    "Omsk ",
    "Йошкар",
    normalize("NFD", "Йошкар"),
    "",
    None,
]
_PASSPORTS = [f"P{n}" for n in range(30)] + ["", None, "P1 "]
_GAP_SECONDS = [
    0,
    0,
    1,
    59,
    60,
    61,
    200,
    400,
    400,
    599,
    600,
    1199,
    1200,
    1201,
    3599,
    3600,
    3601,
    20_000,
]
_RESULTS = ["SUCCESS"] * 5 + ["REJECT"] * 5 + ["success", "TIMEOUT", None]
_AMOUNTS = [
    Decimal(text)
    for text in ("10", "10", "10", "12.5", "99.99", "0", "-5.01", "9999999.99")
] + [None]
_MALFORMED_LINES = [
    HEADER,
    "",
    "   ",
    ";;;;;;",
    '"x;y";2024-03-11 10:00:00;1;C1;PAYMENT;SUCCESS;T1',
    "b1;2024-02-30 10:00:00;1;C1;PAYMENT;SUCCESS;T1",
    "b2;2024-03-11 24:00:00;1;C1;PAYMENT;SUCCESS;T1",
    "b3;2024-3-11 10:00:00;1;C1;PAYMENT;SUCCESS;T1",
    "b4;2024-03-11 10:00:00 ;1;C1;PAYMENT;SUCCESS;T1",
    *(
        f"b5;2024-03-11 10:00:00;{amount};C1;;;"
        for amount in ("1.5", "1 200,00", "12345678", "1,", ",5", "1,234", "٣")
    ),
    "b6;2024-03-11 10:00:00;1",
]


def odd_bank(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all twelve input tables, keyed by table name."""
    probe_rows = _make_cross_midnight_probe()
    return {
        name: rows + probe_rows.get(name, [])
        for name, rows in _EdgeCaseBankGenerator(random.Random(seed)).tables().items()
    }


def _make_cross_midnight_probe() -> dict[str, list[tuple]]:
    """Build a valid client whose amount probe starts in the warehouse and ends in the first transaction file.

    A later sheet retroactively blacklists their passport as of the probe's first day.
    """
    effective_from = datetime(2024, 2, 1)
    client = ("CL50", "Петров", "Пётр", None, date(1970, 1, 1), "P50", None, "+0 500")
    account = ("A50", date(2030, 1, 1), "CL50")
    card = ("C50".ljust(20), "A50")
    return {
        "client_hist": [(*client, effective_from, OPEN_END, 0)],
        "account_hist": [(*account, effective_from, OPEN_END, 0)],
        "card_hist": [(*card, effective_from, OPEN_END, 0)],
        "bank_clients": [
            (*client, effective_from, None, day) for day in PENDING_DAYS[:3]
        ],
        "bank_accounts": [
            (*account, effective_from, None, day) for day in PENDING_DAYS
        ],
        "bank_cards": [(*card, effective_from, None, day) for day in PENDING_DAYS[::2]],
        "dwh_transactions": [
            (
                f"p{n}",
                datetime(2024, 3, 10, 23, 55 + n),
                Decimal(90 - n),
                "C50",
                "PAYMENT",
                "REJECT",
                None,
            )
            for n in (1, 2, 3)
        ],
        "transaction_files": [
            (
                "transactions_11032024.txt",
                3,
                "p4;2024-03-11 00:03:00;50;C50;PAYMENT;SUCCESS;",
            )
        ],
        "blacklist_sheets": [
            ("passport_blacklist_13032024.xlsx", 999, "2024-03-10", "P50")
        ],
    }


class _EdgeCaseBankGenerator:
    def __init__(self, rng: random.Random):
        self.rng, self.pick = rng, rng.choice
        self.clients = [f"CL{n}" for n in range(14)]
        self.accounts = [f"A{n}" for n in range(18)] + [""]
        self.cards = [f"C{n}".ljust(20) for n in range(22)] + [" " * 20]
        self.terminals = [f"T{n}" for n in range(9)]
        self.ids = iter(rng.sample(range(200_000), 200_000))

    def tables(self) -> dict[str, list[tuple]]:
        loaded_transactions = self.operations(
            LOADED_FROM, datetime.combine(PENDING_DAYS[0], time.min)
        )
        blacklist_entries = [
            (self.pick(_PASSPORTS[22:]), self.day_near(date(2024, 3, 5), 5))
            for _ in range(8)
        ]
        return {
            "dwh_transactions": self.with_repeats(loaded_transactions),
            "dwh_blacklist": self.with_repeats(blacklist_entries)
            + blacklist_entries[:2],
            "client_hist": self.history(self.clients, self.client),
            "account_hist": self.history(self.accounts, self.account),
            "card_hist": self.history(self.cards, self.card),
            "terminal_hist": self.history(
                self.terminals, self.terminal, at_midnight=True
            ),
            "bank_clients": self.snapshots(
                [*self.clients, "CL99"], self.client, PENDING_DAYS[:3]
            ),
            "bank_accounts": self.snapshots(
                [*self.accounts, "A99"], self.account, PENDING_DAYS
            ),
            "bank_cards": self.snapshots(
                [*self.cards, "C99".ljust(20)], self.card, PENDING_DAYS[::2]
            ),
            "transaction_files": self.transaction_files(loaded_transactions),
            "terminal_sheets": self.terminal_sheets(),
            "blacklist_sheets": self.blacklist_sheets(blacklist_entries),
        }

    def day_near(self, day: date, max_offset_days: int) -> date:
        return day + timedelta(self.rng.randint(-max_offset_days, max_offset_days))

    def expiry(self) -> date | None:
        return self.pick(
            [
                None,
                self.day_near(date(2024, 3, 10), 2),
                date(2024, 4, 9),
                *[date(2030, 1, 1)] * 6,
            ]
        )

    def client(self) -> tuple:
        names = (
            self.pick(_CLIENT_NAMES),
            self.pick(["Анна", "Аня", "Анна", None]),
            self.pick([None, "", "П"]),
        )
        phone = self.pick([None, "", *(f"+0 {n}" for n in range(60))])
        return (
            *names,
            self.pick([date(1980, 1, 1)] * 3 + [None]),
            self.pick(_PASSPORTS),
            self.expiry(),
            phone,
        )

    def account(self) -> tuple:
        return self.expiry(), self.pick([*self.clients, None, "CL99"])

    def card(self) -> tuple:
        return (self.pick([*self.accounts, None, "A99"]),)

    def terminal(self) -> tuple:
        return (
            self.pick(["ATM", "POS", None]),
            self.pick(_CITIES),
            self.pick(["1 Main\nSt", "1 Main\nSt", "", None]),
        )

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        with_duplicates = rows + self.rng.choices(rows, k=len(rows) // 8)
        return self.rng.sample(with_duplicates, len(with_duplicates))

    def history(
        self, keys: list[str], make_attributes, at_midnight: bool = False
    ) -> list[tuple]:
        rows = {}
        for key in keys:
            attributes = make_attributes()
            created_at = datetime(2024, 2, self.rng.randint(1, 16))
            rows[key, created_at] = (
                key,
                *attributes,
                created_at,
                self.pick([OPEN_END] * 5 + [date(2024, 3, 8)]),
                0,
            )
            for _ in range(self.pick([0, 0, 1, 2, 3, 6])):
                is_deleted = self.rng.random() < 0.15
                hour = 0 if is_deleted or at_midnight else self.pick([0, 2, 15])
                start = datetime.combine(self.day_near(date(2024, 3, 7), 3), time(hour))
                end = self.pick(
                    [OPEN_END, start.date() + timedelta(self.rng.randint(-1, 2))]
                )
                attributes = self.pick([attributes, make_attributes()])
                rows[key, start] = (key, *attributes, start, end, int(is_deleted))
        return self.with_repeats(list(rows.values()))

    def snapshots(
        self, keys: list[str], make_attributes, days: list[date]
    ) -> list[tuple]:
        def pick_timestamp(day: date) -> datetime | None:
            hours = self.pick([-200, -48, -24, 0, 0, 5, 9, 9, 14, 20, 24])
            return self.pick(
                [None, *[datetime.combine(day, time.min) + timedelta(hours=hours)] * 4]
            )

        rows = []
        for key in keys:
            row = (
                key,
                *make_attributes(),
                self.pick(
                    [
                        datetime(2024, 2, 1),
                        datetime(1890, 1, 1),
                        pick_timestamp(days[0]),
                    ]
                ),
                None,
            )
            for day in days:
                if self.rng.random() < 0.4:
                    row = (
                        key,
                        *self.pick([make_attributes(), row[1:-2]]),
                        row[-2],
                        pick_timestamp(day),
                    )
                if self.rng.random() < 0.88:
                    rows.append((*row, day))
        return rows

    def operations(self, start: datetime, end: datetime) -> list[tuple]:
        rows = []
        for card in [*self.cards, self.cards[0], "C99", None]:
            event_time = start + timedelta(seconds=self.pick(_GAP_SECONDS))
            terminal = self.pick(self.terminals)
            while event_time < end:
                if self.rng.random() < 0.3:
                    terminal = self.pick([*self.terminals, "T99", None])
                for gap, amount, result in self.burst():
                    raw_card_num = card and self.pick(
                        [card, card.strip(), f" {card.strip()}"]
                    )
                    oper_type = self.pick(
                        ["PAYMENT"] * 5 + ["WITHDRAW", "DEPOSIT", "payment", None]
                    )
                    rows.append(
                        (
                            str(next(self.ids)),
                            event_time,
                            amount,
                            raw_card_num,
                            oper_type,
                            result,
                            terminal,
                        )
                    )
                    event_time += timedelta(seconds=gap)
                event_time += timedelta(days=self.rng.random() < 0.02)
        return [row for row in rows if row[1] < end]

    def burst(self) -> list[tuple]:
        """Generate one transaction, or a sequence of decreasing amounts that may narrowly miss the amount probe rule."""
        if self.rng.random() < 0.75:
            return [(self.pick(_GAP_SECONDS), self.pick(_AMOUNTS), self.pick(_RESULTS))]
        amounts = sorted(
            self.rng.choices(range(1, 60), k=self.pick([3, 4, 4, 5, 9])), reverse=True
        )
        results = ["REJECT"] * (len(amounts) - 1) + ["SUCCESS"]
        return [
            (self.pick([0, 1, 100, 200, 399, 400, 400]), Decimal(a), r)
            for a, r in zip(amounts, results)
        ]

    def transaction_files(self, loaded_transactions: list[tuple]) -> list[tuple]:
        def format_line(row: tuple) -> str:
            return ";".join(
                "" if value is None else str(value).replace(".", ",") for value in row
            )

        rows, delivered_rows = [], list(loaded_transactions[:40])
        valid_names = ["11032024.txt", "11032024.csv", "12032024.csv", "01042024.txt"]
        invalid_names = [
            "10032024.txt.backup",
            "31022024.txt",
            "12032024.TXT",
            "a b%20=c [копия]*.txt",
            "12:30.txt",
        ]
        for name in valid_names + invalid_names:
            day = (
                datetime.strptime(name[:8], "%d%m%Y")
                if name in valid_names
                else LOADED_FROM
            )
            new_rows = self.operations(
                day - timedelta(minutes=20), day + timedelta(hours=2)
            )
            late_rows = self.rng.sample(
                self.operations(LOADED_FROM, datetime(2024, 3, 11)), 80
            )
            duplicate_id_rows = [
                (row[0], *self.pick(new_rows)[1:])
                for row in self.rng.sample(delivered_rows + new_rows, 40)
            ]
            lines = self.with_repeats(
                [
                    *map(format_line, new_rows + late_rows + duplicate_id_rows),
                    *_MALFORMED_LINES,
                ]
            )
            # One file is missing its header, and in another the first line looks like a data row.
            header_lines = {
                valid_names[1]: [],
                valid_names[2]: [format_line(("first", *new_rows[0][1:]))],
            }.get(name, [HEADER])
            numbered_lines = [
                *((1, text) for text in header_lines),
                *((2 + 3 * n, text) for n, text in enumerate(lines)),
            ]
            rows += [
                (f"transactions_{name}", line_number, text)
                for line_number, text in numbered_lines
            ]
            delivered_rows += new_rows
        return self.rng.sample(rows, len(rows)) + [
            ("transactions_13032024.txt", 1, HEADER)
        ]

    def terminal_sheets(self) -> list[tuple]:
        rows, state = [], {
            key: self.terminal() for key in [*self.terminals, "T99", "", None]
        }
        for name in (
            "11032024.xlsx",
            "13032024.xlsx",
            "01042024.xlsx",
            "10032024.xlsx.backup",
        ):
            state |= {key: self.terminal() for key in self.rng.sample(list(state), 3)}
            sheet_rows = [
                (key, *cells)
                for key, cells in state.items()
                if self.rng.random() < 0.85
            ]
            sheet_rows += [
                (self.pick(self.terminals), *self.terminal()) for _ in range(2)
            ]
            rows += [
                (f"terminals_{name}", 2 * n + 1, *row)
                for n, row in enumerate(sheet_rows)
            ]
        return [
            *rows,
            ("transactions_12032024.txt", 1, "T1", "ATM", "in the wrong feed", None),
        ]

    def blacklist_sheets(self, loaded_entries: list[tuple]) -> list[tuple]:
        rows, entries = [], [
            (day.isoformat(), passport) for passport, day in loaded_entries
        ]
        entries += [
            (text, "P1")
            for text in (
                None,
                "",
                "11.03.2024",
                "2024-02-30",
                "2024-3-11",
                "2024-03-11 ",
            )
        ]
        for day in PENDING_DAYS[:3]:
            entries += [
                (
                    self.day_near(day - timedelta(1), 1).isoformat(),
                    self.pick(_PASSPORTS),
                )
                for _ in range(5)
            ]
            name = f"passport_blacklist_{day:%d%m%Y}.xlsx"
            rows += [
                (name, n, *entry) for n, entry in enumerate(entries + entries[-3:], 1)
            ]
        return rows
