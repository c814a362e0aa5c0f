"""Row-by-row reference implementation of the daily job in plain Python, used to verify the Spark job."""

import re
from collections import defaultdict
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from functools import cache

from tests.support.tables import read_tables

OPEN_END = date(5999, 12, 31)
NEVER_LOADED = datetime(1899, 1, 1)
SOURCES = {
    "client_hist": "bank_clients",
    "account_hist": "bank_accounts",
    "card_hist": "bank_cards",
}
HISTORY_TABLES = (*SOURCES, "terminal_hist")
START, END, DELETED = -3, -2, -1

_FILENAME_FORMATS = {
    "transaction_files": ("transactions_%d%m%Y.txt", "transactions_%d%m%Y.csv"),
    "terminal_sheets": ("terminals_%d%m%Y.xlsx",),
    "blacklist_sheets": ("passport_blacklist_%d%m%Y.xlsx",),
}


@cache
def _parse_datetime_strict(text: str | None, form: str) -> datetime | None:
    try:
        parsed = datetime.strptime(text or "", form)
    except ValueError:
        return None
    return parsed if parsed.strftime(form) == text else None


def _parse_transaction_line(line: str) -> tuple | None:
    fields = line.split(";")
    if (
        len(fields) != 7
        or not fields[0]
        or not re.fullmatch("(-?[0-9]{1,7}(,[0-9]{1,2})?)?", fields[2])
    ):
        return None
    event_time = _parse_datetime_strict(fields[1], "%Y-%m-%d %H:%M:%S")
    amount = Decimal(fields[2].replace(",", ".")) if fields[2] else None
    return event_time and (
        fields[0],
        event_time,
        amount,
        *(field or None for field in fields[3:]),
    )


class Replay:
    def __init__(self, folder: str, start_empty: bool = False):
        self.given = read_tables(folder)
        initial_tables = defaultdict(list) if start_empty else self.given
        self.transactions = {row[0]: row for row in initial_tables["dwh_transactions"]}
        self.blacklist = set(initial_tables["dwh_blacklist"])
        self.versions = {name: defaultdict(list) for name in HISTORY_TABLES}
        for name in HISTORY_TABLES:
            for row in set(initial_tables[name]):
                self.versions[name][row[0]].append(list(row))
        self.marks = {
            name: max(
                (r[START] for r in initial_tables[name] if not r[DELETED]),
                default=NEVER_LOADED,
            )
            for name in SOURCES
        }
        self.mart: list[tuple] = []

        self.delivered = defaultdict(list)
        for table, formats in _FILENAME_FORMATS.items():
            for row in self.given[table]:
                for day in filter(
                    None, (_parse_datetime_strict(row[0], fmt) for fmt in formats)
                ):
                    self.delivered[table, day.date()].append(row)
        for table in SOURCES.values():
            for row in self.given[table]:
                self.delivered[table, row[-1]].append(row)
        self.days = sorted({day for _, day in self.delivered})

    def run(self, num_days: int | None = None) -> "Replay":
        for day in self.days[:num_days]:
            inserted_ids = self._load_transactions(day)
            self._load_blacklist(day)
            self._load_terminals(day)
            for name in SOURCES:
                self._load_history(name, day)
            self._report(inserted_ids, day)
        return self

    def table(self, name: str) -> list[tuple]:
        if name in HISTORY_TABLES:
            return [
                tuple(version)
                for key_versions in self.versions[name].values()
                for version in key_versions
            ]
        fact_tables = {
            "dwh_transactions": self.transactions.values(),
            "dwh_blacklist": self.blacklist,
        }
        return list((fact_tables | {"fraud_mart": self.mart})[name])

    def in_force(self, name: str, key: str | None, day: date) -> list | None:
        effective_versions = [
            v
            for v in self.versions[name].get(key, [])
            if v[START].date() <= day <= v[END]
        ]
        latest = max(
            effective_versions,
            key=lambda version: (version[START], -version[DELETED]),
            default=None,
        )
        return latest if latest and not latest[DELETED] else None

    def _load_transactions(self, day: date) -> set[str]:
        existing_ids = set(self.transactions)
        lines = sorted(
            line
            for _, line_number, line in self.delivered["transaction_files", day]
            if line_number != 1
        )
        for row in filter(None, map(_parse_transaction_line, lines)):
            self.transactions.setdefault(row[0], row)
        return set(self.transactions) - existing_ids

    def _load_blacklist(self, day: date) -> None:
        watermark = max(
            (entry_date for _, entry_date in self.blacklist),
            default=NEVER_LOADED.date(),
        )
        for _, _, raw_date, passport in self.delivered["blacklist_sheets", day]:
            entry_date = _parse_datetime_strict(raw_date, "%Y-%m-%d")
            if passport and entry_date and entry_date.date() > watermark:
                self.blacklist.add((passport, entry_date.date()))

    def _load_history(self, name: str, day: date) -> None:
        rows = self.delivered[SOURCES[name], day]
        watermark = self.marks[name]
        for *values, created_at, updated_at, _ in rows:
            changed_at = updated_at or created_at
            if changed_at and changed_at > watermark:
                for version in self.versions[name][values[0]]:
                    if version[END] == OPEN_END and version[START] < changed_at:
                        version[END] = changed_at.date() - timedelta(1)
                self.versions[name][values[0]].append(
                    [*values, changed_at, OPEN_END, 0]
                )
                self.marks[name] = max(self.marks[name], changed_at)
        for key in set(self.versions[name]) - {row[0] for row in rows} if rows else ():
            active_versions = [
                v
                for v in self.versions[name][key]
                if v[END] == OPEN_END and not v[DELETED]
            ]
            for version in active_versions:
                version[END] = day - timedelta(1)
            if active_versions:
                latest = max(active_versions, key=lambda version: version[START])
                self.versions[name][key].append(
                    [*latest[:START], datetime.combine(day, time.min), OPEN_END, 1]
                )

    def _load_terminals(self, day: date) -> None:
        sheet = self.delivered["terminal_sheets", day]
        versions_by_key = self.versions["terminal_hist"]
        snapshot = {
            row[2]: [cell or None for cell in row[2:]]
            for row in sorted(sheet, key=lambda r: r[1])
            if row[2]
        }
        for key in set(snapshot) | set(versions_by_key) if sheet else ():
            open_versions = [
                version for version in versions_by_key[key] if version[END] == OPEN_END
            ]
            current = max(
                open_versions, key=lambda version: version[START], default=None
            )
            current_values = (
                current[:START] if current and not current[DELETED] else None
            )
            if current_values != snapshot.get(key):
                for version in open_versions:
                    version[END] = day - timedelta(1)
                start = datetime.combine(day, time.min)
                versions_by_key[key].append(
                    [
                        *snapshot.get(key, current_values),
                        start,
                        OPEN_END,
                        int(key not in snapshot),
                    ]
                )

    def _report(self, inserted_ids: set[str], run_day: date) -> None:
        padded_card_nums = {
            card.strip(" "): card for card in self.versions["card_hist"]
        }
        blacklisted_since = {
            passport: day
            for passport, day in sorted(
                self.blacklist, key=lambda e: e[1], reverse=True
            )
        }
        blacklisted_since.pop(None, None)
        events_by_client = defaultdict(list)
        sorted_transactions = sorted(
            self.transactions.values(), key=lambda row: (row[1], row[0])
        )
        for (
            trans_id,
            event_time,
            amount,
            card_num,
            _,
            result,
            terminal_id,
        ) in sorted_transactions:
            day = event_time.date()
            card = card_num is not None and self.in_force(
                "card_hist", padded_card_nums.get(card_num.strip(" ")), day
            )
            account = card and self.in_force("account_hist", card[1], day)
            client = account and self.in_force("client_hist", account[2], day)
            terminal = self.in_force("terminal_hist", terminal_id, day)
            client_id, *names, _, passport, passport_expiry, phone = (
                client[:START] if client else [None] * 8
            )
            events = events_by_client[client_id] if client else []
            events.append(
                (event_time, terminal[2] if terminal else None, result, amount)
            )

            if (passport_expiry or OPEN_END) < day or blacklisted_since.get(
                passport, OPEN_END
            ) <= day:
                event_type = "PASSPORT"
            elif not account or account[1] is None or account[1] < day:
                event_type = "CONTRACT"
            else:
                event_type = _classify_sequence(events)
            if event_type and trans_id in inserted_ids:
                full_name = " ".join(name or "" for name in names)
                self.mart.append(
                    (
                        trans_id,
                        event_time,
                        passport,
                        full_name,
                        phone,
                        event_type,
                        run_day + timedelta(1),
                    )
                )


def _classify_sequence(events: list[tuple]) -> str | None:
    times, cities, results, amounts = zip(*events[-4:])
    if len(set(cities[-2:]) - {None}) == 2 and times[-1] - times[-2] < timedelta(
        hours=1
    ):
        return "TWO_CITIES"
    if results == ("REJECT", "REJECT", "REJECT", "SUCCESS") and None not in amounts:
        if amounts[0] > amounts[1] > amounts[2] > amounts[3] and times[3] - times[
            0
        ] < timedelta(minutes=20):
            return "AMOUNT_PROBE"
    return None


@cache
def caught_up(folder: str) -> Replay:
    return Replay(folder).run()
