"""Explicit schemas for every table, grouped by layer. Schemas are never inferred from data."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from tillwatch.functions.dates import OPEN_END, day_of, literal


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and storage layout in the warehouse.

    ``part_by`` is the partitioning expression; each partition can be read or overwritten
    independently. ``gather`` co-locates each partition's rows before writing, so that a table
    with many partitions does not get one small file per task and partition.
    """

    name: str
    columns: Mapping[str, str]
    part_by: str | None = None
    gather: bool = False
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns of ``df`` in schema order, using defaults for missing columns."""
        column_exprs = {**self.defaults, **{name: name for name in df.columns}}
        missing = [name for name in self.columns if name not in column_exprs]
        if missing:
            raise ValueError(f"rows for {self.name} lack the columns {missing}")
        return df.selectExpr(
            *(
                f"CAST({column_exprs[name]} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )


@dataclass(frozen=True, eq=False)
class Dimension:
    """An SCD Type 2 dimension. ``source`` is its operational table, if it has one."""

    name: str
    key: str
    attributes: tuple[str, ...]
    history: Table
    staging: Table
    key_list: Table
    source: Table | None


IS_OPEN = f"effective_to_dt = {literal(OPEN_END)}"
OPEN_PART = "open"

_SCD2_COLUMNS = {
    "effective_from_dt": "timestamp_ntz",
    "effective_to_dt": "date",
    "deleted_flg": "int",
}
_SOURCE_AUDIT_COLUMNS = {
    "create_dt": "timestamp_ntz",
    "update_dt": "timestamp_ntz",
    "snapshot_dt": "date",
}
_DELIVERY_COLUMNS = {"business_date": "date"}


def _build_dimension(
    name: str,
    history_name: str,
    columns: dict[str, str],
    source_columns: dict[str, str] | None = None,
) -> Dimension:
    key, *attributes = columns
    return Dimension(
        name=name,
        key=key,
        attributes=tuple(attributes),
        history=Table(
            history_name,
            columns | _SCD2_COLUMNS,
            part_by=f"IF({IS_OPEN}, '{OPEN_PART}', 'closed')",
            defaults={"effective_to_dt": literal(OPEN_END), "deleted_flg": "0"},
        ),
        staging=Table(
            f"stg_{name}",
            columns | (_SOURCE_AUDIT_COLUMNS if source_columns else _DELIVERY_COLUMNS),
        ),
        key_list=Table(f"keys_{name}", {key: columns[key]}),
        source=(
            Table(f"bank_{name}", source_columns | _SOURCE_AUDIT_COLUMNS)
            if source_columns
            else None
        ),
    )


_CLIENT_COLUMNS = {
    "client_id": "string",
    "last_name": "string",
    "first_name": "string",
    "patronymic": "string",
    "date_of_birth": "date",
    "passport_num": "string",
    "passport_valid_to": "date",
    "phone": "string",
}
_TERMINAL_COLUMNS = {
    "terminal_id": "string",
    "terminal_type": "string",
    "terminal_city": "string",
    "terminal_address": "string",
}
_TRANSACTION_COLUMNS = {
    "trans_id": "string",
    "trans_date": "timestamp_ntz",
    "amt": "decimal(9,2)",
    "card_num": "string",
    "oper_type": "string",
    "oper_result": "string",
    "terminal": "string",
}
_BLACKLIST_COLUMNS = {"passport_num": "string", "entry_dt": "date"}
_SHEET_ROW_COLUMNS = {"file_name": "string", "row_no": "bigint"}

# Dimensions. Source tables have the same columns in the same order, but the column names may differ.
CLIENTS = _build_dimension("clients", "client_hist", _CLIENT_COLUMNS, _CLIENT_COLUMNS)
ACCOUNTS = _build_dimension(
    "accounts",
    "account_hist",
    {"account_num": "string", "valid_to": "date", "client": "string"},
    {"account": "string", "valid_to": "date", "client": "string"},
)
CARDS = _build_dimension(
    "cards",
    "card_hist",
    {"card_num": "string", "account_num": "string"},
    {"card_num": "string", "account": "string"},
)
TERMINALS = _build_dimension("terminals", "terminal_hist", _TERMINAL_COLUMNS)
BANK_DIMENSIONS = (CLIENTS, ACCOUNTS, CARDS)
DIMENSIONS = (*BANK_DIMENSIONS, TERMINALS)

# The raw content of landing files: one row per line or sheet row, with its position.
TRANSACTION_FILES = Table(
    "transaction_files",
    {"file_name": "string", "line_no": "bigint", "line": "string"},
    "file_name",
)
TERMINAL_SHEETS = Table(
    "terminal_sheets", _SHEET_ROW_COLUMNS | _TERMINAL_COLUMNS, "file_name"
)
BLACKLIST_SHEETS = Table(
    "blacklist_sheets",
    _SHEET_ROW_COLUMNS | {"entry_dt": "string", "passport_num": "string"},
    "file_name",
)

# Staging tables for the facts, and quarantine tables for rejected records.
STAGED_TRANSACTIONS = Table(
    "stg_transactions",
    _TRANSACTION_COLUMNS
    | _DELIVERY_COLUMNS
    | {"file_name": "string", "line": "string"},
)
STAGED_BLACKLIST = Table("stg_blacklist", _BLACKLIST_COLUMNS | _DELIVERY_COLUMNS)
REJECTED_LINES = Table(
    "quarantine_transactions",
    {"file_name": "string", "line": "string", "reason": "string", "copies": "bigint"},
    "file_name",
)
REJECTED_TERMINALS = Table(
    "quarantine_terminals", {**TERMINAL_SHEETS.columns, "reason": "string"}, "file_name"
)
REJECTED_BLACKLIST_ENTRIES = Table(
    "quarantine_blacklist",
    {**BLACKLIST_SHEETS.columns, "reason": "string"},
    "file_name",
)
DELIVERY_VERDICTS = Table(
    "delivery_verdicts",
    {
        "kind": "string",
        "file_name": "string",
        "business_date": "date",
        "valid_rows": "bigint",
        "content_date": "date",
        "lost_keys": "bigint",
        "verdict": "string",
    },
    "file_name",
)

# Facts, load state and the mart.
TRANSACTIONS = Table(
    "dwh_transactions", _TRANSACTION_COLUMNS, day_of("trans_date"), gather=True
)
# The same table plus the business date of each row's source file, which is null for bootstrapped rows.
DELIVERED_TRANSACTIONS = replace(
    TRANSACTIONS, columns=_TRANSACTION_COLUMNS | _DELIVERY_COLUMNS
)
BLACKLIST = Table("dwh_blacklist", _BLACKLIST_COLUMNS)
WATERMARKS = Table("watermarks", {"source": "string", "watermark": "timestamp_ntz"})
_ALERT_COLUMNS = {
    "trans_id": "string",
    "event_dt": "timestamp_ntz",
    "passport": "string",
    "fio": "string",
    "phone": "string",
    "event_type": "string",
}
MART = Table(
    "fraud_mart", _ALERT_COLUMNS | {"report_dt": "date"}, "report_dt", gather=True
)
LITERAL_MART = Table(
    "fraud_mart_literal", _ALERT_COLUMNS | {"report_dt": "timestamp_ntz"}
)

CORE_TABLES = (
    TRANSACTIONS,
    BLACKLIST,
    *(dimension.history for dimension in DIMENSIONS),
)
# Archive tables for fact and dimension history rows that reports no longer need.
ARCHIVES = {
    table: Table(f"{table.name}_archive", table.columns)
    for table in (
        DELIVERED_TRANSACTIONS,
        *(dimension.history for dimension in DIMENSIONS),
    )
}
STAGING_TABLES = (
    STAGED_TRANSACTIONS,
    STAGED_BLACKLIST,
    *(dimension.staging for dimension in DIMENSIONS),
    *(dimension.key_list for dimension in DIMENSIONS),
)
WAREHOUSE_TABLES = (
    TRANSACTION_FILES,
    TERMINAL_SHEETS,
    BLACKLIST_SHEETS,
    *STAGING_TABLES,
    REJECTED_LINES,
    REJECTED_TERMINALS,
    REJECTED_BLACKLIST_ENTRIES,
    DELIVERY_VERDICTS,
    *CORE_TABLES,
    *ARCHIVES.values(),
    WATERMARKS,
    MART,
    LITERAL_MART,
)
