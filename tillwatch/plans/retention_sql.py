"""DuckDB SQL equivalent of the ``retention`` summary."""

from tillwatch.schemas import DIMENSIONS

_CUTOFF_DATE = "DATE '2024-02-15'"
_IS_SUPERSEDED = "effective_from_dt < max(effective_from_dt) OVER (PARTITION BY {})"
_TABLES = [
    ("dwh_transactions", "trans_id", "trans_date", f"trans_date < {_CUTOFF_DATE}")
] + [
    (
        d.history.name,
        d.key,
        "effective_from_dt",
        f"effective_to_dt < {_CUTOFF_DATE} AND {_IS_SUPERSEDED.format(d.key)}",
    )
    for d in DIMENSIONS
]

WAREHOUSE_RETENTION = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{tier}' AS place, count(*) AS row_count, count(DISTINCT {key}) AS key_count,
               min({time_col}) AS earliest, max({time_col}) AS latest
        FROM (SELECT *, {is_expired} AS is_old FROM (SELECT DISTINCT * FROM {table})) WHERE {condition}"""
    for table, key, time_col, is_expired in _TABLES
    for tier, condition in (("LIVE", "NOT is_old"), ("ARCHIVE", "is_old"))
)
