"""Post-load data quality checks for the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions import to_columns
from tillwatch.functions.dates import day_of
from tillwatch.functions.money import total
from tillwatch.operators.joins import join_lookup
from tillwatch.operators.timelines import START_DAY
from tillwatch.operators.versions import with_adjacent_versions
from tillwatch.plans.ledger import Ledger
from tillwatch.plans.workspace import Workspace
from tillwatch.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    CORE_TABLES,
    DIMENSIONS,
    IS_OPEN,
    TERMINALS,
    TRANSACTIONS,
    Table,
)
from tillwatch.session import union_all
from tillwatch.sources.tables import open_tables


def warehouse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and exact distinct counts for every column of the fact and history tables."""
    tables = open_tables(spark, data_dir)

    def profile_table(table: Table) -> DataFrame:
        column_structs = ", ".join(
            f"""struct('{name}' AS column_name, count(1) AS row_count,
                       count_if({name} IS NULL) AS null_count, count(DISTINCT {name}) AS distinct_count)"""
            for name in table.columns
        )
        column_stats = tables.read(table).selectExpr(
            f"array({column_structs}) AS columns"
        )
        return column_stats.selectExpr(
            f"'{table.name}' AS table_name", "inline(columns)"
        )

    return union_all(map(profile_table, CORE_TABLES))


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count integrity violations by key and type in the four SCD2 history tables. Valid keys are omitted."""
    tables = open_tables(spark, data_dir)
    key_columns = ["entity", "entity_key"]
    history = union_all(
        tables.read(dim.history).selectExpr(
            f"'{dim.name}' AS entity",
            f"{dim.key} AS entity_key",
            "effective_from_dt",
            "effective_to_dt",
        )
        for dim in DIMENSIONS
    )
    versions = history.groupBy(*history.columns).agg(*to_columns("count(1) AS copies"))
    violations_expr = f"""map(
        'REPEATED', sum(copies - 1),
        'INVERTED', count_if(effective_to_dt < {START_DAY}),
        'OVERLAP', count_if({START_DAY} <= prev1_effective_to_dt),
        'GAP', count_if({START_DAY} > prev1_effective_to_dt + 1),
        'MANY_OPEN', IF(count_if({IS_OPEN}) > 1, count_if({IS_OPEN}), 0),
        'NONE_OPEN', IF(count_if({IS_OPEN}) = 0, 1, 0))"""
    return (
        with_adjacent_versions(versions, key_columns, ["effective_to_dt"], before=1)
        .groupBy(*key_columns)
        .agg(*to_columns(f"{violations_expr} AS faults"))
        .selectExpr(*key_columns, "explode(faults) AS (fault, occurrences)")
        .filter("occurrences > 0")
    )


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per day that have no matching card, account, client or terminal.

    Only the first failed lookup in the card -> account -> client chain is counted. ``cause`` distinguishes
    a null foreign key, a key absent from the history, and a key with no version effective on that day.
    """
    ledger = Ledger(spark, data_dir)
    enriched = ledger.rows(
        "card_since", "account", "account_num", "client", "client_id", "terminal_id"
    )
    broken_refs_expr = """array(
        CASE WHEN card_since IS NULL THEN struct('CARD' AS link, card_num AS value)
             WHEN account_num IS NULL THEN struct('ACCOUNT' AS link, account AS value)
             WHEN client_id IS NULL THEN struct('CLIENT' AS link, client AS value) END,
        IF(terminal_id IS NULL, struct('TERMINAL' AS link, terminal AS value), NULL))"""
    orphans = (
        enriched.filter("client_id IS NULL OR terminal_id IS NULL")
        .selectExpr(
            "trans_id", "trans_day", f"inline(array_compact({broken_refs_expr}))"
        )
        .groupBy("trans_day", "link", "value")
        .agg(*to_columns("count(DISTINCT trans_id) AS transactions"))
    )
    dimensions_by_link = {
        "CARD": CARDS,
        "ACCOUNT": ACCOUNTS,
        "CLIENT": CLIENTS,
        "TERMINAL": TERMINALS,
    }
    known_keys = union_all(
        ledger.tables.read(dim.history).selectExpr(
            f"'{link}' AS known_link",
            f"trim({dim.key}) AS value" if dim is CARDS else f"{dim.key} AS value",
        )
        for link, dim in dimensions_by_link.items()
    )
    cause_expr = """CASE WHEN value IS NULL THEN 'NULL_KEY'
                    WHEN known_link IS NULL THEN 'UNKNOWN' ELSE 'NOT_IN_FORCE' END"""
    return (
        join_lookup(
            orphans, known_keys.distinct(), "value", "left", "link = known_link"
        )
        .groupBy("trans_day", "link", *to_columns(f"{cause_expr} AS cause"))
        .agg(
            *to_columns(
                "sum(transactions) AS transactions", "count(value) AS missing_keys"
            )
        )
    )


def fact_dedup_rewrite(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rewrite the transaction fact table deduplicated and partitioned by day, and return daily reconciliation totals."""
    workspace = Workspace(spark, data_dir, work_dir)
    source = workspace.tables.read(TRANSACTIONS)
    deduplicated = workspace.publish(TRANSACTIONS, source.distinct())
    group_columns = to_columns(f"{day_of('trans_date')} AS trans_day")
    stats_before = source.groupBy(*group_columns).agg(
        *to_columns("count(1) AS rows_before")
    )
    stats_after = deduplicated.groupBy(*group_columns).agg(
        *to_columns("count(1) AS rows_after", f"{total()} AS total_amt")
    )
    return stats_before.join(stats_after, "trans_day", "left").fillna(0)
