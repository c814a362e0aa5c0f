"""Source-to-warehouse reconciliation: records missed by the incremental loads, and their impact."""

from collections.abc import Callable
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions import to_columns
from tillwatch.functions.dates import CHANGE_TIME, day_of, literal
from tillwatch.functions.money import total
from tillwatch.operators.enrichment import card_timeline
from tillwatch.operators.joins import join_lookup
from tillwatch.operators.rules import PASSPORT_EXPIRED, PASSPORT_BLACKLISTED
from tillwatch.operators.timelines import get_versions_as_of
from tillwatch.operators.versions import diff_snapshot, apply_snapshot_diff
from tillwatch.plans.ledger import Ledger
from tillwatch.plans.workspace import Workspace
from tillwatch.schemas import (
    BANK_DIMENSIONS,
    BLACKLIST,
    BLACKLIST_SHEETS,
    CLIENTS,
    OPEN_PART,
    TRANSACTION_FILES,
    TRANSACTIONS,
    Dimension,
)
from tillwatch.session import run_in_parallel, materialize, create_small_df, union_all
from tillwatch.sources.operational import Snapshots
from tillwatch.sources.sheets import get_valid_blacklist_entries
from tillwatch.sources.tables import open_tables
from tillwatch.sources.transaction_files import valid_lines
from tillwatch.warehouse.dimensions import load_dimension, stored_versions
from tillwatch.warehouse.facts import (
    LISTING_TIME,
    get_loaded_ids,
    new_listings,
    new_transactions,
)
from tillwatch.warehouse.store import Warehouse
from tillwatch.warehouse.watermarks import (
    MovingMark,
    derive_watermarks,
    read_watermarks,
    save_watermarks,
)

_FINDING_EXPR = "CASE WHEN held IS NULL THEN 'MISSING' WHEN listed IS NULL THEN 'EXTRA' ELSE 'DIFFERENT' END AS finding"
_FINDING_SCHEMA = "entity string, entity_key string, finding string"

# Snapshots capture end-of-day state.
_SNAPSHOT_TIME = time(23, 59, 59)


def _load_and_compare(
    workspace: Workspace,
    diff_handler: Callable[[Warehouse, Dimension, DataFrame, date], DataFrame],
    result_ddl: str,
) -> DataFrame:
    """Load each bank dimension, diff it against the latest snapshot and pass the diff to ``diff_handler``.

    Returns the union of the handler's results, projected to the columns in ``result_ddl``.
    """
    warehouse = workspace.continuing(
        *(dimension.history for dimension in BANK_DIMENSIONS)
    )
    source = Snapshots(workspace.tables)
    watermarks = read_watermarks(warehouse)
    empty_df = create_small_df(workspace.spark, [], result_ddl)

    def reconcile_dimension(dimension: Dimension) -> DataFrame:
        if not (snapshot_dates := source.days(dimension)):
            return empty_df
        for snapshot_date in snapshot_dates:
            load_dimension(warehouse, dimension, source, snapshot_date, watermarks)
        current_versions = get_versions_as_of(
            warehouse.read(dimension.history), dimension.key, snapshot_dates[-1]
        )
        diff = diff_snapshot(
            current_versions, source.rows(dimension, snapshot_dates[-1]), dimension
        ).selectExpr(
            "*",
            f"'{dimension.name}' AS entity",
            f"{dimension.key} AS entity_key",
            _FINDING_EXPR,
        )
        return diff_handler(warehouse, dimension, diff, snapshot_dates[-1]).select(
            *empty_df.columns
        )

    results = run_in_parallel(
        workspace.spark, *(partial(reconcile_dimension, dim) for dim in BANK_DIMENSIONS)
    )
    save_watermarks(warehouse, watermarks)
    warehouse.publish()
    return union_all(results)


def source_warehouse_reconcile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the three bank dimensions, then report discrepancies against the latest snapshots.

    Incremental loads rely on source timestamps. This finds changes whose timestamp was missing or incorrect.
    """

    def add_change_time(
        warehouse: Warehouse, dimension: Dimension, diff: DataFrame, snapshot_date: date
    ) -> DataFrame:
        return diff.selectExpr("*", f"{CHANGE_TIME} AS change_dt")

    workspace = Workspace(spark, data_dir, work_dir)
    return _load_and_compare(
        workspace, add_change_time, f"{_FINDING_SCHEMA}, change_dt timestamp_ntz"
    )


def source_history_resync(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the three bank dimensions, then resync their histories with the latest snapshots.

    Each finding of ``source_warehouse_reconcile`` is applied as a new version or a deletion, and returned.
    The actual change time is unknown, so corrections take effect on the snapshot date and verdicts for
    earlier days are unchanged. Corrections do not advance the watermarks.
    """

    def apply_diff(
        warehouse: Warehouse, dimension: Dimension, diff: DataFrame, snapshot_date: date
    ) -> DataFrame:
        diff = materialize(diff)
        valid_from = datetime.combine(snapshot_date, _SNAPSHOT_TIME)
        open_versions = stored_versions(warehouse, dimension, [OPEN_PART])
        warehouse.replace(
            dimension.history,
            apply_snapshot_diff(open_versions, diff, dimension, valid_from),
            [OPEN_PART],
        )
        return diff.selectExpr("*", f"{literal(valid_from)} AS effective_from_dt")

    workspace = Workspace(spark, data_dir, work_dir)
    return _load_and_compare(
        workspace, apply_diff, f"{_FINDING_SCHEMA}, effective_from_dt timestamp_ntz"
    )


def blacklist_missed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backdated blacklist entries that were delivered but filtered out by the watermark.

    They matter most when ``listed_otherwise`` is false and ``holders`` is greater than zero.
    """
    tables = open_tables(spark, data_dir)
    keys = list(BLACKLIST.columns)
    delivered = get_valid_blacklist_entries(tables.read(BLACKLIST_SHEETS))
    start_watermark = derive_watermarks(tables, [BLACKLIST])["blacklist"]
    new_entries = new_listings(
        delivered,
        MovingMark.over(delivered, "business_date", LISTING_TIME, start_watermark),
    )
    loaded = tables.read(BLACKLIST).unionByName(new_entries.select(*keys)).distinct()

    missed = (
        delivered.groupBy(*keys)
        .agg(*to_columns("min(business_date) AS first_sent"))
        .join(loaded, keys, "left_anti")
    )
    blacklisted_passports = loaded.selectExpr(
        "passport_num", "true AS listed_otherwise"
    ).distinct()
    holders = (
        tables.read(CLIENTS.history)
        .groupBy("passport_num")
        .agg(*to_columns("count(DISTINCT client_id) AS holders"))
    )
    return (
        missed.join(blacklisted_passports, "passport_num", "left")
        .join(holders, "passport_num", "left")
        .fillna({"listed_otherwise": False, "holders": 0})
    )


def blacklist_backdated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded transactions that the passport rule missed because the blacklist entry arrived late.

    ``entry_dt`` is the passport's earliest blacklist date across the pending sheets, and
    ``first_sent`` is the business date of the first sheet containing that entry.
    """
    ledger = Ledger(spark, data_dir)
    by_passport = get_valid_blacklist_entries(
        ledger.tables.read(BLACKLIST_SHEETS)
    ).groupBy("passport_num")
    entries = by_passport.agg(
        *to_columns("min(struct(entry_dt, business_date AS first_sent)) AS entry")
    )
    unflagged = ledger.rows(
        "amt",
        "oper_result",
        "client_id",
        "passport_num",
        "passport_valid_to",
        "listed_since",
    ).filter(f"({PASSPORT_EXPIRED} OR {PASSPORT_BLACKLISTED}) IS NOT TRUE")
    blacklisted = join_lookup(
        card_timeline(ledger.tables.read, ["passport_num"], ledger.period),
        entries,
        "passport_num",
    )
    is_blacklisted = "trans_day BETWEEN greatest(from_day, entry.entry_dt) AND to_day"
    missed = ledger.traffic.join(
        unflagged,
        materialize(blacklisted.drop("passport_num")),
        "card_num",
        "inner",
        is_blacklisted,
    )
    return missed.selectExpr(
        "trans_id",
        "trans_date AS event_dt",
        "client_id",
        "passport_num AS passport",
        "amt",
        "oper_result",
        "entry.*",
    ).distinct()


def resent_transaction_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered values that conflict with the record retained for the same transaction id.

    Deduplicating by id hides corrections and distinct transactions that reuse an id. Returns one
    row per id, business date, field and conflicting value. ``kept_from`` is the business date of
    the file that supplied the retained record, or null if the id was already in the warehouse.
    """
    tables = open_tables(spark, data_dir)
    delivered = materialize(valid_lines(tables.read(TRANSACTION_FILES)))
    existing = tables.read(TRANSACTIONS)
    already_loaded = join_lookup(
        existing, delivered.select("trans_id").distinct(), "trans_id", "left_semi"
    ).distinct()
    retained = new_transactions(delivered, already_loaded).unionByName(
        already_loaded, allowMissingColumns=True
    )
    field_structs = ", ".join(
        f"struct('{name}' AS field, CAST(kept.{name} AS STRING) AS kept_value, CAST({name} AS STRING) AS sent_value)"
        for name in TRANSACTIONS.columns
        if name != "trans_id"
    )
    return (
        join_lookup(
            delivered, retained.selectExpr("trans_id", "struct(*) AS kept"), "trans_id"
        )
        .selectExpr(
            "trans_id",
            "business_date",
            "kept.business_date AS kept_from",
            f"inline(array({field_structs}))",
        )
        .filter("NOT kept_value <=> sent_value")
        .distinct()
    )


def late_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival delay of each pending day's new transactions, showing how far back its load writes.

    ``share_within`` is the cumulative share of the day's new transactions delayed by at most ``days_late``.
    It indicates how many days must pass before a report can be considered final.
    """
    tables = open_tables(spark, data_dir)
    new_records = new_transactions(
        materialize(valid_lines(tables.read(TRANSACTION_FILES))), get_loaded_ids(tables)
    )
    window_sum_prefix = "sum(transactions) OVER (PARTITION BY business_date"
    return (
        new_records.groupBy(
            "business_date",
            *to_columns(
                f"datediff(business_date, {day_of('trans_date')}) AS days_late"
            ),
        )
        .agg(*to_columns("count(1) AS transactions", f"{total()} AS total_amt"))
        .selectExpr(
            "*",
            f"{window_sum_prefix} ORDER BY days_late) / {window_sum_prefix}) AS share_within",
        )
    )
