"""The as-of and literal fraud reports, the fraud data mart and its export."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions import to_columns
from tillwatch.operators.all_versions import (
    compute_literal_verdicts,
    compute_literal_verdicts_and_runs,
    explode_copies,
)
from tillwatch.operators.enrichment import Lookups, operations
from tillwatch.operators.neighbourhood import Neighbourhood
from tillwatch.operators.rules import (
    EVENT_TYPES,
    RULE_INPUT_COLUMNS,
    VALIDITY_COLUMNS,
    Rules,
    detect_alerts,
    union_old_and_new,
    with_verdicts,
)
from tillwatch.operators.traffic import TrafficProfile
from tillwatch.plans.ledger import Ledger
from tillwatch.plans.workspace import Workspace
from tillwatch.schemas import (
    CORE_TABLES,
    LITERAL_MART,
    MART,
    TRANSACTION_FILES,
    TRANSACTIONS,
)
from tillwatch.session import materialize, union_all
from tillwatch.sources.export import read_csv_export
from tillwatch.sources.tables import open_tables
from tillwatch.sources.transaction_files import valid_lines
from tillwatch.warehouse.facts import get_loaded_ids, new_transactions
from tillwatch.warehouse.mart import export_mart, restate_days


def fraud_report_as_of(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Label each loaded transaction with the first of the four fraud rules it matches.

    Rules are evaluated against the card, account, client, terminal and passport blacklist as of the
    transaction date. ``report_dt`` is the following day.
    """
    return Ledger(spark, data_dir).report(rules)


def fraud_report_literal(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append the literal report to its own mart and return it.

    The report joins all transactions to every version of every dimension and checks validity as of the
    latest transaction date, so one transaction can fan out to many rows. See ``operators.all_versions``.
    """
    ledger = Ledger(spark, data_dir)
    warehouse = Workspace(spark, data_dir, work_dir).store()
    report = warehouse.append(
        LITERAL_MART,
        explode_copies(compute_literal_verdicts(ledger.tables.read, ledger.traffic)),
    )
    warehouse.publish()
    return report


def fraud_report_mode_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions for each combination of literal and as-of verdict.

    If the literal report gives a transaction several labels, the highest-priority label is used.
    """
    ledger = Ledger(spark, data_dir)
    labels_expr = f"array({', '.join(map(repr, [*EVENT_TYPES, 'NONE']))})"
    rank_expr = f"CAST(array_position({labels_expr}, event_type) AS INT)"
    read_table = ledger.tables.read
    traffic = ledger.traffic
    lookups = Lookups.covering(traffic, read_table, RULE_INPUT_COLUMNS)
    literal_verdicts, runs = compute_literal_verdicts_and_runs(
        read_table, traffic, with_people=False, timelines=[lookups.spans("card_num")]
    )
    as_of_alerts = detect_alerts(lookups.add_to(runs, traffic), Rules(), traffic.slices)
    verdicts = (
        ledger.transactions.select("trans_id"),
        as_of_alerts.selectExpr("trans_id", f"{rank_expr} AS as_of_rank"),
        literal_verdicts.selectExpr(
            "trans_id", f"{rank_expr} AS literal_rank", "copies"
        ),
    )
    return (
        union_all(verdicts, pad=True)
        .groupBy("trans_id")
        .agg(
            *to_columns(
                "min(literal_rank) AS literal_rank",
                "min(as_of_rank) AS as_of_rank",
                "sum(copies) AS copies",
            )
        )
        .groupBy(
            *to_columns(
                *(
                    f"element_at({labels_expr}, coalesce({mode}_rank, -1)) AS {mode}_type"
                    for mode in ("literal", "as_of")
                )
            )
        )
        .agg(
            *to_columns(
                "count(1) AS transactions", "coalesce(sum(copies), 0) AS literal_rows"
            )
        )
    )


def fraud_late_restatement(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Return existing transactions whose verdict changes once the pending files are loaded.

    A late-arriving operation can complete or break a pattern. Only the time window around each new
    operation is evaluated for that client, once without the new rows and once with them.
    """
    tables = open_tables(spark, data_dir)
    staged = materialize(valid_lines(tables.read(TRANSACTION_FILES)))
    incoming = materialize(
        operations(
            new_transactions(staged, get_loaded_ids(tables)), *RULE_INPUT_COLUMNS
        )
    )
    traffic = TrafficProfile(incoming, margin_seconds=rules.look_back)
    neighbourhood = Neighbourhood(
        traffic, Lookups.covering(traffic, tables.read, RULE_INPUT_COLUMNS)
    )

    existing = operations(tables.read(TRANSACTIONS, traffic.days), *RULE_INPUT_COLUMNS)
    existing_in_window = neighbourhood.among(
        existing, rules.look_back, steps=(-1, 0, 1)
    ).distinct()
    enriched_incoming = neighbourhood.lookups.add_to(
        incoming, traffic, only=VALIDITY_COLUMNS
    )
    combined = materialize(
        neighbourhood.lookups.add_to(
            union_old_and_new(existing_in_window, enriched_incoming), traffic
        )
    )

    def evaluate_rules(df: DataFrame, verdict_column: str, *columns: str) -> DataFrame:
        evaluated = with_verdicts(df, rules, traffic.slices)
        return evaluated.selectExpr(
            "trans_id", *columns, f"coalesce(event_type, 'NONE') AS {verdict_column}"
        )

    old_verdicts = evaluate_rules(
        combined.filter("NOT is_new"), "old_type", "trans_date AS event_dt", "client_id"
    )
    return old_verdicts.join(evaluate_rules(combined, "new_type"), "trans_id").filter(
        "old_type <> new_type"
    )


def fraud_mart_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the mart for all loaded days, rebuild the latest day, and return a summary of the mart.

    The rebuild overwrites only that day's partition. Files in other partitions are untouched.
    """
    ledger = Ledger(spark, data_dir)
    warehouse = Workspace(spark, data_dir, work_dir).continuing(*CORE_TABLES)
    warehouse.replace(MART, ledger.report())
    warehouse.publish()
    restate_days(warehouse, ledger.period.last, Rules())
    warehouse.publish()
    return (
        warehouse.read(MART)
        .groupBy("report_dt", "event_type")
        .agg(
            *to_columns(
                "count(1) AS hits",
                "count(DISTINCT passport) AS passports",
                "min(event_dt) AS first_event",
                "max(event_dt) AS last_event",
            )
        )
    )


def fraud_mart_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the full report to the mart, export it as sorted CSV, and read the export back."""
    workspace = Workspace(spark, data_dir, work_dir)
    workspace.publish(MART, Ledger(spark, data_dir).report())
    return read_csv_export(
        spark, export_mart(workspace.store(), workspace.locations.export)
    )
