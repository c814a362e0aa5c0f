"""Streaming loads: ingest transaction files into the fact table and upsert source rows into a current-state table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions import to_columns
from tillwatch.functions.dates import CHANGE_TIME
from tillwatch.schemas import ACCOUNTS, DELIVERED_TRANSACTIONS, TRANSACTIONS, Table
from tillwatch.session import run_in_parallel
from tillwatch.sources.landing import TRANSACTION_FEED, Landing
from tillwatch.sources.transaction_files import read_lines
from tillwatch.streaming.feeds import Sink, StreamingWorkspace
from tillwatch.warehouse.facts import load_transactions
from tillwatch.warehouse.mart import mark_unreported
from tillwatch.warehouse.store import Warehouse
from tillwatch.warehouse.watermarks import read_watermarks, save_watermarks

CURRENT_ACCOUNTS = Table(
    "current_accounts",
    {
        "account_num": "string",
        "valid_to": "date",
        "client": "string",
        "change_dt": "timestamp_ntz",
        "first_seen": "date",
        "last_seen": "date",
        "deleted_flg": "int",
    },
)
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def arrivals(spark: SparkSession, landing: Landing) -> DataFrame:
    """Return a stream with the ``business_date`` of each new transaction file, plus a null heartbeat per trigger.

    The file source emits each path only once, so without the heartbeat a redelivered file would not trigger a batch.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    reader = reader.options(recursiveFileLookup=True, ignoreMissingFiles=True)
    # A delivery is identified by its file name or, for part files, by the parent folder name.
    paths = reader.load(landing.folder(TRANSACTION_FEED))
    names = paths.selectExpr("explode(slice(split(path, '/'), -2, 2)) AS file_name")
    heartbeats = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .option("numPartitions", 1)
        .load()
    )
    return (
        TRANSACTION_FEED.pending_rows(names)
        .select("business_date")
        .union(heartbeats.selectExpr("CAST(NULL AS DATE)"))
    )


def start_transactions_ingest(
    spark: SparkSession, landing: Landing, archive_root: str, sink: Sink
) -> StreamingQuery:
    """Start a query that loads transaction files from the landing zone on arrival, using the daily job's logic.

    The stream is only a trigger. Each micro-batch loads all pending files, which preserves date order,
    keeps each day's files together and handles reused file names. Files are archived after their rows are
    published; if the query stops in between, reprocessing them is idempotent. Their business dates are
    marked as unreported for the daily job to pick up. The warehouse must already exist.
    """

    def load_pending_files(*_: DataFrame | int) -> None:
        if not (pending_files := landing.pending(TRANSACTION_FEED)):
            return
        warehouse = Warehouse(spark, sink.warehouse_root)
        watermarks = read_watermarks(warehouse)
        inserted = load_transactions(
            warehouse, read_lines(spark, pending_files), watermarks
        )
        mark_unreported(
            warehouse,
            (
                row.business_date
                for row in inserted.select("business_date").distinct().collect()
            ),
        )
        warehouse.merge_small_folders(DELIVERED_TRANSACTIONS)
        save_watermarks(warehouse, watermarks)
        warehouse.publish()
        landing.archive(pending_files, archive_root)

    return sink.start_batches(
        arrivals(spark, landing), TRANSACTIONS.name, load_pending_files
    )


def start_account_upsert(source_rows: DataFrame, sink: Sink) -> StreamingQuery:
    """Start a query that upserts daily snapshot rows, arriving in any order, into ``CURRENT_ACCOUNTS``.

    Each account takes the values of its latest snapshot and is soft-deleted if it is missing from a later
    one. The merge uses only min and max aggregates, so replaying a batch is idempotent.
    """

    def process_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        combined = (
            warehouse.read(CURRENT_ACCOUNTS).drop("deleted_flg").unionByName(batch)
        )
        latest_snapshot = combined.selectExpr("max(last_seen)").scalar()
        merged = combined.groupBy("account_num").agg(
            *to_columns(
                "max_by(struct(valid_to, client, change_dt), last_seen) AS latest",
                "min(first_seen) AS first_seen",
                "max(last_seen) AS last_seen",
            )
        )
        flagged = merged.select("*", "latest.*").withColumn(
            "deleted_flg", F.col("last_seen") < latest_snapshot
        )
        warehouse.replace(CURRENT_ACCOUNTS, flagged)

    stream = source_rows.selectExpr(
        "account AS account_num",
        "valid_to",
        "client",
        f"{CHANGE_TIME} AS change_dt",
        "snapshot_dt AS first_seen",
        "snapshot_dt AS last_seen",
    )
    return sink.start(stream, [CURRENT_ACCOUNTS], process_batch)


def stream_transactions_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the landing files into the existing fact table and return the inserted rows."""
    workspace = StreamingWorkspace(spark, data_dir, work_dir)
    landing, _ = run_in_parallel(
        spark,
        lambda: workspace.landing(TRANSACTION_FEED),
        lambda: workspace.continuing(TRANSACTIONS),
    )
    query = start_transactions_ingest(
        spark, landing, workspace.locations.archive, workspace.sink
    )
    return workspace.outcome(query, DELIVERED_TRANSACTIONS).filter(
        "business_date IS NOT NULL"
    )


def stream_account_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the current state of all accounts, including soft deletes, from the stream of source rows."""
    workspace = StreamingWorkspace(spark, data_dir, work_dir)
    return workspace.outcome(
        start_account_upsert(workspace.follow(ACCOUNTS.source), workspace.sink),
        CURRENT_ACCOUNTS,
    )
