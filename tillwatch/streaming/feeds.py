"""Read tables as file streams and write their micro-batches to the warehouse exactly once."""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.plans.workspace import Workspace
from tillwatch.schemas import Table
from tillwatch.session import union_all
from tillwatch.sources.files import FileSystemClient
from tillwatch.warehouse.store import Warehouse

# By default, the file source skips files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"
# Maximum micro-batch size when processing a backlog.
BYTES_PER_BATCH = 256 * 2**30

_FILE_SYSTEM_ROOT = re.compile("[^:]+:(//[^/]*)?/")


def read_table_stream(
    spark: SparkSession,
    paths: Sequence[str],
    table: Table,
    files_per_batch: int | None = None,
    max_file_age: str = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Stream the Parquet files at ``paths``, including new files that appear in those directories.

    Paths on the same file system are combined into one source. A query restarted with additional
    paths, such as those from a daily load, therefore resumes from its checkpoint and reads only new files.

    Spark tracks the name of every file within ``max_file_age`` of the newest, and skips older ones.
    Set it (e.g. to ``30d``) only if files are guaranteed to arrive with a recent modification time.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    reader = spark.readStream.schema(table.ddl).options(
        maxFileAge=max_file_age, **rate_limit
    )
    paths_by_root = defaultdict(list)
    for path in map(FileSystemClient(spark).absolute, paths):
        root = _FILE_SYSTEM_ROOT.match(path)[0]
        paths_by_root[root].append(path.removeprefix(root))
    return union_all(
        reader.parquet(f"{root}{{{','.join(subpaths)}}}")
        for root, subpaths in sorted(paths_by_root.items())
    )


@dataclass(frozen=True)
class Sink:
    """A warehouse sink that triggers every ``interval`` or, if unset, processes all available data and stops.

    Concurrent queries need separate warehouses, because only one writer can publish at a time.
    """

    warehouse_root: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        tables: Sequence[Table],
        process_batch: Callable[[Warehouse, DataFrame], None],
    ) -> StreamingQuery:
        """Start a query that merges each micro-batch into ``tables`` and publishes the result atomically.

        Spark replays an unfinished batch after a restart, so ``process_batch``, which performs the merge,
        must be idempotent. The checkpoint is named after the first table.
        """

        def merge_batch(batch_df: DataFrame, _: int) -> None:
            warehouse = Warehouse(stream_df.sparkSession, self.warehouse_root)
            warehouse.create(*tables)
            process_batch(warehouse, batch_df)
            for table in tables:
                warehouse.merge_small_folders(table)
            warehouse.publish()

        return self.start_batches(stream_df, tables[0].name, merge_batch)

    def start_batches(
        self, stream_df: DataFrame, name: str, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.warehouse_root}/_streams/{name}"
        )
        return (
            writer.outputMode("update").trigger(**trigger).foreachBatch(handler).start()
        )


class StreamingWorkspace(Workspace):
    """A workspace that reads its input tables as streams until all available data is processed."""

    @property
    def sink(self) -> Sink:
        return Sink(self.locations.warehouse)

    def follow(self, table: Table) -> DataFrame:
        """Stream the table's currently published files, using a placeholder path if it has none."""
        return read_table_stream(
            self.spark,
            self.tables.paths(table) or [f"{self.tables.root}/{table.name}/none"],
            table,
        )

    def outcome(self, query: StreamingQuery, table: Table) -> DataFrame:
        query.awaitTermination()
        return self.store(table).read(table)
