"""Working directories for jobs that persist data."""

from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.schemas import WAREHOUSE_TABLES, Table
from tillwatch.session import run_in_parallel, new_checkpoint_path
from tillwatch.sources.files import FileSystemClient
from tillwatch.sources.landing import Feed, Landing
from tillwatch.sources.restore import restore_feed
from tillwatch.sources.tables import open_tables
from tillwatch.warehouse.lifecycle import take_over
from tillwatch.warehouse.store import Warehouse


@dataclass(frozen=True)
class Locations:
    """Paths of the landing, archive, warehouse, export and quarantine directories."""

    landing: str
    archive: str
    warehouse: str
    export: str
    quarantine: str

    @classmethod
    def under(cls, root: str) -> "Locations":
        return cls(*(f"{root}/{field.name}" for field in fields(cls)))


class Workspace:
    """A job's read-only input ``tables`` and its output ``locations``.

    A job rerun with the same ``work_dir`` resumes from the state persisted there.
    """

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None):
        self.spark = spark
        self.tables = open_tables(spark, data_dir)
        self.root = FileSystemClient(spark).absolute(
            str(work_dir or new_checkpoint_path(spark, "job"))
        )
        self.locations = Locations.under(self.root)

    def store(self, *extra_tables: Table) -> Warehouse:
        """Open the output warehouse, creating the standard tables and any ``extra_tables``."""
        warehouse = Warehouse(self.spark, self.locations.warehouse)
        warehouse.create(*WAREHOUSE_TABLES, *extra_tables)
        return warehouse

    def continuing(self, *tables: Table) -> Warehouse:
        """Open the warehouse for incremental loading, bootstrapped from the input ``tables`` and their watermarks."""
        return take_over(self.spark, self.locations.warehouse, self.tables, tables)

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Atomically overwrite ``table`` with ``df`` and return the stored rows."""
        warehouse = self.store(table)
        stored_df = warehouse.replace(table, df)
        warehouse.publish()
        return stored_df

    def landing(self, *feeds: Feed) -> Landing:
        """Return the landing zone, restoring the files of any missing feeds from the raw input tables."""
        landing = Landing(self.spark, self.locations.landing)
        missing = [feed for feed in feeds if landing.folder(feed) == landing.root]
        run_in_parallel(
            self.spark,
            *(
                partial(restore_feed, self.tables.read(f.raw), f, landing.root)
                for f in missing
            ),
        )
        return landing
