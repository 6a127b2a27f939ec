"""Read a dataset: a folder of Parquet tables holding a snapshot of a landing area and a store.

Running jobs over a dataset shows what they would do without modifying a live store. The table
schemas are defined in ``schemas.DATASET_TABLES``. Datasets are read-only.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from shardmill.operators.tables import distinct_shards
from shardmill.schemas import DATASET_TABLES
from shardmill.session import run_concurrently
from shardmill.sources.filesystem import escape_glob_path
from shardmill.sources.line_archive import restore_files
from shardmill.sources.scratch import create_scratch_folder
from shardmill.sources.store import Store
from shardmill.sources.text_files import list_folder

REPLAY_BATCHES = 3


class Dataset:
    """Reads a dataset's tables and stages them as input files and stores for jobs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(DATASET_TABLES[name]).parquet(
            escape_glob_path(self._path(name))
        )

    @property
    def records(self) -> DataFrame:
        """The raw records from the landing folder, split into fields but not cleaned."""
        return self.table("raw_orders")

    @property
    def copies(self) -> DataFrame:
        """The metadata for resends, which are corrected versions of shards."""
        return self.table("shard_resends")

    @property
    def resent(self) -> DataFrame:
        """The raw records from resent shards."""
        return self.table("resent_orders")

    @property
    def listing(self) -> DataFrame:
        """The landing folder's file listing, including non-shard files."""
        return self.table("shard_files")

    @property
    def orders(self) -> DataFrame:
        """The fact table written by previous runs."""
        return self.table("stored_orders")

    @property
    def audit(self) -> DataFrame:
        """The audit table written by previous runs."""
        return self.table("stored_audit")

    def empty_store(self) -> Store:
        """Create an empty store in the scratch folder."""
        return Store(self.spark, create_scratch_folder(self.spark, "store"))

    def working_store(self) -> Store:
        """Create a store in the scratch folder, seeded with the dataset's fact and audit rows."""
        store = self.empty_store()
        orders_df, audit_df = self.orders, self.audit
        store.reset(
            distinct_shards(orders_df, audit_df), orders=orders_df, load_audit=audit_df
        )
        return store

    def csv_folder(self) -> str:
        """Restore the archived CSV files to a new folder under their original names, and return its path."""
        folder = create_scratch_folder(self.spark, "csv")
        restore_files(self.table("csv_lines"), folder)
        return folder

    def csv_files(self) -> DataFrame:
        """Return the file listing of a new ``csv_folder``."""
        return list_folder(self.spark, self.csv_folder())

    def csv_folder_and_store(self) -> tuple[str, Store]:
        """Concurrently create a source ``csv_folder`` and a target ``working_store``."""
        folder, store = run_concurrently(
            self.spark, self.csv_folder, self.working_store
        )
        return folder, store

    def stream(self, name: str, num_batches: int = REPLAY_BATCHES) -> DataFrame:
        """Replay a table as a file stream over approximately ``num_batches`` micro-batches."""
        df = self.table(name)
        folder = f"{create_scratch_folder(self.spark, 'replay')}/{name}"
        rows_per_file = math.ceil(
            df.count() / num_batches / self.spark.sparkContext.defaultParallelism
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        num_files = (
            self.spark.read.schema(df.schema)
            .parquet(folder)
            .select("_metadata.file_name")
            .distinct()
            .count()
        )
        reader = self.spark.readStream.schema(df.schema)
        return reader.option(
            "maxFilesPerTrigger", max(1, math.ceil(num_files / num_batches))
        ).parquet(folder)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
