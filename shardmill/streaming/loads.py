"""Load complete shards into a store as they arrive. Replacing a shard is idempotent, so restarts are safe."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shardmill.jobs.corrections import reload_copies
from shardmill.jobs.loading import Scanner, load_listed_files
from shardmill.operators.csv_records import scan_csv
from shardmill.operators.manifest import SHARD_PATTERN, select_shards
from shardmill.schemas import OUTCOMES_DDL, SHARD
from shardmill.sources.batch_tables import BatchTable
from shardmill.sources.store import Store
from shardmill.sources.text_files import list_folder, watch_files
from shardmill.streaming.base import StreamJob


class FolderLoader(StreamJob):
    """Loads each CSV shard that arrives in the ``inbox`` folder into a store once.

    Bad files do not fail the stream. A file that is empty, has an invalid header, or is deleted or truncated
    during the load is recorded as failed in ``outcomes`` and can be retried with ``loading.retry_failed``.
    """

    def __init__(
        self,
        store: Store,
        folder: str,
        inbox: str,
        loader: str = "stream",
        scanner: Scanner = scan_csv,
    ):
        super().__init__(store.spark, folder)
        self.store = store
        self.inbox = inbox
        self.loader = loader
        self.scanner = scanner
        self.outcomes = BatchTable(store.spark, f"{folder}/outcomes", OUTCOMES_DDL)

    def arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        """Return the stream of incoming shard files to use as this job's input."""
        return watch_files(self.spark, self.inbox, SHARD_PATTERN, files_per_batch)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A zero-byte file triggers a batch, but Spark emits no row for it.
        empty_files_df = (
            select_shards(list_folder(self.spark, self.inbox))
            .filter("size = 0")
            .select(*batch_df.columns)
        )
        if not empty_files_df.isEmpty():
            batch_df = empty_files_df.join(
                self.outcomes.read(), SHARD, "left_anti"
            ).unionByName(batch_df)
        self.outcomes.write(
            load_listed_files(
                self.store, self.loader, batch_df.distinct(), scanner=self.scanner
            ),
            batch_id,
        )


class ResendLoader(StreamJob):
    """Applies a stream of shard resend notifications to a store. An older copy never overwrites a newer one.

    ``resent`` is called for every batch and returns the current raw records of the resent copies. A
    copy's records must be available before its notification is sent.
    """

    def __init__(self, store: Store, folder: str, resent: Callable[[], DataFrame]):
        super().__init__(store.spark, folder)
        self.store = store
        self.resent = resent

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        reload_copies(self.store, batch_df, self.resent())
