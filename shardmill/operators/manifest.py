"""Build a run's shard manifest: select shards, assign loaders and add the load timestamp."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shardmill.functions.measures import timestamp_literal
from shardmill.operators.skew import add_row_number
from shardmill.schemas import SHARD

# Case-sensitive glob for shard file names.
SHARD_PATTERN = "orders_shard_*.csv"
DEFAULT_LOADERS = 3


def loader_labels(num_loaders: int) -> list[str]:
    """Return the loader labels for a run: ``w1``, ``w2`` and so on."""
    if num_loaders < 1:
        raise ValueError(f"A run needs at least one loader, not {num_loaders}.")
    return [f"w{number}" for number in range(1, num_loaders + 1)]


def select_shards(listing: DataFrame) -> DataFrame:
    """Filter a directory listing to rows whose ``source_shard`` matches ``SHARD_PATTERN``."""
    prefix, suffix = SHARD_PATTERN.split("*")
    return listing.filter(col(SHARD).startswith(prefix) & col(SHARD).endswith(suffix))


def build_shard_manifest(
    listing: DataFrame, num_loaders: int = DEFAULT_LOADERS
) -> DataFrame:
    """Select shards from a directory listing, number them by name and assign loaders round-robin.

    Adds ``shard_no`` and ``loaded_by``. Loader labels are provenance metadata only and do not affect
    how work is distributed across the cluster.
    """
    labels = lit(loader_labels(num_loaders))
    numbered_shards = add_row_number(select_shards(listing), [], [SHARD], "shard_no")
    loader_index = ((col("shard_no") - 1) % num_loaders).cast("int")
    return numbered_shards.withColumn("loaded_by", labels[loader_index])


def add_load_timestamp(shards: DataFrame, load_ts: datetime | None = None) -> DataFrame:
    """Add the same ``load_ts`` to every shard in a run, defaulting to the current UTC time."""
    return shards.withColumn(
        "load_ts", timestamp_literal(load_ts or datetime.now(timezone.utc))
    )
