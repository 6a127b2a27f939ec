"""A store of Parquet tables that supports atomically replacing all rows of a shard.

The tables are partitioned by the load that wrote them::

    orders/load_id=<id>/        fact rows, clustered by shard; likewise load_audit and the other tables
    load_shards/load_id=<id>/   the load's shards, and the tables in which it replaces and stores their rows
    published/<id>              an empty commit marker, created once all of the above is written

Loads never modify each other's files, so loaders can run concurrently, an interrupted load has no
effect, and readers never see a partially updated shard. The file count scales with data volume, not
with the number of shards. Reads skip fully superseded loads and filter only the partially superseded
ones. Compaction rewrites the latter as revisions that keep their position in the load order.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cached_property, partial
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    lit,
    size,
)
from pyspark.sql.types import StructType

from shardmill.operators.skew import Lookup
from shardmill.operators.tables import cluster_by_shard, distinct_shards
from shardmill.schemas import SHARD, STORE_TABLES
from shardmill.session import run_concurrently
from shardmill.sources.filesystem import (
    list_names,
    read_partitions,
    remove_owned_folder,
    write_owned_folder,
)
from shardmill.sources.markers import CommitMarkers, generate_write_id, write_number
from shardmill.sources.scratch import materialize

_LOAD_SHARDS = "load_shards"
_SCHEMAS = {
    **STORE_TABLES,
    _LOAD_SHARDS: "source_shard string, replaced_in array<string>, held_in array<string>",
}
# Tags the ID of a load that overwrites the whole store, so earlier loads need not be read.
_COMPLETE_TAG = "-complete"
# Tags the ID of a load whose rows were derived from stored rows.
_DERIVED_TAG = "--derived-"
# Separates a load ID from its revision ID.
_REVISION_SEPARATOR = "."
_MAX_NAMES_IN_FILTER = 1000
_MAX_CONCURRENT_LOADS = 8


class ConcurrentLoadError(RuntimeError):
    """A job rewrote shards from their stored rows while another job loaded them. The job is safe to retry."""


def _conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select a table's columns by name and cast them to their declared types."""
    return df.select(
        [
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(_SCHEMAS[table])
        ]
    )


def _get_original_load_id(load: str) -> str:
    return load.partition(_REVISION_SEPARATOR)[0]


def _names(tables: Collection[str]) -> Column:
    return lit(list(tables)).cast("array<string>")


class Snapshot:
    """A point-in-time view of a store's tables. Loads published later are not visible."""

    def __init__(self, spark: SparkSession, root: str, loads: Sequence[str]):
        self.spark = spark
        self.root = root
        self.loads = loads

    @property
    def orders(self) -> DataFrame:
        """The fact table."""
        return self.table("orders")

    @property
    def audit(self) -> DataFrame:
        """The audit table."""
        return self.table("load_audit")

    def table(self, name: str) -> DataFrame:
        """Read a table in ``schemas.STORE_TABLES``. An unwritten table is empty but has its declared schema."""
        return self.rows_in_force(name, self.loads)

    def since(self, earlier: Snapshot) -> Snapshot:
        """Return a snapshot starting at the first load missing from ``earlier``.

        It contains all rows of the shards replaced since ``earlier``.
        """
        seen_ids = set(map(_get_original_load_id, earlier.loads))
        return Snapshot(
            self.spark,
            self.root,
            list(
                dropwhile(
                    lambda load: _get_original_load_id(load) in seen_ids, self.loads
                )
            ),
        )

    def of_shards(self, name: str, shards: Lookup) -> DataFrame:
        """Filter a table to ``shards``. For up to 1,000 shards, the filter is pushed down to skip other files."""
        shard_names = [
            row[SHARD]
            for row in shards.table.select(SHARD).take(_MAX_NAMES_IN_FILTER + 1)
        ]
        df = self.table(name)
        return (
            df.filter(col(SHARD).isin(shard_names))
            if len(shard_names) <= _MAX_NAMES_IN_FILTER
            else shards.matching(df)
        )

    def rows_in_force(self, name: str, loads: Sequence[str]) -> DataFrame:
        """Return the rows that ``loads`` wrote to a table, excluding those superseded within this snapshot."""
        has_active_shards = self.superseded_loads.get(name, {})
        df = self.scan(name, [load for load in loads if load not in has_active_shards])
        if partially_superseded := [
            load for load in loads if has_active_shards.get(load)
        ]:
            joined_df = self.superseded_shards.attach(
                self.scan(name, partially_superseded), "left"
            )
            is_superseded = array_contains("superseded_in", name).eqNullSafe(True)
            df = df.unionByName(joined_df.filter(~is_superseded).drop("superseded_in"))
        return df.drop("load_id")

    def scan(self, name: str, loads: Sequence[str]) -> DataFrame:
        """Read all rows that ``loads`` wrote to a table, including the ``load_id`` partition column."""
        return read_partitions(
            self.spark,
            f"{self.root}/{name}",
            f"{_SCHEMAS[name]}, load_id string",
            "load_id",
            loads,
        )

    @cached_property
    def superseded_loads(self) -> dict[str, dict[str, bool]]:
        """For each table, a mapping from each load with superseded shards to whether it still has active ones."""
        if len(self.loads) < 2:
            return {}
        shard_tables_df = self._fates.select(
            "load_id", "superseded_in", explode("held_in").alias("name")
        )
        is_superseded = array_contains("superseded_in", col("name"))
        status_df = shard_tables_df.groupBy("name", "load_id").agg(
            bool_or(is_superseded).alias("lost"), bool_or(~is_superseded).alias("left")
        )
        loads_by_table = {}
        for row in status_df.filter("lost").collect():
            loads_by_table.setdefault(row.name, {})[row.load_id] = row.left
        return loads_by_table

    @cached_property
    def superseded_shards(self) -> Lookup:
        """A lookup from load and shard to ``superseded_in``, the tables in which a later load replaced the shard."""
        return Lookup(
            self._fates.filter(size("superseded_in") > 0).drop("held_in"),
            "load_id",
            SHARD,
        )

    @cached_property
    def _fates(self) -> DataFrame:
        load_shards_df = self.scan(_LOAD_SHARDS, self.loads).withColumn(
            "held_in", coalesce("held_in", _names(STORE_TABLES))
        )
        later_loads_window = "PARTITION BY source_shard ORDER BY load_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        replaced_later = flatten(
            expr(f"collect_set(replaced_in) OVER ({later_loads_window})")
        )
        superseded_in = array_intersect("held_in", replaced_later).alias(
            "superseded_in"
        )
        deduplicated_df = load_shards_df.repartition(SHARD).distinct()
        return materialize(
            deduplicated_df.select("load_id", SHARD, "held_in", superseded_in)
        )


class Store:
    """A store at a location accessible to all executors. It is created on the first write.

    Tables are passed by name, as in ``store.replace(shards, orders=facts, load_audit=audit)``.
    Each call commits all of its tables atomically and returns the rows it wrote.
    Set ``clustered`` if the facts are already clustered by shard, to write them without a shuffle.
    ``on_written`` is called with the name of each table that a load has written but not yet published.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        on_written: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.root = root
        self._on_written = on_written
        self._published = CommitMarkers(spark, f"{root}/published")

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Store:
        """Open an existing store. Raise if there is none, so a mistyped path is not treated as an empty store."""
        store = cls(spark, root)
        if not store._published.complete():
            raise FileNotFoundError(f"There is no store at {root}.")
        return store

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current state of all tables."""
        loads = list(
            {
                _get_original_load_id(load): load for load in self._published.complete()
            }.values()
        )
        start = max(
            (index for index, load in enumerate(loads) if _COMPLETE_TAG in load),
            default=0,
        )
        return Snapshot(self.spark, self.root, loads[start:])

    def written_tables(self) -> list[str]:
        """List the tables that any load has written to."""
        return [
            name for name in list_names(self.spark, self.root) if name in STORE_TABLES
        ]

    def append(self, **tables: DataFrame) -> Snapshot:
        """Append rows, keeping all existing rows, including those of the same shards."""
        return self._load(tables, shards=None)

    def replace(
        self,
        shards: DataFrame,
        derived_from: Snapshot | None = None,
        clustered: bool = False,
        **tables: DataFrame | None,
    ) -> Snapshot:
        """Overwrite all rows of ``shards`` in the given tables. Pass None for a table with no new rows.

        The new rows must belong to ``shards``. Other shards and tables are unchanged. A shard with a
        non-null ``only_in``, an optional array of table names, is replaced only in those tables.

        If two loads of a shard run concurrently, only one load's rows are kept. However, rows
        ``derived_from`` a snapshot never silently overwrite a load missing from it: see ``ConcurrentLoadError``.
        """
        tables_to_write = {name: df for name, df in tables.items() if df is not None}
        return self._load(
            tables_to_write,
            shards,
            replaced_in=tables,
            derived_from=derived_from,
            clustered=clustered,
        )

    def delete(self, shards: DataFrame) -> None:
        """Delete ``shards`` from every table. Unknown and duplicate shard names are allowed."""
        self._load({}, shards, replaced_in=STORE_TABLES)

    def reset(
        self,
        shards: DataFrame | None = None,
        clustered: bool = False,
        **tables: DataFrame,
    ) -> Snapshot:
        """Overwrite the entire store with the given rows, discarding the contents of every table.

        Passing the full list of ``shards`` avoids reading it back from the written data.
        """
        return self._load(tables, shards, suffix=_COMPLETE_TAG, clustered=clustered)

    def compact(self) -> list[str]:
        """Rewrite partially superseded loads with only their active rows and return the ``obsolete_folders``.

        Subsequent reads need no join. Other loads are unchanged, and loaders and readers may run concurrently.
        """
        current = self.snapshot()
        superseded_loads = current.superseded_loads
        partially_superseded = sorted(
            {
                load
                for loads in superseded_loads.values()
                for load, is_active in loads.items()
                if is_active
            }
        )
        # Compute the superseded shards once here, so that each thread does not recompute them.
        rewrite_tasks = [
            partial(self._revise, current, current.superseded_shards, load)
            for load in partially_superseded
        ]
        run_concurrently(self.spark, *rewrite_tasks, at_once=_MAX_CONCURRENT_LOADS)
        return self.obsolete_folders(current)

    def obsolete_folders(self, earlier: Snapshot | None = None) -> list[str]:
        """List published load folders that new snapshots do not read. They can be deleted once older readers finish.

        Reuses the superseded loads cached by an ``earlier`` snapshot if only revisions were published since.
        """
        published = set(self._published.complete())
        current, folders = self.snapshot(), []
        is_unchanged = earlier and set(
            map(_get_original_load_id, earlier.loads)
        ) == set(map(_get_original_load_id, current.loads))
        superseded_loads = (earlier if is_unchanged else current).superseded_loads
        for name in (*self.written_tables(), _LOAD_SHARDS):
            has_active_shards = superseded_loads.get(name, {})
            obsolete_loads = published - {
                load for load in current.loads if has_active_shards.get(load, True)
            }
            partitions = list_names(self.spark, f"{self.root}/{name}")
            folders += [
                f"{self.root}/{name}/{part}"
                for part in partitions
                if part.removeprefix("load_id=") in obsolete_loads
            ]
        return folders

    def purge(self) -> list[str]:
        """Compact, delete the obsolete folders written by this run, and return those written by earlier runs.

        Once no obsolete folders remain, each table's folder contains exactly its active rows and can be read
        by any Parquet reader. Snapshots taken before a purge cannot be read after it.
        """
        return [
            folder
            for folder in self.compact()
            if not remove_owned_folder(self.spark, folder)
        ]

    def compact_into(self, root: str) -> Store:
        """Copy the active rows to a new store as a single load. This also merges the small files of many loads."""
        target = Store(self.spark, root)
        if target._published.complete():
            raise ValueError(f"There already is a store at {root}.")
        current = self.snapshot()
        target.reset(**{name: current.table(name) for name in self.written_tables()})
        return target

    def _load(
        self,
        tables: Mapping[str, DataFrame],
        shards: DataFrame | None,
        replaced_in: Collection[str] = (),
        derived_from: Snapshot | None = None,
        suffix: str = "",
        clustered: bool = False,
    ) -> Snapshot:
        """Write and publish a load. If ``shards`` is None, the shard names are read from the written data."""
        seen_ids = set(
            map(_get_original_load_id, (derived_from or self.snapshot()).loads)
        )
        load = (
            generate_write_id(max(map(write_number, seen_ids), default=0) + 1) + suffix
        )
        if derived_from:
            # This ID sorts before loads started after the snapshot, so they take precedence regardless of commit order.
            load = load.replace("-", _DERIVED_TAG)

        def build_load_shards(shards_df: DataFrame) -> DataFrame:
            scope = _names(STORE_TABLES)
            if "only_in" in shards_df.columns:
                scope = coalesce("only_in", scope)
            tables_by_column = {"replaced_in": replaced_in, "held_in": tables}
            return shards_df.withColumns(
                {
                    column: array_intersect(_names(names), scope)
                    for column, names in tables_by_column.items()
                }
            )

        def get_concurrent_loads() -> list[str]:
            return [
                other
                for other in self.snapshot().loads
                if _get_original_load_id(other) not in {*seen_ids, load}
            ]

        load_snapshot = Snapshot(self.spark, self.root, [load])
        try:
            self._write(
                load,
                (
                    {**tables}
                    if shards is None
                    else {**tables, _LOAD_SHARDS: build_load_shards(shards)}
                ),
                clustered,
            )
            if shards is None and tables:
                self._write(
                    load,
                    {
                        _LOAD_SHARDS: build_load_shards(
                            distinct_shards(*map(load_snapshot.table, tables))
                        )
                    },
                )
            if derived_from:
                _check_shard_conflicts(load_snapshot, get_concurrent_loads())
        except Exception:
            for name in (*tables, _LOAD_SHARDS):
                remove_owned_folder(self.spark, self._folder(name, load))
            raise
        self._published.add(load)
        # Check after publishing: of two concurrent loads that missed each other, at least one now sees the other.
        _check_shard_conflicts(
            load_snapshot,
            [
                other
                for other in get_concurrent_loads()
                if _DERIVED_TAG in max(load, other)
            ],
        )
        return load_snapshot

    def _revise(self, current: Snapshot, superseded_shards: Lookup, load: str) -> None:
        original_id, _, revision = load.partition(_REVISION_SEPARATOR)
        revised_id = f"{original_id}{_REVISION_SEPARATOR}{generate_write_id(write_number(revision or '0') + 1)}"
        has_active_shards = {
            name: loads.get(load, True)
            for name, loads in current.superseded_loads.items()
        }
        tables = {
            name: current.rows_in_force(name, [load])
            for name in self.written_tables()
            if has_active_shards.get(name, True)
            and list_names(self.spark, self._folder(name, load))
        }
        load_shards_df = superseded_shards.attach(
            current.scan(_LOAD_SHARDS, [load]), "left"
        )
        held_in = array_except(
            coalesce("held_in", _names(STORE_TABLES)),
            coalesce("superseded_in", _names([])),
        )
        self._write(
            revised_id,
            {**tables, _LOAD_SHARDS: load_shards_df.withColumn("held_in", held_in)},
            clustered=True,
        )
        self._published.add(revised_id)

    def _write(
        self, load: str, tables: Mapping[str, DataFrame], clustered: bool = False
    ) -> None:
        def write_table(name: str, df: DataFrame) -> None:
            if name == "orders" and not clustered:
                df = cluster_by_shard(df)
            write_owned_folder(df, self._folder(name, load))
            if self._on_written and name in STORE_TABLES:
                self._on_written(name)

        run_concurrently(
            self.spark,
            *[
                partial(write_table, name, _conform_to_schema(df, name))
                for name, df in tables.items()
            ],
        )

    def _folder(self, name: str, load: str) -> str:
        return f"{self.root}/{name}/load_id={load}"


def _check_shard_conflicts(snapshot: Snapshot, concurrent_loads: Sequence[str]) -> None:
    if not concurrent_loads:
        return
    conflicts_df = snapshot.scan(_LOAD_SHARDS, snapshot.loads).join(
        snapshot.scan(_LOAD_SHARDS, concurrent_loads), SHARD, "left_semi"
    )
    if (
        any(_COMPLETE_TAG in load for load in concurrent_loads)
        or not conflicts_df.isEmpty()
    ):
        raise ConcurrentLoadError(
            f"Another job changed the same shards of {snapshot.root} at the same time."
        )
