"""Load and correction plans, each run against an isolated store seeded from the dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnull,
    least,
    lit,
    posexplode,
    zeroifnull,
)

from shardmill.functions.measures import orders_and_revenue
from shardmill.jobs import corrections, loading, selective
from shardmill.jobs.etl import run_etl
from shardmill.jobs.star_schema import DIMENSIONS, StarSchema
from shardmill.operators import accounting, manifest
from shardmill.operators.integrity import shard_totals, shard_versions
from shardmill.operators.label_typos import label_typo_map
from shardmill.operators.reports import report_cells
from shardmill.operators.tables import union_by_name
from shardmill.schemas import AUDIT_COUNTS, SHARD, STORE_TABLES
from shardmill.sources.dataset import Dataset
from shardmill.sources.filesystem import escape_glob_path
from shardmill.sources.scratch import materialize, create_scratch_folder
from shardmill.sources.store import Snapshot, Store
from shardmill.sources.text_files import list_folder

# Use a fixed load timestamp so that results are reproducible and comparable across runs.
RUN_TIME = datetime(2026, 4, 1)


def landing_shards(
    dataset: Dataset, loaders: int = manifest.DEFAULT_LOADERS
) -> DataFrame:
    """Return the landing folder's shard manifest with loader assignments and the load timestamp."""
    return manifest.add_load_timestamp(
        manifest.build_shard_manifest(dataset.listing, loaders), RUN_TIME
    )


def _store_totals(snapshot: Snapshot) -> DataFrame:
    return shard_totals(snapshot.orders, snapshot.audit).withColumnRenamed(
        "audit_loader", "loaded_by"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing shards, numbered in name order and assigned round-robin to three loaders."""
    return landing_shards(Dataset(spark, data_dir)).select(
        SHARD, "shard_no", "loaded_by"
    )


def etl_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV folder and return all seven reports, unpivoted to one row per cell."""
    csv_dir, store = Dataset(spark, data_dir).csv_folder_and_store()
    return report_cells(run_etl(spark, csv_dir, store.root, load_ts=RUN_TIME).reports)


def load_all_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV folder and return the fact table."""
    csv_dir, store = Dataset(spark, data_dir).csv_folder_and_store()
    loading.load_folder(store, csv_dir, load_ts=RUN_TIME)
    return store.snapshot().orders


def load_isolating_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every CSV file as loader ``manual`` and return each file's outcome and stored row count."""
    csv_dir, store = Dataset(spark, data_dir).csv_folder_and_store()
    outcomes = loading.load_listed_files(
        store, "manual", list_folder(spark, csv_dir), RUN_TIME
    )
    stored_counts = store.snapshot().orders.groupBy(SHARD).count()
    return outcomes.join(stored_counts, SHARD, "left").select(
        SHARD,
        "loaded_by",
        "status",
        *AUDIT_COUNTS,
        zeroifnull("count").alias("stored_rows"),
        "error",
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discard the store, rebuild it from the CSV folder and return per-shard fact and audit totals."""
    csv_dir, store = Dataset(spark, data_dir).csv_folder_and_store()
    loading.load_folder(store, csv_dir, fresh=True, load_ts=RUN_TIME)
    return _store_totals(store.snapshot()).select(
        SHARD, "loaded_by", *AUDIT_COUNTS, "orders", "revenue"
    )


def loader_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV folder into an empty store and count attempted shards and loaded rows per loader."""
    dataset = Dataset(spark, data_dir)
    return accounting.loader_totals(
        loading.load_folder(
            dataset.empty_store(), dataset.csv_folder(), load_ts=RUN_TIME
        )
    )


def replace_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite shards with the landing folder's records and return the fact table."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store()
    loading.load_records(store, dataset.records, landing_shards(dataset))
    return store.snapshot().orders


def upsert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed audit counts for the landing shards and return the audit table."""
    dataset = Dataset(spark, data_dir)
    store = dataset.empty_store()
    store.reset(load_audit=dataset.audit)
    selective.upsert_audit(store, dataset.records, landing_shards(dataset))
    return store.snapshot().audit


def rerun_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an empty store with two loaders, rerun with six and compare per-shard order counts."""
    dataset = Dataset(spark, data_dir)
    store = dataset.empty_store()
    loading.load_records(store, dataset.records, landing_shards(dataset, loaders=2))
    first_run_counts = store.snapshot().orders.groupBy(SHARD).count()
    loading.load_records(store, dataset.records, landing_shards(dataset, loaders=6))
    first_orders = zeroifnull("count").alias("first_orders")
    comparison = _store_totals(store.snapshot()).join(first_run_counts, SHARD, "left")
    return comparison.select(
        SHARD, "loaded_by", first_orders, "orders", "revenue", "audit_rows"
    )


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted load and return each shard's action (loaded or skipped) and totals."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store()
    actions = selective.resume_load(store, dataset.records, landing_shards(dataset))
    summary = actions.join(_store_totals(store.snapshot()), SHARD)
    return summary.select(
        SHARD, "action", "loaded_by", "rows_loaded", "orders", "revenue"
    )


def append_new_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only new shards and return totals for every stored shard with an ``appended`` flag."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store()
    new_shards = selective.append_new_shards(
        store, dataset.records, landing_shards(dataset)
    )
    summary = _store_totals(store.snapshot()).join(
        new_shards.select(SHARD, lit(True).alias("appended")), SHARD, "left"
    )
    return summary.fillna(False).select(
        SHARD, "appended", "orders", "revenue", "audit_rows"
    )


def quality_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only shards that meet the retention threshold; return each check result and stored row count."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store()
    quality_results = selective.gated_load(
        store, dataset.records, landing_shards(dataset)
    )
    stored_counts = (
        store.snapshot().orders.groupBy(SHARD).agg(count("*").alias("stored_rows"))
    )
    return quality_results.join(stored_counts, SHARD, "left").fillna(0)


def concurrent_shard_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three concurrent loaders against one store and return per-shard fact and audit totals."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store()
    loading.load_concurrently(store, dataset.records, dataset.listing, load_ts=RUN_TIME)
    loaded_by = least("fact_loader", "loaded_by").alias("loaded_by")
    return _store_totals(store.snapshot()).select(
        SHARD, loaded_by, "orders", "revenue", "audit_rows", "rows_loaded"
    )


def report_during_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on the store during each of three sequential loads, and once after the last.

    Returns one row per report and shard. Each mid-load report runs after its loader writes the fact files
    but before the load commits. In both tables, shards from earlier loaders are entirely ``new`` and all
    others are entirely ``old``. A shard with rows from both versions would be reported as ``mixed``.
    """
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store()
    shards = materialize(landing_shards(dataset))
    reports = []

    def capture_report(table: str = "orders") -> None:
        if table == "orders":
            snapshot = store.snapshot()
            reports.append(
                materialize(shard_versions(snapshot.orders, snapshot.audit, RUN_TIME))
            )

    instrumented_store = Store(spark, store.root, on_written=capture_report)
    for loader in manifest.loader_labels(manifest.DEFAULT_LOADERS):
        loading.load_records(
            instrumented_store,
            dataset.records,
            shards.filter(col("loaded_by") == loader),
        )
    capture_report()
    return union_by_name(
        *[
            df.select(lit(report_no).alias("report_no"), "*")
            for report_no, df in enumerate(reports, 1)
        ]
    )


def reload_corrected_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each resent shard with its latest version and return the fact table."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store()
    corrections.reload_copies(store, dataset.copies, dataset.resent)
    return store.snapshot().orders


def merge_orders_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert resent orders by shard and order ID and return the fact table."""
    dataset = Dataset(spark, data_dir)
    store = dataset.empty_store()
    store.reset(orders=dataset.orders)
    corrections.merge_patches(store, dataset.copies, dataset.resent)
    return store.snapshot().orders


def delete_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete recalled shards and return the deleted and remaining row counts per shard."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store()
    deleted_counts = corrections.recall_shards(store, dataset.table("shard_recalls"))
    return deleted_counts.join(_store_totals(store.snapshot()), SHARD, "full").select(
        SHARD,
        col("orders_removed").isNotNull().alias("recalled"),
        zeroifnull("orders_removed").alias("orders_removed"),
        zeroifnull("orders").alias("orders_left"),
        zeroifnull("audit_rows").alias("audit_rows_left"),
    )


def repair_doubled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate shards stored twice and return per-shard removal counts, totals and repair ``status``."""
    store = Dataset(spark, data_dir).working_store()
    repair_results = corrections.repair_duplicated_shards(store)
    return (
        _store_totals(store.snapshot())
        .join(repair_results, SHARD, "left")
        .select(
            SHARD,
            col("orders_removed").isNotNull().alias("repaired"),
            zeroifnull("orders_removed").alias("orders_removed"),
            "orders",
            "revenue",
            "audit_rows",
            "rows_loaded",
            "status",
        )
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload resent shards, delete recalled shards, compact in place and return per-shard totals."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store()
    corrections.reload_copies(store, dataset.copies, dataset.resent)
    store.delete(dataset.table("shard_recalls"))
    store.compact()
    return _store_totals(store.snapshot()).select(
        SHARD, "orders", "revenue", "audit_rows", "rows_loaded"
    )


def purge_superseded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge after each stage (load, reload, recall, full refresh) and return on-disk totals per stage and shard.

    The files are read as plain Parquet, bypassing the store, as an external tool would read them.
    """
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store()
    shards = materialize(landing_shards(dataset))

    def read_table_files(table: str) -> DataFrame:
        reader = spark.read.schema(STORE_TABLES[table])
        return reader.parquet(
            escape_glob_path(f"{store.root}/{table}"), recursiveFileLookup=True
        )

    stage_totals = []
    with loading.prepare_records(dataset.records, shards) as prepared:
        stages = {
            "load": lambda: loading.load_records(
                store, dataset.records, shards, prepared=prepared
            ),
            "reload": lambda: corrections.reload_copies(
                store, dataset.copies, dataset.resent
            ),
            "recall": lambda: store.delete(dataset.table("shard_recalls")),
            "fresh": lambda: loading.load_records(
                store, dataset.records, shards, fresh=True, prepared=prepared
            ),
        }
        for stage, run_stage in stages.items():
            run_stage()
            store.purge()
            totals = shard_totals(
                read_table_files("orders"), read_table_files("load_audit")
            ).withColumn("stage", lit(stage))
            stage_totals.append(
                materialize(totals.withColumnRenamed("last_fact_ts", "last_load_ts"))
            )
    return union_by_name(*stage_totals).select(
        "stage", SHARD, "orders", "revenue", "audit_rows", "rows_loaded", "last_load_ts"
    )


def backfill_label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct region and category typos detected in the raw records and return the fact table."""
    dataset = Dataset(spark, data_dir)
    store = dataset.empty_store()
    store.reset(orders=dataset.orders)
    corrections.correct_labels(store, label_typo_map(dataset.records))
    return store.snapshot().orders


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema, load the landing folder, republish and return dimension member keys and totals."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store()
    star_schema = StarSchema(spark, create_scratch_folder(spark, "star"))
    initial_snapshot = store.snapshot()
    star_schema.publish(initial_snapshot.orders)
    initial_members = star_schema.members().toDF(
        "first_member", "first_key", "first_no"
    )
    loaded_shards = loading.load_records(
        store, dataset.records, landing_shards(dataset)
    )
    star_schema.publish(store.snapshot().since(initial_snapshot).orders, loaded_shards)

    fact_keys = posexplode(array(*[f"{name}_key" for name in DIMENSIONS])).alias(
        "dimension_no", "member_key"
    )
    join_keys = ["member_key", "dimension_no"]
    totals = (
        star_schema.facts()
        .select(fact_keys, "revenue")
        .groupBy(*join_keys)
        .agg(*orders_and_revenue())
    )
    join_condition = [
        col("member").eqNullSafe(col("first_member")),
        col("dimension_no") == col("first_no"),
    ]
    members = (
        star_schema.members()
        .join(initial_members, join_condition, "left")
        .join(totals, join_keys, "left")
    )
    enriched_members = members.fillna(0, ["orders", "revenue"]).withColumns(
        {
            "dimension": lit(list(DIMENSIONS))[col("dimension_no")],
            "added": isnull("first_key"),
        }
    )
    return enriched_members.select(
        "dimension", "member", "member_key", "first_key", "added", "orders", "revenue"
    )
