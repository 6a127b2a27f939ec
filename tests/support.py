"""Helpers that build small tables and compare results."""

import gzip
import os
import uuid
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardmill.operators.skew import BROADCAST_BYTES_SETTING, PIECE_ROWS_SETTING
from shardmill.schemas import DATASET_TABLES, FACTS_DDL, ORDER_FIELDS, RAW_RECORDS_DDL
from shardmill.sources.dataset import Dataset

HEADER = ",".join(ORDER_FIELDS)
RUN_TIME = datetime(2026, 4, 1)
# Force small tables through the large-data code paths: disable broadcasts and split hot keys.
LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES_SETTING: 0,
    PIECE_ROWS_SETTING: 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def get_sample_dataset_path(scale: str) -> str:
    """Return the sample dataset directory for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def arrow_table(schema: str, rows) -> pa.Table:
    """Create an Arrow table from tuples or dicts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            (
                row
                if isinstance(row, dict)
                else dict(zip(arrow_schema.names, row, strict=True))
            )
            for row in rows
        ],
        arrow_schema,
    )


def table(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def record(order_id="A", **changes) -> dict:
    """Build a raw record from valid defaults, overridden by ``changes``."""
    fields = dict(
        zip(
            ORDER_FIELDS,
            (order_id, "2025-01-02", "north", "toys", "C1", "1", "10.00", "USD"),
        )
    )
    return {"source_shard": "orders_shard_1.csv", **fields, **changes}


def records(spark, rows) -> DataFrame:
    """Create a DataFrame of raw records, assigning row numbers in input order."""
    return table(
        spark,
        RAW_RECORDS_DDL,
        [{"row_no": row_no, **row} for row_no, row in enumerate(rows, 1)],
    )


def fact(order_id="A", **changes) -> dict:
    """Build a fact row from defaults, overridden by ``changes``, and compute its revenue."""
    fields = dict(
        zip(
            ORDER_FIELDS,
            (order_id, date(2025, 1, 2), "NORTH", "toys", "C1", 1, 10.0, "USD"),
        )
    )
    provenance = {
        "source_shard": "orders_shard_1.csv",
        "loaded_by": "w1",
        "load_ts": datetime(2025, 2, 1),
    }
    row = {**fields, **provenance, **changes}
    return {**row, "revenue": row["quantity"] * row["unit_price"]}


def facts(spark, rows) -> DataFrame:
    """Create a DataFrame with the fact table schema."""
    return table(spark, FACTS_DDL, rows)


def read_sample_table(spark, table_name: str, scale: str = "sf0.01") -> DataFrame:
    """Read a table from a sample dataset."""
    return Dataset(spark, get_sample_dataset_path(scale)).table(table_name)


def read_dataset_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table from a dataset directory without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def create_manifest(
    spark, *shards: str, loader: str = "w1", load_ts: datetime = RUN_TIME
) -> DataFrame:
    """Create a manifest for the given shards."""
    rows = [(shard, loader, load_ts) for shard in shards]
    return table(
        spark, "source_shard string, loaded_by string, load_ts timestamp_ntz", rows
    )


@contextmanager
def settings(spark, overrides: dict):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_csv(
    directory: Path, file_name: str, *lines: str, header: str = HEADER
) -> str:
    """Write a CSV file and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    (directory / file_name).write_text(
        "".join(f"{line}\n" for line in (header, *lines)), encoding="utf-8"
    )
    return str(directory / file_name)


def write_truncated_csv(
    directory: Path, file_name: str, line_suffix: str, num_lines: int = 100_000
) -> str:
    """Write a deliberately corrupt gzipped CSV file, truncated to half its size, and return its path."""
    compressed = gzip.compress(
        "\n".join([HEADER, *[f"{i}{line_suffix}" for i in range(num_lines)]]).encode(),
        1,
    )
    (directory / file_name).write_bytes(compressed[: len(compressed) // 2])
    return str(directory / file_name)


def count_scanned_rows(rows: DataFrame) -> int:
    """Collect ``rows`` and return the total number of rows output by the Parquet scans in its plan."""
    rows.collect()
    stack = [rows._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName().startswith("Scan parquet"):
            total += node.metrics().apply("numOutputRows").value()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of each Spark stage completed in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stage_infos = filter(None, map(tracker.getStageInfo, sorted(stage_ids)))
    stages += [
        status_store.lastStageAttempt(stage.stageId)
        for stage in stage_infos
        if stage.numCompletedTasks
    ]


def assert_survives_lost_shuffle_files(rows: DataFrame) -> None:
    """Simulate executor loss by removing every other map output, and assert ``rows`` recomputes to the same result."""
    expected = sorted(rows.collect(), key=repr)
    spark_env = rows.sparkSession._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    status_iter = tracker.shuffleStatuses().valuesIterator()
    shuffles = []
    while status_iter.hasNext():
        shuffles.append(status_iter.next())
    for shuffle in shuffles:
        for map_index in range(0, len(shuffle.mapStatuses()), 2):
            shuffle.removeMapOutput(map_index, shuffle_server_id)
    tracker.incrementEpoch()

    remaining_outputs = sum(shuffle.numAvailableMapOutputs() for shuffle in shuffles)
    assert sorted(rows.collect(), key=repr) == expected
    assert (
        sum(shuffle.numAvailableMapOutputs() for shuffle in shuffles)
        > remaining_outputs
    ), "Nothing had to be computed again."


def run_reference_sql(data_dir: str, statement: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in a dataset directory."""
    with duckdb.connect() as connection:
        for name in DATASET_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def _sort_deterministically(rows: pa.Table) -> pa.Table:
    """Sort by all columns, with floating-point columns last so that rounding errors do not determine the order."""
    fields = sorted(rows.schema, key=lambda field: pa.types.is_floating(field.type))
    return rows.sort_by([(field.name, "ascending") for field in fields])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = df.select(*(columns or df.columns)).toArrow()
    return list(
        zip(
            *rows.sort_by([(name, "ascending") for name in rows.column_names])
            .to_pydict()
            .values()
        )
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that a result equals a DataFrame, an Arrow table or a list of tuples, ignoring row order.

    Column names and types must match. Floating-point values are compared with a small tolerance.
    """
    if isinstance(expected, list):
        expected = arrow_table(actual.schema.toDDL().replace(" NOT NULL", ""), expected)
    actual, expected = (
        _sort_deterministically(rows.toArrow() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )
