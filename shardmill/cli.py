"""The command line: ``python -m shardmill COMMAND ...``, also under spark-submit."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shardmill.jobs.catalog import ANALYSES, INSPECTIONS, inspect_folder
from shardmill.jobs.corrections import (
    correct_labels,
    recall_shards,
    repair_duplicated_shards,
)
from shardmill.jobs.etl import report_on, run_etl, run_sql
from shardmill.jobs.export import export_shards
from shardmill.jobs.loading import (
    build_folder_manifest,
    load_files,
    load_folder,
    retry_failed,
)
from shardmill.jobs.publishing import publish, publish_by_month, published_path
from shardmill.jobs.selective import (
    MIN_RETENTION_PERCENT,
    gated_load,
    unfinished_shards,
    unknown_shards,
)
from shardmill.jobs.star_schema import StarSchema
from shardmill.operators.accounting import loader_totals
from shardmill.operators.csv_records import scan_any_dialect, scan_csv
from shardmill.operators.integrity import audit_reconciliation
from shardmill.operators.manifest import DEFAULT_LOADERS, SHARD_PATTERN
from shardmill.operators.reports import load_progress
from shardmill.operators.resends import compute_change_set
from shardmill.schemas import SHARD
from shardmill.session import build_session
from shardmill.sources.filesystem import escape_glob_path
from shardmill.sources.scratch import materialize
from shardmill.sources.store import Store
from shardmill.sources.text_files import create_shard_names_table
from shardmill.streaming.loads import FolderLoader

# The exit status for a wrong argument, location or query, as in argparse. Any other error gives Python's 1.
WRONG_USAGE = 2
# The exit status when a shard failed or a check found something. The command itself still ran to its end.
NEEDS_ATTENTION = 3

_PATH_ARGUMENTS = {
    "store": "the store's folder; the first load creates it",
    "folder": f"the folder with the {SHARD_PATTERN} files",
}


def _show(tables: Mapping[str, DataFrame], options: Namespace) -> int:
    for title, rows in tables.items():
        print(title.replace("_", " ").capitalize())
        rows.show(options.rows, truncate=80)
    return 0


def _output_tables(tables: Mapping[str, DataFrame], options: Namespace) -> int:
    """Print the first rows of each table, or with ``--output`` publish all of them."""
    if not options.output:
        return _show(tables, options)
    for name, rows in tables.items():
        publish(rows, options.output, name)
        print(published_path(rows.sparkSession, options.output, name))
    return 0


def _exit_code_for_issues(rows: DataFrame) -> int:
    return 0 if rows.isEmpty() else NEEDS_ATTENTION


def _show_outcomes(outcomes: DataFrame, options: Namespace) -> int:
    failures_first = outcomes.orderBy("status", SHARD)
    _output_tables(
        {
            "shards": failures_first,
            "loaders": loader_totals(outcomes).orderBy("loaded_by"),
        },
        options,
    )
    return _exit_code_for_issues(outcomes.filter(col("status") == "failed"))


def _run(spark: SparkSession, options: Namespace) -> int:
    """Load the shards in a folder, then print the reports."""
    run = run_etl(
        spark,
        options.folder,
        options.store,
        options.loaders,
        options.fresh,
        scanner=options.scanner,
    )
    status = _show_outcomes(run.outcomes, options)
    _output_tables(run.reports, options)
    return status


def _load(spark: SparkSession, options: Namespace) -> int:
    """Load the given files under one loader label. Several such loads may run at once."""
    outcomes = load_files(
        Store(spark, options.store),
        options.loader,
        options.files,
        scanner=options.scanner,
    )
    return _show_outcomes(outcomes, options)


def _resume(spark: SparkSession, options: Namespace) -> int:
    """Load only the shards that are new, changed or half written. The other files are not opened."""
    store = Store(spark, options.store)
    only = partial(
        unknown_shards if options.new_only else unfinished_shards, store.snapshot()
    )
    outcomes = load_folder(
        store, options.folder, options.loaders, scanner=options.scanner, only=only
    )
    return _show_outcomes(outcomes, options)


def _retry(spark: SparkSession, options: Namespace) -> int:
    """Load again the shards whose latest attempt failed."""
    return _show_outcomes(
        retry_failed(Store.existing(spark, options.store), scanner=options.scanner),
        options,
    )


def _outcomes(spark: SparkSession, options: Namespace) -> int:
    """List the latest outcome of every shard, failures first."""
    return _show_outcomes(
        Store.existing(spark, options.store).snapshot().table("load_outcomes"), options
    )


def _gate(spark: SparkSession, options: Namespace) -> int:
    """Load the shards that keep enough of their records, and hold back the others."""
    scan = options.scanner(
        build_folder_manifest(spark, options.folder, options.loaders)
    )
    verdicts = gated_load(
        Store(spark, options.store), scan.rows, scan.files, options.min_kept
    )
    _output_tables({"shards": verdicts.orderBy("status", SHARD)}, options)
    return _exit_code_for_issues(verdicts.filter(col("status") == "held"))


def _watch(spark: SparkSession, options: Namespace) -> int:
    """Load the shards that arrive in a folder, each once, continuing where the last watch stopped."""
    loader = FolderLoader(
        Store(spark, options.store),
        options.progress,
        options.folder,
        scanner=options.scanner,
    )
    loader.start(loader.arrivals(), options.every).awaitTermination()
    return _show_outcomes(loader.outcomes.read(), options)


def _preview(spark: SparkSession, options: Namespace) -> int:
    """List the orders that loading a folder would insert, update and delete."""
    scan = options.scanner(build_folder_manifest(spark, options.folder))
    stored = Store.existing(spark, options.store).snapshot().orders
    return _output_tables(
        {"changes": compute_change_set(stored, scan.records, scan.usable_files)},
        options,
    )


def _inspect(spark: SparkSession, options: Namespace) -> int:
    """Examine the shards in a folder without loading them."""
    return _output_tables(
        {options.name: inspect_folder(spark, options.folder, options.name)}, options
    )


def _report(spark: SparkSession, options: Namespace) -> int:
    """Produce the seven reports."""
    return _output_tables(
        report_on(Store.existing(spark, options.store).snapshot()), options
    )


def _analyze(spark: SparkSession, options: Namespace) -> int:
    """Run one analysis of the stored orders."""
    orders = Store.existing(spark, options.store).snapshot().orders
    return _output_tables({options.name: ANALYSES[options.name](orders)}, options)


def _sql(spark: SparkSession, options: Namespace) -> int:
    """Answer a Spark SQL statement over the tables orders and load_audit."""
    current = Store.existing(spark, options.store).snapshot()
    return _output_tables(
        {"result": run_sql(current, options.statement, options.values)}, options
    )


def _progress(spark: SparkSession, options: Namespace) -> int:
    """Print how many orders and shards are loaded so far."""
    current = Store.existing(spark, options.store).snapshot()
    return _show({"progress": load_progress(current.orders, current.audit)}, options)


def _check(spark: SparkSession, options: Namespace) -> int:
    """List the shards whose facts and audit disagree."""
    store = Store.existing(spark, options.store)
    if options.repair:
        _output_tables(
            {"repaired": repair_duplicated_shards(store).orderBy(SHARD)}, options
        )
    current = store.snapshot()
    findings = materialize(
        audit_reconciliation(current.orders, current.audit).filter(
            col("status") != "ok"
        )
    )
    _output_tables({"findings": findings.orderBy(SHARD)}, options)
    return _exit_code_for_issues(findings)


def _recall(spark: SparkSession, options: Namespace) -> int:
    """Take shards out of the store."""
    recalled = recall_shards(
        Store.existing(spark, options.store),
        create_shard_names_table(spark, options.shards),
    )
    return _output_tables({"recalled": recalled.orderBy(SHARD)}, options)


def _relabel(spark: SparkSession, options: Namespace) -> int:
    """Correct regions and categories in the stored orders, by a table such as that of inspect label_typo_map."""
    corrections = spark.read.parquet(escape_glob_path(options.corrections))
    corrected = correct_labels(Store.existing(spark, options.store), corrections)
    return _output_tables({"corrected": corrected.orderBy(SHARD)}, options)


def _export(spark: SparkSession, options: Namespace) -> int:
    """Write the stored orders as one CSV file per shard."""
    print(
        export_shards(
            Store.existing(spark, options.store).snapshot().orders, options.target
        ),
        "files written",
    )
    return 0


def _star(spark: SparkSession, options: Namespace) -> int:
    """Publish the stored orders as facts and dimensions, keeping the keys of earlier publications."""
    StarSchema(spark, options.target).publish(
        Store.existing(spark, options.store).snapshot().orders
    )
    print(published_path(spark, options.target, "fact_orders"))
    return 0


def _publish(spark: SparkSession, options: Namespace) -> int:
    """Publish the stored orders as plain Parquet with one folder per month, and print where."""
    publish_by_month(
        Store.existing(spark, options.store).snapshot().orders, options.target
    )
    print(published_path(spark, options.target, "orders_by_month"))
    return 0


def _compact(spark: SparkSession, options: Namespace) -> int:
    """Rewrite the loads that hold superseded rows, and print the folders that can then be removed."""
    store = Store.existing(spark, options.store)
    if options.into:
        copied = store.compact_into(options.into).snapshot()
        return _show({"copied": load_progress(copied.orders, copied.audit)}, options)
    print(*store.compact(), sep="\n")
    return 0


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        "shardmill", description="Load CSV shards of orders and report on them."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        handler: Callable[[SparkSession, Namespace], int], *places: str
    ) -> ArgumentParser:
        command = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        command.set_defaults(handler=handler)
        for place in places:
            command.add_argument(place, help=_PATH_ARGUMENTS[place])
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        command.add_argument(
            "--rows", type=int, default=50, help="rows to print per table (%(default)s)"
        )
        return command

    run = add(_run, "store", "folder")
    run.add_argument(
        "--fresh", action="store_true", help="discard everything that the store holds"
    )

    load = add(_load, "store")
    load.add_argument("files", nargs="+")
    load.add_argument(
        "--loader", required=True, help="the label to record in loaded_by"
    )

    resume = add(_resume, "store", "folder")
    resume.add_argument(
        "--new-only",
        action="store_true",
        help="leave every shard that the store knows alone",
    )

    gate = add(_gate, "store", "folder")
    gate.add_argument(
        "--min-kept",
        type=float,
        default=MIN_RETENTION_PERCENT,
        help="in percent (%(default)s)",
    )

    watch = add(_watch, "store", "folder")
    watch.add_argument("progress", help="a folder for remembering which files are done")
    watch.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    preview = add(_preview, "store", "folder")

    inspect = add(_inspect, "folder")
    inspect.add_argument(
        "name", choices=INSPECTIONS, metavar="name", help="one of %(choices)s"
    )

    report = add(_report, "store")

    analyze = add(_analyze, "store")
    analyze.add_argument(
        "name", choices=ANALYSES, metavar="name", help="one of %(choices)s"
    )

    sql = add(_sql, "store")
    sql.add_argument("statement")
    sql.add_argument(
        "values", nargs="*", help="text values for the statement's ? markers"
    )

    add(_progress, "store")
    retry = add(_retry, "store")
    outcomes = add(_outcomes, "store")
    check = add(_check, "store")
    recall = add(_recall, "store")
    relabel = add(_relabel, "store")
    check.add_argument(
        "--repair", action="store_true", help="first rewrite shards stored twice"
    )
    recall.add_argument("shards", nargs="+", help="file names, without a folder")
    relabel.add_argument(
        "corrections", help="a Parquet table with column_name, label and suggestion"
    )
    add(_export, "store").add_argument("target", help="a new or empty folder")
    for handler in (_publish, _star):
        add(handler, "store").add_argument(
            "target", help="the folder of the published tables"
        )
    add(_compact, "store").add_argument(
        "--into", help="instead copy the rows in force to a new store here"
    )

    for command in (run, resume, gate):
        command.add_argument(
            "--loaders",
            type=int,
            default=DEFAULT_LOADERS,
            help="loader labels (%(default)s)",
        )
    for command in (run, load, resume, retry, gate, watch, preview):
        command.add_argument(
            "--any-dialect",
            dest="scanner",
            action="store_const",
            const=scan_any_dialect,
            default=scan_csv,
            help="detect each file's delimiter and accept line breaks inside quotes",
        )
    changing = (run, load, resume, retry, gate, watch, check, recall, relabel)
    for command in (*changing, outcomes, preview, inspect, report, analyze, sql):
        command.add_argument(
            "--output", help="publish the whole result as Parquet in this folder"
        )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(arguments)
    try:
        return options.handler(spark or build_session(options.master), options)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        print(
            "shardmill: error:", str(error).strip().partition("\n")[0], file=sys.stderr
        )
        return WRONG_USAGE
