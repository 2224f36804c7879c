"""Command-line interface for the jobs. Batch jobs print dataset or file counts by status."""

from __future__ import annotations

import argparse
import datetime
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from caseloom import standard
from caseloom.operators.review import STATUS_BY_ACTION, refused_commands
from caseloom.plans import (
    analyze,
    evaluate,
    flows,
    generate,
    ingest,
    merge,
    publish,
    review,
)
from caseloom.plans.review_folder import ReviewFolder
from caseloom.session import build_session
from caseloom.sources.models import (
    MissingApiKeyError,
    ModelConfig,
    load_configured_model,
)
from caseloom.sources.scratch import cleanup_scratch_folders, materialize, write_table
from caseloom.sources.settings import MissingSettingsError, Settings
from caseloom.sources.store import Store
from caseloom.sources.warehouse import SCHEMAS, Warehouse
from caseloom.sources.watching import WatchedFolder
from caseloom.streaming import jobs
from caseloom.streaming.deliveries import maintain_evidence
from caseloom.streaming.intake import LANDED_FILES, register_landed_files, ingest_files
from caseloom.streaming.runtime import StreamingJob

SUCCESS_STATUSES = (
    "loaded",
    "analysed",
    "written",
    "inserted",
    "updated",
    "approved",
    "edited",
    "passed",
)

Job = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_OPTIONS = {
    "--data": {"required": True, "help": "folder with the input tables"},
    "--store": {"required": True, "help": "folder for the tables that the job keeps"},
    "--output": {"required": True, "help": "folder for the reports"},
    "--inbox": {
        "help": "folder with the delivered files (default: the table inbox_files)"
    },
    "--settings": {"help": "folder with the settings tables (default: that of --data)"},
    "--reviews": {
        "help": "folder of JSON review states, which then alone gate the reports"
    },
    "--reports": {"required": True, "help": "folder with the published reports"},
    "--mention": {
        "action": "append",
        "nargs": "+",
        "metavar": ("SECTION", "EVIDENCE_ID"),
        "help": "a section and what it must mention, in place of the standard; may be repeated",
    },
    "--merge-log": {
        "action": "store_true",
        "help": "first save the review log in --reviews",
    },
    "--skip-model": {
        "action": "store_true",
        "help": "use each section's evidence as its text",
    },
    "--allow-pending": {"action": "store_true", "help": "show open sections as drafts"},
    "--product": {"required": True, "help": "the product that the files are about"},
    "--outcomes": {"help": "new folder for the full result, as Parquet"},
    "--strict": {"action": "store_true", "help": "fail if anything is held back"},
    "--files-per-batch": {
        "type": int,
        "default": 1000,
        "help": "the most files in a micro-batch",
    },
    "--every": {
        "help": "keep running, at an interval such as '1 minute' (default: catch up once)"
    },
    "--note": {"help": "a remark to keep with the decision"},
    "--text": {"help": "the replacement text of an edit"},
    "folder": {"help": "folder that holds the files"},
    "files": {
        "nargs": "+",
        "help": "CSV files or workbooks in it, numbered from 1 in this order",
    },
    "name": {"choices": jobs.JOB_NAMES},
    "action": {"choices": list(STATUS_BY_ACTION)},
    "dataset_id": {"type": int, "help": "a dataset, or the number of a file"},
    "section": {"help": "a section's name, or 'analysis'"},
}


def run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load each file listed in the deliveries table into the raw table exactly once."""
    tables = Warehouse(spark, args.data)
    inbox = args.inbox or tables["inbox_files"]
    return ingest.ingest_deliveries(
        tables["deliveries"], inbox, Store(spark, args.store)
    )


def run_merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert cases from the delivered files into the stored case table."""
    tables = Warehouse(spark, args.data)
    store = Store(spark, args.store)
    merge.seed_case_table(tables.listing, store)
    cases = merge.merge_deliveries(
        tables["deliveries"], args.inbox or tables["inbox_files"], store
    )
    return cases.withColumnRenamed("change_type", "status")


def run_analyze(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate all datasets, and store cases, reactions and evidence for the valid ones."""
    store = Store(spark, args.store)
    listing, datasets, _ = _sources(Warehouse(spark, args.data), store)
    return analyze.analyze_datasets(listing, datasets, store)


def run_analyze_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate and summarize the given files."""
    return analyze.analyze_deliveries(
        _create_deliveries_df(spark, args.files), args.folder
    )


def run_generate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Draft, check and publish a report for each valid dataset."""
    tables = Warehouse(spark, args.data)
    store = Store(spark, args.store)
    publication = _build_publication(spark, args)
    model = _resolve_model(spark, args)
    *source_dfs, source_lists = _sources(tables, store)
    publication = replace(publication, source_lists=source_lists)
    if args.reviews:
        folder = _open_review_folder(spark, args)
        events = (
            _read_optional_table(tables, "review_events") if args.merge_log else None
        )
        return flows.open_review_round(
            folder, events, *source_dfs, model, publication, store
        )
    return generate.generate_reports(
        *source_dfs, _load_reviews(spark, args), model, publication, store
    )


def run_deliver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest the delivered files, then generate each report from its full dataset."""
    tables = Warehouse(spark, args.data)
    store = Store(spark, args.store)
    publication = _build_publication(spark, args)
    model = _resolve_model(spark, args)
    delivery_inputs = tables["deliveries"], args.inbox or tables["inbox_files"]
    return flows.report_on_deliveries(
        *delivery_inputs,
        tables.listing,
        tables["datasets"],
        _load_reviews(spark, args),
        model,
        publication,
        store,
    )


def run_generate_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Draft, check and publish a report for each of the given files."""
    deliveries = _create_deliveries_df(spark, args.files)
    store = Store(spark, args.store)
    datasets = deliveries.select(
        "dataset_id",
        lit(args.product).alias("product_name"),
        lit("periodic").alias("report_type"),
        lit(list(standard.LIMITATIONS)).alias("limitations"),
    ).unionByName(_create_empty_table(spark, "datasets"), allowMissingColumns=True)
    publication = _build_publication(spark, args)
    model = _resolve_model(spark, args)
    intake = ingest.take_in_deliveries(deliveries, args.folder)
    return generate.generate_for_deliveries(
        intake, datasets, _load_reviews(spark, args), model, publication, store
    )


def run_publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish reports from the stored drafts."""
    tables = Warehouse(spark, args.data)
    store = Store(spark, args.store)
    publication = _build_publication(spark, args)
    *source_dfs, source_lists = _sources(tables, store)
    publication = replace(publication, source_lists=source_lists)
    return publish.publish_reports(
        *source_dfs, tables["narratives"], _load_reviews(spark, args), publication
    )


def run_evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check published reports for numeric drift, ungrounded text and missing facts."""
    store = Store(spark, args.store)
    config = _settings(spark, args).config
    listing, datasets, _ = _sources(Warehouse(spark, args.data), store)
    mentions = {
        name: ids for name, *ids in args.mention or ()
    } or standard.REQUIRED_MENTIONS
    scores = evaluate.evaluate_reports(
        args.reports, listing, datasets, config, store, mentions
    )
    return scores.withColumn(
        "status", when(col("passed"), "passed").otherwise("failed")
    )


def run_apply_reviews(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the review command log into the stored review states, or into state files."""
    tables = Warehouse(spark, args.data)
    events = _read_optional_table(tables, "review_events")
    sections = _settings(spark, args).sections
    if args.reviews:
        return _open_review_folder(spark, args).merge_log(events).listed()
    store = Store(spark, args.store)
    return review.apply_reviews(
        _read_optional_table(tables, "review_files"), events, sections, store
    )


def run_review(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Approve, flag or edit one section. With --data, apply the current review log first."""
    now = datetime.datetime.now(datetime.UTC)
    sections = _settings(spark, args).sections
    fields = (None, args.dataset_id, args.section, args.action, args.note, args.text)
    command = spark.createDataFrame(
        [(*fields, now.replace(tzinfo=None))], SCHEMAS["review_events"]
    )
    if rejected := refused_commands(command, sections).first():
        raise SystemExit(f"command refused: {rejected.reason}")
    if args.data:
        run_apply_reviews(spark, args)
    if args.reviews:
        entries, unreadable = _open_review_folder(spark, args).give(command)
        if not unreadable.isEmpty():
            raise SystemExit(f"command refused: {args.dataset_id}.json is unreadable")
        return entries
    entries = review.apply_direct_command(command, sections, Store(spark, args.store))
    return entries.filter(col("dataset_id") == args.dataset_id)


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the store incrementally as files arrive in the input table folders."""
    tables = Warehouse(spark, args.data)
    store = Store(spark, args.store)
    read_stream = partial(tables.stream, files_per_batch=args.files_per_batch)
    _run_streaming_job(
        jobs.create_table_job(
            args.name, read_stream, tables, _settings(spark, args), store
        ),
        args,
    )


def run_watch_inbox(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest each new file in a folder once. With --data, route it to its delivery's dataset."""
    store = Store(spark, args.store)
    inbox = WatchedFolder(args.folder, store, args.files_per_batch)
    if args.data:
        tables = Warehouse(spark, args.data)
        deliveries = tables.stream("deliveries", args.files_per_batch)
        job = maintain_evidence(
            deliveries, inbox, tables.listing, tables["datasets"], store
        )
    else:
        job = ingest_files(inbox, store)
    _run_streaming_job(job, args)


_BATCH_OPTIONS = ("--outcomes", "--strict")
_STREAMING_OPTIONS = ("--store", "--files-per-batch", "--every")
_PUBLISH_OPTIONS = (
    "--store",
    "--reviews",
    "--output",
    "--settings",
    "--allow-pending",
    *_BATCH_OPTIONS,
)
_REVIEW_OPTIONS = ("--store?", "--reviews", "--settings")

# Maps each job name to its handler and options. A trailing "?" makes a required option optional.
JOBS: dict[str, tuple[Job, Sequence[str]]] = {
    "ingest": (run_ingest, ("--data", "--inbox", "--store", *_BATCH_OPTIONS)),
    "merge": (run_merge, ("--data", "--inbox", "--store", *_BATCH_OPTIONS)),
    "analyze": (run_analyze, ("--data", "--store", *_BATCH_OPTIONS)),
    "analyze-files": (run_analyze_files, ("folder", "files", *_BATCH_OPTIONS)),
    "generate": (
        run_generate,
        ("--data", "--merge-log", "--skip-model", *_PUBLISH_OPTIONS),
    ),
    "deliver": (run_deliver, ("--data", "--inbox", "--skip-model", *_PUBLISH_OPTIONS)),
    "generate-files": (
        run_generate_files,
        ("folder", "files", "--product", "--skip-model", *_PUBLISH_OPTIONS),
    ),
    "publish": (run_publish, ("--data", *_PUBLISH_OPTIONS)),
    "evaluate": (
        run_evaluate,
        ("--reports", "--data", "--store", "--settings", "--mention", *_BATCH_OPTIONS),
    ),
    "apply-reviews": (run_apply_reviews, ("--data", *_REVIEW_OPTIONS, *_BATCH_OPTIONS)),
    "review": (
        run_review,
        (
            "action",
            "dataset_id",
            "section",
            "--note",
            "--text",
            "--data?",
            *_REVIEW_OPTIONS,
        ),
    ),
    "stream": (run_stream, ("name", "--data", "--settings", *_STREAMING_OPTIONS)),
    "watch-inbox": (run_watch_inbox, ("folder", "--data?", *_STREAMING_OPTIONS)),
}


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse command-line arguments, setting ``job`` to the selected subcommand's handler."""
    parser = argparse.ArgumentParser(prog="caseloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, options) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(
            job=job, data=None, reviews=None, outcomes=None, strict=False
        )
        for option in options:
            flag = option.removesuffix("?")
            overrides = {} if flag == option else {"required": False}
            subparser.add_argument(flag, **_OPTIONS[flag] | overrides)
    args = parser.parse_args(argv)
    if "store" in args and not (args.store or args.reviews):
        parser.error("say where reviews are kept, with --reviews or --store")
    return args


def run_job(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one job, print a result preview and status counts, and return the exit code."""
    try:
        result = args.job(spark, args)
    except MissingSettingsError as exc:
        raise SystemExit(
            f"{exc}; put it in the folder of --settings or --data"
        ) from None
    except MissingApiKeyError as exc:
        raise SystemExit(str(exc)) from None
    if result is None:
        return 0
    result = (
        write_table(result, args.outcomes) if args.outcomes else materialize(result)
    )
    result.show(truncate=False, vertical=True, n=5)
    status_counts = dict(result.groupBy("status").count().collect())
    for status, count in sorted(status_counts.items()):
        print(f"{status}: {count}")
    return int(args.strict and not set(status_counts) <= set(SUCCESS_STATUSES))


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified on the command line."""
    args = parse_arguments(argv)
    try:
        return run_job(build_session("caseloom"), args)
    finally:
        cleanup_scratch_folders()


def _run_streaming_job(job: StreamingJob, args: argparse.Namespace) -> None:
    if args.every:
        job.keep_running(args.every)
    else:
        job.catch_up()


def _create_deliveries_df(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    rows = [
        (file_number, file_number, path, None)
        for file_number, path in enumerate(paths, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMAS["deliveries"])


def _create_empty_table(spark: SparkSession, table_name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[table_name])


def _read_optional_table(tables: Warehouse, table_name: str) -> DataFrame:
    return (
        tables[table_name]
        if tables.has(table_name)
        else _create_empty_table(tables.spark, table_name)
    )


def _sources(tables: Warehouse, store: Store) -> ingest.Sources:
    """Load the listing and datasets tables, including any data ingested into the store."""
    if store.has(LANDED_FILES):
        register_landed_files(_read_optional_table(tables, "deliveries"), store)
    if store.has(ingest.RECEIPTS):
        return ingest.with_delivered(tables.listing, tables["datasets"], store)
    return ingest.Sources(tables.listing, tables["datasets"])


def _open_review_folder(spark: SparkSession, args: argparse.Namespace) -> ReviewFolder:
    return ReviewFolder(spark, args.reviews, _settings(spark, args).sections)


def _load_reviews(spark: SparkSession, args: argparse.Namespace) -> review.Reviews:
    """Load the review states that gate publishing.

    Read the review folder as is, if given; otherwise sync the store with the review log first.
    """
    if args.reviews:
        return _open_review_folder(spark, args).reviews()
    review_updates = [
        (
            _read_optional_table(Warehouse(spark, args.data), name)
            if args.data
            else _create_empty_table(spark, name)
        )
        for name in ("review_files", "review_events")
    ]
    return review.sync_reviews(
        *review_updates, _settings(spark, args).sections, Store(spark, args.store)
    )


def _resolve_model(spark: SparkSession, args: argparse.Namespace) -> ModelConfig | None:
    return None if args.skip_model else load_configured_model(spark)


def _settings(spark: SparkSession, args: argparse.Namespace) -> Settings:
    return Settings(spark, args.settings, args.data)


def _build_publication(
    spark: SparkSession, args: argparse.Namespace
) -> publish.Publication:
    now = datetime.datetime.now(datetime.UTC).isoformat(timespec="seconds")
    return publish.Publication(
        args.output, _settings(spark, args).config, now, args.allow_pending
    )
