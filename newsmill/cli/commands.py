"""CLI command handlers. Each is a thin wrapper that passes parsed arguments to the library."""

from __future__ import annotations

import os
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from newsmill.cli import catalog
from newsmill.cli.options import (
    LAKE,
    LAYOUT,
    OUTPUT,
    RANGE,
    SCORER,
    SOURCE,
    TARGET,
    Option,
    count,
    write_or_show,
    build_lake,
    month,
    mutually_exclusive,
    option,
    build_scorer,
)
from newsmill.corpus import Corpus
from newsmill.operators.cleaning import filter_valid_publication_times
from newsmill.periods import Month, MonthRange, Quarter
from newsmill.plans import ingest, monthly
from newsmill.plans.backfill import Backfill
from newsmill.plans.catch_up import catch_up
from newsmill.plans.clean import clean_months
from newsmill.plans.compact import compact
from newsmill.plans.curate import curate_quarters, read_cleaned_quarters
from newsmill.plans.incremental import DumpLedger, list_dumps
from newsmill.plans.purge import purge_outlet
from newsmill.plans.upsert import latest_articles_table, merge_latest_versions
from newsmill.quality import zones
from newsmill.quality.suite import CLEANED_ZONE_SUITE, validate
from newsmill.reports.volume import month_of_year_counts
from newsmill.serving.csv_export import as_export_records, write_csv
from newsmill.serving.database import Database, export_quarters
from newsmill.serving.lookup import list_datasets, iter_quarter_json
from newsmill.serving.stats_table import QuarterlyStats
from newsmill.sources.feed import watch_dumps, read_message_stream
from newsmill.sources.synthetic import synthetic_articles
from newsmill.storage.lake import Lake, raw_zone
from newsmill.streaming.ingest import DumpFolderIngest

CommandHandler = Callable[[SparkSession, Namespace], None]

COMMANDS: dict[str, tuple[CommandHandler, tuple[Option, ...]]] = {}

_MONTH_OPTION = option("--month", type=month, required=True, help="YYYY-MM")
_ZONE_OPTION = option("--zone", choices=("raw", "cleaned"), default="cleaned")
_CORPUS_OPTION = option(
    "--corpus", required=True, help="the folder of Parquet tables and word lists"
)
_REQUIRED_OUTPUT_OPTION = option("--output", required=True, help="a new folder")
_GATED_OPTION = option(
    "--gated", action="store_true", help="publish only what passes the null checks"
)
_INTERVAL_OPTION = option(
    "--every", help="keep running at an interval such as '1 minute'; else catch up"
)


class DataQualityError(Exception):
    """Raised when data quality checks fail."""


def command(name: str, *options: Option) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        COMMANDS[name] = (handler, options)
        return handler

    return register


@command(
    "ingest-json",
    SOURCE,
    TARGET,
    RANGE,
    LAYOUT,
    option("--sample", type=count, metavar="N", help="try the ingest on N records"),
    option(
        "--overwrite", action="store_true", help="replace the months found; else append"
    ),
    option(
        "--time-field", help="the time field of all dumps; saves a pass over large ones"
    ),
    option(
        "--typed-extras",
        action="store_true",
        help="store extra fields as typed columns too",
    ),
)
def _ingest_json(spark: SparkSession, given: Namespace) -> None:
    """Ingest JSON dumps into the raw zone, partitioned by publication month."""
    ingest.ingest_json(
        raw_zone(spark, given.target),
        given.source,
        given.months,
        overwrite=given.overwrite,
        sample=given.sample,
        layout=given.layout,
        time_field=given.time_field,
        typed_extras=given.typed_extras,
    )


@command(
    "ingest-csv",
    SOURCE,
    TARGET,
    _MONTH_OPTION,
    option(
        "--uniform",
        action="store_true",
        help="all files share a header and may be split",
    ),
)
def _ingest_csv(spark: SparkSession, given: Namespace) -> None:
    """Overwrite one month of the raw zone from CSV exports."""
    raw_table = raw_zone(spark, given.target)
    ingest.ingest_csv(raw_table, given.source, given.month, uniform=given.uniform)


@command("ingest-new", SOURCE, TARGET, LAYOUT)
def _ingest_new(spark: SparkSession, given: Namespace) -> None:
    """Incrementally append new dumps, skipping duplicate deliveries."""
    DumpLedger(raw_zone(spark, given.target)).ingest_files(given.source, given.layout)


@command(
    "clean",
    LAKE,
    _MONTH_OPTION,
    SCORER,
    option(
        "--keep-marks",
        action="store_true",
        help="keep combining marks in the headlines",
    ),
)
def _clean(spark: SparkSession, given: Namespace) -> None:
    """Normalise and score the headlines of one month."""
    clean_months(
        build_lake(spark, given),
        [given.month],
        build_scorer(spark, given),
        given.keep_marks,
    )


@command(
    "aggregate",
    LAKE,
    option(
        "--quarter",
        type=month,
        required=True,
        metavar="YYYY-MM",
        help="any of its months",
    ),
    _GATED_OPTION,
)
def _aggregate(spark: SparkSession, given: Namespace) -> None:
    """Recompute one quarter of the curated zone."""
    lake = build_lake(spark, given)
    quarter = given.quarter.quarter
    publish = _publish_validated_quarters if given.gated else curate_quarters
    publish(lake, [quarter])


def _publish_validated_quarters(lake: Lake, quarters: Sequence[Quarter]) -> None:
    validation_df = zones.publish_passing_quarters(lake, quarters)
    if failed_count := validation_df.filter("NOT month_passed").count():
        raise DataQualityError(
            f"{failed_count} months failed, and their quarters were not published"
        )


@command(
    "run-month",
    LAKE,
    SOURCE,
    LAYOUT,
    SCORER,
    mutually_exclusive(
        option(
            "--run-date",
            type=date.fromisoformat,
            help="process the month before this day",
        ),
        option("--month", type=month, help="process this month"),
        required=True,
    ),
)
def _run_month(spark: SparkSession, given: Namespace) -> None:
    """Ingest and clean one month, and recompute its quarter. Use this for scheduled runs."""
    months = MonthRange.only(given.month or Month.before(given.run_date))
    scorer = build_scorer(spark, given)
    monthly.process_dumps(
        build_lake(spark, given), given.source, months, scorer, given.layout
    )


@command(
    "backfill",
    LAKE,
    SOURCE,
    RANGE,
    LAYOUT,
    SCORER,
    option("--name", help="record progress under this name, and resume from it"),
)
def _backfill(spark: SparkSession, given: Namespace) -> None:
    """Backfill the raw, cleaned and curated zones for a range of months."""
    lake = build_lake(spark, given)
    scorer = build_scorer(spark, given)
    if given.name:
        Backfill(lake, given.name, given.months, scorer).run(given.source, given.layout)
    else:
        monthly.process_dumps(lake, given.source, given.months, scorer, given.layout)


@command("rescore", LAKE, RANGE, SCORER)
def _rescore(spark: SparkSession, given: Namespace) -> None:
    """Rebuild the cleaned and curated zones from the raw zone with a different scorer."""
    monthly.rescore(build_lake(spark, given), build_scorer(spark, given), given.months)


@command("catch-up", LAKE, SCORER, _GATED_OPTION)
def _catch_up(spark: SparkSession, given: Namespace) -> None:
    """Clean and re-aggregate raw data that has changed since it was last processed."""
    publish = _publish_validated_quarters if given.gated else curate_quarters
    catch_up(build_lake(spark, given), build_scorer(spark, given), publish)


@command(
    "purge-outlet", option("name", help="its source name, exactly as delivered"), LAKE
)
def _purge_outlet(spark: SparkSession, given: Namespace) -> None:
    """Delete an outlet's articles from all zones and recompute the affected quarters."""
    purge_outlet(build_lake(spark, given), given.name)


@command("merge-latest", LAKE, RANGE)
def _merge_latest(spark: SparkSession, given: Namespace) -> None:
    """Upsert the selected months of the raw zone into the table of latest article versions."""
    lake = build_lake(spark, given)
    merge_latest_versions(latest_articles_table(lake), lake.raw.read(given.months))


@command(
    "compact",
    LAKE,
    RANGE,
    option("--zone", choices=("raw", "cleaned"), default="raw"),
    OUTPUT,
)
def _compact(spark: SparkSession, given: Namespace) -> None:
    """Compact the small files in a zone."""
    write_or_show(
        compact(getattr(build_lake(spark, given), given.zone), given.months), given
    )


@command("preview", LAKE, _MONTH_OPTION, _ZONE_OPTION, OUTPUT)
def _preview(spark: SparkSession, given: Namespace) -> None:
    """Show five sample rows from a month, along with its columns and their completeness."""
    write_or_show(
        zones.preview(getattr(build_lake(spark, given), given.zone), given.month), given
    )


@command("validate", LAKE, RANGE)
def _validate(spark: SparkSession, given: Namespace) -> None:
    """Run schema, null and score range checks on the cleaned zone, and save the report."""
    lake = build_lake(spark, given)
    validation_df = validate(lake.cleaned.read_stored(given.months), CLEANED_ZONE_SUITE)
    report_df = lake.store_report("quality", validation_df)
    report_df.show(truncate=False)
    if failed_count := report_df.filter("NOT passed").count():
        raise DataQualityError(f"{failed_count} checks failed")


@command("reconcile", LAKE, OUTPUT)
def _reconcile(spark: SparkSession, given: Namespace) -> None:
    """Reconcile record counts across zones and find quarters with stale curated data."""
    write_or_show(
        zones.reconcile(build_lake(spark, given)).orderBy("year", "quarter"), given
    )


@command("audit", option("name", choices=catalog.AUDITS), SOURCE, LAYOUT, OUTPUT)
def _audit(spark: SparkSession, given: Namespace) -> None:
    """Audit source files without ingesting them."""
    write_or_show(
        catalog.AUDITS[given.name](list_dumps(spark, given.source, given.layout)), given
    )


@command("datasets", LAKE)
def _datasets(spark: SparkSession, given: Namespace) -> None:
    """List the quarters available in the curated zone."""
    for row in list_datasets(build_lake(spark, given).curated).collect():
        print(row.dataset)


@command(
    "lookup",
    option("year", type=int),
    option("quarter", type=int, choices=(1, 2, 3, 4)),
    LAKE,
    option(
        "--by-category",
        action="store_true",
        help="from quarterly_stats, not the curated zone",
    ),
)
def _lookup(spark: SparkSession, given: Namespace) -> None:
    """Print one quarter's statistics as a JSON document."""
    lake = build_lake(spark, given)
    table = QuarterlyStats(lake).table if given.by_category else lake.curated
    sys.stdout.writelines(iter_quarter_json(table, Quarter(given.year, given.quarter)))
    print()


@command(
    "load-stats",
    LAKE,
    RANGE,
    option("--register", metavar="TABLE", help="its catalog name"),
)
def _load_stats(spark: SparkSession, given: Namespace) -> None:
    """Load the serving table quarterly_stats from the cleaned zone."""
    stats = QuarterlyStats(build_lake(spark, given))
    stats.load(read_cleaned_quarters(stats.lake, given.months), scope=given.months)
    if given.register:
        stats.register(given.register)


@command(
    "export-db",
    LAKE,
    RANGE,
    option("--url", required=True, help="the JDBC address"),
    option("--driver", help="the JDBC class, if it does not follow from the address"),
    option("--user"),
    option(
        "--password-variable",
        metavar="NAME",
        help="the environment variable that holds it",
    ),
    OUTPUT,
)
def _export_db(spark: SparkSession, given: Namespace) -> None:
    """Overwrite one database table per curated quarter, and verify each."""
    password = os.environ[given.password_variable] if given.password_variable else None
    database = Database(given.url, given.driver, given.user, password)
    write_or_show(
        export_quarters(build_lake(spark, given), database, given.months), given
    )


@command("export-csv", LAKE, RANGE, _REQUIRED_OUTPUT_OPTION)
def _export_csv(spark: SparkSession, given: Namespace) -> None:
    """Export the selected months of the raw zone as CSV files."""
    write_csv(
        as_export_records(build_lake(spark, given).raw.read(given.months)), given.output
    )


@command(
    "generate",
    _REQUIRED_OUTPUT_OPTION,
    option("--count", type=count, default=50_000),
    option("--year", type=int, default=2021),
    option("--seed", type=int, default=0),
)
def _generate(spark: SparkSession, given: Namespace) -> None:
    """Write synthetic articles as CSV exports and show their monthly distribution."""
    articles_df = synthetic_articles(spark, given.count, given.year, given.seed)
    write_csv(articles_df, given.output)
    articles_df.show(5, truncate=False)
    month_of_year_counts(filter_valid_publication_times(articles_df)).show()


@command("watch-dumps", LAKE, SOURCE, LAYOUT, _INTERVAL_OPTION)
def _watch_dumps(spark: SparkSession, given: Namespace) -> None:
    """Ingest each JSON dump as it arrives in a landing folder."""
    job = DumpFolderIngest(build_lake(spark, given), given.layout)
    job.start(watch_dumps(spark, given.source), given.every).awaitTermination()


@command(
    "watch-feed",
    option("name", choices=catalog.FEED_JOBS),
    LAKE,
    SOURCE,
    SCORER,
    _INTERVAL_OPTION,
)
def _watch_feed(spark: SparkSession, given: Namespace) -> None:
    """Run a streaming job on messages arriving in a landing folder."""
    job = catalog.FEED_JOBS[given.name](
        build_lake(spark, given), build_scorer(spark, given)
    )
    job.start(read_message_stream(spark, given.source), given.every).awaitTermination()


@command("report", option("name", choices=catalog.REPORTS), LAKE, RANGE, OUTPUT)
def _report(spark: SparkSession, given: Namespace) -> None:
    """Run a report on the selected months of its input zone."""
    zone, report_fn = catalog.REPORTS[given.name]
    write_or_show(
        report_fn(getattr(build_lake(spark, given), zone).read(given.months)), given
    )


@command(
    "analyse",
    option("name", choices=catalog.TEXT_REPORTS),
    LAKE,
    RANGE,
    _CORPUS_OPTION,
    OUTPUT,
)
def _analyse(spark: SparkSession, given: Namespace) -> None:
    """Run a text report on the selected months of the cleaned zone, using the corpus word lists."""
    cleaned_df = build_lake(spark, given).cleaned.read(given.months)
    write_or_show(
        catalog.TEXT_REPORTS[given.name](cleaned_df, Corpus(spark, given.corpus)), given
    )


@command(
    "train",
    option("name", choices=catalog.MODELS),
    LAKE,
    RANGE,
    _CORPUS_OPTION,
    _REQUIRED_OUTPUT_OPTION,
)
def _train(spark: SparkSession, given: Namespace) -> None:
    """Train a model on the selected months of the cleaned zone and save it."""
    cleaned_df = build_lake(spark, given).cleaned.read(given.months)
    catalog.MODELS[given.name].train(cleaned_df, Corpus(spark, given.corpus)).save(
        given.output
    )


@command(
    "apply",
    option("name", choices=catalog.MODELS),
    option("--model", required=True, help="where the model was saved"),
    LAKE,
    RANGE,
    _CORPUS_OPTION,
    OUTPUT,
)
def _apply(spark: SparkSession, given: Namespace) -> None:
    """Apply a saved model to the selected months of the cleaned zone."""
    cleaned_df = build_lake(spark, given).cleaned.read(given.months)
    predictions_df = catalog.MODELS[given.name].apply(
        given.model, cleaned_df, Corpus(spark, given.corpus)
    )
    write_or_show(predictions_df, given)


@command(
    "query",
    option("name", choices=catalog.QUERIES, metavar="name"),
    _CORPUS_OPTION,
    OUTPUT,
)
def _query(spark: SparkSession, given: Namespace) -> None:
    """Run one of the end-to-end queries on a corpus folder."""
    write_or_show(catalog.QUERIES[given.name](spark, given.corpus), given)
