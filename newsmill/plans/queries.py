"""End-to-end runs of the batch jobs on a corpus folder.

Each function creates its own lake in shared scratch space, runs the job, and returns the stored
result. They also serve as examples: the periods are hardcoded here but are CLI options in
production. If a corpus has no loadable files, the zones are left empty.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    count_distinct,
    lit,
    mode,
    struct,
    to_variant_object,
    try_variant_get,
)

from newsmill.corpus import Corpus
from newsmill.operators.cleaning import collected_between, with_quarter
from newsmill.operators.scoring import total_weight
from newsmill.periods import Month, MonthRange
from newsmill.plans.catch_up import catch_up
from newsmill.plans.clean import clean_months, write_cleaned
from newsmill.plans.compact import compact
from newsmill.plans.curate import curate_quarters
from newsmill.plans.incremental import DumpLedger
from newsmill.plans.ingest import (
    NoLoadableFilesError,
    ingest_csv,
    ingest_json,
    append_to_raw,
)
from newsmill.plans.monthly import process_dumps, process_months, rescore, run_for_date
from newsmill.plans.purge import purge_outlet
from newsmill.plans.upsert import latest_articles_table, merge_latest_versions
from newsmill.schema import CURATED_COLUMNS, conform_to_schema
from newsmill.serving.stats_table import QuarterlyStats
from newsmill.sources.archive import archived_file_id, unpack_dumps, unpack_exports
from newsmill.sources.dumps import TEXT_FIELDS
from newsmill.storage.lake import Lake
from newsmill.storage.scratch import materialize

_GROUP_KEYS = ("year", "quarter", "language", "source_name")
_DELIVERED_UNTIL_2020 = "delivered_at < TIMESTAMP '2021-01-01'"


def ingest_json_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all JSON dumps, partitioned by publication month, and return the raw zone."""
    lake, source = _create_lake_with_dumps(spark, folder)
    with suppress(NoLoadableFilesError):
        ingest_json(lake.raw, source, overwrite=True)
    return lake.raw.read().select(
        archived_file_id(),
        "article_id",
        *TEXT_FIELDS.values(),
        "published_ts",
        "year",
        "month",
    )


def ingest_json_month_range(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest only the articles published in July and August 2020, regardless of delivery time."""
    lake, source = _create_lake_with_dumps(spark, folder)
    with suppress(NoLoadableFilesError):
        ingest_json(lake.raw, source, MonthRange.parse("2020-07-01", "2020-08-31"))
    return lake.raw.read().select(
        archived_file_id(),
        "article_id",
        "language",
        "title",
        "published_ts",
        "year",
        "month",
    )


def ingest_json_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append two deliveries that overlap by one quarter, and count rows per month from each."""
    lake = Lake.scratch(spark)
    dumps = Corpus(spark, folder).table("dump_files")
    deliveries = {
        "first": _DELIVERED_UNTIL_2020,
        "second": "delivered_at >= TIMESTAMP '2020-10-01'",
    }
    first, second = (
        _ingest_delivery(lake, name, dumps.filter(predicate))
        for name, predicate in deliveries.items()
    )
    reported_counts = spark.createDataFrame(
        [
            (*month, first.get(month, 0), second.get(month, 0))
            for month in first | second
        ],
        "year int, month int, rows_before bigint, rows_appended bigint",
    )
    stored_counts = (
        lake.raw.read().groupBy("year", "month").agg(count("*").alias("article_count"))
    )
    return reported_counts.join(stored_counts, ["year", "month"])


def ingest_json_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the 2020 dumps, overwrite with the later ones, and count rows per month and file."""
    lake = Lake.scratch(spark)
    dumps = Corpus(spark, folder).table("dump_files")
    is_early = F.expr(_DELIVERED_UNTIL_2020)
    _ingest_delivery(lake, "first", dumps.filter(is_early))
    _ingest_delivery(lake, "second", dumps.filter(~is_early), overwrite=True)
    by_file = lake.raw.read().groupBy("year", "month", archived_file_id())
    return by_file.agg(count("*").alias("article_count"))


def ingest_trial_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a sample of 100 records and flag the ones that were written."""
    lake, source = _create_lake_with_dumps(spark, folder)
    try:
        sampled = ingest_json(lake.raw, source, sample=100).records
    except NoLoadableFilesError:
        sampled = lake.raw.read()
    is_written = F.expr("published_ts IS NOT NULL AS written")
    return sampled.select(
        archived_file_id(), "article_id", "title", "published_ts", is_written
    )


def ingest_typed_extra_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all dumps with their extra fields as typed columns, and read three of those back."""
    lake, source = _create_lake_with_dumps(spark, folder)
    with suppress(NoLoadableFilesError):
        ingest_json(lake.raw, source, typed_extras=True)
    stored = conform_to_schema(lake.raw.read_stored(), {"description": "string"})
    # Wrap the columns in a variant so a column or nested field absent from all dumps reads as null.
    existing_columns = [
        name for name in ("description", "tags", "image") if name in stored.columns
    ]
    extras = to_variant_object(struct(*existing_columns))
    tags = try_variant_get(extras, "$.tags", "array<string>")
    return stored.select(
        archived_file_id(),
        "article_id",
        "published_ts",
        "description",
        array_size(tags).alias("tag_count"),
        array_join(tags, "|").alias("tag_text"),
        try_variant_get(extras, "$.image.url", "string").alias("image_url"),
        try_variant_get(extras, "$.image.width", "bigint").alias("image_width"),
    )


def ingest_csv_month(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the raw January 2021 partition from CSV and return it with the CSV column names."""
    lake, month = Lake.scratch(spark), Month(2021, 1)
    source = unpack_exports(
        Corpus(spark, folder).table("csv_files"), lake.path("exports")
    )
    with suppress(NoLoadableFilesError):
        ingest_csv(lake.raw, source, month)
    return lake.raw.read([month]).selectExpr(
        "extra['id'] AS id",
        "title",
        "extra['headline'] AS headline",
        "source_name AS source",
        "language",
        "published_at",
        "collected_at",
        "url",
        "category",
        "published_ts",
        "year",
        "month",
    )


def ingest_new_dumps_only(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally ingest the 2020 dumps, then all dumps, and return the ledger entries."""
    lake = Lake.scratch(spark)
    dumps = Corpus(spark, folder).table("dump_files")
    DumpLedger(lake.raw).ingest(dumps.filter(_DELIVERED_UNTIL_2020))
    ledger = DumpLedger(lake.raw)
    ledger.ingest(dumps)
    return ledger.entries().select(
        "file_id", "run_number", "duplicate_of", "rows_written"
    )


def ingest_json_and_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Process JSON dumps and CSV exports in the same lake, and count articles by origin."""
    lake, dumps = _create_lake_with_dumps(spark, folder)
    exports = unpack_exports(
        Corpus(spark, folder).table("csv_files"), lake.path("exports")
    )
    with suppress(NoLoadableFilesError):
        ingest_json(lake.raw, dumps)
    with suppress(NoLoadableFilesError):
        ingest_csv(lake.raw, exports)
    clean_months(lake)
    count_exprs = {
        "json_count": "count_if(origin = 'json')",
        "csv_count": "count_if(origin = 'csv')",
    }
    return _read_curated_with_counts(lake, count_exprs).select(
        *_GROUP_KEYS, *count_exprs, "article_count"
    )


def upsert_latest_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the latest version of each article: load those collected in 2020, upsert the rest."""
    table = latest_articles_table(Lake.scratch(spark))
    articles = Corpus(spark, folder).timed()
    is_early = collected_between(end="2021-01-01")
    merge_latest_versions(table, articles.filter(is_early))
    merge_latest_versions(table, articles.filter(~is_early))
    time_columns = ("published_ts", "collected_ts", "year", "month")
    return table.read().select(
        "article_id", "title", "category", "source_name", *time_columns
    )


def compact_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Append three batches to the raw zone, compact it, and return monthly row and file stats."""
    lake = Lake.scratch(spark)
    articles = Corpus(spark, folder).timed()
    first = collected_between(end="2020-09-01")
    second = collected_between(end="2021-05-01")
    for batch_filter in (first, second & ~first, ~second):
        append_to_raw(lake.raw, articles.filter(batch_filter))
    file_stats = compact(lake.raw)
    by_month = lake.raw.read().groupBy("year", "month")
    return by_month.agg(
        count("*").alias("article_count"),
        count_distinct("article_id").alias("distinct_articles"),
        F.min("published_ts").alias("first_published"),
        F.max("published_ts").alias("last_published"),
    ).join(file_stats, ["year", "month"])


def clean_enrich_month(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all articles, clean July 2020 with the default scorer, and return that month."""
    lake, month = Lake.scratch(spark), Month(2020, 7)
    append_to_raw(lake.raw, Corpus(spark, folder).timed())
    clean_months(lake, [month])
    passthrough_columns = (
        "article_id",
        "title",
        "en_title",
        "language",
        "source_name",
        "category",
    )
    return lake.cleaned.read([month]).select(
        *passthrough_columns,
        "published_ts",
        "clean_headline",
        "sentiment_score",
        "year",
        "month",
    )


def lexicon_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned zone with scores from the multilingual lexicon, and return it."""
    lake = Lake.scratch(spark)
    corpus = Corpus(spark, folder)
    write_cleaned(lake, corpus.timed(), corpus.lexicon())
    return lake.cleaned.read(also={"matched_words": "int"}).select(
        "article_id",
        "language",
        "published_ts",
        "clean_headline",
        "matched_words",
        "sentiment_score",
    )


def custom_scorer_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and aggregate with a custom scorer, whose scores are range-checked by the job."""
    lake = Lake.scratch(spark)
    corpus = Corpus(spark, folder)
    lexicon = corpus.lexicon()

    def summed_english_weights(articles: DataFrame) -> DataFrame:
        matched = lexicon.match(articles, col("clean_headline"), lit("en"), "weights")
        return matched.withColumn("sentiment_score", total_weight("weights")).drop(
            "weights"
        )

    write_cleaned(lake, corpus.timed(), summed_english_weights)
    curated = _read_curated_with_counts(
        lake, {"scored_count": "count(sentiment_score)"}
    )
    return curated.select(
        *_GROUP_KEYS, "article_count", "scored_count", "avg_sentiment"
    )


def quarterly_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Build the curated zone: article count and mean sentiment per quarter, language and source."""
    lake = Lake.scratch(spark)
    write_cleaned(lake, Corpus(spark, folder).timed())
    curate_quarters(lake)
    return _read_curated(lake)


def monthly_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the curated zone after the scheduled runs of 1 August and 1 September 2020."""
    lake, source = _create_lake_with_dumps(spark, folder)
    with suppress(NoLoadableFilesError):
        run_for_date(lake, source, date(2020, 8, 1))
        run_for_date(lake, source, date(2020, 9, 1))
    return _read_curated(lake)


def backfill_months(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all months from January 2021 onward in one run, and return the curated zone."""
    lake, source = _create_lake_with_dumps(spark, folder)
    with suppress(NoLoadableFilesError):
        process_dumps(lake, source, MonthRange.parse(start="2021-01"))
    return _read_curated(lake)


def reprocess_late_month(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute Q3 2020 to include September's late-arriving articles."""
    lake = Lake.scratch(spark)
    articles = Corpus(spark, folder).timed()
    month = Month(2020, 9)
    process_months(lake, articles.filter(collected_between(end="2020-10-01")))
    before = materialize(
        lake.curated.read([month.quarter]).withColumnRenamed(
            "article_count", "count_before"
        )
    )
    process_months(lake, articles, MonthRange.only(month))
    combined = before.unionByName(
        lake.curated.read([month.quarter]), allowMissingColumns=True
    )
    return combined.groupBy(*_GROUP_KEYS).agg(
        F.expr("coalesce(sum(count_before), 0) AS count_before"),
        F.expr("coalesce(sum(article_count), 0) AS article_count"),
    )


def reprocess_empty_month(spark: SparkSession, folder: str) -> DataFrame:
    """Clear August 2020 by reprocessing it from a delivery with no rows for that month."""
    lake = Lake.scratch(spark)
    articles = Corpus(spark, folder).timed()
    empty_month = MonthRange.only(Month(2020, 8))
    process_months(lake, articles)
    process_months(lake, articles.filter(~empty_month.predicate()), empty_month)
    return _read_curated(lake).drop("avg_sentiment")


def rescore_without_reingest(spark: SparkSession, folder: str) -> DataFrame:
    """Build all zones with the default scorer, then rescore from the raw zone using the lexicon."""
    lake = Lake.scratch(spark)
    corpus = Corpus(spark, folder)
    process_months(lake, corpus.timed())
    rescore(lake, corpus.lexicon())
    return _read_curated(lake)


def catch_up_late_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Append articles collected from July 2021 onward, and reprocess only the affected periods."""
    lake = Lake.scratch(spark)
    articles = Corpus(spark, folder).timed()
    is_late = collected_between("2021-07-01")
    process_months(lake, articles.filter(~is_late))
    append_to_raw(lake.raw, articles.filter(is_late))
    catch_up(lake)
    return _read_curated(lake)


def purge_outlet_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Purge the outlet with the most rows, and count deleted and remaining rows per quarter."""
    lake = Lake.scratch(spark)
    stats = QuarterlyStats(lake)
    months = process_months(lake, Corpus(spark, folder).timed()).raw.rows
    stats.load(lake.cleaned.read())
    largest_outlet = (
        lake.raw.read().agg(mode("source_name", deterministic=True)).first()[0]
    )
    purged_by_month = (
        {} if largest_outlet is None else purge_outlet(lake, largest_outlet)
    )

    purged_counts = [(*month, purged_by_month.get(month, 0)) for month in months]
    counts = with_quarter(
        spark.createDataFrame(purged_counts, "year int, month int, purged_count long")
    )
    tables = {
        "raw_count": with_quarter(lake.raw.read()).withColumn("article_count", lit(1)),
        "cleaned_count": with_quarter(lake.cleaned.read()).withColumn(
            "article_count", lit(1)
        ),
        "curated_count": lake.curated.read(),
        "serving_count": stats.table.read(),
    }
    for name, df in tables.items():
        table_counts = df.select("year", "quarter", col("article_count").alias(name))
        counts = counts.unionByName(table_counts, allowMissingColumns=True)
    sum_exprs = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("purged_count", *tables)
    )
    return counts.groupBy("year", "quarter").agg(*sum_exprs)


def _create_lake_with_dumps(spark: SparkSession, folder: str) -> tuple[Lake, str]:
    lake = Lake.scratch(spark)
    return lake, unpack_dumps(
        Corpus(spark, folder).table("dump_files"), lake.path("dumps")
    )


def _ingest_delivery(
    lake: Lake, name: str, dumps: DataFrame, overwrite: bool = False
) -> dict[Month, int]:
    source = unpack_dumps(dumps, lake.path(name))
    try:
        return ingest_json(lake.raw, source, overwrite=overwrite).written.rows
    except NoLoadableFilesError:
        return {}


def _read_curated(lake: Lake) -> DataFrame:
    return lake.curated.read().select("year", "quarter", *CURATED_COLUMNS)


def _read_curated_with_counts(lake: Lake, count_exprs: dict[str, str]) -> DataFrame:
    curate_quarters(
        lake, measures=[F.expr(expr).alias(name) for name, expr in count_exprs.items()]
    )
    return lake.curated.read(also=dict.fromkeys(count_exprs, "bigint"))
