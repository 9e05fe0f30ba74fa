import json
import os
from datetime import date, datetime
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql.functions import length, lit, raise_error

from newsmill.operators.scoring import Lexicon, column_scorer, python_scorer
from newsmill.periods import Month, MonthRange, Quarter
from newsmill.plans import backfill
from newsmill.plans.backfill import Backfill
from newsmill.plans.catch_up import CatchUpReport, ScorerMismatchError, catch_up
from newsmill.plans.clean import clean_months, write_cleaned
from newsmill.plans.curate import curate_quarters
from newsmill.plans.incremental import DumpLedger, list_dumps
from newsmill.plans.ingest import append_to_raw
from newsmill.plans.monthly import process_dumps, process_months, rescore, run_for_date
from newsmill.plans.purge import purge_outlet
from newsmill.plans.upsert import latest_articles_table, merge_latest_versions
from newsmill.serving.lookup import list_datasets
from newsmill.serving.stats_table import QuarterlyStats
from newsmill.storage.lake import Lake
from newsmill.storage.locations import Location
from newsmill.storage.tables import PartitionedTable
from tests.support import (
    article,
    to_multiset,
    list_data_files,
    failing,
    table,
    timed,
    values,
    write_files,
)

JULY = Month(2020, 7)


def make_json_dump(*days: str) -> str:
    return json.dumps(
        [{"id": n, "title": "A", "publishedAt": day} for n, day in enumerate(days)]
    )


@pytest.fixture
def source(tmp_path) -> str:
    days = ("2020-11-30", "2020-12-01", "2020-12-31", "2021-01-01", "2021-04-01")
    return write_files(tmp_path / "in", {"a.json": make_json_dump(*days)})


def test_cleaning_falls_back_to_title_only_when_translation_is_null(spark, lake):
    articles = timed(
        spark,
        article(1, title="Título", en_title="The TITLE!"),
        article(2, title="Título"),
        article(3, en_title=""),
        article(4, title=None),
        article(5, "2020-08-01"),
    )
    append_to_raw(lake.raw, articles.withColumn("desk", lit("night")))
    report = clean_months(lake, [JULY])
    assert (report.written.total, report.dropped_count) == (2, 2)
    stored = to_multiset(
        lake.cleaned.read_stored(), "clean_headline", "sentiment_score", "desk"
    )
    assert set(stored) == {("the title", 0.0, "night"), ("título", 0.0, "night")}


def test_scores_out_of_range_are_stored_as_null_and_counted(spark, lake):
    scores = {
        "a": -1,
        "b": 1.0,
        "c": 1.0000001,
        "d": float("nan"),
        "e": None,
        "f": float("-inf"),
    }
    articles = timed(spark, *(article(title=title) for title in scores))
    assert write_cleaned(lake, articles, python_scorer(scores.get)).measures == {
        "unscored": 4
    }
    curate_quarters(lake)
    assert to_multiset(lake.curated.read(), "article_count", "avg_sentiment") == {
        (6, 0.0): 1
    }


def test_externally_written_partitions_resolve_columns_by_name(spark, lake):
    schema = "title string, `en-title` string, `source-name` string, year string, month string"
    july_path = lake.raw.folder_of(JULY).path
    spark.createDataFrame([("a", "B", "Old", "2020", "7")], schema).write.parquet(
        july_path
    )
    append_to_raw(lake.raw, timed(spark, article(1, "2020-08-01")))
    clean_months(lake)
    curate_quarters(lake)
    assert values(lake.cleaned.read(), "clean_headline") == ["b", "plain news"]
    groups = to_multiset(lake.curated.read(), "language", "source_name")
    assert set(groups) == {(None, "Old"), ("en", "Wire")}


def test_corrupt_month_partition_fails_only_its_quarter(spark, lake):
    write_cleaned(lake, timed(spark, article(1), article(2, "2020-10-01")))
    # Intentionally invalid Parquet.
    Path(lake.cleaned.folder_of(JULY).path, "part-broken.parquet").write_text("broken")
    assert curate_quarters(lake, [Quarter(2020, 4)]).total == 1
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        curate_quarters(lake, [Quarter(2020, 3)])


def test_emptying_only_month_in_quarter_removes_quarter(spark, lake):
    process_months(lake, timed(spark, article(1), article(2, "2020-10-01")))
    report = process_months(lake, timed(spark), MonthRange.only(JULY))
    assert report.raw.emptied == report.cleaned.emptied == (JULY,)
    assert values(list_datasets(lake.curated), "dataset") == ["year=2020/quarter=4"]
    for zone in (lake.raw, lake.cleaned, lake.curated):
        assert spark.read.parquet(zone.root.path).count() == 1


def test_failed_stage_stops_downstream_stages(spark, lake):
    failing_scorer = column_scorer(
        lambda headline: raise_error(headline).cast("double")
    )
    with pytest.raises(Exception, match="plain news"):
        process_months(lake, timed(spark, article()), scorer=failing_scorer)
    assert lake.raw.partitions() == [JULY]
    assert lake.cleaned.partitions() == lake.curated.partitions() == []


def test_rescoring_leaves_raw_zone_unchanged(spark, lake):
    process_months(lake, timed(spark, article()))
    raw_files = list_data_files(lake.raw.root)
    rescore(lake, column_scorer(lambda headline: length(headline) / 20))
    assert list_data_files(lake.raw.root) == raw_files
    assert values(lake.curated.read(), "avg_sentiment") == [0.5]


def test_backfill_matches_out_of_order_monthly_runs(spark, lake, tmp_path, source):
    for run_date in (date(2021, 2, 1), date(2021, 1, 15), date(2021, 1, 1)):
        run_for_date(lake, source, run_date)
    backfill_lake = Lake(spark, str(tmp_path / "at-once"))
    report = process_dumps(
        backfill_lake, source, MonthRange.parse("2020-12", "2021-01")
    )
    assert (
        report.raw.rows
        == report.cleaned.rows
        == {Month(2020, 12): 2, Month(2021, 1): 1}
    )
    assert to_multiset(lake.curated.read()) == to_multiset(backfill_lake.curated.read())


def test_interrupted_backfill_resumes_without_repeating_completed_steps(lake, source):
    with failing(backfill, "clean_months", after=1):
        Backfill(lake, "all", months_per_step=2).run(source)
    files_before = list_data_files(lake.raw.root), list_data_files(lake.cleaned.root)
    with pytest.raises(RuntimeError, match="cannot be curated"):
        Backfill(lake, "all").curate()

    resumed = Backfill(lake, "all")
    resumed.run("/nowhere/because/ingest/is/finished")
    assert files_before[0] == list_data_files(lake.raw.root) and files_before[
        1
    ] < list_data_files(lake.cleaned.root)
    assert set(to_multiset(resumed.status())) == {
        (2020, 11, 1, 1, 1),
        (2020, 12, 2, 2, 1),
        (2021, 1, 1, 1, 2),
        (2021, 4, 1, 1, 2),
    }
    assert values(lake.curated.read(), "article_count") == [1, 1, 3]


def test_dump_deduplication_keeps_earliest_delivery(spark, lake):
    def create_delivery_df(*files):
        rows = [(n, datetime(2021, 1, day), body, "array") for n, day, body in files]
        return table(spark, "dump_files", rows)

    july_dump = make_json_dump("2020-07-01", "never")
    first_batch = [(10, 2, july_dump), (9, 2, july_dump), (1, 3, july_dump), (2, 3, "")]
    assert DumpLedger(lake.raw).ingest(create_delivery_df(*first_batch)) == 1
    all_dumps = create_delivery_df(
        *first_batch, (3, 4, july_dump), (4, 4, make_json_dump("2020-08-01"))
    )
    assert [DumpLedger(lake.raw).ingest(all_dumps) for _ in range(2)] == [1, 0]
    columns = ("file_id", "run_number", "duplicate_of", "rows_written")
    entries = to_multiset(DumpLedger(lake.raw).entries(), *columns)
    assert sorted(entries.elements()) == [
        (1, 1, 9, 0),
        (2, 1, None, 0),
        (3, 2, 9, 0),
        (4, 2, None, 1),
        (9, 1, None, 1),
        (10, 1, 9, 0),
    ]
    assert values(lake.raw.read(), "source_file") == ["4", "9"]


@pytest.mark.parametrize("moves_before_failure", [0, 1, 3])
def test_interrupted_incremental_run_loads_files_once(
    spark, lake, tmp_path, moves_before_failure
):
    folder = write_files(
        tmp_path / "in", {"a.json": make_json_dump("2020-07-01", "2020-08-01")}
    )
    with failing(Location, "move_to", after=moves_before_failure):
        DumpLedger(lake.raw).ingest(list_dumps(spark, folder))
    # A new file may have an earlier modification time than files already processed.
    write_files(tmp_path / "in", {"b.json": make_json_dump("2020-09-01")})
    os.utime(tmp_path / "in" / "b.json", (1e9, 1e9))
    DumpLedger(lake.raw).ingest(list_dumps(spark, folder))
    assert values(lake.raw.read(), "month") == [7, 8, 9]
    assert values(DumpLedger(lake.raw).entries(), "rows_written") == [1, 2]


def test_interrupted_incremental_run_recovers_with_different_input(
    spark, lake, tmp_path
):
    first_source = write_files(
        tmp_path / "in/1", {"a.json": make_json_dump("2020-07-01", "2020-08-01")}
    )
    second_source = write_files(
        tmp_path / "in/2", {"b.json": make_json_dump("2020-09-01")}
    )
    with failing(PartitionedTable, "append_once"):
        DumpLedger(lake.raw).ingest(list_dumps(spark, first_source))
    for source_path in (second_source, f"{tmp_path}/in/*"):
        DumpLedger(lake.raw).ingest(list_dumps(spark, source_path))
    assert values(lake.raw.read(), "month") == [7, 8, 9]
    assert sum(values(DumpLedger(lake.raw).entries(), "rows_written")) == 3


def test_duplicate_dump_is_detected_when_split_across_tasks(lake, tmp_path, settings):
    dump = make_json_dump(*["2020-07-01"] * 20)
    ledger = DumpLedger(lake.raw)
    assert ledger.ingest_files(write_files(tmp_path / "in", {"a.json": dump})) == 20
    # Synthetic variants: exact duplicate, reordered records, JSON Lines and trailing corruption.
    reordered = json.dumps(json.loads(dump)[::-1])
    json_lines = dump[1:-1].replace("}, ", "}\n")
    variants = {
        "b.json": dump,
        "c.json": reordered,
        "d.jsonl": json_lines,
        "e.json": dump + "{",
    }
    settings({"spark.sql.files.maxPartitionBytes": 300})
    assert (
        ledger.ingest_files(write_files(tmp_path / "in", variants), whole_bytes=0) == 40
    )
    entries = ledger.entries().orderBy("file_id").collect()
    assert [entry.rows_written for entry in entries] == [20, 0, 20, 20, 0]
    assert [entry.duplicate_of for entry in entries] == [
        None,
        entries[0].file_id,
        None,
        None,
        None,
    ]
    assert ledger.ingest_files(str(tmp_path / "in"), whole_bytes=0) == 0


ARTICLE_VERSIONS = (
    article(1, "2020-09-01", collected_at="unknown", title="Undated"),
    article(1, "2020-08-01", collected_at="2020-08-02", title=None),
    article(1, "2020-08-01", collected_at="2020-08-02", title="Final"),
)


@pytest.mark.parametrize("versions", list(permutations(ARTICLE_VERSIONS))[::2])
def test_upsert_keeps_only_latest_version_across_partitions_in_any_order(
    spark, lake, versions
):
    latest_table = latest_articles_table(lake)
    for version in versions:
        merge_latest_versions(
            latest_table, timed(spark, version, version, article(None))
        )
    assert to_multiset(latest_table.read(), "title", "month") == {("Final", 8): 1}


def test_upsert_does_not_rewrite_unchanged_partitions(spark, lake):
    latest_table = latest_articles_table(lake)
    merge_latest_versions(
        latest_table, timed(spark, article(1, title="B"), article(2, "2020-08-01"))
    )
    files_before = list_data_files(latest_table.root)
    updates = timed(
        spark, article(1, title="A"), article(2, "2020-08-01"), article(3, "2020-09-01")
    )
    assert merge_latest_versions(latest_table, updates) == [Month(2020, 9)]
    assert merge_latest_versions(latest_table, updates) == []
    assert files_before < list_data_files(latest_table.root)


def test_catch_up_reprocesses_only_periods_with_late_arriving_articles(spark, lake):
    process_months(
        lake, timed(spark, article(1), article(2, "2020-08-01"), article(3, "2021-1-1"))
    )
    assert catch_up(lake) == CatchUpReport([], [])
    files_before = list_data_files(lake.cleaned.root) | list_data_files(
        lake.curated.root
    )
    append_to_raw(lake.raw, timed(spark, article(4), article(5, "2019-12-31")))
    assert catch_up(lake) == CatchUpReport(
        [Month(2019, 12), JULY], [(2019, 4), (2020, 3)]
    )
    replaced = (
        files_before
        - list_data_files(lake.cleaned.root)
        - list_data_files(lake.curated.root)
    )
    assert {file.rpartition("/")[0] for file in replaced} == {
        "year=2020/month=07",
        "year=2020/quarter=3",
    }
    counts = to_multiset(lake.curated.read(), "year", "article_count")
    assert set(counts) == {(2019, 1), (2020, 3), (2021, 1)}


def test_catch_up_completes_run_interrupted_after_cleaning(spark, lake):
    process_months(lake, timed(spark, article(1)))
    lake.raw.replace(timed(spark), scope=[JULY])
    clean_months(lake)
    assert catch_up(lake) == CatchUpReport([], [Quarter(2020, 3)])
    assert lake.curated.read().isEmpty()


def test_interrupted_append_propagates_to_cleaned_zone(spark, lake):
    process_months(lake, timed(spark, article(1)))
    with failing(Location, "move_to", after=1):
        lake.raw.append_once("late", timed(spark, article(2)))
    rescore(lake, python_scorer(bool))
    catch_up(lake, python_scorer(bool))
    assert to_multiset(lake.curated.read(), "article_count", "avg_sentiment") == {
        (2, 1.0): 1
    }


def test_catch_up_reuses_cleaning_options_and_rejects_different_scorer(spark, lake):
    append_to_raw(lake.raw, timed(spark, article(1, title="हिन्दी")))
    clean_months(lake, scorer=python_scorer(bool), keep_marks=True)
    append_to_raw(lake.raw, timed(spark, article(2, "2020-08-01", title="हिन्दी")))
    with pytest.raises(ScorerMismatchError, match="scored by bool, not neutral_scorer"):
        catch_up(lake)
    assert catch_up(lake, python_scorer(bool)).months == [Month(2020, 8)]
    assert to_multiset(lake.cleaned.read(), "clean_headline", "sentiment_score") == {
        ("हिन्दी", 1.0): 2
    }


def test_catch_up_rejects_lexicon_with_different_weights(spark, lake):
    def make_lexicon(*entries):
        return Lexicon(table(spark, "sentiment_lexicon", list(entries)))

    entries = ("en", "gift", 0.5), ("de", "gift", -0.5)
    append_to_raw(lake.raw, timed(spark, article(1)))
    clean_months(lake, scorer=make_lexicon(*entries))
    append_to_raw(lake.raw, timed(spark, article(2, "2020-08-01")))
    with pytest.raises(ScorerMismatchError):
        catch_up(lake, make_lexicon(("en", "gift", 0.25), entries[1]))
    assert catch_up(lake, make_lexicon(*entries[::-1], *entries)).months == [
        Month(2020, 8)
    ]


def test_interrupted_purge_resumes_and_preserves_unaffected_partitions(spark, lake):
    to_purge = [article(n, source_name="Gone") for n in (1, None)] + [
        article(1, "2020-10-01")
    ]
    to_retain = [article(2), article(None), article(3, "2021-01-01")]
    process_months(lake, timed(spark, *to_purge, *to_retain))
    stats = QuarterlyStats(lake)
    stats.load(lake.cleaned.read())
    tables = (lake.raw, lake.cleaned, lake.curated, stats.table)
    unaffected_files = [
        {f for f in list_data_files(t.root) if "year=2021" in f} for t in tables
    ]

    with failing(QuarterlyStats, "load"):
        purge_outlet(lake, "Gone")
    assert purge_outlet(lake, "Gone") == {JULY: 2, Month(2020, 10): 1}
    files = [list_data_files(t.root) for t in tables]
    assert all(
        before and before < after for before, after in zip(unaffected_files, files)
    )
    for zone in tables[:2]:
        assert to_multiset(zone.read(), "article_id") == {(2,): 1, (None,): 1, (3,): 1}
    for totals in tables[2:]:
        assert to_multiset(totals.read(), "quarter", "article_count") == {
            (3, 2): 1,
            (1, 1): 1,
        }
    assert purge_outlet(lake, "Gone") == {} and files == [
        list_data_files(t.root) for t in tables
    ]
