"""Test streaming jobs with out-of-order data and failures. All payloads, even corrupt ones, are synthetic."""

import json
import os
import random
from datetime import datetime, timedelta

import pytest

from newsmill.corpus import Corpus
from newsmill.plans.monthly import process_months
from newsmill.sources.feed import kafka_messages, watch_dumps, read_message_stream
from newsmill.storage.locations import Location
from newsmill.storage.tables import PartitionedTable
from newsmill.streaming import sql
from newsmill.streaming.aggregates import (
    FeedMonitor,
    HourlyCounts,
    QuarterlyTotals,
    SlidingSentiment,
    SourceSessions,
)
from newsmill.streaming.ingest import (
    DumpFolderIngest,
    FeedEnrich,
    FeedIngest,
    LatestVersions,
)
from tests.support import (
    article,
    assert_matches_sql,
    to_multiset,
    connect_duckdb,
    list_data_files,
    failing,
    table,
    timed,
    values,
    write_files,
)

MIDNIGHT = datetime(2021, 10, 1)


def make_message(
    message_id: int, minutes: float = 0, age: timedelta = timedelta(0), **fields
) -> tuple:
    received_at = MIDNIGHT + timedelta(minutes=minutes)
    defaults = {"id": 1, "title": "A", "language": "en", "source-name": "Wire"}
    return (
        message_id,
        received_at,
        json.dumps({**defaults, "publishedAt": str(received_at - age), **fields}),
    )


def deliver_messages(lake, messages: list[tuple]):
    landing_dir = lake.path("landing")
    table(lake.spark, "feed_messages", messages).write.parquet(
        landing_dir, mode="append"
    )
    return read_message_stream(lake.spark, landing_dir)


@pytest.fixture(scope="module")
def disorderly_feed(spark, tmp_path_factory):
    """Generate out-of-order messages around a quarter boundary, with many duplicate deliveries."""
    rng = random.Random(7)
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    messages = [
        make_message(
            message_id,
            minutes=30 * rng.randrange(-40, 40),
            age=rng.choice(
                [0 * day, day / 24, day, day + microsecond, -microsecond, 200 * day]
            ),
            id=rng.choice([None, *range(15)]),
            title=rng.choice(["Good", "bad, good", "bad", "?", None]),
            category=rng.choice(["sports", "", None]),
            **{"source-name": rng.choice(["Wire", "wire", None])},
        )
        for message_id in range(90)
    ]
    messages += [
        (100 + n, MIDNIGHT, payload)
        for n, payload in enumerate([None, "", "[]", "{}", '{"id'])
    ]
    messages += rng.choices(messages, k=50)
    rng.shuffle(messages)
    folder = tmp_path_factory.mktemp("feed")
    # Corpus timestamps are stored without a time zone.
    feed = table(spark, "feed_messages", messages)
    feed_ntz = feed.withColumn("received_at", feed.received_at.cast("timestamp_ntz"))
    feed_ntz.write.parquet(f"{folder}/feed_messages.parquet")
    lexicon = table(
        spark, "sentiment_lexicon", [("en", "good", 0.5), ("en", "bad", -0.25)]
    )
    lexicon.write.parquet(f"{folder}/sentiment_lexicon.parquet")
    return messages, str(folder)


@pytest.mark.parametrize(
    ("job_type", "scored", "stored_in", "statement"),
    [
        (FeedIngest, False, "raw", sql.STREAM_INGEST_FEED),
        (FeedEnrich, True, "cleaned", sql.STREAM_CLEAN_ENRICH),
        (QuarterlyTotals, True, "curated", sql.STREAM_QUARTERLY_AGGREGATE),
        (LatestVersions, False, None, sql.STREAM_LATEST_ARTICLES),
        (HourlyCounts, False, None, sql.STREAM_HOURLY_COUNTS),
        (SlidingSentiment, True, None, sql.STREAM_SLIDING_SENTIMENT),
        (SourceSessions, False, None, sql.STREAM_SOURCE_SESSIONS),
        (FeedMonitor, False, None, sql.STREAM_FEED_MONITOR),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_out_of_order_stream_with_replay_matches_batch_result(
    spark, lake, disorderly_feed, job_type, scored, stored_in, statement
):
    messages, folder = disorderly_feed
    job = job_type(lake, Corpus(spark, folder).lexicon()) if scored else job_type(lake)
    # The first micro-batch fails after writing its output but before it is committed.
    with failing(PartitionedTable, "append"):
        job.catch_up(deliver_messages(lake, messages[:70]))
    job.catch_up(deliver_messages(lake, messages[70:]))
    stored = (getattr(lake, stored_in) if stored_in else job.table).read()
    assert_matches_sql(
        stored.select(connect_duckdb(folder).sql(statement).columns), statement, folder
    )


def test_batch_interrupted_during_file_moves_is_written_exactly_once(lake):
    invalid_messages = [(3, MIDNIGHT, "ping"), (4, MIDNIGHT, "{}")]
    feed = deliver_messages(
        lake, [make_message(1, minutes=-1), make_message(2), *invalid_messages]
    )
    with failing(Location, "move_to", after=2):
        FeedIngest(lake).catch_up(feed)
    FeedIngest(lake).catch_up(feed)
    assert to_multiset(lake.raw.read(), "message_id", "month") == {
        (1, 9): 1,
        (2, 10): 1,
    }
    skipped = to_multiset(FeedIngest(lake).quarantine.read(), "payload", "skip_reason")
    assert skipped == {("ping", "corrupt"): 1, ("{}", "bad_time"): 1}


def test_upserts_are_append_only_until_compaction(lake, monkeypatch):
    job = LatestVersions(lake)
    job.tidy_every, backing_table = 3, job.table.stored
    job.catch_up(
        deliver_messages(lake, [make_message(1, title="Draft"), make_message(2, id=2)])
    )
    files_before = list_data_files(backing_table.root)
    with monkeypatch.context() as patch:
        patch.setattr(backing_table, "_scan", None)
        job.catch_up(
            deliver_messages(
                lake, [make_message(3, age=timedelta(days=1), title="Final")]
            )
        )
    assert (
        files_before < list_data_files(backing_table.root)
        and backing_table.read().count() == 3
    )

    job.catch_up(deliver_messages(lake, [make_message(2, id=2), make_message(4, id=2)]))
    for df in (backing_table.read(), job.table.read()):
        assert to_multiset(df, "title", "message_count", "month") == {
            ("Final", 2, 9): 1,
            ("A", 2, 10): 1,
        }
    seen_path = lake.path(f"streams/{job.name}/seen")
    assert (
        len(list_data_files(seen_path)) == 1
        and lake.spark.read.parquet(seen_path).count() == 4
    )


def test_late_message_merges_sessions_across_month_boundary(lake):
    job = SourceSessions(lake)
    job.catch_up(
        deliver_messages(
            lake, [make_message(1, minutes=-60), make_message(2, minutes=60)]
        )
    )
    assert values(job.table.read(), "message_count") == [1, 1]
    job.catch_up(deliver_messages(lake, [make_message(3)]))
    assert values(job.table.read(), "message_count") == [3]


def test_late_messages_are_deferred_to_monthly_run(lake):
    job = HourlyCounts(lake)
    job.catch_up(
        deliver_messages(
            lake, [make_message(1), make_message(2, age=timedelta(days=40))]
        )
    )
    process_months(lake, job.set_aside.read())
    assert to_multiset(lake.cleaned.read(), "message_id", "month") == {(2, 8): 1}


def test_streaming_totals_add_to_quarter_written_by_batch_job(
    spark, lake, disorderly_feed
):
    process_months(lake, timed(spark, *[article(1, "2021-10-01")] * 3))
    job = QuarterlyTotals(lake, Corpus(spark, disorderly_feed[1]).lexicon())
    job.catch_up(deliver_messages(lake, [make_message(1, title="good")]))
    assert to_multiset(lake.curated.read(), "article_count", "avg_sentiment") == {
        (4, 0.125): 1
    }


def test_ingests_dumps_once_regardless_of_age_and_tracks_files_without_valid_rows(
    spark, lake, tmp_path
):
    line = '{"id": 1, "date": "2020-07-01"}'
    initial_files = {"a [1].jsonl": line, "cut.json": "[{", "none.json": "[]"}
    landing_dir = write_files(tmp_path / "in", initial_files)
    DumpFolderIngest(lake).catch_up(watch_dumps(spark, landing_dir))
    write_files(tmp_path / "in", {"again.jsonl": line, "untimed.json": '[{"id": 2}]'})
    os.utime(tmp_path / "in" / "again.jsonl", (1e9, 1e9))
    DumpFolderIngest(lake).catch_up(watch_dumps(spark, landing_dir))

    def get_source_filenames(output_table):
        return list(map(os.path.basename, values(output_table.read(), "source_file")))

    assert get_source_filenames(lake.raw) == ["a%20%5B1%5D.jsonl", "again.jsonl"]
    assert get_source_filenames(DumpFolderIngest(lake).fruitless) == [
        "cut.json",
        "none.json",
        "untimed.json",
    ]


def test_converts_kafka_records_to_feed_messages(spark):
    schema = "key binary, value binary, timestamp timestamp"
    messages = kafka_messages(spark.createDataFrame([(b"7", b"{}", MIDNIGHT)], schema))
    assert to_multiset(messages) == to_multiset(
        table(spark, "feed_messages", [(7, MIDNIGHT, "{}")])
    )
