"""JSON ingestion tests. All dumps are synthetic, and the malformed ones are intentional."""

import gzip
import json
import logging
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnull, to_json

from newsmill.periods import Month, MonthRange
from newsmill.plans.ingest import NoLoadableFilesError, ingest_json
from newsmill.plans.queries import ingest_trial_sample
from newsmill.plans.sql import RECORDS_OF_TIMED_FILES
from newsmill.quality.deliveries import (
    audit_dumps,
    find_schema_problems,
    inventory_fields,
)
from newsmill.sources.archive import archived_file_id, unpack_dumps
from newsmill.sources.dumps import as_articles, read_records
from newsmill.storage.locations import Location
from tests.support import (
    to_multiset,
    connect_duckdb,
    list_data_files,
    create_dumps_df,
    count_nonempty_partitions,
    values,
    write_files,
)

VALID_RECORD = '{"id": 1, "title": "A", "publishedAt": "2020-07-01"}'


def record(article_id: int, published_at: str = "2020-07-01", **fields) -> dict:
    return {"id": article_id, "title": "A", "publishedAt": published_at, **fields}


def to_json_multiset(records: DataFrame) -> Counter:
    return to_multiset(records.select("source_file", "time_field", to_json("record")))


def test_ingests_both_layouts_into_month_partitions_with_extra_fields(lake, tmp_path):
    source = write_files(
        tmp_path / "in",
        {
            "a.json": json.dumps(
                [record(1, tags=["x"], **{"en-title": "É"})], indent=2
            ),
            "b.jsonl": json.dumps(record(2, "2020-06-30T23:30:00+05:00")) + "\r\n\n \n",
            "notes.txt": "not a dump",
        },
    )
    report = ingest_json(lake.raw, f"{source}/*.json*")
    assert report.written.rows == {Month(2020, 6): 1, Month(2020, 7): 1}
    assert (report.dropped_count, report.refused_count) == (0, 0)
    partition_dirs = {path[:18] for path in list_data_files(lake.raw.root)}
    assert partition_dirs == {"year=2020/month=06", "year=2020/month=07"}
    row = lake.raw.read([Month(2020, 7)]).first()
    assert (row.en_title, row.extra, row.origin) == ("É", {"tags": '["x"]'}, "json")


def test_reads_gzip_and_bom_prefixed_dumps(lake, tmp_path):
    source = write_files(
        tmp_path / "in",
        {"a.json": f"\ufeff[{VALID_RECORD}]", "b.jsonl": f"\ufeff{VALID_RECORD}"},
    )
    (tmp_path / "in" / "c.jsonl.gz").write_bytes(
        gzip.compress(f"{VALID_RECORD}\n{VALID_RECORD}".encode())
    )
    assert ingest_json(lake.raw, source).written.total == 4


def test_detects_time_field_per_file_without_per_record_fallback(lake, tmp_path):
    mixed = [{"id": 1, "date": "2020-01-01"}, {"id": 2, "PubDate": "2020-02-01"}]
    null_only = [{"id": 3, "date": "2020-03-01", "publishedAt": None}]
    epochs = [
        {"id": n, "timestamp": t} for n, t in [(4, 0), (5, "0"), (6, 0.5), (7, 10**18)]
    ]
    files = {
        f"{n}.json": json.dumps(dump)
        for n, dump in enumerate([mixed, null_only, epochs])
    }
    report = ingest_json(lake.raw, write_files(tmp_path / "in", files))
    ingested = to_multiset(lake.raw.read(), "article_id", "published_ts")
    assert set(ingested) == {(2, datetime(2020, 2, 1)), (4, datetime(1970, 1, 1))}
    assert report.dropped_count == 5


def test_large_jsonl_file_uses_one_time_field_across_splits(spark, tmp_path, settings):
    lines = [json.dumps({"id": n, "date": "2020-01-01"}) for n in range(500)] + [
        VALID_RECORD
    ]
    source = write_files(tmp_path / "in", {"a.jsonl": "\n".join(lines)})
    settings({"spark.sql.files.maxPartitionBytes": 2000})
    records = read_records(spark, source, whole_bytes=2000)
    assert count_nonempty_partitions(records) > 1
    articles = as_articles(records).filter("published_ts IS NOT NULL")
    assert to_multiset(articles, "article_id", "published_ts") == {
        (1, datetime(2020, 7, 1)): 1
    }


def test_splits_large_arrays_across_partitions_regardless_of_formatting(
    spark, tmp_path, settings
):
    dump = [
        record(n, title='"}, {"id": ]\\', media=[{"id": "a"}, {"id": "b"}])
        for n in range(300)
    ]
    dump[7:9] = [{}, dict(reversed(dump[8].items()))]
    dump[20] = record(20, title="{" * 9000, media=[{"id": "}"}] * 900)
    styles = enumerate([{}, {"indent": 2}, {"separators": (",", ":")}])
    files = {f"{n}.json": f"\ufeff{json.dumps(dump, **style)}\n" for n, style in styles}
    source = write_files(tmp_path / "in", files)
    settings({"spark.sql.files.maxPartitionBytes": 4000})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    records = read_records(spark, source, whole_bytes=2000)
    assert all(
        count_nonempty_partitions(records.filter(archived_file_id() == n)) > 3
        for n in range(3)
    )
    assert to_json_multiset(records) == to_json_multiset(read_records(spark, source))
    assert records.count() == 900


def test_coerces_ids_and_titles_from_other_json_types(lake, tmp_path):
    pairs = [
        ("42", 404),
        (-1, True),
        (1.0, {"a": 1}),
        (2**63, [1]),
        ("4 2", None),
        (True, ""),
    ]
    dump = json.dumps([record(raw_id, title=title) for raw_id, title in pairs])
    ingest_json(lake.raw, write_files(tmp_path / "in", {"a.json": dump}))
    assert to_multiset(lake.raw.read(), "article_id", "title") == Counter(
        [
            (42, "404"),
            (-1, "true"),
            (None, '{"a":1}'),
            (None, "[1]"),
            (None, None),
            (None, ""),
        ]
    )


def test_rejects_and_reports_file_without_time_field(lake, tmp_path, caplog):
    files = {
        "good.json": f"[{VALID_RECORD}]",
        "bad.json": '[{"issued": "2020-01-01"}, {"title": "A"}]',
    }
    with caplog.at_level(logging.WARNING):
        report = ingest_json(lake.raw, write_files(tmp_path / "in", files))
    [(file, field_names, *_)] = lake.spark.read.parquet(
        f"{lake.raw.root}/_refused"
    ).collect()
    assert file.endswith("bad.json") and field_names == ["issued", "title"]
    assert "bad.json" in caplog.text and report.written.total == 1
    assert report.refused_count == 1


def test_reports_rejects_when_nothing_is_written(lake, tmp_path):
    files = {"a.jsonl": f'{VALID_RECORD}\n{{}}\n{{"cut', "b.json": "[{}, {}]"}
    report = ingest_json(
        lake.raw, write_files(tmp_path / "in", files), MonthRange.parse("2030-01")
    )
    assert (report.written.total, report.dropped_count, report.corrupt_count) == (
        0,
        4,
        1,
    )
    rejected_files = lake.spark.read.parquet(f"{lake.raw.root}/_refused")
    assert [file[-6:] for file in values(rejected_files, "source_file")] == ["b.json"]


def test_supports_custom_time_field(lake, tmp_path):
    source = write_files(tmp_path / "in", {"a.txt": '{"issued": "2020-01-01"}\n{"cut'})
    report = ingest_json(lake.raw, source, layout="lines", time_field="issued")
    assert report.corrupt_count == 1 and report.written.rows == {Month(2020, 1): 1}
    with pytest.raises(NoLoadableFilesError):
        ingest_json(lake.raw, source, layout="lines", time_field="mistyped")


def test_append_duplicates_rows_and_overwrite_replaces_only_affected_partitions(
    lake, tmp_path
):
    two_month_source = write_files(
        tmp_path / "1", {"a.json": json.dumps([record(1), record(2, "2020-08-01")])}
    )
    july_source = write_files(tmp_path / "2", {"a.json": json.dumps([record(3)])})
    ingest_json(lake.raw, two_month_source)
    ingest_json(lake.raw, two_month_source)
    august_files = {
        path for path in list_data_files(lake.raw.root) if "month=08" in path
    }
    ingest_json(lake.raw, july_source, overwrite=True)
    assert to_multiset(lake.raw.read(), "article_id") == {(2,): 2, (3,): 1}
    assert august_files < list_data_files(lake.raw.root)


def test_reports_months_within_range_in_calendar_order(lake, tmp_path):
    dump = json.dumps([record(month, f"2020-{month}-1") for month in (11, 1, 10, 2)])
    source = write_files(tmp_path / "in", {"a.json": dump})
    report = ingest_json(lake.raw, source, MonthRange.parse(start="2020-02"))
    assert [month.month for month in report.written.rows] == [2, 10, 11]


@pytest.mark.parametrize("options", [{}, {"sample": 5}])
def test_raises_with_field_names_when_all_files_are_rejected(lake, tmp_path, options):
    source = write_files(tmp_path / "in", {"a.json": '[{"issued": "2020-01-01"}]'})
    with pytest.raises(NoLoadableFilesError, match=f"(?s){source}.*a.json.*issued"):
        ingest_json(lake.raw, source, **options)
    assert not lake.raw.root.exists() and lake.raw.read().count() == 0


@pytest.mark.parametrize("whole_bytes", [0, 1 << 20])
def test_documents_layout_requires_single_object_or_array_of_objects(
    spark, tmp_path, whole_bytes
):
    multiline_json = json.dumps(record(1, image={"url": "}"}), indent=2)
    bodies = [
        multiline_json,
        f" [{VALID_RECORD}, {VALID_RECORD}]",
        f"{VALID_RECORD}\n{VALID_RECORD}",
        f"{VALID_RECORD},{VALID_RECORD}",
        multiline_json[:-1],
        "7",
    ]
    source = write_files(
        tmp_path / "in", {f"{n}.json": body for n, body in enumerate(bodies)}
    )
    records_by_file = read_records(
        spark, source, "documents", None, whole_bytes
    ).groupBy(archived_file_id())
    counts = records_by_file.agg(count("record"), count_if(isnull("record")))
    assert set(to_multiset(counts)) == {
        (0, 1, 0),
        (1, 2, 0),
        *((n, 0, 1) for n in range(2, 6)),
    }


def test_preserves_raw_text_of_non_string_values(lake, tmp_path):
    titles = ["12.0", "1.50", "-1e3", '{"b":1,"a":2.0}', "[1.0]", "9" * 40]
    lines = "\n".join(
        f'{{"date": 0, "url": null, "title": {title}}}' for title in titles
    )
    ingest_json(lake.raw, write_files(tmp_path / "in", {"a.jsonl": lines}))
    assert set(to_multiset(lake.raw.read(), "title", "url")) == {
        (title, None) for title in titles
    }


def test_typed_extra_columns_survive_schema_drift(lake, tmp_path, caplog):
    first_batch = [
        record(
            1,
            tags=["a", None],
            image={"url": "u"},
            mixed=1,
            year=1999,
            Tags=1.5,
            none=None,
        ),
        record(
            2, tags=[], image={"width": 3, "OBJECT<a": {}}, mixed={"a": "b"}, Tags=2
        ),
        record(3, "never", dropped=True),
    ]
    with caplog.at_level(logging.INFO, "newsmill"):
        for name, dump in {
            "1": first_batch,
            "2": [record(4, tags="text", image={"new": True})],
        }.items():
            source = write_files(tmp_path / name, {"a.json": json.dumps(dump)})
            ingest_json(lake.raw, source, typed_extras=True)
    assert (
        "`tags` array<string>" in caplog.text
        and "time fields: publishedAt" in caplog.text
    )
    row1, row2, row4 = lake.raw.read_stored().orderBy("article_id").collect()
    assert (row1.Tags, row1.tags_2, row1.image.url, row1.mixed) == (
        1.5,
        ["a", None],
        "u",
        "1",
    )
    assert (row1.year, row1.year_2, row1.none, row1.dropped) == (2020, 1999, None, None)
    assert (row2.Tags, row2.tags_2, row2.image.width, row2.mixed) == (
        2.0,
        [],
        3,
        '{"a":"b"}',
    )
    assert (row4.tags_3, row4.image.new) == ("text", True)


# Each case is (layout, file body, expected valid records, expected corrupt records).
PARSE_CASES = [
    ("array", "", 0, 0),
    ("array", " \n", 0, 0),
    ("array", "[]", 0, 0),
    ("array", f"[{VALID_RECORD}, {{}}]\n", 2, 0),
    ("array", '[{"image": {"a": 1, "a": 2}}]', 1, 0),
    ("array", VALID_RECORD, 0, 1),
    ("array", "null", 0, 1),
    ("array", f"[{VALID_RECORD}", 0, 1),
    ("array", f"[{VALID_RECORD},]", 0, 1),
    ("array", f"[{VALID_RECORD}] more", 0, 1),
    ("array", f"[{VALID_RECORD}]}}", 0, 1),
    ("array", f"[{VALID_RECORD}][{VALID_RECORD}]", 0, 1),
    ("array", f"[{VALID_RECORD}, null]", 0, 1),
    ("array", f"[{VALID_RECORD}, 1]", 0, 1),
    ("array", f"[[{VALID_RECORD}]]", 0, 1),
    ("array", json.dumps([VALID_RECORD]), 0, 1),
    ("lines", "\n \n", 0, 0),
    ("lines", f"{VALID_RECORD}\n{VALID_RECORD[:-1]}\n{VALID_RECORD}", 2, 1),
    (
        "lines",
        f"{VALID_RECORD} more\n{VALID_RECORD},{VALID_RECORD}\n{VALID_RECORD}{VALID_RECORD}\n[{VALID_RECORD}]",
        0,
        4,
    ),
    ("lines", 'null\n7\n"text"\n{\'id\': 1}\n{"id": NaN}', 0, 5),
    ("lines", '{"title": "a\u2028b",\r"id": 1}', 1, 0),
]


def test_audit_counts_valid_and_corrupt_records(spark):
    audit = audit_dumps(
        create_dumps_df(spark, [(layout, body) for layout, body, *_ in PARSE_CASES])
    )
    counts = audit.orderBy("file_id").selectExpr(
        "record_count - corrupt_count", "corrupt_count"
    )
    assert list(map(tuple, counts.collect())) == [case[2:] for case in PARSE_CASES]


def test_split_reads_match_whole_file_reads(spark, tmp_path):
    pair = f"{VALID_RECORD}, {VALID_RECORD}"
    nested = json.dumps(record(2, related=[{"id": 3}, {"id": 4}]))
    arrays = [
        f"[{pair}, {nested}]",
        f"[{pair}][{pair}]",
        f"[{pair}], {VALID_RECORD}",
        f"[{pair[:-1]}",
    ]
    arrays += [
        f"{pair}]",
        f"[{pair}, 1, {pair}]",
        f"[{pair}] more",
        f"[{pair}, {pair}]",
    ]
    bodies = [
        *((layout, body) for layout, body, *_ in PARSE_CASES),
        *(("array", a) for a in arrays),
    ]
    bodies.append(("array", f"[{', '.join([VALID_RECORD] * 20)}]"))
    source = unpack_dumps(create_dumps_df(spark, bodies), str(tmp_path / "in"))
    (tmp_path / "in" / "packed.json.gz").write_bytes(
        gzip.compress(f"[{pair}]".encode())
    )
    split_records = read_records(spark, source, whole_bytes=0)
    whole_file_records = read_records(spark, source)
    assert to_json_multiset(split_records) == to_json_multiset(whole_file_records)


@pytest.mark.parametrize("mounted", [True, False])
def test_unpack_preserves_records_on_mounted_and_unmounted_storage(
    spark, lake, monkeypatch, mounted
):
    monkeypatch.setattr(Location, "is_mounted", mounted)
    dumps = create_dumps_df(spark, [(layout, body) for layout, body, *_ in PARSE_CASES])
    records_by_file = read_records(spark, unpack_dumps(dumps, lake.path("in"))).groupBy(
        archived_file_id()
    )
    counts = records_by_file.agg(count("record"), count_if(isnull("record")))
    assert set(to_multiset(counts)) == {
        (n, *case[2:]) for n, case in enumerate(PARSE_CASES) if any(case[2:])
    }


def test_audit_reports_lexicographically_smallest_time_field_spelling(spark):
    body = json.dumps(
        [record(1), {"PUBLISHEDAT": "2020-01-01", "en-title": "", "title": "A"}, {}]
    )
    audit = audit_dumps(create_dumps_df(spark, [("array", body)])).first()
    assert tuple(audit) == (0, "PUBLISHEDAT", 3, 0, 1, 1, 1)


def test_field_inventory_distinguishes_all_json_types(spark):
    samples = ["null", 1, 1.5, True, [], {}, None]
    body = json.dumps([{"x": value} for value in samples] + [{"X": "y"}])
    inventory = inventory_fields(
        create_dumps_df(spark, [("array", body), ("lines", '{"x": -1e3}')])
    )
    seen_once = {
        ("x", json_type, 1, 1)
        for json_type in ("string", "boolean", "array", "object", "null")
    }
    assert set(
        to_multiset(inventory, "field_name", "json_type", "record_count", "file_count")
    ) == (seen_once | {("x", "number", 3, 2), ("X", "string", 1, 1)})


def test_schema_check_detects_missing_fields_and_wrong_types(spark):
    null_record = dict.fromkeys(
        ["title", "en-title", "language", "source-name", "DATE"]
    )
    invalid_records = [{"title": 1, "language": "en"}, {"title": "A", "en-title": None}]
    bodies = [
        ("array", json.dumps(dump)) for dump in ([null_record], invalid_records, [])
    ] + [("lines", "{")]
    assert set(to_multiset(find_schema_problems(create_dumps_df(spark, bodies)))) == {
        (1, "title", "wrong_type", 1),
        (1, "source-name", "missing", 2),
        (1, "publishedAt", "missing", 2),
    }


def test_sample_run_writes_and_reports_same_sample(lake, tmp_path):
    dump = json.dumps([record(n, f"2020-{n % 14}-1") for n in range(200)])
    report = ingest_json(
        lake.raw, write_files(tmp_path / "in", {"a.json": dump}), sample=30
    )
    assert report.records.count() == 30
    valid_records = report.records.filter("published_ts IS NOT NULL")
    assert to_multiset(lake.raw.read(), "article_id") == to_multiset(
        valid_records, "article_id"
    )
    assert report.written.rows == to_multiset(lake.raw.read(), "year", "month")


def test_sample_run_opens_only_required_files(lake, tmp_path):
    source = write_files(
        tmp_path / "in", {"a.json": json.dumps([record(n) for n in range(50)])}
    )
    (tmp_path / "in" / "unreadable.json.gz").write_bytes(b"not what its name says")
    report = ingest_json(lake.raw, source, sample=30)
    assert (
        report.written.total == 30
        and len(set(values(report.records, "source_file"))) == 1
    )


def test_sample_run_takes_all_records_when_input_is_below_sample_size(lake, tmp_path):
    files = {
        "a.json": f"[{VALID_RECORD}, {{}}]",
        "refused.json": "[{}]",
        "cut.json": f"[{VALID_RECORD}",
    }
    report = ingest_json(lake.raw, write_files(tmp_path / "in", files), sample=30)
    assert (report.records.count(), report.written.total) == (2, 1)


def test_sample_run_returns_100_corpus_records(spark, corpus_folder):
    sample = to_multiset(ingest_trial_sample(spark, corpus_folder))
    assert sample.total() == 100
    assert sample <= Counter(
        connect_duckdb(corpus_folder).sql(RECORDS_OF_TIMED_FILES).fetchall()
    )


def test_trailing_brace_marks_array_corrupt_in_split_and_whole_file_reads(
    spark, tmp_path
):
    # Synthetic dumps; the first is intentionally malformed.
    dumps = {"a.json": '[{"id": 1}, {"id": 2}]{', "b.json": '[{"id": 3}]'}
    source = write_files(tmp_path / "in", dumps)
    for whole_bytes in (0, 1 << 20):
        records = read_records(spark, source, whole_bytes=whole_bytes)
        assert to_multiset(records.selectExpr("int(record.id)")) == {
            (None,): 1,
            (3,): 1,
        }
