import gzip
import hashlib
import io
import tracemalloc

import pytest

from newsmill.llm import sql, warc
from newsmill.llm.queries import archived_pages
from newsmill.llm.warc_format import read_records, write_record
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_matches_sql, to_multiset

SCHEMA = "page_id bigint, url string, html string"


def create_archive_paths_df(spark, path):
    return spark.createDataFrame([(str(path),), (None,)], "archive string")


def test_chunks_reassemble_payloads_and_duplicates_become_revisit_records(
    spark, tmp_path
):
    # Synthetic pages; one body mimics a WARC record header.
    fake_headers = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9
    bodies = [
        *EDGE_CASE_TEXTS,
        "é" * 49 + "a",
        "é" * 50,
        "x" * 2000,
        fake_headers,
        "long é " * 30_000,
    ] * 3
    rows = [
        (n, None if n % 4 else f"http://a.example/é {n}", body)
        for n, body in enumerate(bodies)
    ]
    pages_df = spark.createDataFrame(rows, SCHEMA)
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    conflicting_df = with_conflicting_columns(pages_df, "digest", "payload", "original")
    chunks_df = warc.read_chunks(
        warc.write_archives(conflicting_df, str(tmp_path / "out")), chunk_bytes=1000
    )
    expected_sql = f"SELECT * EXCLUDE n_chunks FROM ({sql.ARCHIVED_PAGES})"
    assert_matches_sql(
        warc.list_pages(chunks_df).drop("n_chunks"), expected_sql, str(tmp_path)
    )

    payloads = {}
    for row in (
        chunks_df.filter("record_type = 'response'").orderBy("chunk_number").collect()
    ):
        partial_payload = payloads[row.page_id] = (
            payloads.get(row.page_id, b"") + row.chunk
        )
        assert len(row.chunk) <= 1000 and row.bytes_so_far == len(partial_payload)
        assert row.digest_so_far == hashlib.sha256(partial_payload).hexdigest()
    assert all(payload.decode() == (bodies[n] or "") for n, payload in payloads.items())


def test_handles_duplicate_rows_null_ids_and_newlines_in_urls(spark, tmp_path):
    rows = [(page_id, "a\r\nWARC-Type: x", "y" * 100) for page_id in (1, 1, 2, None)]
    archives_df = warc.write_archives(
        spark.createDataFrame(rows, SCHEMA), str(tmp_path)
    )
    pages_df = warc.list_pages(warc.read_chunks(archives_df))
    assert to_multiset(pages_df, "page_id", "refers_to") == {
        (1, None): 2,
        (2, 1): 1,
        (None, 1): 1,
    }
    assert to_multiset(pages_df, "url", "payload_bytes") == {
        ("a%0D%0AWARC-Type:%20x", 100): 4
    }


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives_df = warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert (
        archives_df.count()
        == warc.list_pages(warc.read_chunks(archives_df)).count()
        == 0
    )


def test_streams_large_record_with_bounded_memory():
    buffer = io.BytesIO()
    write_record(buffer, {"WARC-Type": "resource"}, bytes(50 << 20))
    tracemalloc.start()
    record = next(read_records(gzip.GzipFile(fileobj=io.BytesIO(buffer.getvalue()))))
    bytes_read = sum(map(len, iter(lambda: record.read(1 << 16), b"")))
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == 50 << 20 and peak_memory < 4 << 20


@pytest.mark.parametrize(
    "damage", [lambda b: b[:-9], lambda b: b.replace(b"payload", b"PAYLOAD")]
)
def test_corrupt_archive_raises_error_with_filename(spark, tmp_path, damage):
    buffer = io.BytesIO()
    digest = hashlib.sha256(b"a payload").hexdigest()
    headers = {"WARC-Type": "response", "WARC-Payload-Digest": f"sha256:{digest}"}
    write_record(buffer, headers, b"a payload")
    uncompressed = gzip.decompress(buffer.getvalue())
    archive_path = tmp_path / "plain.warc"
    archive_path.write_bytes(uncompressed)
    assert (
        warc.read_chunks(create_archive_paths_df(spark, archive_path))
        .first()
        .digest_so_far
        == digest
    )
    # Deliberately corrupt the archive.
    archive_path.write_bytes(damage(uncompressed))
    with pytest.raises(Exception, match="plain.warc: "):
        warc.read_chunks(create_archive_paths_df(spark, archive_path)).count()


def test_corpus_pages_match_reference_sql(spark, corpus_folder):
    assert_matches_sql(
        archived_pages(spark, corpus_folder), sql.ARCHIVED_PAGES, corpus_folder
    )
