"""Write pages to WARC files and read them back as DataFrames of payload chunks."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, sha2, when

from newsmill.llm import files
from newsmill.llm.columns import text_or_empty
from newsmill.llm.warc_format import (
    CorruptArchiveError,
    WarcRecord,
    read_records,
    write_record,
)
from newsmill.llm.workers import Batches, map_partitions, iter_rows
from newsmill.operators.groups import join_per_key
from newsmill.storage.scratch import materialize, materialize_lookup, scratch_scope

_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")

_CHUNK_SCHEMA = (
    "archive string, record_id string, record_type string, url string, page_id bigint, "
    "refers_to_record string, chunk_number int, is_last boolean, bytes_so_far bigint, "
    "digest_so_far string, chunk binary"
)
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 4096


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row to a new directory at ``path``.

    Returns the saved manifest, listing each ``archive`` and its number of ``records``. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page ID is written as a
    response, and the rest as revisits that reference it and have no payload. ``captured_at``
    defaults to the current time.

    Null HTML is written as an empty payload and a null URL as ``about:blank``. Spaces and control
    characters in URLs are percent-encoded. A row with a null ID becomes a revisit of an identical
    page that has an ID. Record IDs are derived from the page ID and payload, so duplicate rows
    produce duplicate records. Other columns are ignored, and empty input produces no archives.
    """
    folder = files.create_output_folder(pages.sparkSession, path)
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    duplicate_digests = (
        hashed_pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with scratch_scope():
        is_revisit = expr("original IS NOT NULL AND NOT page_id <=> original")
        records = hashed_pages.join(
            materialize_lookup(duplicate_digests), "digest", "left"
        ).select(
            "page_id",
            "url",
            "digest",
            length("payload").alias("size"),
            when(is_revisit, col("original")).alias("original"),
            when(~is_revisit, col("payload")).alias("payload"),
        )
        schema = "archive string, records bigint"
        return files.commit_manifest(
            map_partitions(records, partial(_write, folder, date), schema), path
        )


def read_chunks(archives: DataFrame, chunk_bytes: int = 1 << 16) -> DataFrame:
    """Read the WARC files in the ``archive`` column as payload chunks of up to ``chunk_bytes``.

    Rows are keyed by ``record_id`` and ``chunk_number``. Each holds a ``chunk`` plus the payload's
    running size (``bytes_so_far``) and SHA-256 (``digest_so_far``), so the ``is_last`` row
    describes the whole payload. An empty payload yields one empty chunk. Every row also includes
    ``archive``, ``record_type``, ``url``, ``page_id`` and ``refers_to_record``.

    Files may be uncompressed or gzipped, and null paths are skipped. One task streams each file
    without buffering whole records. A corrupt file fails the job with its path in the error.
    """
    paths = archives.select("archive").dropna()
    partitioned_paths = paths.repartition(max(1, paths.count()))
    return map_partitions(
        partitioned_paths, partial(_read_partition, chunk_bytes), _CHUNK_SCHEMA
    )


def list_pages(chunks: DataFrame) -> DataFrame:
    """Summarise the output of :func:`read_chunks` as one row per response or revisit record.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the
    page ID of a revisit's response), ``url`` and ``n_chunks``. A revisit takes its payload size
    and digest from the response it references, or has nulls if that is missing from ``chunks``.
    """
    last_chunks = chunks.filter("is_last AND record_type IN ('response', 'revisit')")
    records = materialize(last_chunks.drop("archive", "chunk"))
    is_revisit = col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    revisits = records.filter(is_revisit)
    payload_cols = "bytes_so_far AS payload_bytes", "digest_so_far AS payload_digest"
    reference_cols = "record_id AS refers_to_record", "page_id AS refers_to"
    originals = (
        responses.filter("record_id IS NOT NULL")
        .selectExpr(*reference_cols, *payload_cols)
        .distinct()
    )
    resolved = join_per_key(revisits, originals, ["refers_to_record"], "left")
    pages = responses.selectExpr("*", *payload_cols).unionByName(
        resolved, allowMissingColumns=True
    )
    output_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    )
    return pages.selectExpr(*output_cols, "chunk_number + 1 AS n_chunks")


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _write(folder: str, date: str, batches: Batches) -> Iterator[Sequence]:
    if (first_batch := next(batches, None)) is None:
        return
    archive = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
    record_count = 0
    with files.create_file(archive) as stream:
        for page_id, url, digest, size, original_id, payload in iter_rows(
            chain([first_batch], batches)
        ):
            headers = {
                "WARC-Type": "response" if original_id is None else "revisit",
                "WARC-Record-ID": _record_id(page_id, digest),
                "WARC-Date": date,
                "WARC-Target-URI": _INVALID_URI_CHARS.sub(
                    lambda m: quote(m[0]), url or "about:blank"
                ),
                "WARC-Payload-Digest": f"sha256:{digest}",
                "Page-ID": page_id,
                "Content-Type": "application/http; msgtype=response",
            }
            if original_id is not None:
                headers["WARC-Profile"] = _REVISIT_PROFILE
                headers["WARC-Refers-To"] = _record_id(original_id, digest)
            write_record(
                stream, headers, _HTTP_HEADER.format(size).encode(), payload or b""
            )
            record_count += 1
    yield [archive], [record_count]


def _read_partition(chunk_bytes: int, batches: Batches) -> Iterator[Sequence]:
    rows, buffered_bytes = [], 0
    for (archive,) in iter_rows(batches):
        for row in _read_archive(archive, chunk_bytes):
            rows.append(row)
            buffered_bytes += len(row[-1])
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield list(zip(*rows))
                rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def _read_archive(archive: str, chunk_bytes: int) -> Iterator[tuple]:
    with files.open_file(archive) as file:
        is_gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        file.seek(0)
        stream = io.BufferedReader(
            pa.CompressedInputStream(file, "gzip") if is_gzipped else file
        )
        try:
            for record in read_records(stream):
                yield from ((archive, *row) for row in _chunk_rows(record, chunk_bytes))
        except (CorruptArchiveError, OSError) as error:
            raise CorruptArchiveError(f"{archive}: {error}") from error


def _chunk_rows(record: WarcRecord, chunk_bytes: int) -> Iterator[tuple]:
    get_header = record.fields.get
    page_id = (
        int(get_header("page-id"))
        if re.fullmatch(r"-?\d{1,19}", get_header("page-id", ""))
        else None
    )
    record_metadata = (
        get_header("warc-record-id"),
        get_header("warc-type"),
        get_header("warc-target-uri"),
    )
    digest, bytes_read = hashlib.sha256(), 0
    for chunk_number in count():
        chunk = record.read(chunk_bytes)
        digest.update(chunk)
        bytes_read += len(chunk)
        chunk_metadata = chunk_number, not record.unread, bytes_read, digest.hexdigest()
        yield *record_metadata, page_id, get_header(
            "warc-refers-to"
        ), *chunk_metadata, chunk
        if not record.unread:
            break
    algorithm, _, expected_digest = (
        get_header("warc-payload-digest", "").lower().partition(":")
    )
    encoded_digests = digest.hexdigest(), base64.b32encode(
        digest.digest()
    ).decode().lower().rstrip("=")
    can_verify = algorithm == "sha256" and get_header("warc-type") == "response"
    if can_verify and expected_digest.rstrip("=") not in encoded_digests:
        raise CorruptArchiveError(
            f"the payload of {get_header('warc-record-id')} fails its digest"
        )
