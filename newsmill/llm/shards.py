"""Fixed-stride binary shards of token ids, written in final training order.

Documents are concatenated in seeded random order into one token stream, which is split into
fixed-length sequences. A keyed permutation assigns each sequence a slot, and each shard stores a
range of slots as raw little-endian ids. A trainer reads the shards sequentially and can resume by
seeking.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from newsmill.llm import files
from newsmill.llm.arrays import lengths_to_offsets, segment_ids
from newsmill.llm.columns import text_or_empty
from newsmill.llm.feistel import permute
from newsmill.llm.offsets import assign_offsets
from newsmill.llm.tokenizer import Tokenizer
from newsmill.llm.workers import Batches, map_batches, map_partitions, iter_rows
from newsmill.storage.scratch import materialize, materialize_lookup, scratch_scope

_MANIFEST_SCHEMA = (
    "shard bigint, file string, first_slot bigint, sequences bigint, sequence_tokens int, "
    "token_bytes int, padding_tokens bigint, sha256 string"
)

# Approximate tokens per run: a compressed block of whole documents, staged until slot assignment.
_RUN_TOKENS = 1 << 18
_RUN_SCHEMA = "ranks array<bigint>, sizes array<bigint>, ids binary"


@dataclass(frozen=True)
class ShardLayout:
    sequence_tokens: int = 2048
    shard_sequences: int = 4096
    key: str = "0"
    """Shuffle seed that determines the sequence order."""


def write_shards(
    documents: DataFrame,
    tokenizer: Tokenizer,
    path: str,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Write ``doc_id, text`` rows as shards in a new folder at ``path`` and return the manifest.

    The manifest has one row per ``shard``, with ``file``, ``first_slot``, ``sequences``,
    ``sequence_tokens``, ``token_bytes``, ``padding_tokens`` and ``sha256``. It is written last, so
    its presence marks the folder as complete. The stream's last sequence is padded with end tokens.

    A document's position in the stream is determined by the shuffle key, its id and its text, so
    the output is byte-identical regardless of input order or partitioning. Each text is tokenized
    only once.

    A null text is encoded as just the end token. Duplicate rows and rows with a null id are written
    too, and other columns are ignored. Empty input produces no shards.
    """
    folder = files.create_output_folder(documents.sparkSession, path)
    rank = xxhash64(lit(layout.key), col("doc_id").cast("bigint"), "text")
    texts = documents.select(rank.alias("rank"), text_or_empty().alias("text"))
    encoded = map_batches(texts, partial(_encode_runs, tokenizer), _RUN_SCHEMA)
    # Materialize the constant group key, since Spark plans a join on a literal as a nested loop.
    keys = {"run": monotonically_increasing_id(), "group": lit(0)}
    with scratch_scope():
        runs = materialize(encoded.withColumns(keys))
        offsets, total_tokens = _stream_offsets(runs)
        num_sequences = -(-total_tokens // layout.sequence_tokens)
        fragments = map_partitions(
            runs.join(offsets, "run").select("offsets", "sizes", "ids"),
            partial(_split_into_fragments, tokenizer.id_type, layout, num_sequences),
            "slot bigint, offset bigint, ids binary",
        )
        shard_id = expr(f"int(slot div {layout.shard_sequences})")
        partitioned = fragments.repartitionById(
            max(1, math.ceil(num_sequences / layout.shard_sequences)), shard_id
        )
        ordered = partitioned.sortWithinPartitions("slot", "offset").select(
            "slot", "ids"
        )
        manifest = map_partitions(
            ordered, partial(_write, folder, tokenizer, layout), _MANIFEST_SCHEMA
        )
        return files.commit_manifest(manifest, path)


def read_sequences(path: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Does not require Spark."""
    file_system, manifest_path = files.resolve_filesystem(f"{path}/{files.MANIFEST}")
    for shard in (
        pq.read_table(manifest_path, filesystem=file_system)
        .sort_by("shard")
        .to_pylist()
    ):
        num_skipped = max(0, first_slot - shard["first_slot"])
        if num_skipped < shard["sequences"]:
            stride = shard["sequence_tokens"] * shard["token_bytes"]
            with files.open_file(f"{path}/{shard['file']}") as stream:
                stream.seek(num_skipped * stride)
                for _ in range(num_skipped, shard["sequences"]):
                    yield np.frombuffer(
                        stream.read(stride), f"<u{shard['token_bytes']}"
                    )


def _encode_runs(tokenizer: Tokenizer, batch: pa.RecordBatch) -> Sequence:
    ids, bounds = tokenizer.encode(batch["text"])
    split_indices = np.flatnonzero(np.diff(bounds[:-1] // _RUN_TOKENS)) + 1
    runs = np.split(ids.astype(tokenizer.id_type), bounds[split_indices])
    return (
        np.split(batch["rank"].to_numpy(), split_indices),
        np.split(np.diff(bounds), split_indices),
        [zstandard.compress(run.tobytes()) for run in runs],
    )


def _stream_offsets(runs: DataFrame) -> tuple[DataFrame, int]:
    """Return the documents' stream ``offsets`` for each ``run``, and the total token count."""
    exploded = posexplode(arrays_zip("ranks", "sizes")).alias("number", "own")
    documents = runs.select("run", "group", exploded)
    with_offsets, totals = assign_offsets(
        documents.selectExpr(
            "run", "number", "group", "own.ranks AS rank", "own.sizes AS size"
        )
    )
    sorted_entries = sort_array(collect_list(struct("number", "offset")))
    offsets = with_offsets.groupBy("run").agg(sorted_entries["offset"].alias("offsets"))
    return materialize_lookup(offsets), totals.agg(F.sum("size")).first()[0] or 0


def _split_into_fragments(
    id_type: np.dtype, layout: ShardLayout, count: int, batches: Batches
) -> Iterator[Sequence]:
    """Split each run into fragments at document and sequence boundaries."""
    seq_len = layout.sequence_tokens
    compressor = zstandard.ZstdCompressor(level=1)
    for offsets, sizes, compressed in iter_rows(batches):
        ids, starts = np.frombuffer(
            zstandard.decompress(compressed), id_type
        ), np.array(offsets)
        doc_bounds = lengths_to_offsets(
            (starts + sizes - 1) // seq_len - starts // seq_len + 1
        )
        doc_indices = segment_ids(doc_bounds)
        sequence_ids = (
            starts[doc_indices] // seq_len
            + np.arange(len(doc_indices))
            - doc_bounds[doc_indices]
        )
        stream_offsets = np.maximum(sequence_ids * seq_len, starts[doc_indices])
        run_offsets = (
            lengths_to_offsets(sizes)[doc_indices]
            + stream_offsets
            - starts[doc_indices]
        )
        fragments = [
            compressor.compress(part.tobytes())
            for part in np.split(ids, run_offsets[1:])
        ]
        yield permute(sequence_ids, count, layout.key), stream_offsets, fragments


def _write(
    folder: str, tokenizer: Tokenizer, layout: ShardLayout, batches: Batches
) -> Iterator[Sequence]:
    pad_token = np.array([tokenizer.end_id], tokenizer.id_type).tobytes()
    stride = layout.sequence_tokens * len(pad_token)
    decompressor = zstandard.ZstdDecompressor()
    for shard_id, fragments in groupby(
        iter_rows(batches), lambda row: row[0] // layout.shard_sequences
    ):
        file_name, digest, num_sequences, total_padding = (
            f"shard-{shard_id:08d}.bin",
            hashlib.sha256(),
            0,
            0,
        )
        with files.create_file(f"{folder}/{file_name}") as stream:
            for _, slot_fragments in groupby(fragments, lambda row: row[0]):
                sequence = b"".join(
                    decompressor.decompress(ids) for _, ids in slot_fragments
                )
                pad_length = (stride - len(sequence)) // len(pad_token)
                sequence += pad_token * pad_length
                stream.write(sequence)
                digest.update(sequence)
                num_sequences, total_padding = (
                    num_sequences + 1,
                    total_padding + pad_length,
                )
        slot_fields = (
            shard_id * layout.shard_sequences,
            num_sequences,
            layout.sequence_tokens,
        )
        yield [
            [value]
            for value in (
                shard_id,
                file_name,
                *slot_fields,
                len(pad_token),
                total_padding,
                digest.hexdigest(),
            )
        ]
