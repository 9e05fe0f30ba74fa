"""Sequence packing using best-fit decreasing with three capacity constraints.

Each piece consumes tokens, one of the sequence's document slots, and attention cost, which is its
squared length when cross-document attention is masked. Pieces are processed longest first, and each
is assigned to the best-fitting sequence that satisfies all three constraints. The heuristics follow
Panigrahy et al., "Heuristics for Vector Bin Packing" (2011).
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    width_bucket,
    xxhash64,
)

from newsmill.llm.arrays import lengths_to_offsets, segment_ids
from newsmill.llm.columns import text_or_empty
from newsmill.llm.tokenizer import Tokenizer
from newsmill.llm.workers import map_batches, map_groups
from newsmill.storage.scratch import materialize_with_metrics

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)


@dataclass(frozen=True)
class PackingConfig:
    """Per-sequence capacity limits and the heuristic for choosing among candidate sequences."""

    tokens: int = 2048
    documents: int = 128
    attention_share: float = 1.0
    """Maximum attention cost, as a fraction of the cost of a single full-length piece."""
    rule: Literal["norm", "dot"] = "norm"
    """Minimize the residual capacity's norm, or the dot product of free capacity and demand."""
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    """Weights for tokens, documents and attention cost, each normalized by its capacity."""

    def __post_init__(self) -> None:
        if min(self.tokens, self.documents, self.attention_share) <= 0:
            raise ValueError("capacities must be positive")
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"unknown rule {self.rule!r}")


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: PackingConfig = PackingConfig(),
    position: str | None = None,
    pool_pieces: int = 4096,
) -> DataFrame:
    """Split ``doc_id, text`` rows into pieces and assign each piece a sequence and offset.

    Only documents longer than a sequence are split, into full-length pieces plus a remainder.
    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (within the
    document), ``length``, ``ids_crc32`` (over the token ids as little-endian 32-bit integers),
    ``sequence_id`` and ``offset`` (within the sequence).

    Pieces are hash-partitioned into pools of about ``pool_pieces`` and packed per pool. If
    ``position`` names a column of uniformly distributed training positions, pools are ranges of
    that column instead, and sequence ids increase across pools to preserve the curriculum order.
    Rows with a null position fall back to hash partitioning.

    A null text is encoded as just the end token. Duplicate rows and rows with a null id are packed
    too, and other columns are ignored. A piece above the attention limit gets its own sequence.
    """
    position_col = col(position) if position else lit(None)
    texts = documents.select(
        col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
        position_col.cast("double").alias("position"),
    )
    pieces, metrics = materialize_with_metrics(
        map_batches(
            texts,
            partial(_split_documents, tokenizer, capacity.tokens),
            f"{_PIECE_SCHEMA}, position double",
        ),
        count=count("*"),
        first=F.min("position"),
        last=F.max("position"),
    )
    num_pools = lit(max(1, math.ceil(metrics["count"] / pool_pieces)))
    min_position, max_position = (
        lit(metrics[key]).cast("double") for key in ("first", "last")
    )
    pool_id = coalesce(
        width_bucket("position", min_position, max_position, num_pools) - 1,
        pmod(xxhash64("doc_id", "piece", "ids_crc32", "copy"), num_pools),
    )
    pooled = _number_duplicates(pieces).withColumn(
        "pool", least(pool_id, num_pools - 1)
    )
    return map_groups(
        pooled.withColumn("first_id", shiftleft("pool", 32)).drop("position", "copy"),
        ["pool"],
        partial(_pack_pool, capacity),
        f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint",
    )


def best_fit(
    lengths: Sequence[int], capacity: PackingConfig
) -> Iterator[tuple[int, int]]:
    """Pack pieces in input order, yielding the sequence index and offset of each."""
    max_attention = capacity.attention_share * capacity.tokens**2
    limits = np.array([capacity.tokens, capacity.documents, max_attention], np.float64)
    weights = np.array(capacity.weights) / limits**2
    free = np.tile(limits[:, None], len(lengths))
    num_sequences = 0
    for length in lengths:
        demand = np.array([length, 1, length**2])
        candidates = np.flatnonzero(free[0, :num_sequences] >= length)
        candidates = candidates[
            (free[1, candidates] >= 1) & (free[2, candidates] >= length**2)
        ]
        if not len(candidates):
            best = num_sequences
            num_sequences = num_sequences + 1
        elif capacity.rule == "norm":
            best = candidates[
                np.argmin(weights @ (free[:, candidates] - demand[:, None]) ** 2)
            ]
        else:
            best = candidates[np.argmin((weights * demand) @ free[:, candidates])]
        yield int(best), capacity.tokens - int(free[0, best])
        free[:, best] -= demand


def _split_documents(
    tokenizer: Tokenizer, limit: int, batch: pa.RecordBatch
) -> Sequence:
    ids, bounds = tokenizer.encode(batch["text"])
    ids, piece_offsets = ids.astype("<u4", copy=False), lengths_to_offsets(
        -(-np.diff(bounds) // limit)
    )
    doc_indices = segment_ids(piece_offsets)
    piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    starts = bounds[doc_indices] + piece_indices * limit
    ends = np.minimum(starts + limit, bounds[doc_indices + 1])
    checksums = [zlib.crc32(ids[start:end]) for start, end in zip(starts, ends)]
    doc_ids = batch["doc_id"].take(doc_indices)
    positions = batch["position"].take(doc_indices)
    return (
        doc_ids,
        piece_indices,
        piece_indices * limit,
        ends - starts,
        checksums,
        positions,
    )


def _number_duplicates(pieces: DataFrame, step: int = 4096) -> DataFrame:
    """Salt duplicate rows with a ``copy`` index so they do not all hash to the same pool."""
    counts = pieces.groupBy(*pieces.columns).count()
    max_index = col("count") - 1
    return (
        counts.withColumn("copy", explode(sequence(lit(0), max_index, lit(step))))
        .withColumn(
            "copy", explode(sequence("copy", least(max_index, col("copy") + step - 1)))
        )
        .drop("count")
    )


def _pack_pool(
    capacity: PackingConfig, doc_id, piece, start, length, ids_crc32, first_id
) -> Iterator[tuple]:
    rows = sorted(
        zip(doc_id, piece, start, length, ids_crc32), key=lambda r: (-r[3], repr(r))
    )
    for row, (sequence_index, offset) in zip(
        rows, best_fit([row[3] for row in rows], capacity)
    ):
        yield *row, first_id[0] + sequence_index, offset
