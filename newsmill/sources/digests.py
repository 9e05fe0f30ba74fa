"""Compute a digest of a dump's text that is the same whether one task reads the file or many.

The text is split at opening braces. Each chunk is hashed to 128 bits together with its position,
and the hashes are XORed, so they can be combined in any order. Empty chunks contribute only to the
chunk count. The digest detects accidental differences; it is not cryptographically secure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_xor,
    col,
    count,
    expr,
    lit,
    octet_length,
    split,
    transform,
    when,
    xxhash64,
)

from newsmill.sources.files import SourceFiles
from newsmill.sources.pieces import SPLIT_KEYS, file_window, exclusive_prefix_sum
from newsmill.storage.scratch import materialize, materialize_lookup

_HASH_SEEDS = range(2)


def compute_body_digest(body: Column) -> Column:
    def merge_hashes(acc: Column, hashes: Column) -> Column:
        position = acc[len(_HASH_SEEDS)]
        return array(
            *(
                acc[n].bitwiseXOR(_hash_with_position(position, hashes[n]))
                for n in _HASH_SEEDS
            ),
            position + 1,
        )

    chunk_hashes = transform(split(body, r"\{"), _hash_chunk)
    return aggregate(chunk_hashes, expr("array(0L, 0L, 0L)"), merge_hashes).cast(
        "string"
    )


def compute_file_digests(files: SourceFiles, file_filter: Column) -> DataFrame:
    """Return a ``digest`` per ``source_file`` equal to :func:`compute_body_digest`. No text is shuffled."""
    chunk_columns = _hash_chunk(col("piece")).alias("halves"), octet_length(
        "piece"
    ).alias("bytes")
    hashed = materialize(
        files.pieces(file_filter, "{").select(*SPLIT_KEYS, "number", *chunk_columns)
    )
    splits = hashed.groupBy(*SPLIT_KEYS).agg(
        count("*").alias("count"), F.min("number").alias("first")
    )
    offset = exclusive_prefix_sum("count", file_window()) - col("first")
    with_offsets = hashed.join(
        materialize_lookup(splits.select(*SPLIT_KEYS, offset.alias("shift"))),
        SPLIT_KEYS,
    )
    xor_hashes = (
        bit_xor(_hash_with_position(expr("number + shift"), col("halves")[n]))
        for n in _HASH_SEEDS
    )
    aggregates = array(*xor_hashes).alias("halves"), count("*").alias("count")
    digest = expr("array_append(halves, count + if(ends_in_separator, 1, 0))").cast(
        "string"
    )
    summaries = files.summarise(with_offsets, col("bytes"), *aggregates)
    return summaries.select("source_file", digest.alias("digest"))


def _hash_chunk(piece: Column) -> Column:
    return when(
        piece != "", array(*(xxhash64(lit(seed), piece) for seed in _HASH_SEEDS))
    )


def _hash_with_position(position: Column, chunk_hash: Column) -> Column:
    return when(chunk_hash.isNotNull(), xxhash64(chunk_hash, position)).otherwise(0)
