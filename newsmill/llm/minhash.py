"""Cluster near-duplicate documents with MinHash LSH, verifying matches on the full shingle sets.

Documents that share a signature band fall into the same bucket. A skewed bucket may hold a third of
the corpus, so its pairs are never materialized. Instead:

1. Documents with identical shingle sets are linked and reduced to one representative.
2. Each bucket member's signature is compared only with that of the bucket's pivot. The matches form
   the *pivot group*, which is split into bounded-size blocks. Each block includes the pivot and is
   verified exactly. This connects nearly every cluster.
3. Members still outside their pivot's component are compared with the whole bucket, tile by tile.
   For each matching pair, one document becomes a *cross-group candidate* for the other's group. It
   is verified against that whole group once, however many members and bands it matched.

Every pair in a bucket is therefore either compared or already connected, so no candidate is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from newsmill.llm.arrays import UnionFind
from newsmill.llm.columns import PassthroughColumns, text_or_empty
from newsmill.llm.shingles import SimilarityConfig
from newsmill.llm.workers import map_batches, map_groups
from newsmill.operators.graphs import connected_components
from newsmill.operators.groups import join_per_key, with_group_aggregates
from newsmill.storage.scratch import materialize, materialize_lookup

# Approximate maximum number of documents and shingles per verification block.
_BLOCK_DOCUMENTS, _BLOCK_SHINGLES = 256, 1 << 18

# Approximate maximum number of signatures on each side of a comparison tile.
_TILE_SIGNATURES = 1024


def find_near_duplicates(
    documents: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per ``doc_id, text`` row.

    ``component_id`` is the minimum id in the connected component of near duplicates, and that
    document is ``kept``. Text is split on ASCII whitespace and A-Z is lowercased. Null or blank
    text never matches. Rows with a null id never match either; they are kept and have no component.
    Rows that share an id are treated as one document, linked to the matches of any of their texts.
    Other columns are ignored.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    schema = "doc_id bigint, n_shingles bigint, digest binary, signature binary"
    sketches = materialize(
        map_batches(texts, partial(_compute_sketches, resemblance), schema)
    )

    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    digest_stats = eligible.groupBy("digest").agg(
        expr("min(doc_id) least"), expr("count(*) n")
    )
    with_stats = eligible.join(
        materialize_lookup(digest_stats.filter("n > 1")), "digest", "left"
    )
    exact_edges = with_stats.filter("doc_id != least").select("doc_id", "least")
    representatives = with_stats.filter("doc_id = coalesce(least, doc_id)").drop(
        "digest", "least", "n"
    )

    members = materialize(_bucket_members(representatives, resemblance))
    candidate_ids = materialize_lookup(members.select("doc_id").distinct())
    signatures = materialize(representatives.join(candidate_ids, "doc_id", "semi"))
    candidate_texts = materialize(texts.join(candidate_ids, "doc_id", "semi"))

    pivot_groups = materialize_lookup(
        _build_pivot_groups(members, signatures, resemblance)
    )
    pivot_edges = _verify_candidates(pivot_groups, candidate_texts, resemblance)
    roots = materialize_lookup(
        connected_components(materialize(pivot_edges.union(exact_edges)))
    )

    assignments = materialize(_assign_primary_groups(signatures, pivot_groups, roots))
    candidates = materialize(
        _find_cross_group_candidates(members, assignments, roots, resemblance)
    )
    candidate_blocks = materialize_lookup(
        _assign_candidate_blocks(candidates, assignments)
    )
    cross_edges = materialize(
        _verify_candidates(candidate_blocks, candidate_texts, resemblance)
    )
    root_edges = _with_root(
        _with_root(cross_edges, roots, "doc_id", "one"), roots, "least", "other"
    )
    if not (
        merge_edges := root_edges.filter("one != other").select("one", "other")
    ).isEmpty():
        roots = connected_components(materialize(roots.union(merge_edges)))

    clustered = _with_root(
        sketches.select("doc_id", "n_shingles"), roots, "doc_id", "component_id"
    )
    return clustered.withColumn("kept", expr("doc_id <=> component_id"))


def deduplicate_documents(
    documents: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as ``kept``, with all their columns.

    Rows with the same id and text are deduplicated. Rows with a null id are all retained.
    """
    id_counts = (
        find_near_duplicates(documents, resemblance).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = materialize_lookup(id_counts.filter("NOT kept OR count > 1"))
    passthrough = PassthroughColumns(documents)
    keyed_docs = passthrough.beside(
        doc_id=col("doc_id").cast("bigint"), content=xxhash64("text")
    )
    repeated = keyed_docs.join(duplicate_ids.filter("kept"), "doc_id", "semi")
    deduped = repeated.dropDuplicates(["doc_id", "content"])
    return passthrough.restore(
        keyed_docs.join(duplicate_ids, "doc_id", "anti").unionByName(deduped)
    )


def _compute_sketches(resemblance: SimilarityConfig, batch: pa.RecordBatch) -> Sequence:
    sketches = (
        (
            len(shingles),
            xxhash.xxh3_128_digest(shingles.tobytes()),
            resemblance.signature(shingles),
        )
        for shingles in resemblance.shingle_sets(batch["text"])
    )
    return batch["doc_id"], *zip(*sketches)


def _bucket_members(sketches: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Return ``doc_id, bucket, size, pivot`` for members of LSH buckets with multiple documents.

    The pivot is chosen by hash, so if one cluster dominates a bucket, the pivot is likely in it.
    """
    band_rows = resemblance.band_rows
    band_starts = sequence(
        lit(1), lit(resemblance.hashes - band_rows + 1), lit(band_rows)
    )
    banded = sketches.withColumn("first", explode(band_starts)).select(
        "doc_id",
        xxhash64("first", substring("signature", "first", band_rows)).alias("bucket"),
    )
    buckets = banded.groupBy("bucket").agg(
        F.count("*").alias("size"), min_by("doc_id", xxhash64("doc_id")).alias("pivot")
    )
    return banded.join(materialize_lookup(buckets.filter("size > 1")), "bucket")


def _build_pivot_groups(
    members: DataFrame, signatures: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Split each pivot's signature matches into blocks that each include the pivot.

    Returns ``block, doc_id, pivot, crowd``, where ``crowd`` is the pivot's number of matches.
    """

    def filter_by_signature(batch: pa.RecordBatch) -> Sequence:
        doc_sigs, pivot_sigs = (
            resemblance.matrix(batch[c].to_pylist()) for c in ("signature", "model")
        )
        matched = batch.filter(resemblance.signatures_agree(doc_sigs, pivot_sigs))
        return matched["doc_id"], matched["pivot"], matched["n_shingles"]

    candidates = (
        members.filter("doc_id != pivot")
        .select("doc_id", "pivot")
        .distinct()
        .join(signatures, "doc_id")
        .join(signatures.selectExpr("doc_id AS pivot", "signature AS model"), "pivot")
    )
    schema = "doc_id bigint, pivot bigint, n_shingles bigint"
    matches = materialize(map_batches(candidates, filter_by_signature, schema))
    with_sizes = with_group_aggregates(
        matches, ["pivot"], crowd=F.count("*"), shares=_num_blocks(lit(True))
    )
    return with_sizes.select(
        xxhash64("pivot", _salt(col("shares"))).alias("block"),
        explode(array("doc_id", "pivot")).alias("doc_id"),
        "pivot",
        "crowd",
    ).distinct()


def _assign_primary_groups(
    signatures: DataFrame, pivot_groups: DataFrame, roots: DataFrame
) -> DataFrame:
    """Add each document's ``component``, primary group (``home``), ``block`` and ``standing``.

    The primary group is the document's largest pivot group, or a singleton if it has none.
    ``standing`` ranks documents by group size, then by whether they are in their pivot's component.
    """
    largest = pivot_groups.groupBy("doc_id").agg(
        F.max(struct("crowd", "pivot", "block")).alias("own")
    )
    assigned = signatures.join(largest, "doc_id", "left").selectExpr(
        *signatures.columns,
        "coalesce(own.pivot, doc_id) AS home",
        "coalesce(own.block, doc_id) AS block",
        "coalesce(own.crowd, 0) AS crowd",
    )
    with_roots = _with_root(
        _with_root(assigned, roots, "doc_id", "component"), roots, "home", "of_home"
    )
    priority = expr("2 * crowd + int(component = of_home)")
    return with_roots.withColumn("standing", priority).drop("crowd", "of_home")


def _find_cross_group_candidates(
    members: DataFrame,
    assignments: DataFrame,
    roots: DataFrame,
    resemblance: SimilarityConfig,
) -> DataFrame:
    """Return ``doc_id, home, n_shingles`` candidates for bucket pairs that may merge components."""
    non_pivots = members.filter("size > 2 AND doc_id != pivot")
    with_roots = _with_root(
        _with_root(non_pivots, roots, "doc_id", "own"), roots, "pivot", "of_pivot"
    )
    is_outside = expr("own != of_pivot").alias("outside")
    flagged = materialize(with_roots.select("bucket", "doc_id", "size", is_outside))
    grid_dims = (
        ceil(count / _TILE_SIGNATURES) for count in (F.count("*"), F.max("size"))
    )
    unresolved_buckets = flagged.filter("outside").groupBy("bucket").agg(*grid_dims)
    tile_inputs = (
        join_per_key(
            flagged, unresolved_buckets.toDF("bucket", "height", "width"), ["bucket"]
        )
        .join(assignments.drop("n_shingles"), "doc_id")
        .withColumn(
            "asks", explode(expr("if(outside, array(false, true), array(false))"))
        )
        .drop("size", "outside")
    )
    match_tile = partial(_match_signatures, resemblance)
    candidates = map_groups(
        _assign_tiles(tile_inputs),
        ["bucket", "tile"],
        match_tile,
        "doc_id bigint, home bigint",
    )
    return candidates.distinct().join(
        assignments.select("doc_id", "n_shingles"), "doc_id"
    )


def _assign_candidate_blocks(
    candidates: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return ``block, doc_id`` rows pairing each candidate with all members of its target group."""
    targets = assignments.join(candidates, "home", "semi").select(
        *candidates.columns, lit(False)
    )
    tile_inputs = candidates.withColumn("asks", lit(True)).union(targets)
    is_probe = col("asks")
    with_dims = with_group_aggregates(
        tile_inputs,
        ["home"],
        height=_num_blocks(is_probe),
        width=_num_blocks(~is_probe),
    )
    return _assign_tiles(with_dims).select(
        xxhash64("home", "tile").alias("block"), "doc_id"
    )


def _assign_tiles(rows: DataFrame) -> DataFrame:
    """Replicate rows so that every probe/target pair in a group shares a ``tile``.

    Probe rows (``asks`` is true) are salted into ``height`` partitions, and targets into ``width``.
    """
    height, width = col("height"), col("width")
    row_tiles = sequence(_salt(height) * width, (_salt(height) + 1) * width - 1)
    column_tiles = sequence(_salt(width), height * width - 1, width)
    tiles = when(col("asks"), row_tiles).otherwise(column_tiles)
    return rows.withColumn("tile", explode(tiles)).drop("height", "width")


def _match_signatures(
    resemblance: SimilarityConfig,
    asks,
    doc_id,
    component,
    home,
    block,
    standing,
    signature,
) -> Iterable[tuple[int, int]]:
    """Return ``(doc_id, home)`` candidates for unresolved pairs with matching signatures.

    The document with the lower ``standing`` is paired with the other's primary group. This sends
    the smaller side to the larger group or, within a group, to the pivot's component.
    """
    asks, ids, components, group_ids, blocks = map(
        np.array, (asks, doc_id, component, home, block)
    )
    ranks = np.argsort(np.lexsort((ids, standing)))
    signatures = resemblance.matrix(signature)
    candidates = set()
    for probe in np.flatnonzero(asks):
        targets = np.flatnonzero(
            ~asks & (components != components[probe]) & (blocks != blocks[probe])
        )
        targets = targets[
            resemblance.signatures_agree(signatures[targets], signatures[probe])
        ]
        is_lower_rank = ranks[targets] < ranks[probe]
        candidates.update(
            zip(ids[targets[is_lower_rank]].tolist(), repeat(home[probe]))
        )
        candidates.update(
            zip(repeat(doc_id[probe]), set(group_ids[targets[~is_lower_rank]].tolist()))
        )
    return candidates


def _verify_candidates(
    blocks: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Compare each block's texts exactly and return a spanning forest of the near duplicates."""

    def find_spanning_edges(doc_id: tuple, text: tuple) -> Iterable[tuple[int, int]]:
        union_find = UnionFind(np.array(doc_id))
        union_find.link(*resemblance.similar_pairs(pa.array(text)))
        components: dict[int, list[int]] = {}
        for member, root in zip(doc_id, union_find.root_ids().tolist()):
            components.setdefault(root, []).append(member)
        for min_id, *other_ids in map(sorted, components.values()):
            yield from ((member, min_id) for member in other_ids)

    block_texts = blocks.select("block", "doc_id").join(texts, "doc_id")
    return map_groups(
        block_texts, ["block"], find_spanning_edges, "doc_id bigint, least bigint"
    )


def _num_blocks(condition: Column) -> Column:
    """Return an aggregate for the number of blocks needed for the rows matching ``condition``."""
    shingles = F.sum(when(condition, col("n_shingles")))
    return ceil(
        greatest(count_if(condition) / _BLOCK_DOCUMENTS, shingles / _BLOCK_SHINGLES)
    )


def _salt(shares: Column) -> Column:
    return pmod(xxhash64("doc_id"), shares)


def _with_root(rows: DataFrame, roots: DataFrame, id_col: str, name: str) -> DataFrame:
    return rows.join(roots.toDF(id_col, name), id_col, "left").withColumn(
        name, coalesce(name, id_col)
    )
