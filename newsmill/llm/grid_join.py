"""Find near-duplicate embeddings with an epsilon grid order join (Böhm et al., 2001).

For unit vectors, a minimum cosine similarity is equivalent to a maximum distance epsilon. Vectors
are sorted by their cell in an epsilon-width grid over the leading principal components. The sorted
sequence is then self-joined by splitting intervals recursively. Projection never increases a
distance, so two intervals whose bounding boxes are more than epsilon apart can be pruned without
missing a match.

Down to blocks of bounded size, the recursion runs as a series of Spark joins on bounding boxes
only. Below that, it runs within the task that holds a pair of blocks. The less variance the leading
components explain, the fewer pairs are pruned; the worst case is quadratic in the number of vectors
per label.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    expr,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    mode,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from newsmill.llm.arrays import UnionFind
from newsmill.llm.workers import (
    Batches,
    map_batches,
    map_partitions,
    sum_over_partitions,
)
from newsmill.operators.graphs import with_component
from newsmill.storage.scratch import materialize, materialize_with_metrics

_FAN_OUT = 8

# Prevents rounding errors in the projection from pruning a pair exactly at the threshold.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class GridJoinConfig:
    """The cosine similarity threshold, plus tuning parameters that affect only performance."""

    threshold: float = 0.93
    dimensions: int = 8
    block_values: int = 1 << 18
    """Maximum number of vector elements per block."""
    leaf_vectors: int = 256
    """Intervals with at most this many vectors are compared by brute force."""

    def __post_init__(self) -> None:
        if not -1 <= self.threshold < 1:
            raise ValueError("the threshold must lie in [-1, 1)")

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.threshold) + _TOLERANCE


def find_near_duplicate_embeddings(
    embeddings: DataFrame, grid: GridJoinConfig = GridJoinConfig()
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each row of ``vec_id, embedding, label``.

    Vectors with the same label and dimension match if their cosine similarity, computed in double
    precision, meets the threshold. ``n_links`` counts a row's direct matches, ``component_id`` is
    the minimum id in its connected component, and ``kept`` flags the vector with that id. Identical
    vectors are deduplicated before comparison.

    A row has no matches if its id, label or vector is null, or if the vector is zero or has a null
    or non-finite element. Every row is counted, so duplicate rows match each other, and rows with
    the same id belong to the same component. Other columns are ignored.
    """
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    group_key = concat(size(vector), lit(":"), col("label").cast("string"))
    vectors = embeddings.select(
        col("vec_id").cast("bigint"),
        when(isnotnull("vec_id") & _is_finite_nonzero(vector), group_key).alias(
            "group"
        ),
        vector.alias("vector"),
    )
    digest = array(*(xxhash64(lit(salt), "group", "vector") for salt in range(2)))
    points = materialize(
        vectors.filter("group IS NOT NULL")
        .groupBy("group", "vector")
        .agg(F.min("vec_id").alias("least"), count("*").alias("copies"))
        .withColumns({"digest": digest, "point": monotonically_increasing_id()})
    )
    matches = materialize(_join_points(points, grid))

    match_counts = matches.groupBy("point").agg(F.sum("links").alias("links"))
    point_stats = points.join(match_counts, "point", "left").select(
        "digest", "least", expr("copies - 1 + coalesce(links, 0)").alias("n_links")
    )
    keyed = vectors.select("vec_id", when(isnotnull("group"), digest).alias("digest"))
    row_stats = materialize(keyed.join(point_stats, "digest", "left").drop("digest"))
    edges = matches.select("least", "root").union(row_stats.select("vec_id", "least"))
    results = row_stats.select("vec_id", coalesce("n_links", lit(0)).alias("n_links"))
    clustered = with_component(results, "vec_id", edges, "component_id")
    return clustered.withColumn("kept", expr("vec_id <=> component_id"))


def candidate_interval_pairs(
    coordinates: np.ndarray, left: slice, right: slice, grid: GridJoinConfig
) -> Iterator[tuple[slice, slice]]:
    """Yield leaf interval pairs that may contain a match, given two equal or disjoint intervals."""
    left_coords = coordinates[left]
    right_coords = coordinates[right]
    gaps = np.maximum(
        left_coords.min(0) - right_coords.max(0),
        right_coords.min(0) - left_coords.max(0),
    ).clip(0)
    if gaps @ gaps > grid.epsilon**2:
        return
    if max(len(left_coords), len(right_coords)) <= grid.leaf_vectors:
        yield left, right
        return
    longer, shorter = (
        (left, right) if len(left_coords) >= len(right_coords) else (right, left)
    )
    middle = (longer.start + longer.stop) // 2
    low = slice(longer.start, middle)
    high = slice(middle, longer.stop)
    self_pairs = [(low, low), (low, high), (high, high)]
    cross_pairs = [(low, shorter), (high, shorter)]
    for pair in self_pairs if left == right else cross_pairs:
        yield from candidate_interval_pairs(coordinates, *pair, grid)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda component: F.abs(component) < math.inf)
    return is_finite & exists(vector, lambda component: component != 0)


def _join_points(points: DataFrame, grid: GridJoinConfig) -> DataFrame:
    """Self-join the points, returning one row per block pair and matched ``point``.

    ``links`` is the point's match count and ``root`` its union-find root within that block pair.
    """
    axes = _principal_axes(points, grid.dimensions)
    vector_type = dict(points.dtypes)["vector"]
    packed = points.select(
        "group", array("point", "least", "copies").alias("facts"), "vector"
    )
    base_schema = f"group string, facts array<bigint>, vector {vector_type}, coordinates array<double>"

    def project(batch: pa.RecordBatch) -> Sequence:
        return *batch.columns, list(
            _unit_vector_matrix(batch["vector"], len(axes)) @ axes
        )

    sort_keys = (
        "group",
        transform("coordinates", lambda x: floor(x / grid.epsilon)),
        "facts",
    )
    projected = map_batches(packed, project, base_schema)
    sorted_points = projected.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    schema = f"{base_schema}, lows array<double>, highs array<double>"
    raw_blocks = map_partitions(sorted_points, partial(_build_blocks, grid), schema)
    blocks = materialize(raw_blocks.withColumn("block", monotonically_increasing_id()))

    def alias_blocks(side: str) -> DataFrame:
        return blocks.select(
            col("block").alias(side), struct("*").alias(f"{side}_block")
        )

    def concat_sides(field: str) -> Column:
        left = col(f"one_block.{field}")
        right = col(f"other_block.{field}")
        return (
            when(expr("one = other"), left).otherwise(concat(left, right)).alias(field)
        )

    pairs = _candidate_block_pairs(blocks, axes.shape[1], grid)
    joined = pairs.join(alias_blocks("one"), "one").join(alias_blocks("other"), "other")
    first_count = expr("size(one_block.facts) div 3").alias("first_count")
    tiles = joined.select(
        *map(concat_sides, ("facts", "vector", "coordinates")), first_count
    )
    schema = "point bigint, least bigint, links bigint, root bigint"
    return map_partitions(tiles, partial(_join_tiles, grid), schema)


def _principal_axes(points: DataFrame, num_axes: int) -> np.ndarray:
    """Return the leading PCA axes as orthonormal columns.

    The axes are fitted to the unit vectors with the most common dimension.
    """
    vector_dim = points.select(mode(size("vector"))).first()[0]
    if vector_dim is None:
        return np.ones((1, 1))

    def compute_moments(batches: Batches) -> np.ndarray:
        total = np.zeros((vector_dim + 1, vector_dim + 1))
        for batch in batches:
            augmented = np.column_stack(
                [_unit_vector_matrix(batch["vector"], vector_dim), np.ones(len(batch))]
            )
            total += augmented.T @ augmented
        return total

    sums = sum_over_partitions(points.select("vector"), compute_moments).reshape(
        vector_dim + 1, -1
    )
    scatter = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / sums[-1, -1]
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :num_axes]


def _unit_vector_matrix(vectors: pa.Array, vector_dim: int) -> np.ndarray:
    """Return the L2-normalised vectors as matrix rows.

    Vectors with a different dimension become zero rows, so they are never pruned.
    """
    dim_matches = vectors.value_lengths().to_numpy() == vector_dim
    unit_vectors = np.zeros((len(vectors), vector_dim))
    unit_vectors[dim_matches] = _normalise(
        vectors.filter(dim_matches).flatten().to_numpy().reshape(-1, vector_dim)
    )
    return unit_vectors


def _normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build_blocks(grid: GridJoinConfig, batches: Batches) -> Iterator[Sequence]:
    """Split each group's sorted points into blocks, each one flattened row with a bounding box."""
    for batch in batches:
        end = 0
        for group, members in groupby(batch["group"].to_pylist()):
            start, end = end, end + len(list(members))
            block_size = max(1, grid.block_values // len(batch["vector"][start]))
            for block_start in range(start, end, block_size):
                block = batch[block_start : min(block_start + block_size, end)]
                flat = [column.flatten().to_numpy() for column in block.columns[1:]]
                coordinates = flat[-1].reshape(len(block), -1)
                yield [
                    [value]
                    for value in (group, *flat, coordinates.min(0), coordinates.max(0))
                ]


def _candidate_block_pairs(
    blocks: DataFrame, dimensions: int, grid: GridJoinConfig
) -> DataFrame:
    """Return the block pairs ``one, other`` that remain after hierarchical bounding-box pruning."""
    block_index = row_number().over(Window.partitionBy("group").orderBy("block")) - 1
    boxes, metrics = materialize_with_metrics(
        blocks.select("group", "block", "lows", "highs", block_index.alias("number")),
        last=F.max("number"),
    )
    span = 1
    while span <= (metrics["last"] or 0):
        span *= _FAN_OUT

    def build_interval_boxes(side: str) -> DataFrame:
        lows, highs = (
            array(*(agg_func(col(name)[axis]) for axis in range(dimensions)))
            for agg_func, name in ((F.min, "lows"), (F.max, "highs"))
        )
        return boxes.groupBy("group", expr(f"number div {span}").alias(side)).agg(
            lows.alias(f"{side}_lows"), highs.alias(f"{side}_highs")
        )

    def compute_gap(axis: int) -> Column:
        signed_gap = col("one_lows")[axis] - col("other_highs")[axis]
        return greatest(
            signed_gap, col("other_lows")[axis] - col("one_highs")[axis], lit(0)
        )

    is_within_epsilon = (
        sum(compute_gap(axis) ** 2 for axis in range(dimensions)) <= grid.epsilon**2
    )
    pairs = boxes.filter("number = 0").selectExpr("group", "0 AS one", "0 AS other")
    while span := span // _FAN_OUT:
        for side in ("one", "other"):
            first_child = col(side) * _FAN_OUT
            child_pairs = pairs.withColumn(
                side, explode(sequence(first_child, first_child + _FAN_OUT - 1))
            )
            pairs = child_pairs.join(build_interval_boxes(side), ["group", side])
        pairs = pairs.filter(expr("one <= other") & is_within_epsilon).select(
            "group", "one", "other"
        )
    for side in ("one", "other"):
        block_ids = boxes.select("group", col("number").alias(side), "block")
        pairs = (
            pairs.join(block_ids, ["group", side])
            .drop(side)
            .withColumnRenamed("block", side)
        )
    return pairs.drop("group")


def _join_tiles(grid: GridJoinConfig, batches: Batches) -> Iterator[Sequence]:
    """Run the local similarity join for each tile (pair of blocks).

    Each input row holds the points of the first block followed by those of the second. A block
    paired with itself appears only once.
    """
    for batch in batches:
        for metadata, vectors, coordinates, first_count in zip(*batch.columns):
            point_ids, vec_ids, row_counts = metadata.values.to_numpy().reshape(-1, 3).T
            num_points = len(point_ids)
            split_index = first_count.as_py()
            unit_vectors = _normalise(vectors.values.to_numpy().reshape(num_points, -1))
            coord_matrix = np.asfortranarray(
                coordinates.values.to_numpy().reshape(num_points, -1)
            )
            match_counts, union_find = np.zeros(num_points, np.int64), UnionFind(
                vec_ids
            )
            sides = slice(0, split_index), slice(split_index % num_points, num_points)
            for left, right in candidate_interval_pairs(coord_matrix, *sides, grid):
                is_match = unit_vectors[left] @ unit_vectors[right].T >= grid.threshold
                rows, columns = np.nonzero(
                    np.triu(is_match, 1) if left == right else is_match
                )
                rows = rows + left.start
                columns = columns + right.start
                np.add.at(match_counts, rows, row_counts[columns])
                np.add.at(match_counts, columns, row_counts[rows])
                union_find.link(rows, columns)
            yield [
                values[match_counts > 0]
                for values in (point_ids, vec_ids, match_counts, union_find.root_ids())
            ]
