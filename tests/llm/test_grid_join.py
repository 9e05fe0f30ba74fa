import math

import numpy as np

from newsmill.llm import sql
from newsmill.llm.grid_join import (
    GridJoinConfig,
    candidate_interval_pairs,
    find_near_duplicate_embeddings,
)
from newsmill.llm.queries import near_duplicate_embeddings
from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, to_multiset

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def test_grid_join_with_small_blocks_matches_brute_force(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(600, 6)) * [3, 3, 2, 1, 1, 1]).tolist()
    vectors += [vectors[0]] * 200 + [[2 * x for x in vectors[1]]]
    vectors += [[1.0, 2.0], [1.0, 2.1], [2.0, 4.0]]
    invalid_vectors = [
        [1.0] * 5 + [component] for component in (None, math.nan, math.inf)
    ]
    vectors += [None, [], [0.0] * 6, *invalid_vectors] * 3
    rows = [
        (n, vector, None if n % 50 == 7 else n % 2) for n, vector in enumerate(vectors)
    ]
    embeddings_df = spark.createDataFrame(rows, SCHEMA)
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    config = GridJoinConfig(dimensions=3, block_values=6 * 20, leaf_vectors=6)
    result_df = find_near_duplicate_embeddings(
        with_conflicting_columns(embeddings_df, "group", "vector", "least", "kept"),
        config,
    )
    assert_matches_sql(result_df, sql.NEAR_DUPLICATE_EMBEDDINGS, str(tmp_path))


def test_prunes_distant_interval_pairs():
    collinear_points = np.linspace(-1, 1, 1024)[:, None]
    full_range = slice(0, 1024)
    config = GridJoinConfig(threshold=0.999, leaf_vectors=32)
    pairs = list(
        candidate_interval_pairs(collinear_points, full_range, full_range, config)
    )
    assert len(pairs) == 32 + 31


def test_matches_duplicate_rows_but_not_null_ids(spark):
    rows = [
        (5, [1.0, 0.0], 1),
        (5, [1.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
        (6, [9.0, 1.0], 1),
    ]
    result_df = find_near_duplicate_embeddings(spark.createDataFrame(rows, SCHEMA))
    assert to_multiset(result_df) == {
        (5, 2, 5, True): 2,
        (6, 2, 5, False): 1,
        (None, 0, None, True): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
    )


def test_corpus_near_duplicates_match_reference_sql(spark, corpus_folder):
    result_df = near_duplicate_embeddings(spark, corpus_folder)
    assert_matches_sql(result_df, sql.NEAR_DUPLICATE_EMBEDDINGS, corpus_folder)
