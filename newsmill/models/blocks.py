"""Score texts in blocks, sending each block only the model rows for the terms it contains.

A token-level join between texts and a model shuffles every term occurrence twice. A block needs
each distinct term only once, and neither the driver nor a task has to hold the whole vocabulary.

A *model* here has one row per ``term`` with its per-class ``probabilities``. Functions that run in
tasks are nested so that executors do not need to import the library.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, lit, pmod, posexplode
from pyspark.sql.types import ArrayType, DoubleType, StructType

from newsmill.storage.scratch import cached, materialize

# Target number of term occurrences per block. A task holds a few numbers in memory for each.
BLOCK_USES = 1 << 21


def count_term_occurrences() -> Column:
    """Return an aggregate of total term occurrences (``uses``), used to choose the block count."""
    return coalesce(F.sum(array_size("terms")), lit(0))


def fits_in_one_block(uses: int) -> bool:
    return uses <= BLOCK_USES


def predict_in_blocks(
    texts: DataFrame, uses: int, model: DataFrame, priors: Sequence[float]
) -> DataFrame:
    """Replace ``terms`` with class probabilities (``chances``), ignoring out-of-vocabulary terms.

    ``texts`` is read twice, so materialize it first.
    """
    assigned_texts, num_blocks = _assign_blocks(texts, uses)
    predict_proba = _make_predictor(priors)

    def score_block(block: pa.Table, model_rows: pa.Table) -> pa.Table:
        terms = block["terms"].combine_chunks()
        term_ids = pc.index_in(terms.flatten(), model_rows["term"].combine_chunks())
        text_ids = pc.list_parent_indices(terms).filter(term_ids.is_valid())
        posteriors = predict_proba(
            model_rows, term_ids.drop_null().to_numpy(), text_ids.to_numpy(), len(block)
        )
        vectors = pa.FixedSizeListArray.from_arrays(
            posteriors.T.ravel(), len(posteriors)
        )
        passthrough = block.drop_columns(["block", "terms"])
        return passthrough.append_column(
            "chances", vectors.cast(pa.list_(pa.float64()))
        )

    block_terms = assigned_texts.selectExpr(
        "block AS needed_by", "explode(terms) AS term"
    ).distinct()
    schema = StructType(list(texts.drop("terms").schema)).add(
        "chances", ArrayType(DoubleType())
    )
    return (
        assigned_texts.repartition(num_blocks, "block")
        .groupBy("block")
        .cogroup(block_terms.join(model, "term").groupBy("needed_by"))
        .applyInArrow(score_block, schema)
    )


@dataclass(frozen=True)
class TextBlocks:
    """Encoded texts cached on the executors for scoring against successive models."""

    texts: DataFrame
    """Per ``block``: text lengths (``sizes``), row counts (``copies``) and term IDs (``places``)."""
    vocabulary: DataFrame
    """The block-local ID (``place``) of each ``term`` in each ``block`` that contains it."""

    def shares(self, model: DataFrame, priors: Sequence[float]) -> DataFrame:
        """Soft-assign texts to classes and return each block's expected ``counts`` per ``term``.

        The model must contain every term in the texts.
        """
        predict_proba = _make_predictor(priors)

        def compute_expected_counts(block: pa.Table, model_rows: pa.Table) -> pa.Table:
            term_ids, lengths, row_counts = (
                np.frombuffer(block[name][0].as_py(), dtype)
                for name, dtype in (
                    ("places", "<i4"),
                    ("sizes", "<i4"),
                    ("copies", "<i8"),
                )
            )
            model_rows = model_rows.sort_by("place")
            text_ids = np.repeat(np.arange(len(lengths)), lengths)
            weights = (
                predict_proba(model_rows, term_ids, text_ids, len(lengths)) * row_counts
            )
            counts = np.column_stack(
                [np.bincount(term_ids, weight[text_ids]) for weight in weights]
            )
            vectors = pa.FixedSizeListArray.from_arrays(counts.ravel(), len(weights))
            return pa.table(
                {
                    "term": model_rows["term"],
                    "counts": vectors.cast(pa.list_(pa.float64())),
                }
            )

        return (
            self.texts.groupBy("block")
            .cogroup(self.vocabulary.join(model, "term").groupBy("block"))
            .applyInArrow(compute_expected_counts, "term string, counts array<double>")
        )


@contextmanager
def text_blocks(texts: DataFrame, uses: int) -> Iterator[TextBlocks]:
    """Encode and cache texts for repeated scoring. Expects ``terms`` and their row ``count``."""

    def encode_block(block: pa.Table) -> pa.Table:
        terms = block["terms"].combine_chunks()
        encoded_terms = terms.flatten().dictionary_encode()
        row = {
            "block": block["block"][0].as_py(),
            "terms": encoded_terms.dictionary.to_pylist(),
            "places": np.asarray(encoded_terms.indices, "<i4").tobytes(),
            "sizes": np.asarray(terms.value_lengths(), "<i4").tobytes(),
            "copies": np.asarray(block["count"], "<i8").tobytes(),
        }
        return pa.Table.from_pylist([row])

    assigned_texts, num_blocks = _assign_blocks(texts, uses)
    schema = (
        "block bigint, terms array<string>, places binary, sizes binary, copies binary"
    )
    groups = (
        assigned_texts.filter("size(terms) > 0")
        .repartition(num_blocks, "block")
        .groupBy("block")
    )
    encoded_blocks = materialize(groups.applyInArrow(encode_block, schema))
    vocabulary = materialize(
        encoded_blocks.select("block", posexplode("terms").alias("place", "term"))
    )
    with cached(
        encoded_blocks.drop("terms").repartition(num_blocks, "block")
    ) as cached_blocks:
        # Populate the cache: Spark only knows its partitioning once it has been computed.
        cached_blocks.count()
        yield TextBlocks(cached_blocks, vocabulary)


def _assign_blocks(texts: DataFrame, uses: int) -> tuple[DataFrame, int]:
    """Return the texts with a hash-assigned ``block`` column, and the number of blocks."""
    num_blocks = max(
        texts.sparkSession.sparkContext.defaultParallelism, math.ceil(uses / BLOCK_USES)
    )
    return (
        texts.withColumn(
            "block", pmod(F.hash("terms"), lit(num_blocks)).cast("bigint")
        ),
        num_blocks,
    )


def _make_predictor(priors: Sequence[float]) -> Callable[..., np.ndarray]:
    """Build a function that returns posteriors with one row per class and one column per text.

    For each term occurrence, ``term_ids`` holds its row index in ``model_rows`` and ``text_ids``
    holds the index of its text.
    """

    def predict_proba(
        model_rows: pa.Table, term_ids: np.ndarray, text_ids: np.ndarray, num_texts: int
    ) -> np.ndarray:
        probabilities = (
            model_rows["probabilities"].combine_chunks().flatten().to_numpy()
        )
        log_probs = np.log(probabilities).reshape(-1, len(priors)).T
        log_likelihoods = np.stack(
            [np.bincount(text_ids, row[term_ids], num_texts) for row in log_probs]
        )
        log_scores = log_likelihoods + np.log(priors)[:, None]
        odds = np.exp(log_scores - log_scores.max(axis=0))
        return odds / odds.sum(axis=0)

    return predict_proba
