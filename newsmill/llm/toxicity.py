"""Toxic span detection and document scoring with a conditional random field (CRF).

The model is fitted on a bounded sample of labelled rows and has a fixed size. Scoring covers every
word of every document and needs no shuffle.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from newsmill.llm.arrays import reduce_segments, sigmoid
from newsmill.llm.columns import WORD_PATTERN, PassthroughColumns, text_or_empty
from newsmill.llm.crf import LinearChainCRF, TokenBatch
from newsmill.llm.shingles import SimilarityConfig
from newsmill.llm.word_labels import infer_word_labels
from newsmill.llm.workers import (
    Batches,
    arrow_schema,
    map_partitions,
    configure_workers,
    release_memory,
)
from newsmill.storage.scratch import materialize

_PREDICTION_SCHEMA = (
    "score double, spans array<struct<start: int, end: int, probability: double>>"
)

# Compare texts in blocks, since pairwise comparison needs memory quadratic in the number of texts.
_TEXTS_PER_BLOCK = 256


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for the training sample. Documents are sampled by hash and never truncated."""

    max_documents: int = 6000
    max_bytes: int = 16 << 20
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    chain: LinearChainCRF
    calibration: np.ndarray
    """Logistic regression weights that predict a document's label from its word marginals."""

    @classmethod
    def from_spans(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample: SampleLimits = SampleLimits(),
    ) -> ToxicityModel:
        """Train on span annotations, labelling every word that overlaps a span as toxic.

        ``labels`` has ``doc_id`` and ``spans``, a list of ``start`` and ``end`` code point offsets
        that is empty for a non-toxic document. Rows with a null in either column are dropped.
        """
        span_labels = labels.select("doc_id", col("spans").alias("label"))
        return _fit_on_executor(
            cls._of_spans, _sample_labelled_documents(documents, span_labels, sample)
        )

    @classmethod
    def from_documents(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample: SampleLimits = SampleLimits(),
    ) -> ToxicityModel:
        """Train on document-level ``labels`` with columns ``doc_id`` and ``toxic`` (0 or 1).

        Token labels come from :func:`infer_word_labels`. Verified near-duplicates of a retained row
        with the same label are dropped; otherwise every word of a heavily duplicated toxic text
        would look toxic. Rows with a null are also dropped. Unless both classes are present, no
        word is labelled toxic and every text scores roughly the sample's base rate.
        """
        doc_labels = labels.select(
            "doc_id", col("toxic").cast("boolean").alias("label")
        )
        return _fit_on_executor(
            cls._of_flags, _sample_labelled_documents(documents, doc_labels, sample)
        )

    @classmethod
    def _of_spans(cls, examples: pa.Table) -> ToxicityModel:
        word_labels = []
        for text, spans in zip(
            examples["text"].to_pylist(), examples["label"].to_pylist()
        ):
            in_span = np.zeros(len(text), bool)
            for span in filter(None, spans):
                in_span[span["start"] : span["end"]] = True
            mask = in_span.tobytes()
            word_labels += (
                any(mask[word.start() : word.end()])
                for word in re.finditer(WORD_PATTERN, text)
            )
        tokens = TokenBatch.of(examples["text"].combine_chunks())
        tags = np.array(word_labels, bool)
        return cls._fit(
            tokens, tags, reduce_segments(np.logical_or, tags, tokens.words.bounds)
        )

    @classmethod
    def _of_flags(cls, examples: pa.Table) -> ToxicityModel:
        texts = examples["text"].combine_chunks()
        labels = examples["label"].to_numpy()
        keep_mask = np.zeros(len(labels), bool)
        for label in np.unique(labels):
            keep_mask[labels == label] = _deduplicate_texts(
                texts.filter(labels == label), SimilarityConfig()
            )
        tokens = TokenBatch.of(texts.filter(keep_mask))
        doc_labels = labels[keep_mask]
        return cls._fit(tokens, infer_word_labels(tokens, doc_labels), doc_labels)

    @classmethod
    def _fit(
        cls, tokens: TokenBatch, word_labels: np.ndarray, doc_labels: np.ndarray
    ) -> ToxicityModel:
        crf = LinearChainCRF.fit(tokens, word_labels)
        # Add one empty negative example so that a text with no toxic signal is always non-toxic.
        features = _summary_features(
            crf.probabilities(tokens), np.append(0, tokens.words.bounds)
        )
        return cls(crf, _logistic_regression(features, np.append(False, doc_labels)))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``score`` and ``spans`` columns, using only each row's own ``text``.

        ``score`` is the probability that the document is toxic, or 0 for a null or blank text.
        ``spans`` lists the runs of words with a toxicity probability of at least 0.5. Each has
        zero-based ``start`` and ``end`` code point offsets and its maximum word ``probability``.
        """
        configure_workers(documents.sparkSession)
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        output_schema = arrow_schema(_PREDICTION_SCHEMA)

        def predict_batch(texts: pa.Array) -> pa.Array:
            predictions = pa.record_batch(
                list(broadcast_model.value.judge(texts)), schema=output_schema
            )
            release_memory()
            return predictions.to_struct_array()

        # Mark the UDF nondeterministic, or a filter on the score makes Spark evaluate it twice.
        predict_udf = arrow_udf(predict_batch, _PREDICTION_SCHEMA).asNondeterministic()
        passthrough = PassthroughColumns(documents)
        scored = passthrough.beside(verdict=predict_udf(text_or_empty())).select(
            "*", "verdict.*"
        )
        return passthrough.restore(scored, "score", "spans")

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return the toxicity score and toxic spans of each text in a batch."""
        tokens = TokenBatch.of(texts)
        probabilities = self.chain.probabilities(tokens)
        offsets = tokens.words.bounds
        scores = sigmoid(_summary_features(probabilities, offsets) @ self.calibration)
        spans: list[list[tuple]] = [[]] * len(texts)
        for i in np.flatnonzero(
            reduce_segments(np.maximum, probabilities, offsets) >= 0.5
        ):
            word_probabilities = probabilities[offsets[i] : offsets[i + 1]]
            spans[i] = _extract_spans(texts[i].as_py(), word_probabilities)
        return np.where(np.diff(offsets) > 0, scores, 0.0), spans


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return a ``key``, ``text``, ``label`` sample, selected using only hash keys and text sizes."""
    hashed_labels = labels.dropna().withColumn(
        "lot", xxhash64(lit(limits.seed), "doc_id")
    )
    matched_labels = hashed_labels.join(documents.select("doc_id"), "doc_id", "semi")
    sampled_labels = materialize(
        matched_labels.orderBy("lot", "label").limit(limits.max_documents)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    key = xxhash64("lot", "text", "label").alias("key")
    labelled = materialize(
        texts.join(broadcast(sampled_labels), "doc_id")
        .select(key, "text", "label")
        .distinct()
    )
    sizes = labelled.select("key", octet_length("text")).orderBy("key")
    remaining_bytes = limits.max_bytes
    selected_keys = []
    for row_key, size in sizes.limit(limits.max_documents).collect():
        if size <= remaining_bytes:
            remaining_bytes -= size
            selected_keys.append(row_key)
    keys = documents.sparkSession.createDataFrame(
        pa.table({"key": pa.array(selected_keys, pa.int64())})
    )
    return labelled.join(broadcast(keys), "key")


def _deduplicate_texts(texts: pa.Array, similarity: SimilarityConfig) -> np.ndarray:
    """Return a mask of texts to keep, dropping near-duplicates of any earlier retained text.

    Signatures only select the earlier candidates for each block; full shingle sets verify matches.
    """
    shingle_sets = similarity.shingle_sets(texts)
    signatures = similarity.matrix(
        [similarity.signature(shingles) for shingles in shingle_sets]
    )
    keep_mask = np.ones(len(texts), bool)

    def find_duplicate_pairs(indices: np.ndarray) -> Iterator[np.ndarray]:
        return (indices[side] for side in similarity.similar_pairs(texts.take(indices)))

    for block in map(np.array, batched(range(len(texts)), _TEXTS_PER_BLOCK)):
        earlier_signatures = signatures[: block[0]]
        is_candidate = np.zeros(block[0], bool)
        for signature in signatures[block]:
            is_candidate |= similarity.signatures_agree(earlier_signatures, signature)
        for candidates in batched(
            np.flatnonzero(is_candidate & keep_mask[: block[0]]), _TEXTS_PER_BLOCK
        ):
            originals, duplicates = find_duplicate_pairs(np.append(candidates, block))
            keep_mask[duplicates[originals < block[0]]] = False
        # Pairs are sorted by their first index, so keep_mask[original] is final when it is read.
        for original, duplicate in zip(*find_duplicate_pairs(block)):
            if keep_mask[original]:
                keep_mask[duplicate] = False
    return keep_mask


def _fit_on_executor(
    fit: Callable[[pa.Table], ToxicityModel], examples: DataFrame
) -> ToxicityModel:
    """Run ``fit`` on an executor, since it needs several times the sample's size in memory."""
    schema = arrow_schema(examples.schema.toDDL())

    def fit_partition(batches: Batches) -> Iterator[Sequence]:
        table = pa.Table.from_batches((batch.cast(schema) for batch in batches), schema)
        yield [[pickle.dumps(fit(table.sort_by("key")))]]

    model_rows = map_partitions(
        examples.coalesce(1), fit_partition, "model binary"
    ).collect()
    return (
        pickle.loads(model_rows[0].model) if model_rows else fit(schema.empty_table())
    )


def _summary_features(probabilities: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the calibration features for each text.

    These are an intercept, the maximum marginal, and two tanh-scaled values: the expected toxic
    word count excluding that maximum, and the expected percentage of toxic words.
    """
    expected, peak = (
        reduce_segments(op, probabilities, offsets) for op in (np.add, np.maximum)
    )
    percent = 100 * expected / np.maximum(np.diff(offsets), 1)
    return np.column_stack(
        [np.ones(len(peak)), peak, np.tanh(expected - peak), np.tanh(percent)]
    )


def _logistic_regression(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        predicted = sigmoid(features @ weights)
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + l2_penalty * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, features.T @ (labels - predicted) - l2_penalty * weights
        )
    return weights


def _extract_spans(
    text: str, probabilities: np.ndarray
) -> list[tuple[int, int, float]]:
    words = list(re.finditer(WORD_PATTERN, text))
    boundaries = np.flatnonzero(
        np.diff(probabilities >= 0.5, prepend=False, append=False)
    )
    return [
        (
            words[start].start(),
            words[stop - 1].end(),
            float(probabilities[start:stop].max()),
        )
        for start, stop in boundaries.reshape(-1, 2)
    ]
