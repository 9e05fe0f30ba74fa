"""Score documents with a recurrent language model trained on the corpus itself.

The most frequent words each get a dedicated symbol. All other words share symbols by hashed prefix
(a prefix family), and split that symbol's probability in proportion to their add-one smoothed
training counts. This keeps the network size fixed with an open vocabulary, so no word is dropped.
Counts of frequent words are broadcast; the remaining counts are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from newsmill.llm.arrays import (
    WordBatch,
    lengths_to_offsets,
    hash_strings,
    reduce_segments,
)
from newsmill.llm.columns import text_or_empty
from newsmill.llm.gru import END, GRUNetwork
from newsmill.llm.workers import Batches, map_batches, sum_over_partitions
from newsmill.storage.scratch import materialize, materialize_with_metrics

_SYMBOL_TYPE = np.dtype("<u2")
_FAMILY_PREFIX_LENGTH = 2
_MAX_LOCAL_WORD_LENGTH = 64

# Fewer replicas train better, but a lost executor should cost at most a few minutes of training.
_MAX_TASK_TOKENS = 1 << 26

_ENCODED_SCHEMA = (
    "doc_id bigint, held_out boolean, symbols binary, n_tokens bigint, n_known bigint, "
    "log_counts double, log_symbol_counts double, rare_words array<string>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and hyperparameters for a single epoch over the training documents."""

    width: int = 16
    word_symbols: int = 1536
    family_symbols: int = 512
    window_steps: int = 32
    """Truncated backpropagation length in words. The hidden state spans the whole document."""
    phases: int = 4
    """Phases double in size. In each, every task trains a replica and the weights are averaged."""
    learning_rate: float = 0.025
    local_words: int = 1 << 18
    """Number of word counts to broadcast. Affects performance only, not the result."""
    seed: int = 0

    def __post_init__(self) -> None:
        if self.word_symbols + self.family_symbols > np.iinfo(_SYMBOL_TYPE).max:
            raise ValueError("too many symbols")
        if self.local_words < self.word_symbols:
            raise ValueError("the local words must include those that have a symbol")


@dataclass(frozen=True)
class _Vocabulary:
    """Frequent words by rank. Symbols are ordered as ``END``, top words, then prefix families."""

    words: pa.Array
    counts: np.ndarray
    own_symbols: int
    families: int
    symbol_counts: np.ndarray
    """Sum of add-one smoothed word counts per symbol. Each family includes one unknown word."""
    tokens: int
    types: int

    def encode(self, batch: pa.RecordBatch) -> Sequence:
        words = WordBatch.of(batch["text"], fold_case=True)
        ranks = (
            pc.index_in(words.distinct, self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        family_ids = self.own_symbols + _assign_prefix_families(
            words.distinct, self.families
        )
        symbol_ids = (1 + np.where(ranks < self.own_symbols, ranks, family_ids)).astype(
            _SYMBOL_TYPE
        )
        symbols = np.insert(symbol_ids[words.indices], words.bounds[1:], END)
        lengths = np.diff(words.bounds) + 1

        def sum_log_counts(counts: np.ndarray) -> np.ndarray:
            doc_sums = reduce_segments(
                np.add, np.log10(counts)[words.indices], words.bounds
            )
            return doc_sums + math.log10(self.symbol_counts[END])

        rare_idx = np.flatnonzero((ranks == len(self.words))[words.indices])
        rare_offsets = np.searchsorted(rare_idx, words.bounds)
        return (
            batch["doc_id"],
            batch["held_out"],
            [part.tobytes() for part in np.split(symbols, np.cumsum(lengths[:-1]))],
            lengths,
            lengths - np.diff(rare_offsets) - (self.tokens == 0),
            sum_log_counts(np.append(self.counts, 0)[ranks] + 1),
            sum_log_counts(self.symbol_counts[symbol_ids]),
            pa.ListArray.from_arrays(
                rare_offsets, words.distinct.take(words.indices[rare_idx])
            ),
        )


def score_documents(
    documents: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on all rows of ``doc_id, text`` that are not ``held_out``, and score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    and two log10 document probabilities: ``base_score`` from an add-one smoothed unigram model, and
    ``score`` from the network. The latter varies slightly with the input partitioning.

    Null text is treated as empty, and null ``held_out`` as false. Duplicate rows and rows with a
    null id are included. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(
        col("doc_id").cast("bigint"),
        coalesce(held_out, lit(False)).alias("held_out"),
        text_or_empty().alias("text"),
    )
    word_counts, vocabulary = _count_words(
        texts.filter("NOT held_out").select("text"), config
    )
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    encoded = map_batches(
        texts, lambda batch: broadcast_vocab.value.encode(batch), _ENCODED_SCHEMA
    )
    encoded = materialize(encoded.withColumn("row", monotonically_increasing_id()))

    network = GRUNetwork.untrained(vocabulary.symbol_counts, config.width, config.seed)
    if vocabulary.tokens:
        train_docs = encoded.filter("NOT held_out")
        for phase in range(config.phases):
            network = _train_phase(
                network, train_docs, vocabulary.tokens, phase, config
            )

    def score_batch(batch: pa.RecordBatch) -> Sequence:
        return batch["row"], network.log_likelihoods(
            *_unpack_symbols(batch)
        ) / math.log(10)

    scores = map_batches(
        encoded.select("row", "symbols"), score_batch, "row bigint, network double"
    )
    rare_word_stats = (
        encoded.select("row", explode("rare_words").alias("word"))
        .join(word_counts, "word")
        .groupBy("row")
        .agg(count("*").alias("rare_known"), expr("sum(log10(count + 1)) AS rare_logs"))
    )
    log_counts = expr("log_counts + coalesce(rare_logs, 0)")
    log_total = math.log10(vocabulary.tokens + vocabulary.types + 1)
    return (
        encoded.join(scores, "row")
        .join(rare_word_stats, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            expr("n_known + coalesce(rare_known, 0)").alias("n_known"),
            lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts - col("log_symbol_counts") + col("network")).alias("score"),
        )
    )


def _count_words(
    texts: DataFrame, config: TrainingConfig
) -> tuple[DataFrame, _Vocabulary]:
    """Return the full ``word, count`` table and a size-limited vocabulary to broadcast."""

    # The end-of-document token is counted as the empty string.
    def count_batch(batch: pa.RecordBatch) -> Sequence:
        words = WordBatch.of(batch["text"], fold_case=True)
        return (
            pa.concat_arrays([words.distinct, pa.array([""], words.distinct.type)]),
            np.append(
                _assign_prefix_families(words.distinct, config.family_symbols), 0
            ),
            np.append(np.bincount(words.indices), len(batch)),
        )

    partial_counts = map_batches(
        texts, count_batch, "word string, family bigint, count bigint"
    )
    token_counts, metrics = materialize_with_metrics(
        partial_counts.groupBy("word", "family").agg(F.sum("count").alias("count")),
        tokens=expr("coalesce(sum(count), 0)"),
        types=count("*"),
        ends=expr("coalesce(sum(if(word = '', count, 0)), 0)"),
    )
    word_counts = token_counts.filter("word != ''")
    short_words = word_counts.filter(octet_length("word") <= _MAX_LOCAL_WORD_LENGTH)
    top_words = _most_frequent_words(short_words, config.local_words)
    top_counts = top_words["count"].to_numpy()
    num_own = min(config.word_symbols, len(top_words))

    family_counts = np.ones(config.family_symbols, np.int64)
    for family, total in (
        word_counts.groupBy("family").agg(expr("sum(count + 1)")).collect()
    ):
        family_counts[family] += total
    np.subtract.at(
        family_counts,
        top_words["family"].to_numpy()[:num_own],
        top_counts[:num_own] + 1,
    )
    return word_counts.drop("family"), _Vocabulary(
        words=top_words["word"].combine_chunks(),
        counts=top_counts,
        own_symbols=num_own,
        families=config.family_symbols,
        symbol_counts=np.concatenate(
            [[metrics["ends"] + 1], top_counts[:num_own] + 1, family_counts]
        ),
        tokens=metrics["tokens"],
        types=metrics["types"],
    )


def _most_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` words by count, pruning with a log2 histogram before sorting."""
    histogram = word_counts.groupBy(floor(log2("count"))).agg(count("*")).collect()
    min_count = num_words = 0
    for exponent, bin_size in sorted(histogram, reverse=True):
        if num_words < limit:
            min_count = 2**exponent
            num_words = num_words + bin_size
    candidates = word_counts.filter(col("count") >= min_count)
    return candidates.orderBy(desc("count"), "word").limit(limit).toArrow()


def _assign_prefix_families(words: pa.Array, num_families: int) -> np.ndarray:
    prefixes = pc.utf8_slice_codeunits(
        words, 0, _FAMILY_PREFIX_LENGTH
    ).dictionary_encode()
    families = (hash_strings(prefixes.dictionary) % num_families).astype(np.int64)
    return families[prefixes.indices.to_numpy()]


def _unpack_symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.binary_length(batch["symbols"]).to_numpy() // _SYMBOL_TYPE.itemsize
    return np.frombuffer(
        b"".join(batch["symbols"].to_pylist()), _SYMBOL_TYPE
    ), lengths_to_offsets(lengths)


def _train_phase(
    network: GRUNetwork,
    encoded: DataFrame,
    num_tokens: int,
    phase: int,
    config: TrainingConfig,
) -> GRUNetwork:
    """Train one replica per task on this phase's data; average them weighted by symbol count."""
    lr = config.learning_rate * (1 - phase / config.phases)

    def train_replica(batches: Batches) -> np.ndarray:
        replica = replace(network, values=network.values.copy())
        num_symbols = replica.learn(
            (_unpack_symbols(batch)[0] for batch in batches), config.window_steps, lr
        )
        return num_symbols * np.append(replica.values, 1.0)

    num_buckets = 2**config.phases - 1
    bucket = pmod(xxhash64("doc_id", "n_tokens"), lit(num_buckets)) + 1
    phase_docs = encoded.filter(shiftright(bucket, phase) == 1).select("symbols")
    parallelism = encoded.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        parallelism, math.ceil(num_tokens * 2**phase / num_buckets / _MAX_TASK_TOKENS)
    )
    weighted_sum = sum_over_partitions(phase_docs.coalesce(num_tasks), train_replica)
    if not weighted_sum[-1]:
        return network
    return replace(
        network, values=(weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32)
    )
