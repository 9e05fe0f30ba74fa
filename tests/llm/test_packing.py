import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from newsmill.llm import presets, tokenizer
from newsmill.llm.packing import PackingConfig, best_fit, pack_documents
from newsmill.llm.queries import packed_sequences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)


def encode_with_reference_tokenizer(texts, filename="word_bpe_49k.json"):
    reference = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{filename}"
    )
    return [
        reference.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]


def assert_packed(chunks, rows):
    expected = Counter(
        (
            row[0],
            start // 2048,
            start,
            len(chunk_tokens),
            zlib.crc32(np.array(chunk_tokens, "<u4")),
        )
        for row, token_ids in zip(
            rows, encode_with_reference_tokenizer(row[1] for row in rows)
        )
        for start in range(0, len(token_ids), 2048)
        for chunk_tokens in [token_ids[start : start + 2048]]
    )
    assert Counter(tuple(chunk)[:5] for chunk in chunks) == expected
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= 2048
    return sequence_lengths


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_despite_cache_eviction(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizer, "_MEMORY_BYTES", 4000)
    rng = random.Random(7)
    fragments = [
        *EDGE_CASE_TEXTS[1:],
        *" \n'.Σ́　\0",
        "'s",
        "12",
        "<|endoftext|>",
        "Word",
        "中文",
    ]
    caching_tokenizer = tokenizer.Tokenizer(
        spark, f"{os.environ['TOKENIZER_DIR']}/{name}", end_id=0
    )
    for num_texts in (0, 200, 200, 1):
        texts = [
            None,
            *("".join(rng.choices(fragments, k=12)) for _ in range(num_texts)),
        ]
        token_ids, offsets = caching_tokenizer.encode(pa.array(texts, pa.string()))
        assert [
            ids.tolist() for ids in np.split(token_ids, offsets[1:-1])
        ] == encode_with_reference_tokenizer(texts, name)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_only_single_chunk_sequences_may_exceed_capacity(rule):
    lengths = sorted(
        np.random.default_rng(8).geometric(0.05, 500).clip(max=100), reverse=True
    )
    config = PackingConfig(100, 6, 0.4, rule, (1, 1, 1))
    sequences = defaultdict(list)
    for length, (sequence_id, _) in zip(lengths, best_fit(lengths, config)):
        sequences[sequence_id].append(length)
    for chunk_lengths in sequences.values():
        assert sum(chunk_lengths) <= 100 and len(chunk_lengths) <= 6
        assert (
            len(chunk_lengths) == 1
            or sum(length**2 for length in chunk_lengths) <= 4000
        )


def test_weights_determine_best_fit_sequence():
    def get_last_placement(weights):
        return list(best_fit([8, 3, 3, 1], PackingConfig(10, 4, weights=weights)))[-1]

    assert (get_last_placement((1, 0, 0)), get_last_placement((0, 1, 0))) == (
        (0, 8),
        (1, 6),
    )


def test_packs_all_edge_case_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 2047,
        "a " * 2048,
        generate_random_text(random.Random(9), 20_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(50, "a repeated row")] * 100]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "piece", "length", "pool", "position"
    )
    word_tokenizer = presets.load_word_tokenizer(spark)
    assert_packed(
        pack_documents(docs_df, word_tokenizer, pool_pieces=32).collect(), rows
    )
    assert pack_documents(documents(spark, []), word_tokenizer).count() == 0


def test_assigns_pools_by_training_position(spark):
    docs_df = documents(spark, [(n, "word " * 500) for n in range(64)])
    packed_df = pack_documents(
        docs_df, presets.load_word_tokenizer(spark), position="doc_id", pool_pieces=16
    )
    assert all(
        chunk.sequence_id >> 32 == chunk.doc_id // 16 for chunk in packed_df.collect()
    )


def test_corpus_packing_efficiency_exceeds_99_percent(spark, corpus_folder):
    rows = spark.read.parquet(f"{corpus_folder}/documents.parquet").collect()
    sequence_lengths = assert_packed(
        packed_sequences(spark, corpus_folder).collect(), rows
    )
    assert sequence_lengths.total() / (2048 * len(sequence_lengths)) > 0.99
