import hashlib
import random

import numpy as np
import pytest

from newsmill.llm import presets
from newsmill.llm.feistel import permute
from newsmill.llm.queries import training_shards
from newsmill.llm.shards import ShardLayout, read_sequences, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import encode_with_reference_tokenizer


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000, 4097])
def test_permute_is_bijective(count):
    assert sorted(permute(np.arange(count), count, "key")) == list(range(count))


def test_permutation_is_pseudorandom_and_determined_by_key():
    indices = np.arange(10_000)
    slots_a, slots_b = (permute(indices, 10**12, key) for key in "ab")
    assert np.abs(np.corrcoef([indices, slots_a, slots_b]) - np.eye(3)).max() < 0.05
    assert (permute(indices[5:9], 10**12, "a") == slots_a[5:9]).all()


@pytest.mark.parametrize("end_id", [49407, 70_000])
def test_shards_contain_all_documents_and_support_resumed_reads(
    spark, tmp_path, end_id
):
    rng = random.Random(1)
    output_dir = str(tmp_path / "with space")
    texts = [
        *EDGE_CASE_TEXTS * 2,
        generate_random_text(rng, 9000),
        *(generate_random_text(rng, n) for n in range(60)),
    ]
    docs_df = documents(spark, [(None, text) for text in texts]).repartition(5)
    word_tokenizer = presets.load_word_tokenizer(spark, end_id=end_id)
    layout = ShardLayout(64, 50, "secret")
    manifest = write_shards(
        with_conflicting_columns(docs_df, "ids", "slot"),
        word_tokenizer,
        output_dir,
        layout,
    ).collect()

    sequences = np.array(list(read_sequences(output_dir)))
    token_stream = sequences[
        permute(np.arange(len(sequences)), len(sequences), "secret")
    ].ravel()
    token_stream = token_stream[
        : len(token_stream) - sum(shard.padding_tokens for shard in manifest)
    ]
    stored_docs = np.split(
        token_stream, np.flatnonzero(token_stream == end_id)[:-1] + 1
    )
    assert sorted(ids[:-1].tolist() for ids in stored_docs) == sorted(
        ids[:-1] for ids in encode_with_reference_tokenizer(texts)
    )
    assert np.array_equal(
        list(read_sequences(output_dir, first_slot=123)), sequences[123:]
    )
    for shard in manifest:
        content = (tmp_path / "with space" / shard.file).read_bytes()
        assert len(content) == shard.sequences * 64 * shard.token_bytes
        assert hashlib.sha256(content).hexdigest() == shard.sha256
    with pytest.raises(FileExistsError):
        write_shards(docs_df, word_tokenizer, output_dir, layout)


def test_shard_bytes_depend_only_on_rows_and_key(spark, tmp_path):
    rng = random.Random(2)
    word_tokenizer = presets.load_word_tokenizer(spark)
    rows = [(n % 50, generate_random_text(rng, n)) for n in range(200)] + [
        (None, None),
        (7, "again"),
    ] * 3
    # This document is long enough that later documents in the same batch start a new run.
    rows.insert(30, (200, generate_random_text(rng, 500) * 300))

    def write_and_get_checksums(subdir, df, key):
        manifest_df = write_shards(
            df, word_tokenizer, str(tmp_path / subdir), ShardLayout(512, 200, key)
        )
        return [shard.sha256 for shard in manifest_df.orderBy("shard").collect()]

    expected = write_and_get_checksums("first", documents(spark, rows), "a")
    assert (
        write_and_get_checksums(
            "rearranged", documents(spark, rows[::-1]).repartition(7), "a"
        )
        == expected
    )
    assert not set(
        write_and_get_checksums("rekeyed", documents(spark, rows), "b")
    ) & set(expected)


def test_empty_input_writes_no_shards(spark, tmp_path):
    manifest_df = write_shards(
        documents(spark, []), presets.load_word_tokenizer(spark), str(tmp_path)
    )
    assert manifest_df.count() == 0 and not list(read_sequences(str(tmp_path)))


def test_corpus_shards_are_complete_and_deterministic(spark, corpus_folder):
    texts = spark.read.parquet(f"{corpus_folder}/documents.parquet").toPandas().text
    manifest = training_shards(spark, corpus_folder).collect()
    token_count = sum(
        2048 * shard.sequences - shard.padding_tokens for shard in manifest
    )
    assert token_count == sum(map(len, encode_with_reference_tokenizer(texts)))
    assert training_shards(spark, corpus_folder).collect() == manifest
