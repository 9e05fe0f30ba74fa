import random
from collections import Counter

from pyspark.sql.functions import length

import corpus_pipeline
from newsmill.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import make_toxic_sample


def write_corpus(spark, corpus_dir, rows, toxic_ids):
    docs_df = documents(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    conflicting_df = with_conflicting_columns(
        docs_df, "kept", "score", "size", "position", "n_words"
    )
    conflicting_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [
        (row[0], int(row[0] in toxic_ids))
        for row in rows
        if row[0] is not None and row[0] < 200
    ]
    labels_df = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    toxic_ids = set(range(0, 240, 6))
    texts = [
        make_toxic_sample(rng)[0] if n in toxic_ids else generate_random_text(rng, 90)
        for n in range(240)
    ]
    rows = [
        (n, f"{text}\nAll rights reserved", "ab"[n % 2]) for n, text in enumerate(texts)
    ]
    rows += [(300, texts[1], None), (301, texts[2] + " more", "a"), rows[3]]
    rows += [
        (None, generate_random_text(rng, 50), None),
        *((400 + n, t, "a") for n, t in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs_df = input_df = write_corpus(spark, tmp_path, rows, toxic_ids)

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        stage_outputs.append(docs_df.collect())
    quality_filtered, non_toxic, deduplicated, mixed, packed = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )
    assert set(quality_filtered) == {*range(240), 300, 301, None}
    assert all(
        "reserved" not in row.text and row.n_chars == len(row.text)
        for row in stage_outputs[0]
    )
    assert set(non_toxic) == set(quality_filtered) - toxic_ids
    assert deduplicated == Counter(set(non_toxic) - {300, 301})
    assert set(mixed) <= set(deduplicated) and max(mixed.values()) == 2
    assert abs(mixed.total() - 1.5 * len(deduplicated)) <= 3
    assert packed == mixed


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_corpus(spark, tmp_path, [], set())
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
