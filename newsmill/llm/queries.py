"""Queries that run each operator with production settings on a full table in a corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsmill.corpus import Corpus
from newsmill.llm import presets, warc
from newsmill.llm.grid_join import GridJoinConfig, find_near_duplicate_embeddings
from newsmill.llm.language_model import score_documents
from newsmill.llm.line_frequency import evaluate_quality
from newsmill.llm.minhash import find_near_duplicates
from newsmill.llm.mixing import training_order
from newsmill.llm.packing import pack_documents
from newsmill.llm.shards import write_shards
from newsmill.llm.shingles import SimilarityConfig
from newsmill.llm.text_rules import TEXT_METRICS
from newsmill.storage.scratch import scratch_folder

# The id of the end-of-text token in the word tokenizer's vocabulary.
_END_OF_TEXT = 49407


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and training positions, ordered by first use."""
    plan = presets.plan_curriculum(_load_documents(spark, folder))
    ordered = training_order(
        plan.withColumn("uses", col("positions")), keep_unused=True
    )
    return ordered.filter("coalesce(epoch, 0) = 0").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(uses) AS taken",
        "source",
        "position AS first_position",
        "array_max(uses) AS last_position",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.85 on three-word shingles."""
    return find_near_duplicates(
        _load_documents(spark, folder),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edge count and cluster within its label at cosine similarity >= 0.93."""
    return find_near_duplicate_embeddings(
        Corpus(spark, folder).stored("embeddings"), GridJoinConfig(threshold=0.93)
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text metrics, source boilerplate removal counts and filter result."""
    return evaluate_quality(_load_documents(spark, folder)).select(
        "doc_id",
        *TEXT_METRICS,
        "base_failed",
        "kept",
        "removed_lines",
        "removed_letters",
        "depleted",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's placement."""
    return pack_documents(
        _load_documents(spark, folder), presets.load_word_tokenizer(spark)
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on six of seven folds."""
    return score_documents(
        _load_documents(spark, folder), held_out=presets.in_fold(2, 7)
    )


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shuffled 2,048-token sequences and return the shard manifest."""
    tokenizer = presets.load_word_tokenizer(spark, end_id=_END_OF_TEXT)
    return write_shards(
        _load_documents(spark, folder), tokenizer, scratch_folder(spark, "shards").path
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, training on 80% of the labels."""
    documents = _load_documents(spark, folder)
    model = presets.train_toxicity_model(
        documents, Corpus(spark, folder).stored("labels")
    )
    return model.score(documents).select(
        "doc_id",
        presets.is_toxicity_holdout().alias("held_out"),
        "score",
        (col("score") >= presets.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "spans",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read them back."""
    pages = Corpus(spark, folder).stored("pages")
    archives = warc.write_archives(pages, scratch_folder(spark, "archives").path)
    return warc.list_pages(warc.read_chunks(archives))


def _load_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Corpus(spark, folder).stored("documents")
