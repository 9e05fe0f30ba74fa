"""Convert raw documents into packed training sequences in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS OUTPUT

``CORPUS`` contains ``documents.parquet`` and ``labels.parquet``. Each stage consumes the full
output of the previous stage, and all but the last preserve their input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from newsmill.corpus import Corpus
from newsmill.llm import presets
from newsmill.llm.columns import PassthroughColumns
from newsmill.llm.line_frequency import evaluate_quality
from newsmill.llm.minhash import deduplicate_documents
from newsmill.llm.mixing import training_order
from newsmill.llm.offsets import with_stored_position
from newsmill.llm.packing import pack_documents
from newsmill.session import build_session, configure
from newsmill.storage.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines; drop short, repetitive or boilerplate-heavy documents."""
    configure(spark)
    passthrough = PassthroughColumns(docs)
    valid_df = evaluate_quality(
        passthrough.exposing("doc_id", "source", "text")
    ).filter("kept")
    return passthrough.update(
        valid_df, text=col("text"), n_chars=length("text").cast("bigint")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the corpus labels and drop documents it predicts to be toxic."""
    corpus = Corpus(spark, sf_dir)
    passthrough = PassthroughColumns(docs)
    model = presets.train_toxicity_model(
        corpus.stored("documents"), corpus.stored("labels")
    )
    scored_df = model.score(passthrough.exposing("text"))
    return passthrough.restore(
        scored_df.filter(col("score") < presets.TOXICITY_THRESHOLD)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ``doc_id`` in each near-duplicate cluster.

    Clusters are connected components of documents with at least 80% five-word shingle similarity.
    """
    configure(spark)
    return deduplicate_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in curriculum order, each sampled zero, one or two times."""
    configure(spark)
    passthrough = PassthroughColumns(docs)
    plan = presets.plan_curriculum(passthrough.exposing("doc_id", "source", "text"))
    return passthrough.restore(training_order(plan))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences in stored order; return each chunk's position."""
    tokenizer = presets.load_word_tokenizer(configure(spark))
    ordered_df = with_stored_position(docs, "doc_id", "text")
    return pack_documents(ordered_df, tokenizer, position="position")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = Corpus(spark, sf_dir).stored("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
