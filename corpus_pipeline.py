"""From raw documents to token ids: what a training run reads.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir),
where ``docs`` is what the step before it kept, and returns the documents that
it keeps; the last returns their token ids. ``run`` applies them to the
document table and writes each step's result to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentscope.llm import bpe_codec, compression_rules, quality_model, similarity_join, source_mix
from rentscope.session import new_store_root
from rentscope.sources.tables import read_table

# Near copies: texts that share at least this percentage of their runs of so many words.
NEAR_COPY_WORDS = 5
NEAR_COPY_PERCENT = 80


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learnt from the label table, rejects."""
    labels = read_table(spark, tables_dir, "labels").where(~quality_model.held_out())
    return quality_model.passing(docs, quality_model.learnt(docs, labels))


def unrepetitive_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the word counts or compress too well or too badly."""
    return compression_rules.passing(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similarity_join.one_of_each(docs, NEAR_COPY_WORDS, NEAR_COPY_PERCENT)


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    return source_mix.mixed(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document of the mix."""
    return bpe_codec.encoded(docs, bpe_codec.vocabulary())


STAGES = [
    ("quality classifier", good_documents),
    ("quality rules", unrepetitive_documents),
    ("near copies", distinct_documents),
    ("source mix", mixed_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the document table and return the last one's result."""
    root = new_store_root(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
