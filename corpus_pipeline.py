"""Prepare a text corpus for training: quality, repeated lines, near copies, benchmark leaks, token ids.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the reference tables, works on
all documents that the stage before kept, and returns a DataFrame. All but the last return the
columns of the documents.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cachewise.llm import bpe, decontamination, line_dedup, ngram_join, quality
from cachewise.operators.materialize import materialize_last, release
from cachewise.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model doesn't reject."""
    return quality.good_documents(docs, read_table(spark, folder, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each line, or near copy of it, once in the corpus."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.one_per_component(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.decontaminate(docs, read_table(spark, folder, "benchmark"))


def to_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` of every document that is left."""
    definition = bpe.tokenizer_file("word_bpe_49k.json")
    return bpe.decode_documents(bpe.encode_documents(docs, definition), definition)


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each stage's result is stored before the next and
    deleted after it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        before, docs = docs, materialize_last(spark, partial(stage, spark, docs, folder))
        release(before)
    return docs
