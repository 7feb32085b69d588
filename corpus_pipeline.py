"""Clean the raw documents and encode them for training.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with their columns; the last returns their token ids. ``run`` writes
each stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.llm import bpe, decontamination, language_id, line_dedup, simhash
from stridelake.llm.jobs import read_table, tokenizer_file
from stridelake.session import Scratch


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in a known language; learn from the labelled ones."""
    return language_id.drop_unknown(docs, language_id.train(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line, and documents of which nothing is left."""
    return line_dedup.drop_repeated_lines(docs).where("trim(text) != ''")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group with nearly equal fingerprints."""
    return simhash.drop_near_duplicates(docs, words_per_shingle=3, distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the remaining documents."""
    return bpe.encode(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, data_dir), f"stage{number}")
    return docs
