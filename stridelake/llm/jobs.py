"""Jobs that apply the text operators to whole tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``, and returns one row per document, page or finding.
Tokenizer files are looked up in the folder ``TOKENIZER_DIR`` unless a path is
given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm import bpe, decontamination, language_id, line_dedup, perplexity, personal_data, phrase_graph, simhash, token_counts, web_archive
from stridelake.session import run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    tokenizer = tokenizer or tokenizer_file("word_bpe_49k.json")
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer)
    return bpe.decode(encoded, tokenizer).selectExpr(
        "doc_id", "n_tokens", "sha2(ids, 256) AS ids_sha256", "sha2(cast(decoded AS binary), 256) AS decoded_sha256"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_components(read_table(spark, data_dir, "documents"), words_per_shingle=3, distance=3)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 512 tokens."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(documents, tokenizer or tokenizer_file("byte_bpe_50k.json"), limit=512)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of any length but zero that repeat an earlier line of the corpus with at most one edit."""
    return line_dedup.repeated_lines(read_table(spark, data_dir, "documents"), min_chars=1).drop("doc_key")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them.

    Documents whose id's CRC-32 leaves remainder 2 by 4 are held out of the
    training, so their predictions can be compared with their labels.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = documents.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = language_id.train(documents.where("NOT held_out"))
    return language_id.identify(documents.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with up to a tenth of it edited."""
    return decontamination.benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrase_graph.collocations(read_table(spark, data_dir, "documents"), max_words=5, min_count=100, top=2000)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to a new archive and list the records that it holds."""
    path = run_dir(spark, "web_archive")
    web_archive.write_archive(read_table(spark, data_dir, "pages"), path)
    records = web_archive.read_archive(spark, path)
    return records.selectExpr("page_id", "payload_bytes", "payload_sha1 AS payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition figures and perplexity verdict of every document."""
    return perplexity.quality(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, digest of the base spans, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    named = "array_join(transform({}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    rank = f"array_position(array{personal_data.KINDS}, s.kind)"
    every = (
        f"array_sort(concat(transform(base, s -> struct(s.start AS start, {rank} AS rank, s.kind AS kind, s.end AS end)), "
        f"transform(likely, s -> struct(s.start AS start, 4 + {rank} AS rank, concat('likely_', s.kind) AS kind, s.end AS end))))"
    )
    return found.selectExpr(
        "doc_id",
        *(f"cast(size(filter(base, s -> s.kind = '{kind}')) AS long) AS n_{kind}" for kind in personal_data.KINDS),
        f"sha2({named.format('base')}, 256) AS base_sha256",
        f"{named.format(every)} AS spans",
    )
