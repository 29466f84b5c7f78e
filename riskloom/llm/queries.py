"""The operators applied to the tables of a data folder, each as a function of ``(spark, data_dir)``.

Results hold digests of long outputs (texts, ids, payloads), so that runs can
be compared.  Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    byte_pairs,
    decontamination,
    html_text,
    language_model,
    lines,
    packing,
    quality,
    simhash,
    token_files,
    vectors,
    warc,
    whitening,
)
from riskloom.llm.common import table
from riskloom.session import new_run_dir


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that reviewers labelled as good text."""
    return table(spark, data_dir, "labels").where("quality = 1")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of each embedding."""
    return vectors.near_duplicates(table(spark, data_dir, "embeddings"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of each document after line deduplication."""
    return lines.dedup_lines(table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts, score and verdict of each document."""
    return quality.quality_verdicts(table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    return html_text.main_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a model of the corpus."""
    return language_model.score(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json")).drop("ids")


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, then list every capture as read back from them."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), path)
    response = F.col("response")
    return warc.read_captures(spark, path).select(
        "page_id", response["payload_bytes"].alias("payload_bytes"), response["payload_digest"].alias("payload_digest"),
        response["type"].alias("record_type"), warc.page_of(response["refers_to"]).alias("refers_to"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.simhash_groups(table(spark, data_dir, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def byte_pair_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the bytes decoded from them."""
    return byte_pairs.encode_texts(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, then list every document as read back from them."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and benchmark items found in each document."""
    found = decontamination.find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.col("items").cast("array<string>"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 strongest components of each embedding, scaled to unit variance."""
    return whitening.whiten(table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
