"""The training-data operators applied to the tables of one folder, with their production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import bpe, digest_index, html_text, lang_id, license_scan, likelihood, mixing, ngram_join, phrases, surrogates, vector_dedup
from ledgerlake.llm.common import read_table
from ledgerlake.session import new_work_path


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of another, decided through a new digest index."""
    index = digest_index.DigestIndex(spark, new_work_path(spark, "digest-index"))
    return index.add(read_table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources takes from every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select(
        "doc_id", F.col("__size").alias("size"), F.col("__source_size").alias("source_size"),
        F.col("__target").alias("target"), F.col("__taken").alias("taken"), "source")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    prototypes = lang_id.train_prototypes(docs.where(~lang_id.held_out()))
    rows = docs.select("doc_id", "text", lang_id.held_out().alias("held_out"))
    return lang_id.identify_language(rows, prototypes).drop("text")


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests.

    ``tokenizer_dir`` holds the vocabulary files and defaults to the environment's TOKENIZER_DIR.
    """
    ranks = bpe.read_ranks(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode_documents(bpe.encode_documents(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("data", 256).alias("decoded_sha256"))


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-equal documents: share of common 4-word shingles of at least 0.85."""
    return ngram_join.join_similar(read_table(spark, data_dir, "documents"))


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-equal embeddings: cosine of at least 0.95."""
    return vector_dedup.link_vectors(read_table(spark, data_dir, "embeddings"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    return likelihood.pseudo_likelihood(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str, key: str = "change me") -> DataFrame:
    """Every document with surrogates in place of personal data; pass a secret ``key`` of your own."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most reliable phrases of each language."""
    return phrases.collocations(read_table(spark, data_dir, "documents").select("text", "lang"))
