"""A corpus from raw documents to token ids, in stages that each start from the stored result of the one before."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import bpe, digest_index, lang_id, mixing, ngram_join
from ledgerlake.llm.common import read_table, stored
from ledgerlake.session import new_work_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a language.  Texts that are null or have no letter go."""
    found = lang_id.identify_language(docs, lang_id.train_prototypes(docs), lang_col="__lang", score_col="__score")
    return found.where(F.col("__lang") != lang_id.UNKNOWN).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return digest_index.drop_copies(docs, digest_index.DigestIndex(spark, new_work_path(spark, "digest-index")))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 0.8 or more of its five-word shingles: the one with the smallest id."""
    return ngram_join.drop_similar(docs, percent=80, n=5)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources in proportion to their weights; documents may repeat."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id and token ids of each document, by the vocabulary in the folder TOKENIZER_DIR."""
    ranks = bpe.read_ranks(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_multi_50k.tiktoken")
    return bpe.encode_documents(docs, ranks)


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", mixed),
    ("tokens", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
