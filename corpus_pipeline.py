"""Prepare a training corpus: from documents to packed token files.

Each stage takes the documents that the one before kept.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardtier.llm.language import identify_languages, learn_languages
from cardtier.llm.leaks import without_leaks
from cardtier.llm.mixing import mix_sources
from cardtier.llm.near_duplicates import one_per_class
from cardtier.llm.token_files import token_index, write_token_files
from cardtier.session import new_work_dir, table_path


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with a language; null texts and texts without letters go."""
    found = identify_languages(docs, learn_languages(docs))
    return found.where("lang_pred <> 'und'").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_per_class(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that share no passage with the ``benchmark`` table."""
    return without_leaks(docs, spark.read.parquet(table_path(tables, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as their source's target weight asks."""
    return mix_sources(docs)


def packed_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token files of the documents, each ended by id 2, and the index of what they hold."""
    path = new_work_dir(spark, "corpus")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return token_index(spark, path)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("tokens", packed_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written before the next reads it."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    folder = new_work_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
