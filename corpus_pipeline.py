"""Prepare a document table for training: five stages, each written before the next reads it.

``run(spark, folder)`` reads ``documents`` and returns the packed windows.  The
stages can also be run one by one; all but the last return the columns of
``documents``, and the source mix adds each document's place in it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlecast.llm import exact_dedup, language, mixing, near_duplicates, packing
from settlecast.llm.common import checkpoint_folder

MIX_ORDER = ("mix_slot", "mix_order")
ROW = "_row_in_table"


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without any letter go.

    If no document has a label, every text with a letter stays."""
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    whole = docs.select("doc_id", "text", F.struct("*").alias("document"))
    found = language.predicted_languages(whole, model, carried=("document",))
    return found.where(F.col("lang_pred") != language.UNKNOWN).select("document.*")


def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, the first row."""
    return chosen_rows(docs, lambda rows: exact_dedup.exact_duplicates(rows, id_col=ROW).where("kept"))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the first row."""
    return chosen_rows(docs, lambda rows: near_duplicates.near_duplicates(rows, id_col=ROW).where(f"{ROW} = class_id"))


def chosen_rows(docs: DataFrame, choose: Callable) -> DataFrame:
    """The rows that ``choose`` keeps, told apart by their place in the table.

    Document ids may be null or repeat; a row's place in the stored table does not."""
    placed = docs.withColumn(ROW, F.monotonically_increasing_id())
    return placed.join(choose(placed.select(ROW, "text")).select(ROW), ROW, "left_semi").drop(ROW)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their place in a mix at the sources' target weights, ``mix_slot`` and ``mix_order``."""
    whole = docs.select(F.struct("*").alias("document"))
    placed = mixing.mixed(whole, id_col="document.doc_id", source_col="document.source", text_col="document.text")
    return placed.select("document.*", *MIX_ORDER)


def packed_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in training windows that follow the mix, beside similar ones from the same stretch of it."""
    return packing.packed(docs, order_cols=MIX_ORDER)


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_each_text),
    ("near copies", one_of_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
