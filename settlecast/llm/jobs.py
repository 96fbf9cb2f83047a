"""Named corpus jobs over a folder of tables: ``documents``, ``embeddings``, ``labels``."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlecast.llm import (
    exact_dedup, language, licenses, mixing, near_duplicates, neighbours, packing, quality, repeated_lines, token_files,
)
from settlecast.llm.common import checkpoint_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, for splits that every job draws alike."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of every document."""
    return licenses.license_scan(_table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies and its number of links."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents").withColumn("held_out", fold(F.col("doc_id"), 4) == 2)
    model = language.fit_languages(docs.where("NOT held_out"))
    return language.predicted_languages(docs, model, carried=("held_out",))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (fold(F.col("doc_id"), 5) == 0).alias("held_out"))
    labels = _table(spark, folder, "labels").where("quality IS NOT NULL").select("doc_id", "quality")
    model = quality.fit_quality(docs.where("NOT held_out").join(labels, "doc_id"))
    return quality.quality_scores(docs, model, carried=("held_out",))


def texts_without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has."""
    return repeated_lines.without_repeated_runs(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a mix in which sources weigh as the square root of their size."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", F.length("text").alias("chars"))
    return mixing.mixed(docs, size_col="chars")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training windows."""
    return packing.packed(_table(spark, folder, "documents"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, number and checksum of token ids, read back from the compressed files written for it."""
    files = f"{checkpoint_folder(spark)}/token-ids-{uuid.uuid4().hex}"
    token_files.write_token_files(_table(spark, folder, "documents"), files)
    return token_files.read_token_files(spark, files)
