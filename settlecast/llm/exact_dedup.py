"""Exact deduplication over an extendible-hash index of text digests.

Every text has a 256-bit digest; its leading bits choose a bucket.  The bucket
directory starts with one entry and doubles until no bucket holds more than
``bucket_bytes`` of distinct text, so dense key ranges get longer prefixes than
sparse ones.  Within a bucket, rows are grouped by the bytes of their text:
equal texts collapse to one index entry, and texts that merely share a key
chain as entries of their own.  The index is written to shared files, one per
bucket, and every document looks its text up there.

Copies are combined before each shuffle, so a text that a third of all rows
repeat costs one row per task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlecast.llm.common import checkpoint_folder, materialised

BUCKET_BYTES = 64 << 20
MAX_DEPTH = 16          # the directory has at most 2 ** MAX_DEPTH entries


def single_spaced(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r][\t-\r ]*| [\t-\r ]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_bytes: int = BUCKET_BYTES, max_depth: int = MAX_DEPTH) -> DataFrame:
    """One row per row of ``docs``: the id that stays for its text, the number
    of rows with that text, whether this row stays, the digest and its bucket.

    Texts are equal when they differ in white space only; null counts as empty,
    so null and blank-free empty texts are copies of each other.  The smallest
    id stays.  Rows that repeat an id together with its text count as copies
    and stay together.  An empty table gives an empty result; other columns
    are not read."""
    texts = docs.select(F.col(id_col).alias("id"), single_spaced(F.col(text_col)).alias("body"))
    texts = texts.withColumn("digest", F.sha2("body", 256))
    cell = F.conv(F.substring("digest", 1, 8), 16, 10).cast("long")
    texts = texts.withColumn("cell", F.shiftright(cell, 32 - max_depth))
    keys = materialised(texts.select("id", "digest", "cell", F.octet_length("body").alias("bytes")))
    directory = F.broadcast(bucket_directory(keys, bucket_bytes, max_depth))
    entries = (texts.join(directory, "cell").groupBy("bucket", "digest", "body")
               .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
               .select("bucket", "digest", "keep_id", "group_size"))
    index = _written(entries)
    found = keys.join(index, "digest")
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.col("digest").alias("text_sha256"), "bucket")


def bucket_directory(keys: DataFrame, bucket_bytes: int, max_depth: int) -> DataFrame:
    """``cell, bucket`` for every occupied cell of the deepest directory.

    Level ``d`` is the directory after ``d`` doublings.  A cell belongs to the
    first level at which its prefix holds no more than ``bucket_bytes``, or to
    the last.  There are at most ``2 ** max_depth`` cells."""
    distinct = keys.groupBy("digest", "cell").agg(F.max("bytes").alias("bytes"))
    cells = distinct.groupBy("cell").agg(F.sum("bytes").alias("bytes"))
    levels = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth"))
    levels = levels.withColumn("prefix", F.expr(f"shiftright(cell, {max_depth} - depth)"))
    held = levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("held"))
    fits = levels.join(held, ["depth", "prefix"]).where((F.col("held") <= bucket_bytes) | (F.col("depth") == max_depth))
    local = fits.groupBy("cell").agg(F.min("depth").alias("depth"))
    return local.select("cell", F.expr(f"shiftleft(1L, depth) + shiftright(cell, {max_depth} - depth)").alias("bucket"))


def _written(entries: DataFrame) -> DataFrame:
    """The index on shared files: each bucket is written by the one task that owns it."""
    spark = entries.sparkSession
    path = f"{checkpoint_folder(spark)}/text-index-{uuid.uuid4().hex}"
    owned = entries.repartition("bucket").sortWithinPartitions("bucket", "digest")
    owned.write.partitionBy("bucket").parquet(path)
    schema = "digest string, keep_id {}, group_size bigint, bucket bigint".format(entries.schema["keep_id"].dataType.simpleString())
    return spark.read.schema(schema).parquet(path)
