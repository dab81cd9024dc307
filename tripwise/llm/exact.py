"""Exact deduplication against a lasting index of text digests.

The index is a table bucketed and sorted by digest.  New documents are first
reduced to one row per digest, then merged with the index: a sort-merge
anti-join finds the texts it lacks, and those are appended.  Only digests
move; the index itself is never shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.session import stored, work_dir

BUCKETS = 64


def text_digest(text: str = "text"):
    """SHA-256 of a text in which each run of ASCII white space is one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


class DigestIndex:
    """Digests of all texts seen so far, each with the id of the document that stays."""

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int = BUCKETS):
        """Open the index stored at ``path`` under a table name, or begin an empty one."""
        self.spark, self.table, self.buckets = spark, table, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def digests(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Decide for each row of ``docs`` whether it stays, and remember its text.

        Returns one row per input row: ``doc_id``, ``digest``, ``keep_id``
        (of the document that stays), ``group_size`` (rows of ``docs`` with
        this text) and ``kept``.  A text known from earlier calls is dropped;
        else the row with the smallest id stays, null ids coming last, and of
        rows with equal id and text any one.  Other columns are ignored.
        """
        rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest"), F.monotonically_increasing_id().alias("row")), "text-digests")
        order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
        groups = stored(rows.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("group_size")), "digest-groups")
        new = groups.join(self.digests().hint("merge"), "digest", "left_anti").select("digest", "first", "group_size")
        decided = stored(
            groups.join(self.digests().hint("merge").withColumnRenamed("keep_id", "known_id").withColumn("known", F.lit(True)), "digest", "left")
            .select("digest", "group_size", F.when(F.col("known"), F.col("known_id")).otherwise(F.col("first.doc_id")).alias("keep_id"), F.when(F.col("known").isNull(), F.col("first.row")).alias("kept_row")),
            "digest-decisions",
        )
        new.select("digest", F.col("first.doc_id").alias("keep_id")).repartition(self.buckets, "digest").sortWithinPartitions("digest").write.insertInto(self.table)
        return rows.join(decided, "digest").select("doc_id", "digest", "keep_id", "group_size", F.coalesce(F.col("row") == F.col("kept_row"), F.lit(False)).alias("kept"))


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; see ``DigestIndex.add``."""
    kept = index.add(docs).filter("kept").select(F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("id"), text_digest().alias("digest"))
    staying = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest")), "left_semi")
    return staying.dropDuplicates(["id", "digest"]).select("doc.*")


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in the session's shared folder."""
    return DigestIndex(spark, f"text_digests_{uuid.uuid4().hex[:12]}", work_dir(spark, "digest-index"))


def exact_copies(spark, sf_dir: str) -> DataFrame:
    """Every document with the id of the copy that stays, loaded into a new digest index."""
    decisions = new_index(spark).add(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return decisions.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
