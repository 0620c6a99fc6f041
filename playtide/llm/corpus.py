"""Helpers for reading a corpus, building document keys and applying keep/drop decisions.

Operators read only ``doc_id`` and ``text``. Since IDs may be null or duplicated, their results
identify documents by the composite key ``(doc_id, text_hash)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.scale.joins import broadcast_if_small
from playtide.scale.shared import ScratchTables, cut_lineage
from playtide.sources.files import repartition_small_file


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet``, repartitioning a single file too small to split across all cores."""
    path = f"{data_dir}/{name}.parquet"
    return repartition_small_file(spark.read.parquet(path), path)


def text_or_empty(df: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(df["text"].cast("string"), F.lit(""))


def document_key(docs_df: DataFrame) -> Column:
    """Build the join key ``struct(doc_id, text_hash)``, which matches even when the ID is null."""
    doc_id = docs_df["doc_id"].cast("long")
    text_hash = F.xxhash64(text_or_empty(docs_df))
    return F.struct(doc_id.alias("doc_id"), text_hash.alias("text_hash"))


def with_group_representatives(
    members_df: DataFrame, priority: Column, scratch: ScratchTables
) -> DataFrame:
    """Add ``group_size``, ``leader_id`` and ``kept`` to ``members_df(group, key, row, ...)``.

    A group's representative is the row with the smallest ``priority`` value, then the lowest ID
    (nulls last). Groups are aggregated map-side and materialized so that Spark can split a skewed
    group in the join.
    """
    members_df = scratch.table(members_df)
    sort_key = F.struct(priority, F.isnull("key.doc_id"), "key", "row")
    groups_df = members_df.groupBy("group").agg(
        F.count("*").alias("group_size"), F.min(sort_key).alias("leader")
    )
    return members_df.join(scratch.table(groups_df), "group").select(
        *members_df.columns,
        "group_size",
        F.col("leader.key.doc_id").alias("leader_id"),
        (F.col("row") == F.col("leader.row")).alias("kept"),
    )


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the unmodified ``docs_df`` rows not listed in ``excluded_df(doc_id, text_hash)``."""
    return _join_on_document_key(docs_df, _materialize_keys(excluded_df), "left_anti")


def filter_kept_documents(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the unmodified ``docs_df`` rows retained by ``decisions_df(doc_id, text_hash, kept)``.

    When one of several rows with the same ID and text is kept, pick the one whose JSON sorts first.
    """
    dropped_keys_df = _materialize_keys(decisions_df.filter("NOT kept"))
    retained_df = decisions_df.filter("kept").withColumn(
        "key", F.struct("doc_id", "text_hash")
    )
    duplicate_keys_df = _materialize_keys(
        retained_df.join(dropped_keys_df, "key", "left_semi")
    )
    unaffected_df = _join_on_document_key(docs_df, dropped_keys_df, "left_anti")
    if duplicate_keys_df.isEmpty():
        return unaffected_df
    duplicates_df = _join_on_document_key(docs_df, duplicate_keys_df, "left_semi")
    return unaffected_df.union(
        duplicates_df.select(
            document_key(duplicates_df).alias("key"), F.struct("*").alias("whole")
        )
        .groupBy("key")
        .agg(F.min_by("whole", F.to_json("whole")).alias("whole"))
        .select("whole.*")
    )


def _materialize_keys(df: DataFrame) -> DataFrame:
    return cut_lineage(
        df.select(F.struct("doc_id", "text_hash").alias("key")).distinct()
    )


def _join_on_document_key(
    docs_df: DataFrame, keys_df: DataFrame, how: str
) -> DataFrame:
    keys_df = broadcast_if_small(keys_df)
    return docs_df.join(keys_df, document_key(docs_df) == keys_df["key"], how)
