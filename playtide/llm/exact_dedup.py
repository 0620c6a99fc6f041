"""Exact deduplication with deterministic block IDs, using only DataFrame operations.

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer ID.
Adjacent IDs are then paired and each pair is assigned an ID in the same way, until each text has a
single ID (Karp, Miller and Rosenberg, STOC 1972). Hashing only selects the bucket in which a value
is sorted, so hash collisions cannot produce false duplicates.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtide.llm.corpus import document_key, text_or_empty, with_group_representatives
from playtide.scale.joins import broadcast_if_small
from playtide.scale.limits import SHUFFLE_PARTITIONS
from playtide.scale.shared import ScratchTables, cut_lineage

WHITE_SPACE = " \t\n\v\f\r"
_MIN_SKEWED_BUCKET_SIZE = 64


def find_exact_duplicates(
    docs_df: DataFrame,
    ignored_chars: str = WHITE_SPACE,
    block_bytes: int = 2048,
    buckets: int = 1 << 28,
) -> DataFrame:
    """Group texts that are identical after removing ``ignored_chars``.

    Returns ``(doc_id, text_hash, keep_id, group_size, kept, text_sha256)`` for every input row.
    Each group retains the row with the longest original text, breaking ties by lowest ID.

    Null text is treated as empty, and all empty texts form one group. Null IDs sort last in ties.
    Duplicate rows are all counted and returned, with at most one marked ``kept``. Long texts only
    add pairing levels. Other columns are ignored, and empty input returns no rows.
    """
    with ScratchTables(docs_df.sparkSession) as scratch:
        blocks_df = scratch.table(
            _with_hash_bucket(
                _split_into_blocks(docs_df, ignored_chars, block_bytes), buckets
            )
        )
        members_df = (
            blocks_df.filter("position = 0")
            .select("row", "facts.*")
            .join(_assign_group_ids(blocks_df, buckets, scratch), "row")
        )
        return cut_lineage(
            with_group_representatives(members_df, -F.col("n_chars"), scratch).select(
                "key.*",
                F.col("leader_id").alias("keep_id"),
                "group_size",
                "kept",
                "text_sha256",
            )
        )


def _split_into_blocks(
    docs_df: DataFrame, ignored_chars: str, block_bytes: int
) -> DataFrame:
    """Explode each text into ``width`` blocks, with document metadata (``facts``) on the first."""
    content = reduce(F.replace, map(F.lit, ignored_chars), text_or_empty(docs_df))
    return (
        docs_df.select(
            document_key(docs_df).alias("key"),
            F.length(text_or_empty(docs_df)).alias("n_chars"),
            content.cast("binary").alias("content"),
        )
        .select(
            "content",
            F.monotonically_increasing_id().alias("row"),
            F.struct(
                "key", "n_chars", F.sha2("content", 256).alias("text_sha256")
            ).alias("facts"),
            F.greatest(F.ceil(F.length("content") / block_bytes), F.lit(1)).alias(
                "width"
            ),
        )
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
        .select(
            "row",
            "position",
            "width",
            F.when(F.col("position") == 0, F.col("facts")).alias("facts"),
            F.substring(
                "content", F.col("position") * block_bytes + 1, block_bytes
            ).alias("value"),
        )
    )


def _with_hash_bucket(blocks_df: DataFrame, buckets: int) -> DataFrame:
    return blocks_df.withColumn("bucket", F.pmod(F.xxhash64("value"), F.lit(buckets)))


def _assign_group_ids(
    blocks_df: DataFrame, buckets: int, scratch: ScratchTables
) -> DataFrame:
    """Reduce each text's blocks pairwise to one ID. That ID and its level form the ``group``."""
    group_dfs, n_blocks = [], blocks_df.count()
    for level in count():
        pairs_df = scratch.table(
            _with_hash_bucket(
                _pair_adjacent_ids(_assign_value_ids(blocks_df, n_blocks, buckets)),
                buckets,
            )
        )
        group_id = F.struct(
            F.lit(level).alias("level"), F.col("value.left").alias("name")
        )
        group_dfs.append(
            pairs_df.filter("is_whole").select("row", group_id.alias("group"))
        )
        blocks_df = pairs_df.filter("NOT is_whole")
        if not (n_blocks := blocks_df.count()):
            break
    return reduce(DataFrame.union, group_dfs)


def _assign_value_ids(blocks_df: DataFrame, n_blocks: int, buckets: int) -> DataFrame:
    """Assign each value an ID based on its bucket and its dense rank within that bucket.

    Skewed buckets, holding over half an average task's rows, are deduplicated before sorting.
    There are fewer such buckets than twice the number of tasks, and both paths give the same IDs.
    """
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
    value_id = rank.cast("long") * buckets + F.col("bucket")
    skew_threshold = max(
        _MIN_SKEWED_BUCKET_SIZE,
        n_blocks / (2 * SHUFFLE_PARTITIONS.of(blocks_df.sparkSession)),
    )
    skewed_counts_df = (
        blocks_df.groupBy("bucket").count().filter(F.col("count") > skew_threshold)
    )
    skewed_buckets = [row.bucket for row in skewed_counts_df.collect()]
    if not skewed_buckets:
        return blocks_df.withColumn("name", value_id)

    is_skewed = F.col("bucket").isin(skewed_buckets)
    skewed_df = blocks_df.filter(is_skewed)
    ids_df = cut_lineage(
        skewed_df.select("bucket", "value").distinct().withColumn("name", value_id)
    )
    return (
        blocks_df.filter(~is_skewed)
        .withColumn("name", value_id)
        .unionByName(skewed_df.join(broadcast_if_small(ids_df), ["bucket", "value"]))
    )


def _pair_adjacent_ids(blocks_df: DataFrame) -> DataFrame:
    """Pair each ID at an even position with the next ID, or with null if there is none."""

    def id_for_parity(parity: int) -> Column:
        return F.max(F.when(F.col("position") % 2 == parity, F.col("name")))

    return (
        blocks_df.groupBy("row", "width", F.shiftright("position", 1).alias("pair"))
        .agg(
            F.struct(
                id_for_parity(0).alias("left"), id_for_parity(1).alias("right")
            ).alias("value")
        )
        .selectExpr(
            "row",
            "pair AS position",
            "(width + 1) DIV 2 width",
            "width = 1 AS is_whole",
            "value",
        )
    )
