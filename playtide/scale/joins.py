"""Joins between a large, possibly skewed DataFrame and a lookup table with few rows per key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, IntegralType, StringType

from playtide.scale.limits import BROADCAST_BYTES, CHUNK_ROWS, TASK_ROWS
from playtide.scale.shared import cut_lineage

# In a pre-aggregated ``census`` DataFrame, the number of source rows that each row represents.
KEY_COUNT_COLUMN = "_tally"

_ROW_OVERHEAD_BYTES = 16
_MAX_HOT_KEYS = 100_000
_MAX_LITERAL_KEYS = 1_000
_MAX_SALT_BUCKETS = 100_000


def _fits_broadcast(df: DataFrame) -> bool:
    """Check if ``df`` fits the broadcast limit, at 8 bytes per field plus text and row overhead."""
    size_exprs = [f"{_ROW_OVERHEAD_BYTES + 8 * len(df.columns)}L"]
    for field in df.schema:
        dtype = field.dataType
        if isinstance(dtype, (StringType, BinaryType)) or not isinstance(
            dtype, AtomicType
        ):
            size_exprs.append(
                f"coalesce(octet_length(CAST(`{field.name}` AS STRING)), 0)"
            )
    size_bytes = df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
    return size_bytes <= BROADCAST_BYTES.of(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or checkpointed DataFrame if its measured size allows it."""
    return F.broadcast(df) if _fits_broadcast(df) else df


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of the rows matching checkpointed ``keys``; callers must tolerate extras.

    The semi join runs only if ``keys`` can be broadcast, as a shuffle would cost more than it saves.
    """
    if _fits_broadcast(keys):
        return rows.join(F.broadcast(keys), keys.columns, "left_semi")
    return rows.dropna(subset=keys.columns)


def count_rows_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Eagerly count rows per key. Pass the result as ``census`` to avoid rescanning the input."""
    return cut_lineage(rows.groupBy(*keys).agg(F.count("*").alias(KEY_COUNT_COLUMN)))


def _row_count_expr(census: DataFrame) -> Column:
    return (
        F.zeroifnull(F.sum(KEY_COUNT_COLUMN))
        if KEY_COUNT_COLUMN in census.columns
        else F.count("*")
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys with too many rows for one task, with the required chunk count in ``pieces``.

    The count reads only the key columns and uses map-side aggregation. The result is capped at the
    100,000 hottest keys, since any other key holds too small a share to need splitting.
    """
    num_chunks = F.ceil(_row_count_expr(rows) / CHUNK_ROWS.of(rows.sparkSession))
    hot_keys_df = (
        rows.groupBy(*keys)
        .agg(num_chunks.alias("pieces"))
        .filter("pieces > 1")
        .orderBy(F.desc("pieces"))
        .limit(_MAX_HOT_KEYS)
        .withColumn("pieces", F.least("pieces", F.lit(_MAX_SALT_BUCKETS)))
    )
    return broadcast_if_small(cut_lineage(hot_keys_df))


def split_by_hot_keys(
    rows: DataFrame, keys: Sequence[str], census: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into those whose key fits in one task and those with a hot key.

    Unless there are too many hot keys, their integer and string values are pushed down as filters
    to the second DataFrame's scan, so it skips partitions and pages with no matches. To reuse
    existing key counts, pass the result of ``count_rows_by_key`` as ``census``.
    """
    hot_keys_df = find_hot_keys(rows if census is None else census, keys)
    collected_keys = hot_keys_df.take(_MAX_LITERAL_KEYS + 1)
    candidates_df = rows
    if not collected_keys:
        return rows, rows.limit(0)
    if len(collected_keys) <= _MAX_LITERAL_KEYS:
        for name in keys:
            if isinstance(
                hot_keys_df.schema[name].dataType, (IntegralType, StringType)
            ):
                values = {key[name] for key in collected_keys} - {None}
                candidates_df = candidates_df.filter(F.col(name).isin(sorted(values)))
    return rows.join(hot_keys_df, list(keys), "left_anti"), candidates_df.join(
        hot_keys_df, list(keys), "left_semi"
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], census: DataFrame | None = None
) -> DataFrame:
    """Repartition by key so that later per-key aggregations and windows share one shuffle.

    The input must have no hot keys. The partition count scales with the row count. If ``rows`` is
    expensive to count, pass a cheaper DataFrame of similar size, or its key counts, as ``census``.
    """
    census = rows if census is None else census
    spark = rows.sparkSession
    row_count = census.agg(_row_count_expr(census)).first()[0]
    num_partitions = min(math.ceil(row_count / TASK_ROWS.of(spark)), _MAX_SALT_BUCKETS)
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Inner or left join a lookup table without sending all rows of a hot key to one task.

    A small lookup is broadcast, so ``rows`` is not shuffled. Otherwise each hot key is salted
    across as many buckets as it needs, and only that key's lookup rows are replicated.
    The salt is a hash, so it is deterministic across retries. Hashing the whole row prevents column
    pruning in Catalyst; for wide rows, pass a few distinguishing columns as ``salt_by``.
    If ``rows`` is expensive to compute, pass a cheaper DataFrame with the same hot keys as ``census``.
    """
    keys = list(keys)
    checkpointed_df = cut_lineage(lookup)
    if _fits_broadcast(checkpointed_df):
        return rows.join(F.broadcast(checkpointed_df), keys, how)

    hot_keys_df = find_hot_keys(rows if census is None else census, keys)
    num_buckets = F.coalesce("pieces", F.lit(1))
    salt_columns = salt_by or [
        name for name, dtype in rows.dtypes if "map<" not in dtype
    ]
    salted_df = rows.join(hot_keys_df, keys, "left").withColumn(
        "salt", F.pmod(F.xxhash64(*salt_columns), num_buckets)
    )
    replicated_df = checkpointed_df.join(hot_keys_df, keys, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        salted_df.drop("pieces")
        .join(replicated_df.drop("pieces"), [*keys, "salt"], how)
        .drop("salt")
    )
