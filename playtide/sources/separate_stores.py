"""Read history kept in one Parquet store per category, without a category column."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.operators.rules import list_categories
from playtide.scale.joins import join_lookup
from playtide.schemas import GAME_SNAPSHOTS_SCHEMA
from playtide.session import create_empty_df
from playtide.sources.files import Folder


def union_categories(
    spark: SparkSession, store_paths: Mapping[str, str], schema: str
) -> DataFrame:
    """Union the per-category stores, adding a ``category`` column to each.

    A missing store is treated as empty and is not created. Rows are not deduplicated.
    """
    category_dfs = (
        spark.read.schema(schema).parquet(path).withColumn("category", F.lit(category))
        for category, path in store_paths.items()
        if Folder(spark, path).exists()
    )
    return reduce(DataFrame.unionByName, category_dfs, create_empty_df(spark, schema))


def read_configured_history(
    rules: DataFrame, store_paths: Mapping[str, str]
) -> DataFrame:
    """Read the snapshots of each category that has a rule, and add that rule's label."""
    paths = {
        name: store_paths[name]
        for name in list_categories(rules)
        if name in store_paths
    }
    snapshots = union_categories(rules.sparkSession, paths, GAME_SNAPSHOTS_SCHEMA)
    labels = rules.select("category", "label")
    return join_lookup(snapshots, labels, ["category"], salt_by=["snapshot_id"])
