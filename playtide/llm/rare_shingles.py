"""Prefix filtering on rare shingles, for texts with shared boilerplate such as templated pages.

With shingles ordered from rarest to most common, the rarest shingle two texts share bounds their
overlap, since every other shared shingle comes later in both (Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", WWW 2008). Each text is therefore indexed only by the shingles
at which that bound still allows a match. Similar texts are guaranteed to share a bucket, while a
common template alone only puts two texts in one bucket if it makes up enough of their content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtide.llm.batches import map_chunks
from playtide.llm.odd_sketches import Sketcher
from playtide.scale.joins import join_lookup
from playtide.scale.shared import ScratchTables


def rare_shingle_buckets(
    texts: DataFrame, sketcher: Sketcher, scratch: ScratchTables
) -> DataFrame:
    """Bucket ``texts(node, n_shingles, text)`` as ``(node, group)``; similar texts share a group.

    Frequencies are computed over every shingle of every text. Nodes must be unique and texts must
    not be null.
    """
    numerator, denominator = sketcher.threshold.as_integer_ratio()
    hashes = map_chunks(lambda: sketcher.shingle_hashes, "ARRAY<BIGINT>", F.col("text"))
    sets = scratch.table(texts.select("node", "n_shingles", hashes.alias("hashes")))
    shingles = sets.select("node", "n_shingles", F.explode("hashes").alias("group"))
    shared_counts = shingles.groupBy("group").count().filter("count > 1")

    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "group")
    prefix_index = scratch.table(
        join_lookup(shingles, shared_counts, ["group"])
        .withColumn("overlap", F.row_number().over(frequency_window).cast("long"))
        .filter(f"overlap * {denominator} >= n_shingles * {numerator}")
        .withColumn(
            "largest_partner",
            F.expr(f"overlap * {numerator + denominator} DIV {numerator} - n_shingles"),
        )
        .select("node", "group", "n_shingles", "largest_partner")
    )
    size_bounds = prefix_index.groupBy("group").agg(
        F.min("n_shingles").alias("smallest"),
        F.max("largest_partner").alias("largest_wanted"),
    )
    return scratch.table(
        join_lookup(prefix_index, size_bounds, ["group"])
        .filter("smallest <= largest_partner AND n_shingles <= largest_wanted")
        .select("node", "group")
    )
