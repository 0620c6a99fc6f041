"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes that share an LSH band are compared by odd sketch, and matching pairs are merged into
   candidate clusters. No text is shuffled up to this point.
3. Texts are joined to each cluster, and exact similarity splits it into the final groups.
4. Very large, scattered clusters, such as pages generated from one template, skip the all-pairs
   comparison. They repeat steps 2 and 3, bucketed by rare shingles instead of bands.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.llm.batches import map_chunks
from playtide.llm.corpus import document_key, text_or_empty, with_group_representatives
from playtide.llm.linking import find_spanning_edges
from playtide.llm.odd_sketches import SIGNATURE_SCHEMA, Sketcher
from playtide.llm.rare_shingles import rare_shingle_buckets
from playtide.scale.components import connected_components
from playtide.scale.joins import broadcast_if_small
from playtide.scale.shared import ScratchTables, cut_lineage

_BLOCK_BYTES = 2 << 20


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    block_size: int = 256,
) -> DataFrame:
    """Group documents transitively connected by a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle
    counts as a single shingle. Returns ``(doc_id, text_hash, n_shingles, component_id, group_size,
    kept)`` for every input row; the lowest id in each group is its component id and is kept.
    Identical sets are matched by fingerprint, and all other edges are verified against the actual
    words. See ``Sketcher`` for the false negative rate. Each task compares about ``block_size``
    texts against as many others at a time, or fewer if the texts are long.

    Texts that are null or contain no words never match and are kept. Null ids rank last in
    tie-breaks. Duplicate rows are all returned, with one row marked ``kept`` per group. Other
    columns are ignored, and empty input returns no rows. The input is read twice and must be
    deterministic.
    """
    sketcher = Sketcher(shingle_words, threshold, miss_rate)
    texts = docs.select(
        document_key(docs).alias("key"), text_or_empty(docs).alias("text")
    )
    signature = map_chunks(lambda: sketcher.sign, SIGNATURE_SCHEMA, F.col("text"))
    with ScratchTables(docs.sparkSession) as scratch:
        signatures = scratch.table(
            texts.select(
                "key",
                F.octet_length("text").alias("n_bytes"),
                signature.alias("signed"),
            ).select(
                F.monotonically_increasing_id().alias("row"),
                "key",
                "n_bytes",
                "signed.*",
            )
        )
        node_struct = F.expr(
            "struct(row AS node, key, n_bytes, n_shingles, sketch, bands)"
        )
        nodes = scratch.table(
            signatures.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(F.min(node_struct).alias("first"))
            .select("fingerprint", "first.*")
        )
        roots = connected_components(
            _SimilaritySearch(nodes, sketcher, block_size, scratch).links(texts)
        )

        groups = nodes.join(roots, "node", "left").select(
            "fingerprint", F.coalesce("root", "node").alias("group")
        )
        members = signatures.join(groups, "fingerprint", "left").select(
            F.coalesce("group", "row").alias("group"), "key", "row", "n_shingles"
        )
        return cut_lineage(
            with_group_representatives(members, F.lit(0), scratch).select(
                "key.*",
                "n_shingles",
                F.expr("leader_id AS component_id"),
                "group_size",
                "kept",
            )
        )


@dataclass(frozen=True)
class _SimilaritySearch:
    """Similarity search over a materialized ``nodes`` table with one row per shingle set."""

    nodes: DataFrame
    sketcher: Sketcher
    block_size: int
    scratch: ScratchTables

    def links(self, texts: DataFrame) -> DataFrame:
        """Return verified edges ``(a, b)`` spanning each group, given a ``(key, text)`` corpus."""

        def link_all_as_candidates(members: DataFrame) -> DataFrame:
            return members.selectExpr("node AS a", "crowd AS b")

        band_members = self._bucket_members(
            self.nodes.select("node", F.explode("bands").alias("group"))
        )
        candidates = find_spanning_edges(
            band_members, self.sketcher.by_sketch, self.scratch, link_all_as_candidates
        )
        clustered = self._cluster_texts(candidates, texts, "key")
        return find_spanning_edges(
            clustered, self.sketcher.by_full_sets, self.scratch, self._regrouped
        )

    def _regrouped(self, members: DataFrame) -> DataFrame:
        """Return verified edges within scattered clusters by re-bucketing on rare shingles."""
        bucketed = self._bucket_members(
            rare_shingle_buckets(members, self.sketcher, self.scratch)
        )
        candidates = find_spanning_edges(
            bucketed, self.sketcher.by_sketch, self.scratch
        )
        clustered = self._cluster_texts(
            candidates, members.select("node", "text"), "node"
        )
        return find_spanning_edges(clustered, self.sketcher.by_full_sets, self.scratch)

    def _bucket_members(self, buckets: DataFrame) -> DataFrame:
        """Return members and their sketches for each multi-node bucket in ``buckets(node, group)``.

        Near duplicates share most buckets, so buckets with identical members are deduplicated.
        """
        distinct_buckets = self.scratch.table(
            buckets.groupBy("group")
            .agg(
                F.count("*").alias("size"), F.min("node"), F.bit_xor(F.xxhash64("node"))
            )
            .toDF("group", "size", "least", "roster")
            .filter("size > 1")
            .groupBy("size", "least", "roster")
            .agg(F.min("group").alias("group"))
            .select("group", F.ceil(F.col("size") / self.block_size).alias("blocks"))
        )
        return self.scratch.table(
            buckets.join(broadcast_if_small(distinct_buckets), "group").join(
                self.nodes.select("node", "n_shingles", "sketch"), "node"
            )
        )

    def _cluster_texts(
        self, candidates: DataFrame, texts: DataFrame, join_key: str
    ) -> DataFrame:
        """Cluster the nodes connected by ``candidates(a, b)`` and attach their sketches and texts.

        The node with the fewest shingles provides the cluster id, which makes it an anchor. It has
        the least unique content, so it tends to match the most other members.
        """
        roots = connected_components(candidates)
        materialize = self.scratch.table
        assignments = roots.union(roots.select("root", "root").distinct())
        members = materialize(
            assignments.join(self.nodes.drop("fingerprint", "bands"), "node")
        )
        blocks_needed = F.greatest(
            F.count("*") / self.block_size, F.sum("n_bytes") / _BLOCK_BYTES
        )
        clusters = members.groupBy("root").agg(
            F.min_by("node", "n_shingles").alias("group"),
            F.least(F.ceil(blocks_needed), F.count("*")).alias("blocks"),
        )
        clustered = materialize(
            members.join(materialize(clusters), "root").drop("root")
        )
        with_texts = texts.join(broadcast_if_small(clustered), join_key).drop(
            "key", "n_bytes"
        )
        return materialize(with_texts.dropDuplicates(["node"]))
