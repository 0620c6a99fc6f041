import random
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from playtide.llm.queries import byte_balanced_shards
from playtide.llm.sharding import shard_by_bytes, shard_documents, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.rows import collect_records, collect_tuples

pytestmark = pytest.mark.usefixtures("without_python")


def get_shard_sizes(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert slots_by_shard.keys() <= set(range(num_shards))
    return [
        sum(row["size"] for row in rows if row["shard"] == shard)
        for shard in range(num_shards)
    ]


def test_shards_all_documents_with_boundary_error_within_half_largest_document(
    spark, sample_dir, sample_documents
):
    rows = collect_records(byte_balanced_shards(spark, sample_dir))
    encoded_texts = {
        doc_id: row["text"].encode() for doc_id, row in sample_documents.items()
    }
    assert sorted(
        collect_tuples(rows, "doc_id", "size", "text_crc32", "law", "grown_shard")
    ) == [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded_texts.items()
    ]
    shard_sizes = get_shard_sizes(rows, 40)
    max_doc_size = max(row["size"] for row in rows)
    for shard_count, cumulative_size in enumerate(accumulate(shard_sizes), 1):
        assert (
            abs(cumulative_size - sum(shard_sizes) * shard_count / 40)
            <= max_doc_size / 2 + 1
        )


def test_splits_skewed_group_to_meet_tolerance(spark, as_if_huge):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randrange(8)) for _ in range(8000)] + [
        "the same text again"
    ] * 4000
    sharded_df = shard_documents(
        create_documents_df(spark, [*enumerate(texts)]), 8, tolerance=0.002
    )
    shard_sizes = get_shard_sizes(collect_records(sharded_df), 8)
    assert max(abs(size * 8 / sum(shard_sizes) - 1) for size in shard_sizes) <= 0.004


def test_slots_follow_key_order_across_partitions_with_one_shuffle(spark):
    input_df = spark.range(1000).selectExpr("id * id * id AS key", "id % 7 AS size")
    sharded_df = shard_by_bytes(input_df, F.col("key"), F.col("size"), 2)
    sorted_rows = sorted(collect_tuples(sharded_df, "shard", "slot", "key"))
    assert [key for *_, key in sorted_rows] == [i**3 for i in range(1000)]
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        <= 2
    )
    assert sharded_df.select(F.spark_partition_id()).distinct().count() == 8
    assert get_shard_sizes(collect_records(sharded_df), 2) == pytest.approx(
        [1498, 1498], abs=3
    )


def test_handles_edge_cases_and_text_larger_than_shard(spark):
    rows = [*EDGE_CASE_ROWS, (1, "long " * 200_000)]
    docs_df = create_documents_df(spark, rows)
    sharded_rows = collect_records(shard_documents(docs_df, 3))
    assert (
        set(sharded_rows[0]) == set(docs_df.columns)
        and sharded_rows[0]["key"] == "extra"
    )
    assert sum(get_shard_sizes(sharded_rows, 3)) == sum(
        len((text or "").encode()) + 16 for _, text in rows
    )
    assert len({row["shard"] for row in sharded_rows if row["doc_id"] == 9005}) == 1
    assert collect_tuples(sharded_rows) == collect_tuples(
        shard_documents(docs_df.repartition(5), 3)
    )


def test_written_shards_contain_all_documents(spark, tmp_path):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    write_shards(shard_documents(docs_df, 2), str(tmp_path / "shards"))
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        "shard=0",
        "shard=1",
    }
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_tuples(written_df, "doc_id", "text") == collect_tuples(
        docs_df, "doc_id", "text"
    )


def test_handles_empty_input(spark):
    assert shard_documents(create_documents_df(spark, []), 4).isEmpty()
