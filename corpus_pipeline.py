"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. The
first four only filter rows, preserving all columns regardless of their names. All stages accept
missing or duplicate ids and return an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from playtide.llm.corpus import filter_kept_documents, read_table, exclude_documents
from playtide.llm.decontamination import find_benchmark_overlaps
from playtide.llm.exact_dedup import find_exact_duplicates
from playtide.llm.language import predict_language, train_language_model
from playtide.llm.near_dedup import find_near_duplicates
from playtide.llm.queries import build_packing_plan
from playtide.scale.shared import ScratchTables, cut_lineage
from playtide.session import build_session
from playtide.sources.files import Folder, StagingFolder


def drop_unidentified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled rows and drop the documents it rejects.

    Null texts, texts without letters and low-confidence predictions are rejected. Unlabelled rows
    are classified like any other, and duplicate rows are kept or dropped together.
    """
    return docs.filter(
        ~predict_language(docs["text"], train_language_model(docs))["rejected"]
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id.

    Null and blank texts count as duplicates of each other. Identical rows are also deduplicated.
    """
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (0.8 similarity on five-word shingles).

    All texts without words are kept. Other identical rows are deduplicated.
    """
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words=5, threshold=0.8)
    )


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a 13-gram with a benchmark item, within a two-word tolerance.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return exclude_documents(
        docs, find_benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences. A null text contributes only its EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", drop_unidentified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_overlaps),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with ScratchTables(spark) as scratch:
        for _, stage in STAGES:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return cut_lineage(docs)


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output to ``output_dir/<stage name>``.

    Checkpoints are published only when complete. A rerun resumes from the first missing
    checkpoint, so use a separate directory for each version of the input.
    """
    docs = read_table(spark, sf_dir, "documents")
    can_skip = True
    for name, stage in STAGES:
        checkpoint = Folder(spark, f"{output_dir}/{name}")
        if not (can_skip := can_skip and checkpoint.exists()):
            with StagingFolder(spark, checkpoint.path) as staging:
                stage(spark, docs, sf_dir).write.parquet(staging.path)
                staging.publish_folders()
        docs = spark.read.parquet(checkpoint.path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder with documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' tables"
    )
    options = parser.parse_args()
    run_with_checkpoints(build_session(), options.data, options.output)
