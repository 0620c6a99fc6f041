"""Report queries that run each operator on a full table with production settings.

Each query takes a Spark session and the directory containing the tables. Texts and token ids are
reported as digests; the underlying operators return the full values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.llm.chat import format_chats
from playtide.llm.corpus import read_table, text_or_empty
from playtide.llm.decontamination import find_benchmark_overlaps
from playtide.llm.exact_dedup import find_exact_duplicates
from playtide.llm.language import predict_language, train_language_model
from playtide.llm.near_dedup import find_near_duplicates
from playtide.llm.packing import pack_pieces
from playtide.llm.pieces import tokenize_into_pieces
from playtide.llm.secret_scan import (
    CANDIDATE_PATTERNS,
    SECRET_PATTERNS,
    label_findings_by_rules,
    train_secret_model,
    with_secrets,
)
from playtide.llm.sharding import shard_documents
from playtide.llm.substring_dedup import remove_repeated_spans
from playtide.llm.token_counts import (
    longest_prefix_within,
    total_tokens,
    with_prefix_tokens,
)

NUM_SHARDS = 40
COUNTING_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and ``kept`` flag at 0.8 Jaccard similarity on word bigrams."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of nearly equal byte size."""
    docs = read_table(spark, data_dir, "documents")
    with_checksums = docs.select(
        "doc_id", "text", _crc32(text_or_empty(docs)).alias("text_crc32")
    )
    return shard_documents(with_checksums, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, whether it exceeds 4,096, and how many characters fit."""
    docs = read_table(spark, data_dir, "documents")
    with_counts = with_prefix_tokens(
        docs, get_tokenizer_path(COUNTING_MODEL, tokenizer_dir)
    )
    prefix_counts = F.col("prefix_tokens")
    return with_counts.select(
        "doc_id",
        F.octet_length(text_or_empty(with_counts)).cast("long").alias("n_bytes"),
        total_tokens(prefix_counts).cast("long").alias("n_tokens"),
        (total_tokens(prefix_counts) > CONTEXT_TOKENS).alias("over_limit"),
        longest_prefix_within(prefix_counts, CONTEXT_TOKENS).alias(
            "chars_within_limit"
        ),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece within 1,024-token training sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document using rules and a neural network trained on their matches."""
    docs = read_table(spark, data_dir, "documents")
    scanned = with_secrets(docs, train_secret_model(label_findings_by_rules(docs)))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def to_sortable_span(span: Column) -> Column:
        kind = span["kind"]
        start = F.when(kind.isin(*SECRET_PATTERNS), span["match_start"]).otherwise(
            span["start"]
        )
        order = F.array_position(F.lit([*SECRET_PATTERNS, *CANDIDATE_PATTERNS]), kind)
        return F.struct(
            start.alias("start"), order, kind.alias("kind"), span["end"].alias("end")
        )

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        sorted_spans = F.sort_array(F.transform(spans, to_sortable_span))
        return F.array_join(
            F.transform(
                sorted_spans,
                lambda span: F.concat_ws(":", *(span[field] for field in fields)),
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repaired_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation as ChatML, with the edits applied to make its roles valid."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that overlap a benchmark item, with the item and the match position."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlaps(docs, benchmark).drop("text_hash")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _crc32(F.col("doc_id").cast("string")) % 5 == 0
    prediction = predict_language(
        docs["text"], train_language_model(docs.filter(~held_out))
    )
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    ).selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score", "guess.rejected"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and identify the one to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier 20-word span, and hash the rest."""
    cleaned = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), min_words=20
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents using the production tokenizer, replacing each piece's ids with a checksum."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(docs, tokenizer_path, END_ID, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _crc32(text: Column) -> Column:
    return F.crc32(text.cast("binary"))
