"""Small synthetic corpora for the tests."""

import re

import duckdb
from pyspark.sql import functions as F

from playtide.session import create_literal_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

# Null and blank texts, null and duplicate IDs, and duplicate rows.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r"),
    (None, "a text without an id"),
    (None, None),
    (9004, "one id"),
    (9004, "two texts"),
    (9005, "the very same row"),
    (9005, "the very same row"),
    (-9006, "Ünï cödé \x00 海辺の町 🌊 İ \x1c \x85"),
]

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """
    key row node group value size position kept text_hash words seed owner spans secrets shard slot
    prefix_tokens signed sketch whole turn piece pieces length offset sequence_id count rejected
""".split()


def create_documents_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    df = create_literal_df(spark, rows, schema).coalesce(3)
    extra_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("extra")))


def generate_text(rng, num_words, vocabulary=5000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(rng, text, num_substitutions):
    words = text.split()
    for index in rng.sample(range(len(words)), num_substitutions):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def id_sort_key(doc_id):
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()
