"""Train a category classifier on previously collected titles, without using the keyword lists."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.functions.text import title_terms
from playtide.functions.times import start_of_day
from playtide.operators.samples import get_earliest_sample_key, samples

_HASHED_FEATURES = 2**13
_CHAR_NGRAM_LENGTH = 4


def _with_tokens(games: DataFrame) -> DataFrame:
    """Tokenize titles into words and character n-grams. The n-grams capture plurals and symbols."""
    char_ngrams = F.expr(
        f"transform(sequence(1, greatest(length(title) - {_CHAR_NGRAM_LENGTH - 1}, 1)),"
        f" start -> substring(title, start, {_CHAR_NGRAM_LENGTH}))"
    )
    games_with_title = games.withColumn("title", F.expr("' ' || lower(name) || ' '"))
    return games_with_title.withColumn(
        "tokens", F.array_union(title_terms("name"), char_ngrams)
    )


def get_labelled_titles(snapshots: DataFrame, before: date) -> DataFrame:
    """Count distinct games per title and category, using samples before the given date."""
    return (
        samples(snapshots.filter(F.col("ts") < start_of_day(before)))
        .groupBy("name", "category")
        .agg(F.count_distinct("place_id").alias("games"))
    )


def get_new_games(snapshots: DataFrame, since: date) -> DataFrame:
    """Return games first seen on or after ``since``, with their earliest name and all categories."""
    return (
        snapshots.groupBy("place_id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.min_by("name", get_earliest_sample_key(snapshots)).alias("name"),
            F.collect_set("category").alias("categories"),
        )
        .filter(F.col("first_ts") >= start_of_day(since))
    )


def train_categories(titles: DataFrame) -> PipelineModel:
    """Fit a multinomial classifier on ``get_labelled_titles`` output. Feature hashing bounds its size."""
    label_indexer = StringIndexer(inputCol="category", outputCol="label").fit(titles)
    stages = [
        HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=_HASHED_FEATURES
        ),
        LogisticRegression(
            family="multinomial",
            weightCol="games",
            regParam=1e-3,
            maxIter=20,
            standardization=False,
        ),
        IndexToString(
            inputCol="prediction",
            outputCol="suggested",
            labels=label_indexer.labelsArray[0],
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(_with_tokens(titles)))


def suggest_categories(model: PipelineModel, games: DataFrame) -> DataFrame:
    """Add a ``suggested`` column with the category predicted from each game's ``name`` alone."""
    return model.transform(_with_tokens(games)).select(*games.columns, "suggested")
