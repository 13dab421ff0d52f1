"""Predict a product's category from its title."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import null_safe_join
from tillhouse.sources.workspace import materialize

_TITLES_SCHEMA = "product string, category string, rows bigint"
_WORDS_SCHEMA = "word string, category string, vote double"


def has_category() -> Column:
    return F.coalesce(F.col("category") != "", F.lit(False))


@dataclass(frozen=True)
class CategoryModel:
    """A category classifier persisted as two tables, neither of which has to fit in memory.

    A known title gets its most frequent category. An unseen title is classified by weighted
    voting: each word's vote for a category is the squared fraction of its titles in that category,
    so words common to all categories carry little weight. If no word is known, the model falls
    back to the most frequent category overall.

    Attributes:
        titles: the row count (``rows``) per ``product`` and ``category``.
        words: the ``vote`` weight per ``word`` and ``category``.
    """

    titles: DataFrame
    words: DataFrame

    @classmethod
    def train(cls, sales: DataFrame, path: str) -> CategoryModel:
        """Train on the rows with a product and a category, and save the model to ``path``."""
        labelled_sales = sales.filter(F.col("product").isNotNull() & has_category())
        title_counts = labelled_sales.groupBy("product", "category").agg(
            F.count("*").alias("rows")
        )
        title_counts.write.parquet(f"{path}/titles")

        saved_counts = sales.sparkSession.read.schema(_TITLES_SCHEMA).parquet(
            f"{path}/titles"
        )
        titles = _top_category_per_product(saved_counts, "rows")
        word_counts = (
            _explode_words(titles)
            .groupBy("word", "category")
            .agg(F.count("*").alias("titles"))
        )
        word_totals = word_counts.groupBy("word").agg(
            F.sum("titles").alias("all_titles")
        )
        # Smoothing: adding 1 to the denominator downweights words seen only once or twice.
        vote = (F.col("titles") / (F.col("all_titles") + 1)) ** 2
        word_votes = null_safe_join(word_counts, word_totals, ["word"]).select(
            "word", "category", vote.alias("vote")
        )
        word_votes.write.parquet(f"{path}/words")
        return cls.load(sales.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryModel:
        return cls(
            spark.read.schema(_TITLES_SCHEMA).parquet(f"{path}/titles"),
            spark.read.schema(_WORDS_SCHEMA).parquet(f"{path}/words"),
        )

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add ``predicted_category``, which is null only if the training set was empty."""
        known_products = _top_category_per_product(self.titles, "rows")
        unseen_products = (
            sales.select("product")
            .distinct()
            .join(known_products, "product", "left_anti")
        )
        # Sum votes as decimals so that summation order cannot affect ties.
        vote_predictions = _top_category_per_product(
            null_safe_join(_explode_words(unseen_products), self.words, ["word"])
            .groupBy("product", "category")
            .agg(F.sum(F.col("vote").cast("decimal(12,9)")).alias("votes")),
            "votes",
        )
        category_counts = self.titles.groupBy("category").agg(
            F.sum("rows").alias("rows")
        )
        fallback_category = category_counts.agg(_top_category("rows")).scalar()
        predictions = materialize(
            known_products.union(vote_predictions).toDF("product", "predicted_category")
        )
        return null_safe_join(sales, predictions, ["product"], "left").withColumn(
            "predicted_category", F.coalesce("predicted_category", fallback_category)
        )


def accuracy() -> Column:
    """Return an aggregate expression for prediction accuracy over rows that have a category."""
    is_correct = F.col("predicted_category").eqNullSafe(F.col("category"))
    return F.avg(F.when(has_category(), is_correct.cast("int")))


def _top_category(score_col: str) -> Column:
    return F.min(F.struct(-F.col(score_col), "category"))["category"].alias("category")


def _top_category_per_product(scores: DataFrame, score_col: str) -> DataFrame:
    return scores.groupBy("product").agg(_top_category(score_col))


def _explode_words(titles: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(F.lower("product"), F.lit(r"(?U)\w+"), 0)
    return titles.withColumn("word", F.explode(F.array_distinct(words)))
