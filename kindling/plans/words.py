"""Word statistics over text lines: tokens, top words, distinct words, heavy hitters.

Words are the pieces of a line split on every single space character; empty
pieces (from double, leading or trailing spaces) are kept by the tokenizer and
left out by the statistics that say so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.functions.text import split_on_space
from kindling.operators.relational import tokenize, top_k
from kindling.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from kindling.sources.tables import read_table


def load_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stream_lines")


def words(lines: DataFrame) -> DataFrame:
    """Non-empty words of all lines, repeats included."""
    return tokenize(lines.select("value"), "value", "word").where(F.col("word") != "")


def token_split(spark: SparkSession, root: str) -> DataFrame:
    """One row per piece of each line split on single spaces, with its position."""
    return tokenize(load_lines(spark, root).select("line_id", "value"), "value", "word", position="pos")


def top_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty words; ties go to the smaller word."""
    counts = words(load_lines(spark, root)).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, k, [F.col("count").desc(), F.col("word")]).select("position", "word", "count")


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct non-empty words and the exact number of word occurrences."""
    stats = approx_distinct(words(load_lines(spark, root)), "word")
    return stats.select(F.col("n_distinct").cast("long").alias("n_words"), F.col("n_rows").alias("n_tokens"))


def approx_line_token_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of the number of words per line."""
    sizes = load_lines(spark, root).select(F.size(split_on_space("value")).alias("k"))
    return approx_quantiles(sizes, "k", [0.5, 0.9, 0.99])


def heavy_hitter_words(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Words that make up at least ``share`` of all non-empty word occurrences."""
    return heavy_hitters(words(load_lines(spark, root)), "word", share)

