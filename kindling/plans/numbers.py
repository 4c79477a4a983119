"""Number jobs: doubling and summing, even numbers, and caller-supplied
map / filter / reduce functions applied by key."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.operators.udf import reduce_by_key
from kindling.sources.tables import read_table

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def doubled_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum of ``2 * n`` over non-null ``n`` and their count; overflow beyond 64 bits is an error.

    The sum runs in 38-digit decimals (partial sums per partition, then a
    final sum), and the total is checked against the 64-bit range whatever
    the session's ANSI setting.
    """
    numbers = read_table(spark, root, "numbers").where(F.col("n").isNotNull())
    total = F.sum(F.col("n").cast("decimal(38,0)") * F.lit(2))
    summary = numbers.agg(total.alias("_total"), F.count(F.lit(1)).alias("n_values"))
    in_range = F.col("_total").between(F.lit(LONG_MIN), F.lit(LONG_MAX))
    checked = F.when(F.col("_total").isNull() | in_range, F.col("_total").cast("long")).otherwise(
        F.raise_error(F.lit("doubled sum overflows a 64-bit integer")).cast("long")
    )
    return summary.select(checked.alias("total"), "n_values")


def even_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose ``n`` is even (negative even numbers and 0 included); null is dropped."""
    numbers = read_table(spark, root, "numbers")
    return numbers.where(F.pmod(F.col("n"), F.lit(2)) == 0).select("n")


def not_multiple_of_three(n) -> bool:
    """Filter of the test instance: non-null values that 3 does not divide."""
    return n is not None and n % 3 != 0


def remainder_and_square(n) -> tuple[int, int]:
    """Map of the test instance: the remainder by 7 (0 to 6) and the square."""
    return n % 7, n * n


def custom_function_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Filter, map to ``(key, value)`` and reduce by key with caller-supplied Python functions.

    This instance keeps values not divisible by 3, maps ``n`` to
    ``(n mod 7, n * n)`` and adds the squares per remainder.
    """
    numbers = read_table(spark, root, "numbers").select("n")
    reduced = reduce_by_key(
        numbers, "n", keep=not_multiple_of_three, pair=remainder_and_square, combine=operator.add,
        key_type="int", value_type="long",
    )
    return reduced.select(F.col("key").alias("r"), F.col("value").alias("sum_sq"), F.col("count").alias("n"))
