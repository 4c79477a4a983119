"""Batch building blocks: CSV and Parquet I/O, filters, joins, aggregates,
number jobs and caller-supplied Python functions."""

from __future__ import annotations

import operator
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kindling.functions.text import parse_integer_text, split_on_space, unicode_strip
from kindling.operators.relational import aggregate, count_by_key, preview, selected_first, tokenize, top_k
from kindling.operators.udf import filter_values, flat_map, map_values, reduce_by_key
from kindling.plans.numbers import not_multiple_of_three, remainder_and_square
from kindling.sources.parquet import write_once, write_parquet


@pytest.fixture()
def people(spark):
    # people and cities from the snippet sample, widened with a second age,
    # a null height, a null name and a repeated city key
    return spark.createDataFrame(
        [("Amina", 5, 80), ("Bruno", 5, 80), ("Chen", 5, 80), ("Dana", 7, None), (None, 7, 90)],
        "name string, age long, height long",
    )


@pytest.fixture()
def cities(spark):
    return spark.createDataFrame(
        [("Amina", "Lima"), ("Bruno", "Oslo"), ("Bruno", "Graz"), (None, "X")], "name string, city string"
    )


def test_group_average_ignores_nulls(people):
    got = {r.age: r.avg_height for r in aggregate(people, ["age"], {"height": "avg"}).collect()}
    assert got == {5: 80.0, 7: 90.0}


def test_inner_semi_and_anti_joins(people, cities):
    joined = sorted(tuple(r) for r in people.join(cities, "name", "inner").collect())
    assert joined == [("Amina", 5, 80, "Lima"), ("Bruno", 5, 80, "Graz"), ("Bruno", 5, 80, "Oslo")]
    assert sorted(r.name for r in people.join(cities, "name", "left_semi").collect()) == ["Amina", "Bruno"]
    anti = people.join(cities, "name", "left_anti").collect()
    assert sorted((r.name or "") for r in anti) == ["", "Chen", "Dana"]


def test_integer_text_rule(spark):
    values = ["22", " 21 ", "-3", "", None, "40.5", "forty", " 7 ", "+5", "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.n for r in df.select(parse_integer_text("v").alias("n")).collect()]
    assert got == [22, 21, -3, None, None, None, None, 7, None, None]


def test_unicode_strip_matches_python(spark):
    values = ["  a b  ", "\t\nx\x1c", "　y ", "", "​z"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r.s for r in df.select(unicode_strip("v").alias("s")).collect()] == [v.strip() for v in values]


def test_parquet_write_modes(spark, scratch):
    first = spark.createDataFrame([(1,), (2,)], "x long")
    second = spark.createDataFrame([(3,)], "x long")
    path = os.path.join(scratch, "t")
    assert write_once(first, path)
    assert not write_once(second, path)
    assert sorted(r.x for r in spark.read.parquet(path).collect()) == [1, 2]
    with pytest.raises(PySparkException):
        write_parquet(second, path)
    assert [r.x for r in write_parquet(second, path, mode="overwrite").collect()] == [3]


def test_map_reduce_and_even_filter(spark):
    nums = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 5]], "value long")
    doubled = nums.select((F.col("value") * 2).alias("value"))
    assert sorted(r.value for r in doubled.collect()) == [2, 4, 6, 8, 10]
    assert doubled.agg(F.sum("value")).collect()[0][0] == 30
    assert sorted(r.value for r in nums.where(F.pmod("value", F.lit(2)) == 0).collect()) == [2, 4]
    empty = nums.where(F.lit(False))
    assert empty.agg(F.sum("value")).collect()[0][0] is None


def test_negative_even_numbers(spark):
    nums = spark.createDataFrame([(v,) for v in [-4, -3, 0, None, 7]], "value long")
    assert sorted(r.value for r in nums.where(F.pmod("value", F.lit(2)) == 0).collect()) == [-4, 0]


def test_tokenize_keeps_empty_pieces(spark):
    lines = spark.createDataFrame([(1, "a b a"), (2, "b  c"), (3, ""), (4, " x\ty ")], "id long, value string")
    got = sorted((r.id, r.pos, r.word) for r in tokenize(lines, "value", position="pos").collect())
    assert got == [
        (1, 0, "a"), (1, 1, "b"), (1, 2, "a"),
        (2, 0, "b"), (2, 1, ""), (2, 2, "c"),
        (3, 0, ""),
        (4, 0, ""), (4, 1, "x\ty"), (4, 2, ""),
    ]
    counts = {r.word: r["count"] for r in count_by_key(tokenize(lines, "value"), "word").collect()}
    assert counts[""] == 4 and counts["a"] == 2
    assert lines.select(F.size(split_on_space("value"))).collect()[2][0] == 1


def test_top_k_breaks_ties_by_order(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "w string, n long")
    got = [(r.position, r.w) for r in top_k(df, 3, [F.col("n").desc(), F.col("w")]).orderBy("position").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_preview_and_selected_first(spark):
    df = spark.createDataFrame([(1, "One"), (1, "Two"), (1, "Alpha")], "rid long, name string")
    assert preview(df, 2).count() == 2
    ordered = selected_first(df, F.col("name").isin("Two"), ["rid"], ["name"]).orderBy("position").collect()
    assert [r.name for r in ordered] == ["Two", "Alpha", "One"]


def test_python_functions_match_plain_python(spark):
    values = [None, 0, 1, -1, 3, -7, 10, 14, 2**30, -(2**30) + 1, 5, 5]
    nums = spark.createDataFrame([(v,) for v in values], "n long")
    got = {r.key: (r.value, r["count"]) for r in reduce_by_key(
        nums, "n", keep=not_multiple_of_three, pair=remainder_and_square, combine=operator.add,
        key_type="int", value_type="long").collect()}
    expected: dict[int, tuple[int, int]] = {}
    for v in values:
        if not_multiple_of_three(v):
            k, x = remainder_and_square(v)
            s, c = expected.get(k, (0, 0))
            expected[k] = (s + x, c + 1)
    assert got == expected
    evens = filter_values(nums.where(F.col("n").isNotNull()), "n", lambda v: v % 2 == 0)
    assert sorted(r.n for r in evens.collect()) == sorted(x for x in values if x is not None and x % 2 == 0)
    assert [r.n for r in map_values(nums.where(F.col("n") == 5), "n", lambda v: v * 2, "long").collect()] == [10, 10]
    words = flat_map(spark.createDataFrame([("a b",), ("c",)], "line string"), "line", str.split, "string")
    assert sorted(r.value for r in words.collect()) == ["a", "b", "c"]


def test_doubled_sum_overflow_is_an_error(spark, scratch):
    from kindling.plans.numbers import doubled_sum

    spark.createDataFrame([(2**62,), (2**62,)], "n long").write.parquet(f"{scratch}/numbers.parquet")
    with pytest.raises(Exception, match="overflow"):
        doubled_sum(spark, scratch).collect()
