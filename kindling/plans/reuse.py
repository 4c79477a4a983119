"""Requests that an earlier answer to the same question could have served, to save model calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindling.plans.events import generation_latency, load_code
from kindling.plans.requests import load_requests

QUESTION = ["catalog", "question"]


def reusable_answers(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """``request_id, source_request_id, n_usable`` for requests that others' answers could have served.

    ``requests`` has ``request_id, catalog, request_text, submitted_at``, and
    ``answers`` has ``request_id, answered_at``.  Requests with the same catalog
    and text ask the same; those without text take no part.  An answer is usable
    from ``answered_at`` on, except for its own request.  The source is the latest
    usable answer, and the one with the smallest id if several are.

    Requests aren't paired.  Running counts go through each question's requests
    and answers in order of time, one day per task, so that a question asked all
    the time is spread over its days.  What earlier days leave is added per day.
    """
    asked = requests.where("request_text <> ''").withColumn("question", F.sha2("request_text", 256))
    both = asked.select("request_id", *QUESTION, "submitted_at").join(answers, "request_id", "left")
    own = F.coalesce(F.col("answered_at") <= F.col("submitted_at"), F.lit(False)).cast("int")
    moments = F.array(
        F.struct(F.col("submitted_at").alias("at"), F.lit(True).alias("asks"), own.alias("own")),
        F.struct(F.col("answered_at").alias("at"), F.lit(False).alias("asks"), F.lit(0).alias("own")),
    )
    moments = both.select("request_id", *QUESTION, F.inline(moments)).where("at is not null")
    # later answers are greater, and so are smaller ids at the same time
    answer = F.when(~F.col("asks"), F.struct("at", (-F.col("request_id")).alias("minus_id")))
    moments = moments.withColumn("day", F.to_date("at")).withColumn("answer", answer)

    in_order = Window.partitionBy(*QUESTION, "day").orderBy("at", "asks", F.desc("request_id"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous = F.last("answer", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    moments = moments.withColumn("previous", F.when(~F.col("asks"), previous)).select(
        "request_id", *QUESTION, "day", "asks", "own",
        F.count("answer").over(so_far).alias("n"),
        F.last("answer", ignorenulls=True).over(so_far).alias("best"),
        F.last("previous", ignorenulls=True).over(so_far).alias("second"),
    )

    earlier = Window.partitionBy(*QUESTION).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy(*QUESTION, "day").agg(F.max("n").alias("n"), F.max(F.struct("best", "second")).alias("top"))
    second = F.coalesce("top.second", F.max("top.best").over(earlier))
    days = days.select(*QUESTION, "day", "n", F.struct("top.best", second.alias("second")).alias("top"))
    days = days.select(
        *QUESTION, "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"), F.max("top").over(earlier).alias("before")
    )

    found = moments.where("asks").join(days, [*QUESTION, "day"])
    latest = F.array("best", "second", "before.best", "before.second")
    others = F.filter(latest, lambda a: a.isNotNull() & (a["minus_id"] != -F.col("request_id")))
    source = F.get(others, F.lit(0))["minus_id"]
    return found.where(source.isNotNull()).select(
        "request_id",
        (-source).alias("source_request_id"),
        (F.col("n") + F.col("n_before") - F.col("own")).alias("n_usable"),
    )


def answer_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Requests that an earlier, finished answer to the same question could have served, with its code."""
    code = load_code(spark, root).where("has_block and code <> ''")
    finished = generation_latency(spark, root).select("request_id", F.col("last_code_at").alias("answered_at"))
    found = reusable_answers(load_requests(spark, root), finished.join(code, "request_id", "left_semi"))
    return found.join(code.select(F.col("request_id").alias("source_request_id"), "code"), "source_request_id").select(
        "request_id", "source_request_id", "n_usable", "code"
    )
