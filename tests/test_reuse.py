"""Reusable answers against all pairs, on requests made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from kindling.plans.reuse import reusable_answers


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_reusable_answers_equal_all_pairs(spark, seed):
    rnd = random.Random(seed)
    start = datetime(2026, 3, 1, 20)

    def moment():
        return start + timedelta(hours=rnd.randrange(0, 90, 3))

    # few questions, many equal times, and answers that are stamped before their own request
    asked = [(i, rnd.choice("ab"), rnd.choice(["x", "X", "x ", "", None]), moment()) for i in range(150)]
    answered = {i: moment() for i in range(150) if rnd.random() < 0.3}
    expected = {}
    for i, catalog, text, at in asked:
        usable = [
            (answered[j], -j) for j, c, t, _ in asked
            if text and (c, t) == (catalog, text) and j != i and j in answered and answered[j] <= at
        ]
        if usable:
            expected[i] = (-max(usable)[1], len(usable))
    requests = spark.createDataFrame(asked, "request_id long, catalog string, request_text string, submitted_at timestamp")
    answers = spark.createDataFrame(list(answered.items()), "request_id long, answered_at timestamp")
    found = reusable_answers(requests, answers).collect()
    assert len(found) == len(expected) > 20
    assert {r.request_id: (r.source_request_id, r.n_usable) for r in found} == expected
