"""Scores rank people in the CRM above others, and never rest on a person's own answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadpulse.operators import engagement as eng
from leadpulse.operators.lead_scores import cross_scored
from leadpulse.plans.outreach import lead_score
from leadpulse.sources import Tables


def _share_ranked_right(rows) -> float:
    """Share of (in CRM, not in CRM) pairs in which the first has the higher value; ties count half."""
    inside, outside = [v for y, v in rows if y], [v for y, v in rows if not y]
    return sum((a > b) + 0.5 * (a == b) for a in inside for b in outside) / (len(inside) * len(outside))


def _people(spark, answers):
    """Rows made up for the test: one person per answer, more active where the answer is yes."""
    rows = [(f"p{i}", y, 5 + i % 7 if y else 1 + i % 6, i % 3, i % 2, None, None, None) for i, y in enumerate(answers)]
    return spark.createDataFrame(rows, "k string, y boolean, runs long, likes long, comments long, degree string, "
                                       "linkedinJobTitle string, companyName string")


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_scores_rank_at_least_like_activity(spark, folder, request):
    base = request.getfixturevalue(folder)
    scores = {r.linkedin_identifier: r for r in lead_score(spark, base).collect()}
    runs = {r[0]: r[1] for r in eng.with_identifier(Tables(spark, base).engagements)
            .groupBy(eng.KEY).agg(F.count_distinct("run_id")).collect()}
    assert set(scores) == set(runs)
    assert all(0 <= r.score <= 1 for r in scores.values())
    by_score = _share_ranked_right([(r.in_crm, r.score) for r in scores.values()])
    assert by_score >= _share_ranked_right([(r.in_crm, runs[k]) for k, r in scores.items()]) - 0.05


def test_own_answer_leaves_own_score_alone(spark):
    answers = [i % 3 == 0 for i in range(200)]
    before = {r.k: r.score for r in cross_scored(_people(spark, answers), "k", "y").collect()}
    people = _people(spark, answers).withColumn("y", F.col("y") != (F.col("k") == "p6"))
    after = {r.k: r.score for r in cross_scored(people, "k", "y").collect()}
    assert after["p6"] == pytest.approx(before["p6"], abs=1e-9)
    assert after != before


@pytest.mark.parametrize("answers", [[], [True], [False] * 20])
def test_nothing_to_learn_gives_even_scores(spark, answers):
    assert [r.score for r in cross_scored(_people(spark, answers), "k", "y").collect()] == [0.5] * len(answers)
