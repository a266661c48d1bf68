"""Scoring people by how much they resemble those already in the CRM.

People are dealt into folds by a hash of their identifier, and each fold is scored by a
logistic regression trained on the other folds.  So nobody's score rests on whether they
are in the CRM themselves, and people inside and outside it can be compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEGREES = ("1st", "2nd", "3rd+", "Out of network")


def features(people: DataFrame) -> dict[str, F.Column]:
    """Model inputs from a person's ``runs``, ``likes``, ``comments``, ``degree`` and lead-list fields."""
    return {
        **{f"f_{c}": F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")) for c in ("runs", "likes", "comments")},
        "f_has_title": people["linkedinJobTitle"].isNotNull().cast("double"),
        "f_has_company": people["companyName"].isNotNull().cast("double"),
        **{f"f_degree_{i}": F.coalesce(F.col("degree") == d, F.lit(False)).cast("double") for i, d in enumerate(DEGREES)},
    }


def cross_scored(people: DataFrame, key: str, label: str, folds: int = 5) -> DataFrame:
    """``key``, ``label`` (boolean) and ``score`` for each row of ``people``, which has the inputs of :func:`features`.

    Where the other folds hold only one answer there is nothing to learn, and the score is 0.5.
    """
    inputs = features(people)
    rows = people.select(key, label, F.col(label).cast("double").alias("f_answer"),
                         F.pmod(F.xxhash64(key), F.lit(folds)).cast("int").alias("fold"),
                         *[c.alias(n) for n, c in inputs.items()]).checkpoint()
    answers = {(r.fold, r.f_answer) for r in rows.select("fold", "f_answer").distinct().collect()}  # two a fold at most
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(inputs), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="f_answer", regParam=0.001, maxIter=50),
    ])
    scored = []
    for fold in range(folds):
        own, others = rows.where(F.col("fold") == fold), rows.where(F.col("fold") != fold)
        if len({y for f, y in answers if f != fold}) < 2:
            scored.append(own.select(key, label, F.lit(0.5).alias("score")))
        else:
            scored.append(model.fit(others).transform(own).select(
                key, label, vector_to_array("probability")[1].alias("score")))
    return reduce(DataFrame.unionByName, scored)
