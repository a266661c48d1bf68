"""Suggesting a triage decision for engaged people from past decisions.

Tagged hosted rows (``outreach``, ``nurture cold``, ``disqualified`` with or
without a reason) train a multinomial logistic regression with Spark ML, so
training and scoring are distributed like any other job.  Features are the
row's connection degree, its like and comment counters (log-scaled), whether
it has a company and a title, and hashed words of its job title.

Every decision weighs the same in training however few rows have it, since most
past rows are disqualified and a model of the plain counts would only ever say so.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadpulse.operators import engagement as eng

DECISIONS = ("outreach", "nurture cold", "disqualified")
TITLE_SLOTS = 1 << 14  # hashed words of job titles; few enough titles share a slot


def decision_class(tags) -> F.Column:
    """The decision a tag stands for; reasons after ``disqualified`` are folded in."""
    t = F.col(tags) if isinstance(tags, str) else tags
    return (
        F.when(t.startswith("disqualified"), F.lit("disqualified"))
        .when(t.isin("outreach", "nurture cold"), t)
    )


def features(rows: DataFrame, sources: Sequence[str] = eng.DEFAULT_SOURCES) -> DataFrame:
    """Model inputs from summary-shaped rows (summary or hosted rows)."""
    likes = sum((F.coalesce(F.col(eng.likes_column(s)), F.lit(0)) for s in sources), F.lit(0))
    comments = sum((F.coalesce(F.col(eng.comments_column(s)), F.lit(0)) for s in sources), F.lit(0))
    return rows.withColumns({
        "f_degree": F.coalesce(F.col("degree"), F.lit("unknown")),
        "f_likes": F.log1p(likes.cast("double")),
        "f_comments": F.log1p(comments.cast("double")),
        "f_has_company": F.col("companyName").isNotNull().cast("double"),
        "f_has_title": F.col("linkedinJobTitle").isNotNull().cast("double"),
        "f_title_words": F.split(F.lower(F.coalesce(F.col("linkedinJobTitle"), F.lit(""))), r"\s+"),
    })


def balanced(tagged: DataFrame) -> DataFrame:
    """``tagged`` with a ``weight`` for each row, whose sum is the same for every ``label``."""
    counts = {r.label: r["count"] for r in tagged.groupBy("label").count().collect()}  # one row a decision
    weight = F.lit(1.0)
    for label, n in counts.items():
        weight = F.when(F.col("label") == label, sum(counts.values()) / (len(counts) * n)).otherwise(weight)
    return tagged.withColumn("weight", weight)


def train(tagged: DataFrame, sources: Sequence[str] = eng.DEFAULT_SOURCES, seed: int = 7) -> PipelineModel:
    """Fit the decision model on rows carrying a ``label`` decision column."""
    stages = [
        StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc"),
        StringIndexer(inputCol="f_degree", outputCol="f_degree_i", handleInvalid="keep"),
        OneHotEncoder(inputCols=["f_degree_i"], outputCols=["f_degree_v"], handleInvalid="keep"),
        HashingTF(inputCol="f_title_words", outputCol="f_title_v", numFeatures=TITLE_SLOTS),
        VectorAssembler(inputCols=["f_degree_v", "f_likes", "f_comments", "f_has_company", "f_has_title",
                                   "f_title_v"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="y", weightCol="weight", family="multinomial",
                           regParam=0.01, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(features(balanced(tagged), sources))


def likelihood_column(decision: str) -> str:
    return f"p_{decision.replace(' ', '_')}"


def suggest(model: PipelineModel, people: DataFrame, sources: Sequence[str] = eng.DEFAULT_SOURCES) -> DataFrame:
    """``suggestion``, its ``confidence`` and the likelihood of each decision for each row of ``people``.

    The likelihoods are those of decisions that are equally common to begin with.
    """
    labels = model.stages[0].labels
    scored = model.transform(features(people, sources)).withColumn("likelihoods", vector_to_array(F.col("probability")))
    names = F.array(*[F.lit(x) for x in labels])
    return scored.withColumns({
        "suggestion": names[F.col("prediction").cast("int")],
        "confidence": F.array_max("likelihoods"),
        **{likelihood_column(d): F.col("likelihoods")[labels.index(d)] if d in labels else F.lit(0.0) for d in DECISIONS},
    })
