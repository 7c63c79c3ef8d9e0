"""Measured confidence: how often the demand model's predictions turn out right.

Held-out rows are counted per model score first. A model of a few shallow trees
gives few distinct scores, so all later steps work on a small table.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def outcomes_by_score(predictions: DataFrame, outcomes: dict[str, str]) -> DataFrame:
    """Per ``score`` and ``prediction``: ``n`` rows, and how often the prediction was right.

    ``outcomes`` maps the name of each count to the 0/1 column that it compares with
    the prediction.
    """
    right = [F.count_if(F.col(column) == F.col("prediction")).alias(name) for name, column in outcomes.items()]
    return predictions.groupBy("score", "prediction").agg(F.count(F.lit(1)).alias("n"), *right)


def confidence_by_score(by_score: DataFrame, outcomes: dict[str, str]) -> DataFrame:
    """A table from model score to measured confidence: (score, prediction and one column
    per entry of ``outcomes``, which maps new columns to counts of ``by_score``).

    The chance of high demand is fitted as a function of the score that never falls, so
    that scores with few rows borrow from their neighbours. ``by_score`` must hold rows.
    """
    high = F.col("prediction") == 1
    curve = by_score
    for name, count in outcomes.items():
        share = F.col(count) / F.col("n")
        curve = curve.withColumn("_share", F.when(high, share).otherwise(1 - share))
        fitted = IsotonicRegression(featuresCol="score", labelCol="_share", weightCol="n", predictionCol="_high").fit(curve)
        curve = fitted.transform(curve).withColumn(name, F.when(high, F.col("_high")).otherwise(1 - F.col("_high"))).drop("_share", "_high")
    return curve.select("score", "prediction", *outcomes)


def confidence_at(curve: DataFrame, name: str, score: Column) -> Column:
    """Column ``name`` of a table of ``confidence_by_score`` at the measured score nearest to ``score``
    from below, or at the lowest one; NULL for an empty table."""
    steps = [(r["score"], r[name]) for r in curve.select("score", name).orderBy("score").collect()]
    found = F.lit(steps[0][1] if steps else None).cast("double")
    kept = [(at, value) for i, (at, value) in enumerate(steps) if i and value != steps[i - 1][1]]
    if kept:
        table = F.array(*[F.struct(F.lit(at).alias("at"), F.lit(value).alias("value")) for at, value in kept])
        found = F.coalesce(F.try_element_at(F.filter(table, lambda s: s["at"] <= score), F.lit(-1))["value"], found)
    return found
