"""Demand model: features and labels from the statistics, a reproducible
split, boosted-tree training, scoring and the pricing rule.

Training and scoring use MLlib, so rows stay on executors; only the split's
bucket counts and the fitted trees reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["avg_quantity", "hour_of_day"]
LABEL = "high_demand"
HIGH = (True, 0.95, 1.2)
LOW = (False, 0.80, 1.0)


def demand_features(stats: DataFrame) -> DataFrame:
    """Product, window start, average quantity and the UTC hour of the window."""
    return stats.select("product_id", "window_start", "avg_quantity",
                        F.hour("window_start").cast("int").alias("hour_of_day"))


def high_demand(value: Column, threshold: float = 10.0) -> Column:
    """1 when ``value`` is strictly above ``threshold``; NULL and NaN give 0."""
    return F.when(value.isNotNull() & ~F.isnan(value) & (value > F.lit(threshold)), 1).otherwise(0)


def label_high_demand(df: DataFrame, threshold: float = 10.0, column: str = "avg_quantity") -> DataFrame:
    return df.withColumn(LABEL, high_demand(F.col(column), threshold).cast("int"))


def test_size(n: int, test_fraction: float = 0.2) -> int:
    """Rows held out of ``n``: ``ceil(test_fraction * n)``."""
    return math.ceil(test_fraction * n - 1e-9)


def split_flags(df: DataFrame, keys: list[str], test_fraction: float = 0.2, seed: int = 42,
                bucket_bits: int = 16, n: int | None = None) -> DataFrame:
    """Add ``is_test``: exactly ``ceil(test_fraction * n)`` rows, chosen by a
    seeded hash of the key, so the choice depends on the key and the seed
    only, never on partitioning or cluster size.

    Rows are ordered by (hash, key), and the leading ``bucket_bits`` bits of the
    hash are their bucket, so the order is the same for any number of buckets.
    Bucket counts locate the cut; only that one bucket is ranked exactly.  ``n``
    is the row count when the caller knows it already.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    n = df.count() if n is None else n
    k = test_size(n, test_fraction)
    hashed = df.withColumn("_h", h).withColumn("_b", F.shiftright("_h", 64 - bucket_bits))
    if k <= 0:
        return hashed.withColumn("is_test", F.lit(False)).drop("_h", "_b")
    counts = sorted((r["_b"], r["count"]) for r in hashed.groupBy("_b").count().collect())
    before, cut = 0, None
    for bucket, count in counts:
        if before + count >= k:
            cut = bucket
            break
        before += count
    need = k - before
    order = [F.col("_h")] + [F.col(c) for c in keys]
    w = Window.partitionBy("_b").orderBy(*order)
    edge = (hashed.where(F.col("_b") == cut).select("_b", "_h", *keys)
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == need).first())
    edge_struct = F.struct(F.lit(edge["_h"]).alias("_h"), *[F.lit(edge[c]).alias(c) for c in keys])
    row_struct = F.struct(F.col("_h"), *[F.col(c) for c in keys])
    is_test = (F.col("_b") < cut) | ((F.col("_b") == cut) & (row_struct <= edge_struct))
    return hashed.withColumn("is_test", is_test).drop("_h", "_b")


def demand_pipeline(n_estimators: int = 10, max_depth: int = 3, seed: int = 42, step_size: float = 0.3,
                    max_bins: int = 512) -> Pipeline:
    """Assemble the two features and fit boosted trees on the 0/1 label.
    ``max_bins`` high enough that integer averages keep their own bins, so
    the learned cut sits between neighbouring values."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="error")
    gbt = GBTClassifier(labelCol=LABEL, featuresCol="features", maxIter=n_estimators, maxDepth=max_depth,
                        stepSize=step_size, seed=seed, maxBins=max_bins)
    return Pipeline(stages=[assembler, gbt])


def train_demand_model(train: DataFrame, n_estimators: int = 10, max_depth: int = 3, seed: int = 42,
                       max_bins: int = 512) -> PipelineModel:
    rows = train.select(*FEATURES, F.col(LABEL).cast("double").alias(LABEL))
    return demand_pipeline(n_estimators, max_depth, seed, max_bins=max_bins).fit(rows)


def predict_demand(model: PipelineModel, df: DataFrame, with_score: bool = False) -> DataFrame:
    """Score rows holding the two features; adds ``prediction`` as 0/1 int and, if
    asked for, the model's ``score`` for high demand, from 0 to 1."""
    scored = model.transform(df)
    score = [vector_to_array("probability")[1].alias("score")] if with_score else []
    return scored.select(*df.columns, F.col("prediction").cast("int").alias("prediction"), *score)


def accuracy(predictions: DataFrame, label: str = LABEL) -> float:
    """Share of rows predicted correctly; NaN for no rows."""
    row = predictions.agg(F.avg((F.col(label) == F.col("prediction")).cast("double")).alias("a")).first()
    return float("nan") if row["a"] is None else float(row["a"])


def recommend_price(predictions: DataFrame) -> DataFrame:
    """High demand gives (true, 0.95, 1.2), otherwise (false, 0.80, 1.0).
    The confidence is a constant of the rule, not a probability."""
    hi = F.col("prediction") == 1
    return predictions.select(
        *[c for c in predictions.columns if c != "prediction"],
        F.when(hi, F.lit(HIGH[0])).otherwise(F.lit(LOW[0])).alias("high_demand"),
        F.when(hi, F.lit(HIGH[1])).otherwise(F.lit(LOW[1])).alias("confidence"),
        F.when(hi, F.lit(HIGH[2])).otherwise(F.lit(LOW[2])).alias("recommended_price_multiplier"))


def request_problem(avg_col: str = "avg_quantity", hour_col: str = "hour_of_day") -> Column:
    """Why a scoring request cannot be scored, or NULL when it can."""
    a, h = F.col(avg_col), F.col(hour_col)
    return (F.when(a.isNull(), F.lit("avg_quantity is null"))
            .when(F.isnan(a), F.lit("avg_quantity is NaN"))
            .when(a.isin(float("inf"), float("-inf")), F.lit("avg_quantity is infinite"))
            .when(h.isNull(), F.lit("hour_of_day is null"))
            .when((h < 0) | (h > 23), F.lit("hour_of_day outside 0-23")))


def split_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) scoring requests; rejected rows carry a ``reason``."""
    tagged = requests.withColumn("reason", request_problem())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())
