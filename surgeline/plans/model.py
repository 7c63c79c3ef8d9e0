"""Jobs that train, select and serve the demand model.

The statistics come from a bounded replay of the change topic.  Training
records each run in a run store (Parquet records plus saved models) below
the session's checkpoint folder unless a store path is given; serving jobs
pick the latest finished run of the store and load its model once.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline import session
from surgeline.operators import confidence, runs
from surgeline.operators import model as m
from surgeline.plans import changes
from surgeline.session import cut_lineage, job
from surgeline.sources import tables
from surgeline.sources.sinks import read_materialized

EXPERIMENT = "demand_pricing_model"
STATS_KEY = ["product_id", "window_start"]


@job
def demand_features(spark: SparkSession, tables_dir: str, stats: DataFrame | None = None) -> DataFrame:
    """Model features of the statistics. Without ``stats``, such as a table read from a
    database, they are computed from the topic."""
    return m.demand_features(changes.window_stats(spark, tables_dir) if stats is None else stats)


@job
def demand_labels(spark: SparkSession, tables_dir: str, threshold: float = 10.0,
                  stats: DataFrame | None = None) -> DataFrame:
    return m.label_high_demand(demand_features(spark, tables_dir, stats), threshold)


@job
def training_frame(spark: SparkSession, tables_dir: str, stats: DataFrame | None = None) -> DataFrame:
    """Labeled statistics; rows with NULL average are set aside."""
    return demand_labels(spark, tables_dir, stats=stats).where(F.col("avg_quantity").isNotNull())


@job
def demand_split(spark: SparkSession, tables_dir: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    keys = cut_lineage(training_frame(spark, tables_dir).select(*STATS_KEY))
    flagged = m.split_flags(keys, STATS_KEY, test_fraction, seed)
    return flagged.select(*STATS_KEY, "is_test")


@dataclass
class TrainingResult:
    run_id: str
    n_train: int
    n_test: int
    accuracy: float
    model: PipelineModel


def train_and_log(spark: SparkSession, labeled: DataFrame, store: runs.RunStore, n_estimators: int = 10,
                  max_depth: int = 3, seed: int = 42, test_fraction: float = 0.2) -> TrainingResult | None:
    """Split, fit, evaluate and record one run.  Returns None, training
    nothing, when there are no labeled rows.  The run turns FINISHED only
    after its model is saved."""
    labeled = cut_lineage(labeled)
    n = labeled.count()
    if n == 0:
        return None
    flagged = cut_lineage(m.split_flags(labeled, STATS_KEY, test_fraction, seed, n=n))
    train = flagged.where(~F.col("is_test"))
    test = flagged.where(F.col("is_test"))
    run = store.start_run(EXPERIMENT, "gbt_demand_predictor", {"n_estimators": n_estimators, "max_depth": max_depth})
    try:
        model = m.train_demand_model(train, n_estimators, max_depth, seed)
        acc = m.accuracy(m.predict_demand(model, test.select(*m.FEATURES, m.LABEL)))
        n_test = m.test_size(n, test_fraction)
        n_train = n - n_test
        store.finish_run(run, {"accuracy": acc}, model)
    except Exception:
        store.fail_run(run)
        raise
    return TrainingResult(run["run_id"], n_train, n_test, acc, model)


def default_store_path(spark: SparkSession, tables_dir: str) -> str:
    """The run store of one folder of tables, kept below the checkpoint root:
    training appends runs there and serving jobs load the latest finished run."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{session.checkpoint_root(spark)}/surgeline/run_stores/{digest}"


def run_store(spark: SparkSession, store_path: str | None, tables_dir: str | None = None) -> runs.RunStore:
    if store_path is None:
        store_path = default_store_path(spark, tables_dir) if tables_dir else session.scratch_path(spark, "run_store")
    return runs.RunStore(spark, store_path)


@job
def demand_model_training(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                          stats: DataFrame | None = None) -> DataFrame:
    """Train on the labeled statistics and return the run's record as one row
    (no row when there was nothing to train on)."""
    result = train_and_log(spark, training_frame(spark, tables_dir, stats), run_store(spark, store_path, tables_dir))
    schema = ("experiment string, run_id string, n_train bigint, n_test bigint, accuracy double, "
              "n_estimators int, max_depth int")
    if result is None:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(
        [(EXPERIMENT, result.run_id, result.n_train, result.n_test, result.accuracy, 10, 3)], schema)


@job
def serving_run(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> tuple[runs.RunStore, str]:
    """The run store and the id of its latest finished run, training a model first
    when the store holds none."""
    store = run_store(spark, store_path, tables_dir)
    try:
        chosen = runs.latest_run(store.runs(), EXPERIMENT, finished_only=True).first()
    except runs.NoRunError:
        if train_and_log(spark, training_frame(spark, tables_dir), store) is None:
            raise
        chosen = runs.latest_run(store.runs(), EXPERIMENT, finished_only=True).first()
    return store, chosen["run_id"]


@job
def serving_model(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> PipelineModel:
    """The model of the latest finished run."""
    store, run_id = serving_run(spark, tables_dir, store_path)
    return store.load_model(run_id)


@job
def demand_model_scoring(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Every statistics row with an average, scored by the serving model."""
    model = serving_model(spark, tables_dir, store_path)
    rows = demand_features(spark, tables_dir).where(F.col("avg_quantity").isNotNull())
    return m.predict_demand(model, rows)


@job
def price_recommendation_batch(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                               rejects_path: str | None = None, measured: bool = False) -> DataFrame:
    """Score one row per distinct request id and turn predictions into price
    multipliers; unscorable requests go to a reject table with a reason.

    With ``measured``, ``measured_confidence`` tells how often predictions of such a
    score were right, as ``pricing.measured_prediction_confidence`` saved it for the
    serving model; the constant ``confidence`` stays.
    """
    store, run_id = serving_run(spark, tables_dir, store_path)
    model = store.load_model(run_id)
    requests = (tables.read_table(spark, tables_dir, "demand_requests")
                .dropDuplicates(["request_id"]).select("request_id", "avg_quantity", "hour_of_day"))
    valid, rejected = m.split_requests(requests)
    rejected.write.mode("errorifexists").parquet(rejects_path or session.scratch_path(spark, "rejected_requests"))
    if not measured:
        return m.recommend_price(m.predict_demand(model, valid))
    curve = read_materialized(spark, store.confidence_path(run_id))
    share = confidence.confidence_at(curve, "measured_confidence", F.col("score"))
    return m.recommend_price(m.predict_demand(model, valid, with_score=True).withColumn("measured_confidence", share).drop("score"))


@job
def recommended_product_prices(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Per product, its latest window with an average, scored, and the base
    price times the multiplier rounded half up to cents."""
    model = serving_model(spark, tables_dir, store_path)
    stats = demand_features(spark, tables_dir).where(F.col("avg_quantity").isNotNull())
    latest = (stats.groupBy("product_id")
              .agg(F.max_by(F.struct("window_start", "avg_quantity", "hour_of_day"), "window_start").alias("_r"))
              .select("product_id", "_r.*"))
    products = tables.read_table(spark, tables_dir, "products").select("product_id", "base_price")
    priced = m.recommend_price(m.predict_demand(model, latest.join(products, "product_id", "inner")))
    price = (F.col("base_price") * F.col("recommended_price_multiplier").cast("decimal(3,1)")).cast("decimal(12,2)")
    return priced.select("product_id", "window_start", "avg_quantity", "high_demand", "base_price",
                         price.alias("recommended_price"))


@job
def latest_run(spark: SparkSession, tables_dir: str, experiment: str = EXPERIMENT) -> DataFrame:
    chosen = runs.latest_run(tables.read_table(spark, tables_dir, "model_runs"), experiment)
    return chosen.select("run_id", "status", "start_time", "model_path")


@job
def latest_finished_run(spark: SparkSession, tables_dir: str, experiment: str = EXPERIMENT) -> DataFrame:
    chosen = runs.latest_run(tables.read_table(spark, tables_dir, "model_runs"), experiment, finished_only=True)
    return chosen.select("run_id", "start_time", "model_path")


@job
def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.run_summary(tables.read_table(spark, tables_dir, "model_runs"),
                            tables.read_table(spark, tables_dir, "run_params"),
                            tables.read_table(spark, tables_dir, "run_metrics"))


@job
def high_demand_windows_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and UTC day: statistics windows, high-demand windows and their share."""
    labeled = demand_labels(spark, tables_dir)
    return (labeled.groupBy("product_id", F.to_date("window_start").alias("window_date"))
            .agg(F.count(F.lit(1)).alias("n_windows"), F.sum("high_demand").cast("bigint").alias("n_high"))
            .withColumn("high_share", F.col("n_high") / F.col("n_windows")))
