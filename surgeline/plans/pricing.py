"""Jobs that look back at the demand model: which prices it recommended, what past
orders would have earned at them, how often it was right and how well it foresees demand."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.operators import confidence, demand
from surgeline.operators import model as m
from surgeline.operators.asof import newest_before
from surgeline.plans import changes
from surgeline.plans.model import STATS_KEY, run_store, serving_model, serving_run
from surgeline.session import cut_lineage, job
from surgeline.sources import tables
from surgeline.sources.sinks import materialize

BACKTEST = "demand_forecast_backtest"
BACKTEST_START = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
WEEK = dt.timedelta(days=7)


def multiplier(high: Column) -> Column:
    """The exact price multiplier for high and for usual demand."""
    return F.when(high, F.lit(m.HIGH[2])).otherwise(F.lit(m.LOW[2])).cast("decimal(3,1)")


def known_windows(stats: DataFrame) -> DataFrame:
    """Statistics rows with an average, and the hour of day that the model needs."""
    return (stats.where(F.col("avg_quantity").isNotNull())
            .select("product_id", "window_start", "window_end", "avg_quantity",
                    F.hour("window_start").cast("int").alias("hour_of_day")))


@job
def scored_windows(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Every statistics row with an average and the serving model's prediction."""
    model = serving_model(spark, tables_dir, store_path)
    return m.predict_demand(model, known_windows(changes.window_stats(spark, tables_dir)))


@job
def recommended_price_history(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Per product and day, how many windows were priced up and the price range,
    to audit how often the multiplier applied."""
    daily = (scored_windows(spark, tables_dir, store_path)
             .groupBy("product_id", F.to_date("window_start").alias("price_date"))
             .agg(F.count(F.lit(1)).alias("n_windows"), F.sum("prediction").cast("bigint").alias("n_priced_up")))
    products = tables.read_table(spark, tables_dir, "products").select("product_id", "base_price")
    raised = F.when(F.col("n_priced_up") > 0, (F.col("base_price") * multiplier(F.lit(True))).cast("decimal(12,2)"))
    usual = F.when(F.col("n_priced_up") < F.col("n_windows"), F.col("base_price").cast("decimal(12,2)"))
    return daily.join(products, "product_id").select(
        "product_id", "price_date", "n_windows", "n_priced_up", "base_price",
        F.least(raised, usual).alias("min_price"), F.greatest(raised, usual).alias("max_price"))


@job
def repricing_revenue_backtest(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Each product's daily revenue as it was, and at the prices recommended when
    each order was placed. Quantities stay as sold."""
    windows = cut_lineage(scored_windows(spark, tables_dir, store_path).select("product_id", "window_end", "prediction"))
    orders = (demand.dated_orders(tables.read_table(spark, tables_dir, "shop_orders"))
              .select("product_id", "order_timestamp", "total_amount"))
    priced = newest_before(orders, windows, "product_id", "order_timestamp", "window_end")
    up = F.coalesce(F.col("newest.prediction") == 1, F.lit(False))
    return (priced.groupBy("product_id", F.to_date("order_timestamp").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
                 F.count_if(up).alias("n_priced_up"),
                 F.sum(F.col("total_amount") * multiplier(up)).cast("decimal(22,3)").alias("repriced_revenue")))


def next_window_labels(windows: DataFrame, threshold: float = 10.0) -> DataFrame:
    """``windows`` labelled 1 where the product's next window has high demand; a
    window without a successor in the statistics is labelled 0."""
    following = windows.select("product_id", F.col("window_start").alias("window_end"), F.col("avg_quantity").alias("_next"))
    return (windows.join(following, ["product_id", "window_end"], "left")
            .withColumn(m.LABEL, m.high_demand(F.col("_next"), threshold)).drop("_next"))


@job
def demand_forecast_backtest(spark: SparkSession, tables_dir: str, stats_path: str | None = None,
                             store_path: str | None = None, start: dt.datetime = BACKTEST_START) -> DataFrame:
    """Week by week, how well a model of all earlier windows foresees whether a
    product's next window will have high demand.

    ``stats_path`` names a saved statistics table to use in place of the topic. Each
    week's model is recorded as a run. ``auc`` is NULL where the rows to learn from
    or to predict hold only one label.
    """
    stats = spark.read.parquet(stats_path) if stats_path else changes.window_stats(spark, tables_dir)
    rows = cut_lineage(next_window_labels(cut_lineage(known_windows(stats))))
    store = run_store(spark, store_path, tables_dir)
    last = rows.agg(F.unix_micros(F.max("window_start"))).first()[0]
    results, week = [], start + WEEK
    while last is not None and week.timestamp() * 1e6 <= last:
        train = rows.where(F.col("window_end") < F.lit(week))
        test = rows.where((F.col("window_start") >= F.lit(week)) & (F.col("window_start") < F.lit(week + WEEK)))
        (n_train, high_train), (n_test, high_test) = (
            df.agg(F.count(F.lit(1)), F.count_if(F.col(m.LABEL) == 1)).first() for df in (train, test))
        if n_test:
            auc = None
            if 0 < high_train < n_train and 0 < high_test < n_test:
                auc = _record_week(store, week, train, test)
            results.append((week, n_train, n_test, high_test, auc))
        week += WEEK
    return spark.createDataFrame(results, "week_start timestamp, n_train bigint, n_test bigint, n_high bigint, auc double")


def _record_week(store, week: dt.datetime, train: DataFrame, test: DataFrame) -> float:
    run = store.start_run(BACKTEST, f"week of {week:%Y-%m-%d}", {"n_estimators": 10, "max_depth": 3})
    try:
        model = m.train_demand_model(train)
        scored = model.transform(test.withColumn(m.LABEL, F.col(m.LABEL).cast("double")))
        auc = BinaryClassificationEvaluator(labelCol=m.LABEL, numBins=0).evaluate(scored)
        store.finish_run(run, {"auc": auc}, model)
    except Exception:
        store.fail_run(run)
        raise
    return auc


CONFIDENCE_SCHEMA = ("high_demand boolean, confidence double, n_test bigint, n_right bigint, measured_confidence double, "
                     "n_right_next bigint, next_confidence double")


@job
def measured_prediction_confidence(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                                   stats: DataFrame | None = None) -> DataFrame:
    """How often each predicted class is right on held-out windows, beside the constant
    confidence of the pricing rule: for the window itself and for the product's next one.

    Also saves a table from model score to measured confidence with the serving
    model's run, which ``model.price_recommendation_batch`` can read. Without
    statistics there are no rows and nothing is saved.
    """
    windows = cut_lineage(known_windows(changes.window_stats(spark, tables_dir) if stats is None else stats))
    if windows.isEmpty():
        return spark.createDataFrame([], CONFIDENCE_SCHEMA)
    store, run_id = serving_run(spark, tables_dir, store_path)
    held_out = m.split_flags(next_window_labels(windows).withColumnRenamed(m.LABEL, "next_high"), STATS_KEY).where("is_test")
    predictions = m.predict_demand(store.load_model(run_id), m.label_high_demand(held_out), with_score=True)
    by_score = cut_lineage(confidence.outcomes_by_score(predictions, {"n_right": m.LABEL, "n_right_next": "next_high"}))
    curve = confidence.confidence_by_score(by_score, {"measured_confidence": "n_right", "next_confidence": "n_right_next"})
    materialize(curve, store.confidence_path(run_id))
    high = F.col("prediction") == 1
    return (by_score.groupBy(high.alias("high_demand"), F.when(high, m.HIGH[1]).otherwise(m.LOW[1]).alias("confidence"))
            .agg(F.sum("n").alias("n_test"), F.sum("n_right").alias("n_right"), F.sum("n_right_next").alias("n_right_next"))
            .select("high_demand", "confidence", "n_test", "n_right", (F.col("n_right") / F.col("n_test")).alias("measured_confidence"),
                    "n_right_next", (F.col("n_right_next") / F.col("n_test")).alias("next_confidence")))
