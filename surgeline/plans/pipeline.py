"""The whole pricing run in order on one set of inputs: snapshot the orders
table, compute statistics from the change topic, train and record a model,
select the latest finished run, score pricing requests and check drift."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline import session
from surgeline.operators import drift, model as m, runs
from surgeline.plans import changes, model as model_jobs, snapshots
from surgeline.plans import drift as drift_jobs
from surgeline.session import job
from surgeline.sources import tables

log = logging.getLogger(__name__)


@job
def end_to_end_pricing_run(spark: SparkSession, tables_dir: str, work_path: str | None = None) -> DataFrame:
    """Run every stage and return one row per stage: what it wrote and a short
    result.  Outputs live below ``work_path`` (by default a new folder below
    the session's checkpoint folder)."""
    root = work_path or session.scratch_path(spark, "pricing_run")
    report = []

    bronze = snapshots.bronze_order_snapshot(spark, tables_dir, f"{root}/bronze_orders")
    report.append(("snapshot", bronze.count(), "orders staged with one load time"))

    stats = changes.product_window_stats_replay(spark, tables_dir, f"{root}/product_stats")
    n_stats = stats.count()
    report.append(("statistics", n_stats, "product windows from the change topic"))

    store = runs.RunStore(spark, f"{root}/run_store")
    labeled = m.label_high_demand(m.demand_features(stats)).where(F.col("avg_quantity").isNotNull())
    result = model_jobs.train_and_log(spark, labeled, store)
    if result is None:
        report.append(("training", 0, "no statistics; nothing trained"))
        return spark.createDataFrame(report, "stage string, rows bigint, detail string")
    report.append(("training", result.n_train, f"held-out accuracy {result.accuracy:.4f}"))

    chosen = runs.latest_run(store.runs(), model_jobs.EXPERIMENT, finished_only=True).first()
    model = store.load_model(chosen["run_id"])
    report.append(("model_selection", 1, f"run {chosen['run_id']}"))

    requests = (tables.read_table(spark, tables_dir, "demand_requests")
                .dropDuplicates(["request_id"]).select("request_id", "avg_quantity", "hour_of_day"))
    valid, rejected = m.split_requests(requests)
    rejected.write.mode("errorifexists").parquet(f"{root}/rejected_requests")
    m.recommend_price(m.predict_demand(model, valid)).write.mode("errorifexists").parquet(f"{root}/price_recommendations")
    report.append(("scoring", spark.read.parquet(f"{root}/price_recommendations").count(), "priced requests"))

    baseline = tables.read_table(spark, tables_dir, "drift_baseline")
    current = m.demand_features(stats).select("avg_quantity", "hour_of_day")
    results = drift_jobs.column_results(baseline, current)
    _, n_drifted, _, verdict = drift.dataset_drift(results)
    drift_jobs.histogram_frame(baseline, current).write.mode("errorifexists").parquet(f"{root}/drift_histograms")
    report.append(("drift", n_drifted, f"dataset drift {verdict}"))
    return spark.createDataFrame(report, "stage string, rows bigint, detail string")
