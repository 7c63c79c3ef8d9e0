"""Training-run records: a run store on Parquet, run selection and summaries."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline import fs, schemas


class NoRunError(LookupError):
    """No run matches the experiment (and status) asked for."""


class RunStore:
    """Runs of experiments kept as an append-only Parquet log of run records
    plus a folder of saved models.  The newest record of a run is its state."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def records_path(self) -> str:
        return f"{self.path}/runs"

    def model_path(self, run_id: str) -> str:
        return f"{self.path}/models/{run_id}"

    def confidence_path(self, run_id: str) -> str:
        """Where the measured confidence of a run's model is kept."""
        return f"{self.path}/confidence/{run_id}"

    def _append(self, record: dict) -> None:
        record = {**record, "recorded_at": dt.datetime.now(dt.timezone.utc)}
        self.spark.createDataFrame([record], schemas.RUNS).coalesce(1).write.mode("append").parquet(
            self.records_path)

    def start_run(self, experiment: str, run_name: str | None, params: dict[str, object]) -> dict:
        run = {"experiment": experiment, "run_id": uuid.uuid4().hex, "run_name": run_name,
               "start_time": dt.datetime.now(dt.timezone.utc), "params": {k: str(v) for k, v in params.items()}}
        self._append({**run, "status": "RUNNING", "end_time": None, "metrics": {}, "model_path": None})
        return run

    def finish_run(self, run: dict, metrics: dict[str, float], model: PipelineModel) -> str:
        """Save the model first, then record the run as FINISHED with its path."""
        path = self.model_path(run["run_id"])
        model.write().overwrite().save(path)
        self._append({**run, "status": "FINISHED", "end_time": dt.datetime.now(dt.timezone.utc),
                      "metrics": {k: float(v) for k, v in metrics.items()}, "model_path": path})
        return path

    def fail_run(self, run: dict) -> None:
        self._append({**run, "status": "FAILED", "end_time": dt.datetime.now(dt.timezone.utc), "metrics": {},
                      "model_path": None})

    def runs(self) -> DataFrame:
        """Current state of every run: its newest record."""
        if not fs.exists(self.spark, self.records_path):
            return self.spark.createDataFrame([], schemas.RUNS)
        records = self.spark.read.schema(schemas.RUNS).parquet(self.records_path)
        return (records.groupBy("run_id")
                .agg(F.max_by(F.struct(*[c for c in records.columns if c != "run_id"]), "recorded_at").alias("_r"))
                .select("run_id", "_r.*"))

    def load_model(self, run_id: str) -> PipelineModel:
        return PipelineModel.load(self.model_path(run_id))


def latest_run(runs: DataFrame, experiment: str, finished_only: bool = False) -> DataFrame:
    """The run of ``experiment`` (matched exactly) with the greatest start time,
    ties broken by the smallest run id.  With ``finished_only`` only FINISHED
    runs with a saved model count.  Raises ``NoRunError`` when none matches."""
    chosen = runs.where(F.col("experiment") == F.lit(experiment))
    if finished_only:
        chosen = chosen.where((F.col("status") == "FINISHED") & F.col("model_path").isNotNull())
    top = chosen.orderBy(F.desc("start_time"), F.asc("run_id")).limit(1)
    if not top.take(1):
        raise NoRunError(f"no {'finished ' if finished_only else ''}run of experiment {experiment!r}")
    return top


def run_summary(runs: DataFrame, params: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row per run: status, integer parameters n_estimators and max_depth
    (blanks trimmed, NULL when missing or not an integer) and the accuracy of
    the last logged step (ties: latest logged_at; NaN kept)."""
    p = (params.dropDuplicates(["run_id", "key"])
         .where(F.col("key").isin("n_estimators", "max_depth"))
         .groupBy("run_id")
         .agg(F.max(F.when(F.col("key") == "n_estimators", F.trim("value").try_cast("int"))).alias("n_estimators"),
              F.max(F.when(F.col("key") == "max_depth", F.trim("value").try_cast("int"))).alias("max_depth")))
    m = (metrics.where(F.col("key") == "accuracy").groupBy("run_id")
         .agg(F.max_by("value", F.struct("step", "logged_at")).alias("accuracy")))
    return (runs.select("run_id", "experiment", "status", "start_time")
            .join(p, "run_id", "left").join(m, "run_id", "left"))
