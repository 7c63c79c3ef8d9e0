"""Order features: the typed feature view over the Parquet extracts,
point-in-time retrieval, online materialization and bulk lookup.

An entity's history is short (one row per extract it appears in), so every
operator here is an equi-join or aggregate keyed by the entity, with no range
join across entities.  Requests without an entity key never enter a join:
they would all hash to one task and can never match.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeatureView:
    """A named set of typed features of one entity, read from a source with an
    event-time and a created-time column, valid for ``ttl`` after the event."""

    name: str
    entity: str
    event_time: str
    created_time: str
    features: dict[str, str] = field(default_factory=dict)
    ttl: str = "1 day"

    @property
    def ttl_interval(self):
        return F.expr(f"INTERVAL {self.ttl}")


@dataclass(frozen=True)
class FeatureSource:
    """Parquet feature rows with a named event-time column. With a created-time
    column, the row created last stands for its entity and event time."""

    path: str
    timestamp_field: str
    created_field: str | None = None

    def read(self, spark, entity: str) -> DataFrame:
        rows = spark.read.parquet(self.path)
        if self.created_field is None:
            return rows
        newest = F.max_by(F.struct("*"), self.created_field).alias("_row")
        return rows.groupBy(entity, self.timestamp_field).agg(newest).select("_row.*")


ORDER_FEATURES = FeatureView(
    name="order_features", entity="order_id", event_time="order_timestamp", created_time="_loaded_at",
    features={"product_id": "int", "quantity": "int", "total_amount": "float"}, ttl="1 day")


def feature_rows(view: FeatureView, source: DataFrame) -> DataFrame:
    """The view's rows: exact repeats once, rows without event time dropped,
    features cast to their declared types (an out-of-range value raises).
    The view's time-to-live is stored in the event-time column's metadata."""
    rows = (source.dropDuplicates([view.entity, view.created_time])
            .where(F.col(view.event_time).isNotNull()))
    return rows.select(
        F.col(view.entity),
        F.col(view.event_time).alias("event_timestamp", metadata={"feature_view": view.name, "ttl": view.ttl}),
        F.col(view.created_time).alias("created_timestamp"),
        *[F.col(name).cast(kind).alias(name) for name, kind in view.features.items()])


def _feature_struct(view: FeatureView) -> F.Column:
    return F.struct(*[F.col(n) for n in view.features])


def historical_features(view: FeatureView, requests: DataFrame, rows: DataFrame,
                        request_time: str = "event_timestamp") -> DataFrame:
    """Point-in-time retrieval: for every request row (entity, t), the newest
    feature row with event time in [t - ttl, t] (ties: newest created time).

    Repeated requests are collapsed to one (entity, t) with a multiplicity
    and expanded back at the end, so every request row gets exactly one
    answer without a generated row id.  Unmatched requests keep NULLs.
    """
    key = view.entity
    names = list(view.features)
    wanted = (requests.groupBy(key, request_time).agg(F.count(F.lit(1)).alias("_n")))
    keyed = wanted.where(F.col(key).isNotNull())
    r = keyed.alias("r")
    f = rows.alias("f")
    t = F.col(f"r.{request_time}")
    cond = ((F.col(f"r.{key}") == F.col(f"f.{key}"))
            & (F.col("f.event_timestamp") <= t)
            & (F.col("f.event_timestamp") >= t - view.ttl_interval))
    matched = r.join(f, cond, "left")
    best = F.max_by(F.struct(*[F.col(f"f.{n}").alias(n) for n in names]),
                    F.struct(F.col("f.event_timestamp"), F.col("f.created_timestamp")))
    answered = (matched.groupBy(F.col(f"r.{key}").alias(key), t.alias(request_time), F.col("r._n").alias("_n"))
                .agg(best.alias("_best")))
    answered = answered.select(key, request_time, "_n", *[F.col(f"_best.{n}").alias(n) for n in names])
    unkeyed = wanted.where(F.col(key).isNull()).select(
        key, request_time, "_n", *[F.lit(None).cast(view.features[n]).alias(n) for n in names])
    both = answered.unionByName(unkeyed)
    return (both.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
            .select(key, request_time, *names))


def latest_features(view: FeatureView, rows: DataFrame, start: dt.datetime | None = None,
                    end: dt.datetime | None = None) -> DataFrame:
    """Per entity, the newest row with start <= event time < end (ties: newest
    created time): the content of the online table for that range."""
    if start is not None:
        rows = rows.where(F.col("event_timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.where(F.col("event_timestamp") < F.lit(end).cast("timestamp"))
    cols = ["event_timestamp", "created_timestamp"] + list(view.features)
    return (rows.groupBy(view.entity)
            .agg(F.max_by(F.struct(*cols), F.struct("event_timestamp", "created_timestamp")).alias("_r"))
            .select(view.entity, *[F.col(f"_r.{c}").alias(c) for c in cols]))


def lookup_features(view: FeatureView, requests: DataFrame, online: DataFrame,
                    extra: list[str] | None = None) -> DataFrame:
    """Current online features for every request row, NULL for unknown or
    NULL keys.  Point reads become one bulk join; NULL keys bypass it."""
    key = view.entity
    names = list(view.features)
    carried = [key] + list(extra or [])
    keyed = requests.where(F.col(key).isNotNull()).select(*carried)
    found = keyed.join(online.select(key, *names), key, "left").select(*carried, *names)
    missing = requests.where(F.col(key).isNull()).select(
        *carried, *[F.lit(None).cast(view.features[n]).alias(n) for n in names])
    return found.unionByName(missing)
