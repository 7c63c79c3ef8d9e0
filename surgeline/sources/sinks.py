"""Keyed tables and replaced snapshots on Parquet.

``KeyedTable`` gives insert-or-replace by key on plain Parquet: a merge
touches only the partitions that the incoming rows fall in, stages the merged
rows first and then swaps those partitions in with dynamic partition
overwrite, so the job never overwrites a path it is reading.  ``materialize``
writes a whole snapshot as a new version and switches a pointer to it, and
``publish_bucketed`` does so in buckets by key, which joins read without a shuffle.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from surgeline import fs, session


class DuplicateKeyError(ValueError):
    """A batch for a keyed table holds two rows with one key."""


class KeyedTable:
    """A Parquet table with a declared key.

    ``partition_by`` names columns derived from the key (for example the
    window date of a window start) that bound how much of the table one
    merge rewrites; they must be functions of the key, so that a key always
    lands in the same partition.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str],
                 partition_by: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.marker = f"{self.path}.keyed.json"  # beside the table, which an overwrite may empty
        self.keys = list(keys)
        self.partition_by = list(partition_by or [])

    def exists(self) -> bool:
        return fs.exists(self.spark, self.marker)

    def read(self) -> DataFrame | None:
        """The table, or None before its first batch. The marker holds the schema,
        so a table whose batches were all empty can be read too."""
        if not self.exists():
            return None
        marker = json.loads(fs.read_text(self.spark, self.marker))
        return self.spark.read.schema(StructType.fromJson(marker["schema"])).parquet(self.path)

    def read_touched(self, rows: DataFrame) -> DataFrame | None:
        """The stored rows of all partitions that ``rows`` fall in."""
        old = self.read()
        if old is None:
            return None
        for column in self.partition_by:
            touched = [r[0] for r in rows.select(column).distinct().collect()]
            known = F.col(column).isin([v for v in touched if v is not None])
            old = old.where(known | F.col(column).isNull() if None in touched else known)
        return old

    def accumulate(self, updates: DataFrame, batch_id: int, values: dict[str, str]) -> DataFrame:
        """Combine ``updates`` with the stored values of their keys; return the rows of these keys.

        ``values`` names the aggregate that combines each value column, such as
        ``sum``. Every row keeps the values from before its latest batch, so a batch
        that is applied again after a failure counts once.
        """
        columns = [*self.keys, *self.partition_by]
        updates = session.cut_lineage(updates.select(*columns, *values))
        rows, old = updates.withColumn("_old", F.lit(False)), self.read_touched(updates)
        if old is not None:
            prior = [F.when(F.col("batch") == batch_id, F.col(f"before_{v}")).otherwise(F.col(v)).alias(v) for v in values]
            stored = old.join(updates.select(*self.keys).distinct(), self.keys, "left_semi")
            rows = rows.unionByName(stored.select(*columns, *prior, F.lit(True).alias("_old")))
        out = session.cut_lineage(rows.groupBy(*columns).agg(
            *[F.expr(f"{how}({v})").alias(v) for v, how in values.items()],
            *[F.expr(f"{how}(case when _old then {v} end)").alias(f"before_{v}") for v, how in values.items()],
        ).withColumn("batch", F.lit(batch_id).cast("long")))
        self.merge(out, check_unique=False)
        return out.select(*columns, *values)

    def check_unique(self, updates: DataFrame) -> None:
        dup = updates.groupBy(*self.keys).count().where(F.col("count") > 1).limit(1).collect()
        if dup:
            raise DuplicateKeyError(f"batch holds more than one row for key {dup[0].asDict()}")

    def merge(self, updates: DataFrame, retries: int = 3, newer_than: list[str] | None = None,
              check_unique: bool = True) -> None:
        """Insert-or-replace ``updates`` by key.

        Without ``newer_than`` an incoming row always replaces the stored row
        with its key.  With it, an incoming row replaces the stored one only
        when its ``newer_than`` columns are strictly greater.  Rows with other
        keys stay.  Applying the same batch twice leaves the same table.

        The batch is computed once into a staging folder and merged with the
        stored rows there. Only the last step, which writes the merged rows into
        the table, is repeated after a failure; if it never succeeds, the merged
        copy stays and the error names it. A batch whose keys are unique by
        construction (``check_unique=False``) going into a new table is written
        directly.
        """
        if not self.exists():
            if check_unique:
                self.check_unique(updates)
            self._write(updates, retries, "the batch")
            marker = {"keys": self.keys, "schema": updates.schema.jsonValue()}
            fs.write_text(self.spark, self.marker, json.dumps(marker))
            return
        staging = session.scratch_path(self.spark, "staging")
        updates.write.parquet(f"{staging}/batch")
        batch = self.spark.read.schema(updates.schema).parquet(f"{staging}/batch")
        if check_unique:
            self.check_unique(batch)
        merged = self._merged(batch, newer_than)
        merged.write.parquet(f"{staging}/merged")
        self._write(self.spark.read.schema(merged.schema).parquet(f"{staging}/merged"), retries, f"{staging}/merged")
        fs.delete_own(self.spark, staging)

    def _write(self, rows: DataFrame, retries: int, source: str) -> None:
        """Write rows over the partitions they fall in; they must not be read from
        the table itself."""
        for attempt in range(max(1, retries)):
            try:
                self._writer(rows).parquet(self.path)
                return
            except Exception as exc:
                if attempt + 1 >= retries:
                    raise RuntimeError(f"writing {self.path} failed; its rows are in {source}") from exc
                time.sleep(min(2 ** attempt, 10))

    def _writer(self, df: DataFrame):
        if self.partition_by:
            return (df.hint("rebalance", *self.partition_by).write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic").partitionBy(*self.partition_by))
        return df.write.mode("overwrite")

    def _merged(self, batch: DataFrame, newer_than: list[str] | None) -> DataFrame:
        """The stored rows of all partitions that the batch touches, with the batch."""
        old = self.read_touched(batch)
        cols = old.columns
        batch = batch.select(*cols)
        if not newer_than:
            return old.join(batch.select(*self.keys), self.keys, "left_anti").select(*cols).unionByName(batch)
        both = old.withColumn("_keep_old", F.lit(1)).unionByName(batch.withColumn("_keep_old", F.lit(0)))
        order = F.struct(*[F.col(c) for c in newer_than], F.col("_keep_old"))
        return (both.groupBy(*self.keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_row"))
                .select("_row.*"))


def materialize(df: DataFrame, path: str, view: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of the snapshot at ``path`` and switch the
    ``_LATEST`` pointer to it once the write is complete.

    Readers of the previous version are never disturbed, and a failed write
    leaves the previous snapshot current.  Returns the new snapshot, also
    registered as temporary view ``view`` when given.
    """
    spark = df.sparkSession
    version = f"v{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    target = f"{path.rstrip('/')}/{version}"
    df.write.mode("errorifexists").parquet(target)
    fs.write_text(spark, f"{path.rstrip('/')}/_LATEST", version)
    out = spark.read.parquet(target)
    if view:
        out.createOrReplaceTempView(view)
    return out


def read_materialized(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a snapshot written by ``materialize``."""
    version = fs.read_text(spark, f"{path.rstrip('/')}/_LATEST")
    if not version:
        raise FileNotFoundError(f"no snapshot at {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/{version.strip()}")


def publish_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write ``df`` as a new version at ``path``, in ``buckets`` buckets by ``key``, and
    switch to it once it is complete.

    Rows are dealt to their bucket first, so that each bucket is one sorted file.
    """
    spark = df.sparkSession
    version = uuid.uuid4().hex
    rows = df.repartition(buckets, key)
    (rows.write.bucketBy(buckets, key).sortBy(key).option("path", f"{path.rstrip('/')}/{version}")
     .saveAsTable(_bucketed_name(version)))
    layout = {"version": version, "key": key, "buckets": buckets, "schema": df.schema.jsonValue()}
    fs.write_text(spark, f"{path.rstrip('/')}/_LATEST", json.dumps(layout))


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table written by ``publish_bucketed``, in any session.

    Buckets are known to the catalog only, so a session that lacks the table declares
    it over the files.
    """
    text = fs.read_text(spark, f"{path.rstrip('/')}/_LATEST")
    if not text:
        raise FileNotFoundError(f"no bucketed table at {path}")
    layout = json.loads(text)
    name = _bucketed_name(layout["version"])
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in StructType.fromJson(layout["schema"]))
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (`{layout['key']}`) "
                  f"SORTED BY (`{layout['key']}`) INTO {int(layout['buckets'])} BUCKETS LOCATION :location",
                  args={"location": f"{path.rstrip('/')}/{layout['version']}"})
    return spark.table(name)


def _bucketed_name(version: str) -> str:
    return f"bucketed_{version}"
