"""The orders change topic, as a live stream or as a bounded replay.

Two carriers give the same five columns (partition, offset, timestamp, key,
value): a Kafka topic, or records landed from the topic as Parquet files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from surgeline import schemas
from surgeline.sources import tables

RAW_COLUMNS = [f.name for f in schemas.RAW_CHANGES.fields]


@dataclass(frozen=True)
class ChangeSource:
    """Where change messages come from.

    ``kind='kafka'`` reads ``topic`` from ``bootstrap_servers`` (extra reader
    options such as security settings go in ``options``).  ``kind='files'``
    reads landed records from ``path``; ``table`` names one Parquet table
    inside a folder of tables.
    """

    kind: str = "files"
    path: str | None = None
    table: str | None = None
    topic: str | None = None
    bootstrap_servers: str | None = None
    options: dict[str, str] = field(default_factory=dict)


def landed_topic(tables_dir: str, table: str = "order_changes") -> ChangeSource:
    return ChangeSource(kind="files", path=tables_dir, table=table)


def read_changes(spark: SparkSession, source: ChangeSource, starting_offsets: str = "latest",
                 max_files_per_trigger: int | None = None,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the change topic as an unbounded table.

    Kafka starts at ``starting_offsets`` the first time only; afterwards the
    query's checkpoint decides, so a restart neither loses nor repeats data.
    """
    if source.kind == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source.bootstrap_servers)
                  .option("subscribe", source.topic)
                  .option("startingOffsets", starting_offsets)
                  .option("failOnDataLoss", "true"))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        for key, value in source.options.items():
            reader = reader.option(key, value)
        return reader.load().select(*RAW_COLUMNS)
    if source.table:
        return tables.stream_table(spark, source.path, source.table, max_files_per_trigger).select(*RAW_COLUMNS)
    reader = spark.readStream.schema(schemas.RAW_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source.path).select(*RAW_COLUMNS)


def replay_changes(spark: SparkSession, source: ChangeSource) -> DataFrame:
    """Read the whole topic once, earliest to latest offset, as a bounded batch.

    A batch read commits no consumer offsets, so replays never disturb the
    live job.
    """
    if source.kind == "kafka":
        reader = (spark.read.format("kafka")
                  .option("kafka.bootstrap.servers", source.bootstrap_servers)
                  .option("subscribe", source.topic)
                  .option("startingOffsets", "earliest")
                  .option("endingOffsets", "latest"))
        for key, value in source.options.items():
            reader = reader.option(key, value)
        return reader.load().select(*RAW_COLUMNS)
    if source.table:
        return tables.read_table(spark, source.path, source.table).select(*RAW_COLUMNS)
    return spark.read.schema(schemas.RAW_CHANGES).parquet(source.path)
