"""Starting streaming queries with a checkpoint and a trigger."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from surgeline import session


def checkpoint_for(spark: SparkSession, name: str, checkpoint: str | None) -> str:
    return checkpoint or session.scratch_path(spark, "checkpoints", name)


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
          name: str | None = None, wait: bool = True) -> StreamingQuery:
    """Start a query.  Without ``trigger`` it processes everything available
    now, in as many micro-batches as the source's rate limits give, and the
    call returns when the query has stopped (``wait=False`` returns at once).
    With a trigger such as ``{"processingTime": "10 seconds"}`` it runs until
    stopped."""
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger is None:
        query = writer.trigger(availableNow=True).start()
        if wait:
            query.awaitTermination()
        return query
    return writer.trigger(**trigger).start()
