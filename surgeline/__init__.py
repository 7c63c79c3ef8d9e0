"""surgeline: demand-based pricing analytics on Apache Spark.

The library turns order change messages, order tables and daily extracts into
windowed demand statistics, point-in-time features, a demand classifier, price
recommendations and drift reports.  Every operation is a plain function from
DataFrames to a DataFrame so the same code serves batch jobs and Structured
Streaming micro-batches; I/O lives in ``sources`` and job wiring in ``plans``
and ``streaming``.
"""

__all__ = ["session", "schemas"]
