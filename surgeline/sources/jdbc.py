"""Database tables and queries over JDBC.

Credentials always come from the caller (``user``/``password`` arguments or
a properties dict); nothing is stored in code.  Whole-table reads are split
into parallel key ranges so that no single task scans the table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def _props(user: str | None, password: str | None, driver: str | None,
           extra: dict[str, str] | None) -> dict[str, str]:
    props = dict(extra or {})
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    return props


def read_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
               num_partitions: int = 64, user: str | None = None, password: str | None = None,
               driver: str | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole table in ``num_partitions`` parallel ranges of a numeric key.

    The key's bounds come from one small ``min``/``max`` query, so ranges
    cover the real key space; rows outside the bounds still land in the
    first and last ranges.
    """
    props = _props(user, password, driver, properties)
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = read_query(spark, url,
                        f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}",
                        properties=props).first()
    if bounds is None or bounds[0] is None:  # by place: some databases return the names in capitals
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = int(bounds[0]), int(bounds[1])
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lo,
                           upperBound=max(hi, lo + 1), numPartitions=num_partitions,
                           properties=props)


def read_query(spark: SparkSession, url: str, sql: str, user: str | None = None,
               password: str | None = None, driver: str | None = None,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read the result of a SQL query; Spark pushes later filters into it."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in _props(user, password, driver, properties).items():
        reader = reader.option(key, value)
    return reader.load()


def merge_statement(table: str, staging: str, columns: list[str], keys: list[str]) -> str:
    """Insert-or-replace all rows of ``staging`` into ``table`` by key."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    update = f"WHEN MATCHED THEN UPDATE SET {sets} " if sets else ""
    return (f"MERGE INTO {table} t USING {staging} s ON {on} {update}"
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({', '.join('s.' + c for c in columns)})")


def merge_once(connection, merge: str, ledger: str, table: str, writer: str, batch_id: int) -> bool:
    """Run ``merge`` and note the batch in ``ledger`` in one transaction.

    Returns false, changing nothing, if the ledger already has the batch of this
    writer. Two attempts at the same time cannot both succeed where the ledger has
    its primary key (target, writer, batch_id).
    """
    def prepared(sql: str):
        statement = connection.prepareStatement(sql)
        statement.setString(1, table)
        statement.setString(2, writer)
        statement.setLong(3, batch_id)
        return statement

    connection.setAutoCommit(False)
    try:
        if prepared(f"SELECT 1 FROM {ledger} WHERE target = ? AND writer = ? AND batch_id = ?").executeQuery().next():
            connection.rollback()
            return False
        prepared(f"INSERT INTO {ledger} (target, writer, batch_id) VALUES (?, ?, ?)").executeUpdate()
        connection.createStatement().executeUpdate(merge)
        connection.commit()
        return True
    except Exception:
        connection.rollback()
        raise


@dataclass(frozen=True)
class DatabaseTable:
    """A keyed table in a database.

    The user needs the right to write ``staging``, by default ``<table>_staging``. The
    table ``ledger`` (target, writer, batch_id) must exist; it says which batches are in.
    """

    spark: SparkSession
    url: str
    table: str
    keys: tuple[str, ...]
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    staging: str | None = None
    ledger: str = "merged_batches"

    def read(self, partition_column: str | None = None, num_partitions: int = 64) -> DataFrame:
        return read_table(self.spark, self.url, self.table, partition_column, num_partitions, properties=self.properties)

    def merge(self, updates: DataFrame, writer: str, batch_id: int) -> bool:
        """Insert-or-replace ``updates`` by key: all tasks write the staging table, then one
        transaction merges it. A batch that is already in changes nothing."""
        staging = self.staging or f"{self.table}_staging"
        updates.write.jdbc(self.url, staging, mode="overwrite", properties=self.properties)
        connection = self._connect()
        try:
            merge = merge_statement(self.table, staging, updates.columns, list(self.keys))
            return merge_once(connection, merge, self.ledger, self.table, writer, batch_id)
        finally:
            connection.close()

    def _connect(self):
        jvm = self.spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)
