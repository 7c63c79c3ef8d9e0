"""Statements that go to a database, on a made-up connection that records them."""

import pytest

from surgeline.sources import jdbc


class Connection:
    """Stands in for a database: knows the batches of its ledger and can fail on a merge."""

    def __init__(self, fail=False):
        self.ledger, self.pending, self.log, self.fail = set(), None, [], fail

    def setAutoCommit(self, on):
        self.log.append(f"autocommit {on}")

    def prepareStatement(self, sql):
        return Statement(self, sql)

    def createStatement(self):
        return Statement(self, None)

    def commit(self):
        self.ledger.add(self.pending)
        self.log.append("commit")

    def rollback(self):
        self.pending = None
        self.log.append("rollback")


class Statement:
    def __init__(self, connection, sql):
        self.connection, self.sql, self.values = connection, sql, {}

    def setString(self, place, value):
        self.values[place] = value

    setLong = setString

    def executeQuery(self):
        self.found = tuple(self.values.values()) in self.connection.ledger
        return self

    def next(self):
        return self.found

    def executeUpdate(self, sql=None):
        if sql and self.connection.fail:
            raise RuntimeError("merge failed")
        if self.values:
            self.connection.pending = tuple(self.values.values())
        self.connection.log.append((sql or self.sql).split()[0])


def test_merge_statement():
    assert jdbc.merge_statement("stats", "stats_new", ["id", "day", "n"], ["id", "day"]) == (
        "MERGE INTO stats t USING stats_new s ON t.id = s.id AND t.day = s.day WHEN MATCHED THEN UPDATE SET n = s.n "
        "WHEN NOT MATCHED THEN INSERT (id, day, n) VALUES (s.id, s.day, s.n)")
    assert "MATCHED THEN UPDATE" not in jdbc.merge_statement("t", "s", ["id"], ["id"])


def test_a_repeated_batch_changes_nothing():
    connection = Connection()
    merge = lambda writer, batch: jdbc.merge_once(connection, "MERGE x", "ledger", "stats", writer, batch)
    assert merge("job", 3) and connection.log == ["autocommit False", "INSERT", "MERGE", "commit"]
    connection.log.clear()
    assert not merge("job", 3) and connection.log == ["autocommit False", "rollback"]
    assert merge("job", 4) and merge("other", 3)


def test_a_failed_merge_leaves_no_trace_of_the_batch():
    connection = Connection(fail=True)
    with pytest.raises(RuntimeError):
        jdbc.merge_once(connection, "MERGE x", "ledger", "stats", "job", 3)
    assert connection.log[-1] == "rollback" and not connection.ledger
    connection.fail = False
    assert jdbc.merge_once(connection, "MERGE x", "ledger", "stats", "job", 3)


def test_statistics_job_hands_each_batch_to_the_database(spark, monkeypatch):
    from surgeline import session
    from surgeline.sources.changes import ChangeSource
    from surgeline.streaming import jobs
    from tests.messages import edge_case_topic, frame

    landing = session.scratch_path(spark, "test_landing")
    frame(spark, edge_case_topic()).coalesce(1).write.parquet(landing)
    merged = []
    monkeypatch.setattr(jdbc.DatabaseTable, "merge", lambda self, rows, writer, batch_id: merged.append((rows.columns, rows.count(), batch_id)))
    table = jdbc.DatabaseTable(spark, "jdbc:none", "product_stats", ("product_id", "window_start"))
    jobs.run_product_stats(spark, ChangeSource(kind="files", path=landing), session.scratch_path(spark, "test_stats"), database=table)
    assert merged == [(["product_id", "window_start", "window_end", "avg_quantity"], 3, 0)]


def test_key_bounds_are_read_whatever_their_names(spark, monkeypatch):
    asked = {}
    monkeypatch.setattr(jdbc, "read_query", lambda *a, **k: spark.createDataFrame([(3, 90)], "LO long, HI long"))
    reader = type("Reader", (), {"jdbc": lambda self, *a, **k: asked.update(k)})
    session = type("Session", (), {"read": reader()})
    jdbc.read_table(session(), "jdbc:none", "orders", "order_id", num_partitions=4)
    assert (asked["lowerBound"], asked["upperBound"], asked["numPartitions"]) == (3, 90, 4)
