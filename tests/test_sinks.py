import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from surgeline import session
from surgeline.sources import sinks

SCHEMA = "k long, day int, v long"


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 100)), max_size=10, unique_by=lambda t: t[0]),
       st.lists(st.tuples(st.integers(0, 6), st.integers(0, 100)), max_size=10, unique_by=lambda t: t[0]))
def test_upsert_is_idempotent_and_replaces_by_key(spark, first, second):
    table = sinks.KeyedTable(spark, session.scratch_path(spark, "test_keyed"), ["k"], partition_by=["day"])
    for batch in (first, second, second):
        if batch:
            table.merge(spark.createDataFrame([(k, k % 3, v) for k, v in batch], SCHEMA))
    expected = {k: v for k, v in first}
    expected.update({k: v for k, v in second})
    rows = sorted((r.k, r.v) for r in table.read().collect()) if table.exists() else []
    assert rows == sorted(expected.items())


def test_rejects_duplicate_keys(spark):
    table = sinks.KeyedTable(spark, session.scratch_path(spark, "test_keyed"), ["k"])
    with pytest.raises(sinks.DuplicateKeyError):
        table.merge(spark.createDataFrame([(1, 0, 1), (1, 0, 2)], SCHEMA))


def test_newer_than_keeps_the_newer_row(spark):
    table = sinks.KeyedTable(spark, session.scratch_path(spark, "test_keyed"), ["k"])
    table.merge(spark.createDataFrame([(1, 5, 10), (2, 5, 20)], SCHEMA), newer_than=["day"])
    table.merge(spark.createDataFrame([(1, 4, 11), (2, 6, 21), (3, 1, 30)], SCHEMA), newer_than=["day"])
    table.merge(spark.createDataFrame([(1, 5, 12)], SCHEMA), newer_than=["day"])
    assert sorted((r.k, r.day, r.v) for r in table.read().collect()) == [(1, 5, 10), (2, 6, 21), (3, 1, 30)]


def test_materialize_switches_versions(spark):
    path = session.scratch_path(spark, "test_snapshot")
    sinks.materialize(spark.createDataFrame([(1, 0, 1)], SCHEMA), path, "snap_view")
    sinks.materialize(spark.createDataFrame([(2, 0, 2), (3, 0, 3)], SCHEMA), path, "snap_view")
    assert sinks.read_materialized(spark, path).count() == 2
    assert spark.table("snap_view").count() == 2


def test_table_whose_first_batch_is_empty_can_be_read_and_filled(spark):
    table = sinks.KeyedTable(spark, session.scratch_path(spark, "test_keyed"), ["k"], partition_by=["day"])
    table.merge(spark.createDataFrame([], SCHEMA))
    assert table.read().count() == 0
    table.merge(spark.createDataFrame([(1, None, 1), (2, 3, 4)], SCHEMA))
    table.merge(spark.createDataFrame([(1, None, 7)], SCHEMA))
    assert sorted((r.k, r.v) for r in table.read().collect()) == [(1, 7), (2, 4)]


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_stored_rows_survive_a_write_that_fails_halfway(spark, monkeypatch, partition_by):
    table = sinks.KeyedTable(spark, session.scratch_path(spark, "test_keyed"), ["k"], partition_by=partition_by)
    table.merge(spark.createDataFrame([(k, 1, k) for k in range(5)], SCHEMA))
    writer, failures = table._writer, iter([True])

    class Broken:
        """Empties the table and fails, as an overwrite that stops early does."""

        def parquet(self, path):
            writer(spark.createDataFrame([(9, 1, 9)], SCHEMA)).parquet(path)
            raise OSError("lost")

    monkeypatch.setattr(table, "_writer", lambda df: Broken() if next(failures, False) else writer(df))
    table.merge(spark.createDataFrame([(5, 1, 5)], SCHEMA))
    assert sorted(r.k for r in table.read().collect()) == list(range(6))


def test_merge_that_touches_very_many_partitions_plans(spark):
    table = sinks.KeyedTable(spark, session.scratch_path(spark, "test_keyed"), ["k"], partition_by=["day"])
    table.merge(spark.createDataFrame([(1, 1, 1)], SCHEMA))
    many = spark.range(3000).selectExpr("id as k", "int(id) as day", "id as v")
    assert table._merged(many, None).where("v >= 0").count() == 3000
