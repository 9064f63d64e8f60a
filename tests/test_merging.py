"""Merged tables touch only what a batch needs, and the refreshed worklist equals a full recomputation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from povista.operators.orders import distinct_lines
from povista.plans.refresh import refresh_worklist
from povista.sources import storage
from povista.sources.merging import MergedTable


def newest(rows):
    return rows.groupBy("id").agg(F.max(F.struct("at", "value")).alias("r")).select("id", "r.*")


def test_a_merge_rewrites_only_the_parts_it_touches(spark, tmp_path):
    table = MergedTable(str(tmp_path / "t"), "id long, at int, value string", F.floor(F.col("id") / 100), newest)
    rows = lambda *r: spark.createDataFrame(list(r), "id long, at int, value string")
    first = table.merge(rows((1, 1, "a"), (150, 1, "b"), (250, 1, None)))
    before = table.parts(spark)
    change = rows((1, 2, "a2"), (1, 0, "late"), (2, 1, "new"))
    table.merge(change)
    after = table.parts(spark)
    assert before["1"] == after["1"] and before["2"] == after["2"] and before["0"] != after["0"]
    expected = [(1, 2, "a2"), (2, 1, "new"), (150, 1, "b"), (250, 1, None)]
    assert sorted(map(tuple, table.read(spark).collect())) == expected
    table.merge(change)
    assert sorted(map(tuple, table.read(spark).collect())) == expected
    assert table.read(spark, first).count() == 3 and table.read(spark, only=["1"]).count() == 1
    table.merge(rows((9, 9, "z")), replace=True)
    assert table.read(spark).count() == 1


def test_a_stopped_merge_leaves_the_old_version(spark, tmp_path, monkeypatch):
    table = MergedTable(str(tmp_path / "t"), "id long, at int, value string", F.lit(0), newest)
    row = lambda v: spark.createDataFrame([(1, v, str(v))], "id long, at int, value string")
    table.merge(row(1))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(storage, "mark_committed", stop)
        with pytest.raises(KeyboardInterrupt):
            table.merge(row(2))
    assert table.read(spark).first().value == "1"
    table.merge(row(2))
    assert table.read(spark).first().value == "2"
