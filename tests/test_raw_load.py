"""Loading raw tables: copies, repeated keys and broken rules. All rows are made up for the tests."""

from functools import partial

import pytest

from dossier.operators import ingest
from dossier.plans.skew import split_by_keys
from dossier.schema import TABLES
from tests.conftest import rows_of

RESULTS = [
    (1, 1, "a", "01-01-2015 10:00:00"),
    (2, 1, "a", "01-01-2015 10:00:00"), (2, 1, "a", "01-01-2015 10:00:00"),  # copies
    (3, 1, "a", "01-01-2015 10:00:00"), (3, 1, None, "01-01-2015 10:00:00"), (3, 1, None, "01-01-2015 10:00:00"),  # one key, two rows
    (4, 1, None, "31-02-2015 10:00:00"),
    (5, None, None, "01-01-2015 10:00:00"), (5, 2, None, "01-01-2015 10:00:00"),
    (None, 1, None, None), (None, 1, None, None), (None, 2, None, "01-01-2015 10:00:00"),
    (6, 1, None, "2015-07-08 12:00:00+03"),
]


@pytest.mark.parametrize("most", [1_000_000, 2])
def test_only_suspect_rows_are_grouped_and_none_is_lost(spark, scratch, monkeypatch, most):
    monkeypatch.setattr(ingest, "split_by_keys", partial(split_by_keys, most=most))
    spark.createDataFrame(RESULTS, TABLES["mission_result"].schema()).write.parquet(f"{scratch}/raw/mission_result.parquet")
    assert ingest.load_raw_table(spark, f"{scratch}/raw", scratch, "mission_result") == ("mission_result", 13, 3, 7, 3)
    loaded = spark.read.parquet(f"{scratch}/tables/mission_result.parquet")
    assert rows_of(loaded.selectExpr("mission_result_id", "info", "string(time)")) == [
        (1, "a", "2015-01-01 10:00:00"), (2, "a", "2015-01-01 10:00:00"), (6, None, "2015-07-08 09:00:00"),
    ]
    quarantined = spark.read.parquet(f"{scratch}/quarantine/mission_result.parquet")
    assert rows_of(quarantined.selectExpr("mission_result_id", "mission_id", "_copies", "array_join(reasons, ' ')")) == [
        (3, 1, 1, "repeated_key:mission_result_id"),
        (3, 1, 2, "repeated_key:mission_result_id"),
        (4, 1, 1, "bad_time:time"),
        (5, 2, 1, "repeated_key:mission_result_id"),
        (5, None, 1, "not_null:mission_id repeated_key:mission_result_id"),
        (None, 1, 2, "not_null:mission_result_id not_null:time"),
        (None, 2, 1, "not_null:mission_result_id"),
    ]


def test_an_absent_table_loads_as_empty(spark, scratch):
    assert ingest.load_raw_table(spark, f"{scratch}/raw", scratch, "pack") == ("pack", 0, 0, 0, 0)
    assert spark.read.parquet(f"{scratch}/tables/pack.parquet").isEmpty()


def test_rows_are_split_without_a_shuffle(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c")], "id long, v string")
    rest, listed = split_by_keys(rows, spark.createDataFrame([(2,), (9,)], "id long"), "id")
    assert rows_of(rest) == [(1, "a")]
    assert rows_of(listed) == [(2, "b"), (2, "b"), (None, "c")]
    for part in (rest, listed):
        assert "Exchange hashpartitioning" not in part._jdf.queryExecution().executedPlan().toString()
