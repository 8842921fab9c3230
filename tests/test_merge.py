"""Merging a newer export, against expected values worked out by hand."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from dossier.database import Database
from dossier.operators import merge
from dossier.operators.merge import export_changes, merge_export
from dossier.plans.skew import split_by_keys
from dossier.sources.writers import read_committed
from tests.conftest import rows_of

PACK = "pack_id long, name string, info string"
GEAR = "item_id long, name string, info string, pack_id long"


def states(spark):
    # All rows are made up for the test.
    stored = {
        "pack": spark.createDataFrame(
            [(1, "a", None), (2, "b", "x"), (2, "b", "x"), (3, "c", ""), (4, "d", "y"), (5, "e", "1"), (5, "e", "2"), (None, "n", None)], PACK
        ),
        "gear": spark.createDataFrame([(1, "g", None, 4)], GEAR),
    }
    export = {
        "pack": spark.createDataFrame(
            [(1, "a", None), (2, "b", "x"), (3, "c", None), (5, "e", "2"), (6, "F", None), (6, "F", None), (None, "n", None)], PACK
        ),
        "gear": spark.createDataFrame([(1, "g ", None, 4)], GEAR),
    }
    return Database(spark, stored), Database(spark, export)


def test_changes_are_found_and_merged_tables_equal_the_export(spark, scratch):
    stored, export = states(spark)
    changes = merge_export(stored, export, f"{scratch}/merged")
    assert sorted(map(tuple, changes.collect())) == [
        ("gear", 1, "updated"), ("pack", 3, "updated"), ("pack", 4, "deleted"), ("pack", 5, "updated"), ("pack", 6, "inserted"),
    ]
    merged = read_committed(spark, f"{scratch}/merged")
    assert merged.pack.count() == 6
    assert merged.pack.exceptAll(export.pack.distinct()).isEmpty()
    assert export_changes(merged, export).isEmpty()


def test_a_failed_merge_leaves_no_committed_tables(spark, scratch):
    stored, export = states(spark)
    broken = export.replace(gear=export.gear.withColumn("name", F.raise_error(F.lit("unreadable")).cast("string")))
    try:
        merge_export(stored, broken, f"{scratch}/failed")
        raise AssertionError("the merge must fail")
    except Exception as error:
        assert "unreadable" in str(error)
    try:
        read_committed(spark, f"{scratch}/failed")
        raise AssertionError("unfinished tables must not be readable")
    except Exception as error:
        assert "PATH_NOT_FOUND" in str(error)


@pytest.mark.parametrize("most", [1_000_000, 1])
def test_copies_and_rows_without_a_key_are_merged_once(spark, scratch, monkeypatch, most):
    monkeypatch.setattr(merge, "split_by_keys", partial(split_by_keys, most=most))
    # All rows are made up for the test.
    rows = [(1, "a", None), (2, "b", None), (2, "b", None), (3, "c", "1"), (3, "c", "2"), (3, "c", "2"), (None, "n", None), (None, "n", None), (None, "m", None)]
    export = Database(spark, {"pack": spark.createDataFrame(rows, PACK)})
    stored = Database(spark, {"pack": spark.createDataFrame([(1, "a", None), (2, "b", ""), (None, "n", None)], PACK)})
    changes = merge_export(stored, export, f"{scratch}/merged")
    assert rows_of(changes) == [("pack", 2, "updated"), ("pack", 3, "inserted"), ("pack", None, "updated")]
    assert rows_of(read_committed(spark, f"{scratch}/merged").pack) == rows_of(export.pack.distinct())


def test_rows_with_a_key_of_their_own_are_merged_without_a_shuffle(spark, scratch, monkeypatch):
    written = {}
    monkeypatch.setattr(merge, "bulk_write", lambda db, *_: written.update(db))
    rows = Database(spark, {"pack": spark.createDataFrame([(1, "a", None), (2, "b", None)], PACK)})
    merge_export(rows, rows, scratch)
    assert "Exchange" not in written["pack"]._jdf.queryExecution().executedPlan().toString()
