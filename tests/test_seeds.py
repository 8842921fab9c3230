"""Seed rows mixed with and without keys, against expected values worked out by hand."""

from dossier.sources.parquet import load_database
from dossier.sources.seed import seed_load, store_seeds
from tests.conftest import edge_database


def seeds(spark):
    # All seed rows are made up for the test.
    rows = [
        (1, "pack", {"name": "new"}),
        (2, "pack", {"pack_id": "4", "name": "given"}),
        (3, "pack", {"pack_id": "1", "name": "taken"}),
        (4, "pack", {"name": "x" * 51}),
        (5, "agent", {"name": "Ant", "pack_id": "4"}),
        (6, "agent", {"name": "Bee", "pack_id": "99"}),
        (7, "mission", {"name": "m", "rank": "1", "mission_status": "UNKNOWN"}),
        (8, "pack", {"pack_id": "9", "name": "one"}),
        (9, "pack", {"pack_id": "9", "name": "two"}),
        (10, "pack", {"pack_id": "four", "name": "no number"}),
        (11, "nowhere", {"name": "x"}),
    ]
    return spark.createDataFrame(rows, "seed_id long, table_name string, values map<string,string>")


def test_each_rule_is_applied_and_new_keys_avoid_given_ones(spark):
    _, report = seed_load(edge_database(spark), seeds(spark))
    assert {row.seed_id: (row.row_key, row.reason) for row in report.collect()} == {
        1: (5, None), 2: (4, None), 3: (None, "duplicate_key"), 4: (None, "too_long"), 5: (6, None), 6: (None, "orphan"),
        7: (None, "bad_status"), 8: (None, "duplicate_key"), 9: (None, "duplicate_key"), 10: (None, "bad_value"),
        11: (None, "unknown_table"),
    }


def test_tables_that_gained_rows_are_written(spark, scratch):
    store_seeds(edge_database(spark), seeds(spark), f"{scratch}/seeded")
    stored = load_database(spark, f"{scratch}/seeded")
    assert sorted(row.pack_id for row in stored.pack.collect()) == [1, 2, 3, 4, 5]
    assert stored.agent.count() == 6
