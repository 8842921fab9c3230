import datetime as dt

import pytest
from pyspark.sql import functions as F

from dossier.functions.times import result_time
from dossier.operators import batch, changes, ingest, integrity, ordering, validation
from dossier.operators.changes import assign_operators, cascade_rekey
from dossier.operators.validation import period_columns
from dossier.schema import STAGING, TABLES
from dossier.sources.parquet import load_database, write_foreign_keys
from tests.conftest import edge_database


@pytest.fixture(scope="module")
def db(spark):
    return edge_database(spark)


def pairs(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_latest_results_by_real_time(db):
    got = ordering.latest_results(db, 10).orderBy("position").collect()
    assert [r["mission_result_id"] for r in got] == [2, 4, 1, 3]
    assert got[1]["time"] == dt.datetime(2015, 7, 8, 9, 0, 0, 500000)


def actions(result):
    return sorted(tuple(r) for r in result.actions.collect())


def test_delete_agent_with_assignments_is_refused(db, spark):
    result = changes.cascade_delete(db, "agent", spark.createDataFrame([(1,), (4,)], "agent_id bigint"))
    assert actions(result) == [("agent", 1, "refused"), ("agent", 4, "deleted"), ("unit_profile", 5, "deleted")]
    assert sorted(r["row_key"] for r in result.blockers.collect()) == [1, 2, 3]
    assert sorted(r["agent_id"] for r in result.database.agent.collect()) == [1, 2, 3, 5]


def test_delete_operator_sets_null_and_cascades(db, spark):
    result = changes.cascade_delete(db, "operator_role", spark.createDataFrame([(1,)], "operator_id bigint"))
    assert actions(result) == [
        ("mission", 1, "set_null"),
        ("mission", 4, "set_null"),
        ("operator_role", 1, "deleted"),
        ("unit_profile", 1, "deleted"),
        ("unit_profile", 2, "deleted"),
    ]
    missions = {r["mission_id"]: r["operator_id"] for r in result.database.mission.collect()}
    assert missions == {1: None, 2: 2, 3: None, 4: None}
    assert result.database.agent.count() == 5


def test_delete_mission_cascades_two_levels(db, spark):
    result = changes.cascade_delete(db, "mission", spark.createDataFrame([(1,)], "mission_id bigint"))
    assert actions(result) == [
        ("agent_mission", 1, "deleted"),
        ("agent_mission", 2, "deleted"),
        ("agent_mission", 4, "deleted"),
        ("loot", 1, "deleted"),
        ("mission", 1, "deleted"),
        ("mission_result", 1, "deleted"),
        ("mission_result", 2, "deleted"),
    ]


def test_rekey_carries_new_ids(db, spark):
    report, rejected, new = changes.cascade_rekey(
        db, "mission", spark.createDataFrame([(1, 100), (2, 3)], "old_key bigint, new_key bigint")
    )
    assert sorted(tuple(r) for r in rejected.collect()) == [(2, 3, "taken_key")]
    assert sorted(r["mission_id"] for r in new.agent_mission.collect()) == [2, 2, 2, 3, 4, 100, 100, 100]
    assert ("mission", 100, 1, 100) in [tuple(r) for r in report.collect()]


def test_pack_rekey_is_refused_while_held(db, spark):
    _, rejected, _ = changes.cascade_rekey(db, "pack", spark.createDataFrame([(3, 30)], "old_key bigint, new_key bigint"))
    assert [r["reason"] for r in rejected.collect()] == ["referenced"]


def test_column_moves_restore_kits(db):
    down, lost = changes.move_column_to_child(db)
    assert sorted(r["agent_id"] for r in lost.collect()) == [4]
    up, differing = changes.move_column_to_parent(down)
    kits = {r["agent_id"]: r["pack_id"] for r in up.agent.collect()}
    assert kits == {1: 1, 2: 2, 3: None, 4: None, 5: 3}
    assert differing.count() == 0
    assert up.foreign_keys == db.foreign_keys


def test_a_moved_column_takes_its_foreign_key_along(db, spark, scratch):
    """An assignment with a kit that does not exist is an orphan only after the move."""
    down, _ = changes.move_column_to_child(db)
    planted = down.agent_mission.withColumn("pack_id", F.when(F.col("agent_mission_id") == 1, F.lit(777)).otherwise(F.col("pack_id")))
    down = down.replace(agent_mission=planted)
    orphans = lambda base: {(r["table_name"], r["row_key"]) for r in integrity.integrity_audit(base).filter("column_name = 'pack_id'").collect()}
    assert ("agent_mission", 1) in orphans(down)
    assert {table for table, _ in orphans(down)} <= {"agent_mission", "gear"}
    # The stored tables keep it, and deletes follow it: assignments now hold the kit, not agents.
    for name, table in down.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    write_foreign_keys(down, scratch)
    stored = load_database(spark, scratch)
    assert "pack_id" in stored.agent_mission.columns and "pack_id" not in stored.agent.columns
    assert orphans(stored) == orphans(down)
    refused = changes.cascade_delete(stored, "pack", spark.createDataFrame([(1,)], "pack_id bigint")).blockers.collect()
    assert refused and {r["table_name"] for r in refused} == {"agent_mission"}


@pytest.mark.parametrize("rank", ["9" * 40, "3\u2028", "3\u0085", "-" + "9" * 40])
def test_impossible_ranks_are_rejected(db, spark, rank):
    row = (1, dt.datetime(2020, 1, 1), "", "text", rank, "1", "01.01.2000-02.01.2000", "1", None)
    requests = spark.createDataFrame([row], STAGING["profile_request"].schema())
    outcomes, profiles, _ = ingest.apply_profile_requests(db, requests)
    assert [(r["action"], r["reason"]) for r in outcomes.collect()] == [("reject", "bad_rank")]
    assert profiles.count() == db.unit_profile.count()
    checked = validation.validate_fields(requests).first()["reason"]
    assert checked == ("rank_out_of_range" if rank[-1] == "9" else "bad_rank")


def test_counts_of_a_batch_equal_its_rows(spark, data_dir):
    """Made-up requests with repeats, missing and reversed bounds, and names nobody has."""
    base = load_database(spark, f"{data_dir}/odd")
    days = [dt.date(1900, 1, 1), dt.date(1930, 6, 30), dt.date(2004, 6, 30), dt.date(2004, 6, 30), dt.date(2100, 1, 1), None]
    days += [r[0] for table in (base.med_record, base.agent_mission) for r in table.select("date_to").distinct().limit(5).collect()]
    times = [r[0] for r in base.mission_result.select("time").where("time IS NOT NULL").distinct().limit(6).collect()]
    names = [r[0] for table in (base.person, base.agent) for r in table.select("name").limit(20).collect()] + ["nobody", None]
    rows = [(lookup, None, day, None, None) for lookup in ("operator_medical_history", "assignments_ending_after") for day in days]
    rows += [("results_in_period", None, None, a, b) for a in [*times, None] for b in times]
    rows += [(lookup, name, None, None, None) for lookup in ("agents_of_person", "agent_equipment") for name in names]
    requests = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], "request_id bigint, lookup string, name string, d date, a timestamp_ntz, b timestamp_ntz"
    )
    runs = {lookup: getattr(batch, f"{lookup}_batch") for lookup in batch.LOOKUPS}
    expected = {(lookup, i): 0 for i, (lookup, *_) in enumerate(rows)}
    for lookup, run in runs.items():
        for r in run(base, requests.filter(F.col("lookup") == lookup)).groupBy("request_id").count().collect():
            # An open lower bound is given by leaving the column out, not by NULL.
            if lookup != "results_in_period" or rows[r["request_id"]][3] is not None:
                expected[lookup, r["request_id"]] = r["count"]
    assert {(r["lookup"], r["request_id"]): r["rows"] for r in batch.parameter_batch(base, requests).collect()} == expected
    assert sum(n > 0 for n in expected.values()) > 10


def test_each_table_is_scanned_once_by_the_audit(spark, data_dir):
    base = load_database(spark, f"{data_dir}/odd")
    for table in TABLES:
        assert integrity._entries(base, table)._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_truncate_follows_references(db):
    report, new = changes.truncate_tables(db, ["mission"])
    counts = {r["table_name"]: r["rows_after"] for r in report.collect()}
    assert counts["mission"] == counts["agent_mission"] == counts["mission_result"] == counts["loot"] == 0
    assert counts["agent"] == 5 and counts["person"] == 4
    assert new.loot.schema == db.loot.schema


def test_times_and_periods_match_the_whole_text(spark):
    """Made-up texts that end in a line end or a blank are unreadable, not errors."""
    good_times, good_period = ("02-01-2015 10:00:00", "2015-07-08 12:00:00+03"), "01.01.2020-02.01.2020"
    rows = [(time + end, good_period + end) for time in good_times for end in ("", "\n", "\r\n", " ")]
    frame = spark.createDataFrame(rows, "time string, period string")
    period = period_columns(F.col("period"))
    read = frame.select(result_time("time").isNotNull(), period["reason"].isNull()).collect()
    assert [tuple(r) for r in read] == [(True, True), (False, False), (False, False), (False, False)] * 2


def test_repeated_changes_of_one_row_are_rejected(spark):
    db = edge_database(spark)
    changes = spark.createDataFrame([(3, 1), (3, 2), (1, 2)], "mission_id long, operator_id long")
    missions, rejected = assign_operators(db, changes)
    assert missions.count() == 4
    assert sorted(map(tuple, rejected.collect())) == [(3, 1, "conflict"), (3, 2, "conflict")]
    changes = spark.createDataFrame([(1, 100), (1, 200), (2, 300)], "old_key long, new_key long")
    _, rejected, changed = cascade_rekey(db, "mission", changes)
    assert changed.mission.count() == 4 and changed.agent_mission.count() == 8
    assert sorted(map(tuple, rejected.collect())) == [(1, 100, "conflict"), (1, 200, "conflict")]
