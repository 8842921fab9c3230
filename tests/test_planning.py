"""Timelines, staffing, exposure, the archive and repairs on small made-up tables, worked out by hand."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from dossier import jobs
from dossier.database import Database
from dossier.operators import exposure, repair, staffing, timelines
from dossier.operators.archive import ARCHIVED_TABLES
from dossier.schema import LOAD_ORDER, TABLES
from dossier.sources.parquet import read_table
from tests.conftest import edge_database, rows_of


def day(text):
    return None if text is None else dt.date.fromisoformat(f"2000-{text}")


def tables(spark, **rows):
    return Database(spark, {name: spark.createDataFrame(rows.get(name, []), TABLES[name].schema(stored=False)) for name in LOAD_ORDER})


def test_ranks_become_one_timeline(spark):
    profiles = [
        (1, None, 3, 1, day("01-01"), day("01-10"), None, None),
        (2, None, 3, 1, day("01-11"), day("01-20"), None, None),  # goes on the day after
        (3, None, 2, 1, day("01-05"), day("01-07"), None, None),
        (4, None, 1, 1, day("01-09"), day("01-08"), None, None),  # ends before it starts
        (5, None, 4, 1, day("02-01"), None, None, None),
        (6, None, None, 2, day("01-01"), None, None, None),
    ]
    assert rows_of(timelines.rank_timeline(tables(spark, unit_profile=profiles))) == [
        (1, day("01-01"), day("01-04"), 3),
        (1, day("01-05"), day("01-07"), 2),
        (1, day("01-08"), day("01-20"), 3),
        (1, day("02-01"), None, 4),
    ]


def test_peak_load_counts_missions_and_keeps_its_run(spark):
    assignments = [
        (1, 1, 1, None, day("01-01"), day("01-10")),
        (2, 1, 1, None, day("01-05"), day("01-12")),  # the same mission again
        (3, 1, 2, None, day("01-08"), day("01-09")),
        (4, 1, 3, None, day("01-10"), day("01-15")),  # replaces mission 2 without a break
        (5, 2, 1, None, day("03-01"), None),
        (5, 2, 1, None, day("03-01"), None),
        (6, 3, 1, None, day("03-02"), day("03-01")),
    ]
    assert rows_of(timelines.agent_peak_load(tables(spark, agent_mission=assignments))) == [
        (1, 2, day("01-08"), day("01-12")),
        (2, 1, day("03-01"), None),
    ]


def test_exposure_follows_shared_missions(spark):
    links = [(1, 1), (2, 1), (2, 2), (3, 2), (3, 3), (4, 3), (3, 3), (5, 9), (6, 2), (4, 4), (6, 4)]
    db = tables(spark, agent_mission=[(i, agent, mission, None, day("01-01"), None) for i, (agent, mission) in enumerate(links)])
    assert rows_of(exposure.exposure_chain(db, 4)) == [(1, 3, 2), (2, 2, 3), (3, 1, 4), (4, 0, None), (6, 1, 4)]
    assert rows_of(exposure.exposure_chain(db, 77)) == [(77, 0, None)]
    assert rows_of(exposure.exposure_chain(db)) == []  # no agent rows, so nobody to start from


@pytest.mark.parametrize("agents", [0, 12, 60])
def test_missions_are_staffed_in_order_of_rank(spark, agents):
    rng = random.Random(agents)
    ranks = {agent: rng.randint(1, 4) for agent in range(1, agents + 1)}
    needed = {mission: rng.randint(1, 4) for mission in range(1, 31)}
    db = tables(
        spark,
        agent=[(agent, "a", agent % 5 > 0, None) for agent in ranks],
        unit_profile=[(agent, None, rank, 1, day("01-01"), None, agent, None) for agent, rank in ranks.items()],
        mission=[(mission, "m", rank, None, None, "PLANNING") for mission, rank in needed.items()] + [(99, "m", 4, None, None, "STARTING")],
        agent_mission=[(7, 1, 1, None, day("01-01"), None), (8, 1, 2, None, day("01-01"), day("01-02"))],
    )
    free = {agent: rank for agent, rank in ranks.items() if agent % 5}
    expected = []
    for mission in sorted(set(needed) - {1}, key=lambda m: (needed[m], m)):
        fitting = [(-rank, agent) for agent, rank in free.items() if rank <= needed[mission]]
        agent = min(fitting)[1] if fitting else None
        expected.append((mission, agent, free.pop(agent, None)))
    report, assignments = staffing.staff_missions(db, "2000-06-01")
    assert sorted(rows_of(report)) == sorted(expected)
    added = sorted((mission, agent) for mission, agent, _ in expected if agent)
    assert sorted(tuple(r) for r in assignments.filter("agent_mission_id > 8").select("mission_id", "agent_id").collect()) == added
    assert assignments.select("agent_mission_id").distinct().count() == 2 + len(added)


def test_archive_and_live_tables_hold_all_rows(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    moved = jobs.archive_missions(spark, root, "2012-01-01", f"{scratch}/first")
    assert moved.select("table_name").distinct().count() == len(ARCHIVED_TABLES)
    for name in ARCHIVED_TABLES:
        given = read_table(spark, root, name)
        archived = spark.read.parquet(f"{scratch}/first/archive/{name}.parquet").select(*given.columns)
        assert rows_of(archived.union(read_table(spark, f"{scratch}/first/live", name))) == rows_of(given)
    assert jobs.archive_missions(spark, f"{scratch}/first/live", "2012-01-01", f"{scratch}/second").isEmpty()


def test_repair_follows_missing_parents_down(spark, scratch):
    start = day("01-01")
    db = tables(
        spark,
        person=[(1, None, "Ann")],
        med_record=[(1, "t", None, 1, start, None), (2, "t", None, 9, start, None)],
        agent=[(1, "Fox", True, 9), (2, "Owl", True, None)],
        mission=[(1, "m", 1, None, 9, "PLANNING"), (2, "m", 1, None, None, "PLANNING")],
        unit_profile=[(1, None, 1, 1, start, None, 1, None), (2, None, 1, 1, start, None, 9, None)],
        agent_mission=[(1, 1, 1, None, start, None), (2, 9, 1, None, start, None), (3, 1, 9, None, start, None)],
        mission_result=[(1, 1, None, dt.datetime(2000, 1, 1)), (2, 9, None, dt.datetime(2000, 1, 1))],
        loot=[(1, 1, 1, None, "l"), (2, 2, 1, None, "l")],
    )
    assert rows_of(repair.repair_database(db, scratch)) == [
        ("agent", 1, "cleared"),
        ("agent_mission", 2, "removed"),
        ("agent_mission", 3, "removed"),
        ("loot", 2, "removed"),
        ("med_record", 2, "removed"),
        ("mission", 1, "cleared"),
        ("mission_result", 2, "removed"),
        ("unit_profile", 2, "removed"),
    ]
    assert rows_of(spark.read.parquet(f"{scratch}/tables/agent.parquet")) == [(1, "Fox", True, None), (2, "Owl", True, None)]
    lost = spark.read.parquet(f"{scratch}/removed/agent_mission.parquet").select("agent_mission_id", "failed_references")
    assert rows_of(lost) == [(2, ["agent_id"]), (3, ["mission_id"])]


def test_rows_are_marked_while_they_are_read(spark):
    """Only distinct references and keys are shuffled, never the rows; NULL refers to nothing."""
    start = day("01-01")
    db = tables(
        spark,
        person=[(1, None, "Ann")],
        agent=[(1, "Fox", True, None), (1, "Fox", True, None)],
        unit_profile=[
            (1, None, 1, 1, start, None, 1, None), (2, None, 1, 9, start, None, None, 8), (3, None, 1, 1, start, None, 7, None),
            (3, None, 1, 1, start, None, 7, None), (4, None, 1, None, start, None, None, None),
        ],
    )
    marked = repair.failed_references(db, "unit_profile")
    assert "Exchange hashpartitioning" not in marked._jdf.queryExecution().executedPlan().toString()
    assert rows_of(marked.select("unit_profile_id", "failed", "removed")) == [
        (1, None, False), (2, ["person_id", "operator_id"], True), (3, ["agent_id"], True), (3, ["agent_id"], True), (4, None, False),
    ]
    assert rows_of(repair.missing_parents(db, "unit_profile")) == [("agent_id", 7), ("operator_id", 8), ("person_id", 9)]
    assert "Join" not in repair.failed_references(db, "person")._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_repaired_database_passes_the_audit(spark, data_dir, scratch, folder):
    changes = jobs.repair_database(spark, f"{data_dir}/{folder}", scratch)
    assert jobs.integrity_audit(spark, f"{scratch}/tables").isEmpty()
    removed = {r["table_name"]: r["count"] for r in changes.filter("change = 'removed'").groupBy("table_name").count().collect()}
    for name in LOAD_ORDER:
        loaded, kept = (spark.read.parquet(f"{scratch}/{part}/{name}.parquet").count() for part in ("loaded/tables", "tables"))
        assert loaded - kept == removed.get(name, 0)


def test_loot_is_seen_from_the_required_rank_down(spark):
    db = edge_database(spark)
    loot = db.loot.withColumn("rank", F.when(F.col("loot_id") == 1, 2).otherwise(1))
    assert rows_of(staffing.loot_access_review(db.replace(loot=loot), "2010-01-01")) == [
        (1, 2, 2, 1), (2, None, 2, 0), (3, 1, 0, 0), (4, 5, 0, 0), (5, None, 1, 0),
    ]
