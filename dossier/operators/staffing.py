"""Reporting on missions and staff: who worked on what, at which rank, and who is available.

A period covers a day if it starts on or before it and ends on or after it or is still open. A
period that ends before it starts covers nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dossier.database import Database
from dossier.functions.sql import TYPED_RESULTS_SQL
from dossier.operators.integrity import assign_keys, next_key
from dossier.operators.timelines import best_ranks
from dossier.plans.lineage import cut_lineage
from dossier.plans.positions import with_position, with_running_start
from dossier.plans.skew import join_grouped


def _covers(day: str | dt.date) -> Column:
    on = F.lit(str(day)).cast("date")
    return (F.col("date_from") <= on) & (F.col("date_to").isNull() | (F.col("date_to") >= on))


def open_assignments_on(db: Database, day: str | dt.date) -> DataFrame:
    """Per agent with open assignments on `day`: how many, and on how many missions."""
    return (
        db.agent_mission.filter(F.col("agent_id").isNotNull() & _covers(day))
        .groupBy("agent_id")
        .agg(F.count_distinct("agent_mission_id").alias("assignments"), F.count_distinct("mission_id").alias("missions"))
    )


def mission_summary(db: Database) -> DataFrame:
    """Per mission: agents, assignments, reports with their first and last time, and loot.

    Each kind of row is counted on its own before the join, so no count grows with another.
    """
    staff = db.agent_mission.groupBy("mission_id").agg(
        F.count_distinct("agent_id").alias("agents"), F.count_distinct("agent_mission_id").alias("assignments")
    )
    reports = db.mission_result.groupBy("mission_id").agg(
        F.count("*").alias("reports"), F.min("time").alias("first_report"), F.max("time").alias("last_report")
    )
    per_report = db.loot.groupBy("mission_result_id").agg(F.count("*").alias("n"))
    stages = db.mission_result.select("mission_result_id", "mission_id").distinct()
    loot = stages.join(per_report, "mission_result_id").groupBy("mission_id").agg(F.sum("n").alias("loot"))
    joined = db.mission.select("mission_id", "name", "mission_status")
    for counts in (staff, reports, loot):
        joined = joined.join(counts, "mission_id", "left")
    count = lambda name: F.coalesce(name, F.lit(0).cast("bigint")).alias(name)
    return joined.select(
        "mission_id", "name", "mission_status", count("agents"), count("assignments"), count("reports"),
        "first_report", "last_report", count("loot"),
    )


def rank_changes(db: Database) -> DataFrame:
    """Every profile whose rank differs from the rank of the person's profile before it.

    Profiles are numbered in one order over all persons and each is joined with the number before
    it, so a person with very many profiles is spread over tasks like everybody else.
    """
    ranked = db.unit_profile.filter("person_id IS NOT NULL AND rank IS NOT NULL").select(
        "person_id", "unit_profile_id", "date_from", "rank"
    )
    order = [F.col(name) for name in ("person_id", "date_from", "unit_profile_id", "rank")]
    career = cut_lineage(with_position(ranked, order))
    before = career.select((F.col("position") + 1).alias("position"), F.col("person_id").alias("_person"), F.col("rank").alias("old_rank"))
    return (
        career.join(before, "position")
        .filter((F.col("person_id") == F.col("_person")) & (F.col("rank") != F.col("old_rank")))
        .select(
            "person_id", "unit_profile_id", F.col("date_from").alias("changed_on"), "old_rank", F.col("rank").alias("new_rank"),
            F.when(F.col("rank") < F.col("old_rank"), "promotion").otherwise("demotion").alias("change"),
        )
    )


def assignment_rank_check(db: Database) -> DataFrame:
    """Whether each assigned agent's rank on the first day was good enough for the mission.

    Rank 1 is the highest. Without a known rank on that day `agent_rank` and `qualified` are NULL.
    """
    assigned = (
        db.agent_mission.groupBy("agent_mission_id")
        .agg(F.min(F.struct("agent_id", "mission_id", F.col("date_from").alias("day"))).alias("row"))
        .select("agent_mission_id", "row.*")
    )
    required = db.mission.groupBy("mission_id").agg(F.min("rank").alias("required_rank"))
    checked = join_grouped(assigned, required, "mission_id")
    asked = assigned.filter("agent_id IS NOT NULL AND day IS NOT NULL").select("agent_id", "day").distinct()
    ranks = best_ranks(db.unit_profile, "agent_id", asked).withColumnRenamed("rank", "agent_rank")
    return join_grouped(checked, ranks, ["agent_id", "day"], "left").select(
        "agent_mission_id", "agent_id", "mission_id", "required_rank", "agent_rank",
        (F.col("agent_rank") <= F.col("required_rank")).alias("qualified"),
    )


def _ill_on(db: Database, day: str | dt.date) -> DataFrame:
    return db.med_record.filter(_covers(day)).select("person_id").distinct()


def _missions_worked_on(db: Database, role: str, work: DataFrame, name: str) -> DataFrame:
    """Per person, the distinct missions of all roles ever held; `work` holds distinct (role, mission_id).

    A person's busiest role counts as a whole. Only the missions of the other roles are listed per
    person, without those of the busiest one, so a busy role held by many is not multiplied out.
    """
    sizes = work.groupBy(role).agg(F.count("*").alias("n"))
    held = join_grouped(db.unit_profile.select("person_id", role).distinct(), sizes, role)
    busiest = held.groupBy("person_id").agg(F.max(F.struct("n", role)).alias("top")).select(
        "person_id", F.col("top.n").alias("most"), F.col(f"top.{role}").alias("busiest")
    )
    others = join_grouped(held, busiest, "person_id").filter(F.col(role) != F.col("busiest")).select("person_id", role, "busiest")
    listed = join_grouped(work, others, role).select("person_id", "busiest", "mission_id").distinct()
    counted = work.select(F.col(role).alias("busiest"), "mission_id")
    more = join_grouped(listed, counted, ["busiest", "mission_id"], "left_anti").groupBy("person_id").agg(F.count("*").alias("more"))
    return busiest.join(more, "person_id", "left").select("person_id", (F.col("most") + F.coalesce("more", F.lit(0))).alias(name))


def personnel_dossier(db: Database, day: str | dt.date) -> DataFrame:
    """Per person: rank, roles and health on `day`, and the missions ever worked on in each role."""
    current = db.unit_profile.filter(_covers(day)).groupBy("person_id").agg(
        F.min("rank").alias("rank"),
        F.count_distinct("agent_id").alias("agent_roles"),
        F.count_distinct("operator_id").alias("operator_roles"),
    )
    missions = db.mission.select("mission_id").distinct()
    assigned = db.agent_mission.filter("agent_id IS NOT NULL").select("agent_id", "mission_id").distinct().join(missions, "mission_id")
    operated = db.mission.filter("operator_id IS NOT NULL").select("operator_id", "mission_id").distinct()

    joined = db.person.select("person_id", "name").join(current, "person_id", "left")
    joined = joined.join(_missions_worked_on(db, "agent_id", assigned, "missions_as_agent"), "person_id", "left")
    joined = joined.join(_missions_worked_on(db, "operator_id", operated, "missions_as_operator"), "person_id", "left")
    joined = joined.join(_ill_on(db, day).withColumn("ill", F.lit(True)), "person_id", "left")
    count = lambda name: F.coalesce(name, F.lit(0).cast("bigint")).alias(name)
    return joined.select(
        "person_id", "name", "rank", count("agent_roles"), count("operator_roles"), count("missions_as_agent"),
        count("missions_as_operator"), F.coalesce("ill", F.lit(False)).alias("ill"),
    )


def refresh_agent_availability(db: Database, day: str | dt.date) -> DataFrame:
    """The agent table with every agent unavailable whose holder on `day` is ill on that day."""
    holders = db.unit_profile.filter(F.col("agent_id").isNotNull() & _covers(day)).select("agent_id", "person_id").distinct()
    ill = holders.join(_ill_on(db, day), "person_id").select("agent_id").distinct().withColumn("_ill", F.lit(True))
    available = F.when(F.col("_ill"), F.lit(False)).otherwise(F.col("available")).alias("available")
    return db.agent.join(ill, "agent_id", "left").select("agent_id", "name", available, "pack_id")


def _agent_ranks_on(db: Database, day: str | dt.date) -> DataFrame:
    held = db.unit_profile.filter(F.col("agent_id").isNotNull() & F.col("rank").isNotNull() & _covers(day))
    return held.groupBy("agent_id").agg(F.min("rank").alias("agent_rank"))


def loot_access_review(db: Database, day: str | dt.date) -> DataFrame:
    """Per agent, the loot of all missions ever assigned, and how much of it their rank on `day` may see.

    Loot is counted per mission and rank before it meets the agents, so a rich mission with many
    agents costs one row per rank and agent.
    """
    per_report = db.loot.groupBy("mission_result_id", F.col("rank").alias("needed")).agg(F.count("*").alias("n"))
    stages = db.mission_result.select("mission_result_id", "mission_id").distinct()
    per_mission = join_grouped(per_report, stages, "mission_result_id").groupBy("mission_id", "needed").agg(F.sum("n").alias("n"))
    assigned = db.agent_mission.select("agent_id", "mission_id").distinct()
    per_agent = join_grouped(assigned, per_mission, "mission_id").groupBy("agent_id", "needed").agg(F.sum("n").alias("n"))
    ranks = _agent_ranks_on(db, day)
    counts = per_agent.join(ranks, "agent_id", "left").groupBy("agent_id").agg(
        F.sum("n").alias("loot"), F.sum(F.when(F.col("needed") >= F.col("agent_rank"), F.col("n"))).alias("visible")
    )
    count = lambda name: F.coalesce(name, F.lit(0).cast("bigint")).alias(name)
    return (
        db.agent.select("agent_id").join(ranks, "agent_id", "left").join(counts, "agent_id", "left")
        .select("agent_id", "agent_rank", count("loot"), count("visible"))
    )


def staff_missions(db: Database, day: str | dt.date) -> tuple[DataFrame, DataFrame]:
    """Give each planned mission without staff on `day` one available agent of sufficient rank.

    Missions choose in order of required rank, highest first; each takes the lowest-ranked agent who
    suffices (ties by lower id). In that order agents wait like a stack: those of the next rank are
    laid on top, and each mission takes the topmost. So a mission gets the agent who was laid at the
    height it takes from, and all heights follow from one running sum. Each height is reached once a
    rank at most, which bounds the groups in which missions meet their agents. A mission without a
    required rank gets nobody.

    Returns (mission_id, agent_id, agent_rank; NULL if nobody is left) and the new agent_mission.
    """
    staffed = db.agent_mission.filter(_covers(day)).select("mission_id").distinct()
    planned = db.mission.filter("mission_status = 'PLANNING'").select("mission_id", "rank")
    planned = join_grouped(planned, staffed, "mission_id", "left_anti")
    free = db.agent.filter("available").select("agent_id").distinct().join(_agent_ranks_on(db, day), "agent_id")
    nobody = F.lit(None).cast("bigint")
    steps = free.select(
        F.col("agent_rank").alias("rank"), F.lit(0).alias("turn"), (-F.col("agent_id")).alias("tie"), F.lit(1).alias("step"),
        "agent_id", nobody.alias("mission_id"),
    ).union(planned.filter("rank IS NOT NULL").select("rank", F.lit(1), "mission_id", F.lit(-1), nobody, "mission_id"))
    order = ["rank", "turn", "tie"]
    heights = with_running_start(steps, order, "step", "height").withColumn("height", F.col("height") - F.col("turn"))
    topmost = F.lag(F.struct("agent_id", F.col("rank").alias("agent_rank"))).over(Window.partitionBy("height").orderBy(*order))
    chosen = heights.withColumn("_taken", topmost).filter("turn = 1").select("mission_id", "_taken.agent_id", "_taken.agent_rank")
    left_out = planned.filter("rank IS NULL").select("mission_id", nobody.alias("agent_id"), F.lit(None).cast("int").alias("agent_rank"))
    report = cut_lineage(chosen.union(left_out))

    added = assign_keys(
        report.filter("agent_id IS NOT NULL"), "agent_mission_id", ["mission_id"], next_key(db.agent_mission, "agent_mission_id")
    ).select(
        "agent_mission_id", "agent_id", "mission_id", F.lit(None).cast("string").alias("info"),
        F.lit(str(day)).cast("date").alias("date_from"), F.lit(None).cast("date").alias("date_to"),
    )
    return report, db.agent_mission.unionByName(added)


OPEN_ASSIGNMENTS_ON_SQL = """
SELECT agent_id, count(DISTINCT agent_mission_id) AS assignments, count(DISTINCT mission_id) AS missions
FROM agent_mission
WHERE agent_id IS NOT NULL AND date_from <= DATE '2010-01-01' AND (date_to IS NULL OR date_to >= DATE '2010-01-01')
GROUP BY agent_id
"""

MISSION_SUMMARY_SQL = f"""
WITH r AS ({TYPED_RESULTS_SQL})
SELECT m.mission_id, m.name, m.mission_status,
       (SELECT count(DISTINCT agent_id) FROM agent_mission a WHERE a.mission_id = m.mission_id) AS agents,
       (SELECT count(DISTINCT agent_mission_id) FROM agent_mission a WHERE a.mission_id = m.mission_id) AS assignments,
       (SELECT count(*) FROM r WHERE r.mission_id = m.mission_id) AS reports,
       (SELECT min(time) FROM r WHERE r.mission_id = m.mission_id) AS first_report,
       (SELECT max(time) FROM r WHERE r.mission_id = m.mission_id) AS last_report,
       (SELECT count(*) FROM loot l JOIN (SELECT DISTINCT mission_result_id, mission_id FROM r) s
        ON s.mission_result_id = l.mission_result_id WHERE s.mission_id = m.mission_id) AS loot
FROM mission m
"""

RANK_CHANGES_SQL = """
WITH p AS (SELECT *, lag(rank) OVER (PARTITION BY person_id ORDER BY date_from NULLS FIRST, unit_profile_id, rank) AS old_rank
           FROM unit_profile WHERE rank IS NOT NULL AND person_id IS NOT NULL)
SELECT person_id, unit_profile_id, date_from AS changed_on, old_rank, rank AS new_rank,
       CASE WHEN rank < old_rank THEN 'promotion' ELSE 'demotion' END AS change
FROM p WHERE rank <> old_rank
"""

ASSIGNMENT_RANK_CHECK_SQL = """
WITH a AS (SELECT * FROM agent_mission QUALIFY row_number() OVER (
               PARTITION BY agent_mission_id ORDER BY agent_id NULLS FIRST, mission_id NULLS FIRST, date_from NULLS FIRST) = 1),
m AS (SELECT mission_id, min(rank) AS required_rank FROM mission GROUP BY mission_id),
c AS (SELECT a.agent_mission_id, a.agent_id, a.mission_id, m.required_rank,
             (SELECT min(rank) FROM unit_profile u WHERE u.agent_id = a.agent_id AND u.date_from <= a.date_from
              AND (u.date_to IS NULL OR (u.date_to >= a.date_from))) AS agent_rank
      FROM a JOIN m ON m.mission_id = a.mission_id)
SELECT *, agent_rank <= required_rank AS qualified FROM c
"""

PERSONNEL_DOSSIER_SQL = """
WITH d AS (SELECT * FROM unit_profile WHERE date_from <= DATE '2010-01-01' AND (date_to IS NULL OR date_to >= DATE '2010-01-01')),
c AS (SELECT person_id, min(rank) AS rank, count(DISTINCT agent_id) AS agents, count(DISTINCT operator_id) AS operators
      FROM d GROUP BY person_id),
a AS (SELECT u.person_id, count(DISTINCT m.mission_id) AS n FROM unit_profile u JOIN agent_mission am ON am.agent_id = u.agent_id
      JOIN mission m ON m.mission_id = am.mission_id GROUP BY u.person_id),
o AS (SELECT u.person_id, count(DISTINCT m.mission_id) AS n FROM unit_profile u JOIN mission m ON m.operator_id = u.operator_id
      GROUP BY u.person_id)
SELECT p.person_id, p.name, c.rank, coalesce(c.agents, 0) AS agent_roles, coalesce(c.operators, 0) AS operator_roles,
       coalesce(a.n, 0) AS missions_as_agent, coalesce(o.n, 0) AS missions_as_operator,
       EXISTS (SELECT 1 FROM med_record r WHERE r.person_id = p.person_id AND r.date_from <= DATE '2010-01-01'
               AND (r.date_to IS NULL OR r.date_to >= DATE '2010-01-01')) AS ill
FROM person p LEFT JOIN c ON c.person_id = p.person_id LEFT JOIN a ON a.person_id = p.person_id
     LEFT JOIN o ON o.person_id = p.person_id
"""

REFRESH_AGENT_AVAILABILITY_SQL = """
WITH ill AS (SELECT u.agent_id FROM unit_profile u JOIN med_record r ON r.person_id = u.person_id
             WHERE u.date_from <= DATE '2010-01-01' AND (u.date_to IS NULL OR u.date_to >= DATE '2010-01-01')
               AND r.date_from <= DATE '2010-01-01' AND (r.date_to IS NULL OR r.date_to >= DATE '2010-01-01'))
SELECT agent_id, name, CASE WHEN agent_id IN (SELECT agent_id FROM ill WHERE agent_id IS NOT NULL) THEN false ELSE available END
       AS available, pack_id
FROM agent
"""

LOOT_ACCESS_REVIEW_SQL = """
WITH r AS (SELECT agent_id, min(rank) AS agent_rank FROM unit_profile
           WHERE date_from <= DATE '2010-01-01' AND (date_to IS NULL OR date_to >= DATE '2010-01-01') GROUP BY agent_id),
l AS (SELECT DISTINCT am.agent_id, l.loot_id, l.rank FROM agent_mission am
      JOIN mission_result mr ON mr.mission_id = am.mission_id JOIN loot l ON l.mission_result_id = mr.mission_result_id)
SELECT a.agent_id, r.agent_rank, (SELECT count(*) FROM l WHERE l.agent_id = a.agent_id) AS loot,
       (SELECT count(*) FROM l WHERE l.agent_id = a.agent_id AND l.rank >= r.agent_rank) AS visible
FROM agent a LEFT JOIN r ON r.agent_id = a.agent_id
"""
