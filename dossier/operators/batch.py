"""The five parameterised lookups for a table of many requests at once.

Instead of planning and running one query per parameter value, each lookup runs once over the
whole request table and tags every output row with its request_id. Name lookups are equi-joins
to the requests; date and time lookups are range joins (see `range_join`).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.database import Database
from dossier.plans.ranges import range_join, sums_at
from dossier.plans.skew import join_grouped

LOOKUPS = (
    "agents_of_person", "operator_medical_history", "agent_equipment", "results_in_period", "assignments_ending_after",
)


def agents_of_person_batch(db: Database, requests: DataFrame) -> DataFrame:
    """requests: (request_id, name)."""
    persons = db.person.select("person_id", F.col("name").alias("person_name")).join(
        requests.select("request_id", F.col("name").alias("person_name")), "person_name"
    )
    profiles = db.unit_profile.select("person_id", "agent_id", "rank").filter(F.col("agent_id").isNotNull())
    agents = db.agent.select("agent_id", F.col("name").alias("agent_name"), "pack_id").filter(F.col("pack_id").isNotNull())
    packs = db.pack.select("pack_id", F.col("name").alias("pack_name"))
    return (
        persons.join(profiles, "person_id").join(agents, "agent_id").join(packs, "pack_id")
        .select("request_id", "agent_id", "agent_name", "person_name", "pack_name", "rank")
    )


def agent_equipment_batch(db: Database, requests: DataFrame) -> DataFrame:
    """requests: (request_id, name)."""
    agents = db.agent.select("name", "pack_id").filter(F.col("pack_id").isNotNull()).join(
        requests.select("request_id", "name"), "name"
    )
    packs = db.pack.select("pack_id", F.col("name").alias("pack"))
    items = db.gear.select("pack_id", F.col("name").alias("item")).filter(F.col("pack_id").isNotNull())
    return agents.join(packs, "pack_id").join(items, "pack_id").select("request_id", "name", "pack", "item")


def operator_medical_history_batch(db: Database, requests: DataFrame) -> DataFrame:
    """requests: (request_id, d); records with date_to < d."""
    records = db.med_record.select("person_id", "title", "date_from", "date_to")
    matched = range_join(records, requests.select("request_id", "d"), "date_to", None, "d", high_inclusive=False)
    profiles = (
        db.unit_profile.select("person_id", "operator_id").filter(F.col("operator_id").isNotNull())
        .join(db.operator_role.select("operator_id"), "operator_id", "left_semi")
    )
    return (
        matched.join(db.person.select("person_id", "name"), "person_id").join(profiles, "person_id")
        .select("request_id", "operator_id", "name", "title", "date_from", "date_to")
    )


def results_in_period_batch(db: Database, requests: DataFrame) -> DataFrame:
    """requests: (request_id, a, b); converted times with a <= time <= b."""
    results = db.mission_result.select("mission_id", "time", F.col("info").alias("mission_res"))
    matched = range_join(results, requests.select("request_id", "a", "b"), "time", "a", "b")
    missions = db.mission.select("mission_id", "name", "info", "operator_id").filter(F.col("operator_id").isNotNull())
    operators = db.operator_role.select("operator_id", F.col("info").alias("operator_info"))
    return (
        matched.join(missions, "mission_id").join(operators, "operator_id")
        .select("request_id", "mission_id", "name", "info", "operator_info", "mission_res")
    )


def assignments_ending_after_batch(db: Database, requests: DataFrame) -> DataFrame:
    """requests: (request_id, d); assignments with date_to > d."""
    assignments = db.agent_mission.select("agent_mission_id", "agent_id", "mission_id", "date_from", "date_to")
    matched = range_join(assignments, requests.select("request_id", "d"), "date_to", "d", None, low_inclusive=False)
    agents = db.agent.select("agent_id", F.col("name").alias("agent_name"))
    missions = (
        db.mission.select("mission_id", F.col("name").alias("mission_name"), "operator_id")
        .filter(F.col("operator_id").isNotNull())
        .join(db.operator_role.select("operator_id"), "operator_id", "left_semi")
    )
    return (
        matched.join(missions, "mission_id").join(agents, "agent_id")
        .select("request_id", "agent_mission_id", "agent_name", "mission_name", "date_from", "date_to")
    )


def _times_found(rows: DataFrame, key: str) -> DataFrame:
    """How many rows hold each key, as (key, times)."""
    return rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("times"))


def _weighted(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """Multiply each row's weight by how often its key is found on the other side of a join."""
    return join_grouped(rows, found, key).withColumn("weight", F.col("weight") * F.col("times")).drop("times", key)


def _ended_records(db: Database) -> DataFrame:
    """Health records by end, weighted by the operator profiles of their person."""
    profiles = db.unit_profile.select("person_id", "operator_id").join(
        db.operator_role.select("operator_id"), "operator_id", "left_semi"
    )
    records = db.med_record.select("person_id", F.col("person_id").alias("_person"), F.col("date_to").alias("value"), F.lit(1).alias("weight"))
    known = _weighted(records, _times_found(db.person.select("person_id"), "person_id"), "person_id")
    return _weighted(known.withColumnRenamed("_person", "person_id"), _times_found(profiles, "person_id"), "person_id")


def _missions_with_operator(db: Database) -> DataFrame:
    """How many rows each mission gives when joined with its operator, as (mission_id, times)."""
    missions = db.mission.select("mission_id", "operator_id", F.lit(1).alias("weight"))
    led = _weighted(missions, _times_found(db.operator_role, "operator_id"), "operator_id")
    return led.groupBy("mission_id").agg(F.sum("weight").alias("times"))


def _timed_results(db: Database) -> DataFrame:
    results = db.mission_result.select("mission_id", F.col("time").alias("value"), F.lit(1).alias("weight"))
    return _weighted(results, _missions_with_operator(db), "mission_id")


def _ended_assignments(db: Database) -> DataFrame:
    ended = db.agent_mission.select("mission_id", "agent_id", F.col("date_to").alias("value"), F.lit(1).alias("weight"))
    return _weighted(_weighted(ended, _missions_with_operator(db), "mission_id"), _times_found(db.agent, "agent_id"), "agent_id")


def _counted_by_date(requests: DataFrame, weighted: DataFrame, low: str | None, high: str | None, inclusive: bool) -> DataFrame:
    """Rows between two bounds per request, as differences of running sums; no row meets a request."""
    bounds = reduce(DataFrame.union, [requests.select(F.col(c).alias("value")) for c in (low, high) if c])
    sums = sums_at(weighted, bounds)
    counted = requests
    for column, side in ((low, "low"), (high, "high")):
        if column:
            own = sums.toDF(column, *(f"_{side}_{name}" for name in ("below", "upto", "above")))
            counted = join_grouped(counted, own, column)
    if low and high:
        rows = F.col("_high_upto") - F.col("_low_below") if inclusive else F.col("_high_below") - F.col("_low_upto")
    elif high:
        rows = F.col("_high_upto" if inclusive else "_high_below")
    else:
        rows = F.col("_low_above")
    return counted.select("request_id", F.greatest(rows, F.lit(0)).alias("count"))


def _counted_by_name(db: Database, requests: DataFrame, run: Callable[[Database, DataFrame], DataFrame]) -> DataFrame:
    """Rows per request; each distinct name is looked up once, however often it is requested."""
    names = requests.select(F.col("name").alias("request_id"), "name").filter(F.col("name").isNotNull()).distinct()
    counts = run(db, names).groupBy(F.col("request_id").alias("name")).count()
    return join_grouped(requests, counts, "name").select("request_id", "count")


def parameter_batch(db: Database, requests: DataFrame) -> DataFrame:
    """Count the rows of every request of (request_id, lookup, name, d, a, b), 0 when nothing matches.

    The lookups above return the rows themselves, each with its request. To count them, dates need no
    pair of a row and a request: running sums over the sorted dates give the rows before any bound.
    """

    def of(lookup: str) -> DataFrame:
        return requests.filter(F.col("lookup") == lookup)

    counted = {
        "agents_of_person": _counted_by_name(db, of("agents_of_person"), agents_of_person_batch),
        "agent_equipment": _counted_by_name(db, of("agent_equipment"), agent_equipment_batch),
        "operator_medical_history": _counted_by_date(of("operator_medical_history"), _ended_records(db), None, "d", False),
        "results_in_period": _counted_by_date(of("results_in_period"), _timed_results(db), "a", "b", True),
        "assignments_ending_after": _counted_by_date(of("assignments_ending_after"), _ended_assignments(db), "d", None, False),
    }
    found = reduce(DataFrame.unionByName, [rows.withColumn("lookup", F.lit(lookup)) for lookup, rows in counted.items()])
    return (
        requests.select("request_id", "lookup")
        .join(found, ["request_id", "lookup"], "left")
        .select("lookup", "request_id", F.coalesce("count", F.lit(0)).cast("bigint").alias("rows"))
    )
