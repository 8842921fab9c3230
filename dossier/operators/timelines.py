"""Overlapping periods turned into timelines: which rank or load held from which day to which.

A period covers its first and its last day and is open without a last one; one that ends before it
starts covers nothing. Beginnings and ends are added up per day before they are put in order, so
what is ordered for one person or agent is bounded by the days of the calendar, however many
periods there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dossier.database import Database
from dossier.plans.skew import join_grouped


def day_changes(periods: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, day, n): 1 on the first day of each period, -1 on the day after its last."""
    held = periods.filter("date_from IS NOT NULL AND (date_to IS NULL OR date_to >= date_from)")
    starts = held.select(*keys, F.col("date_from").alias("day"), F.lit(1).alias("n"))
    ends = held.filter("date_to IS NOT NULL").select(*keys, F.date_add("date_to", 1).alias("day"), F.lit(-1).alias("n"))
    return starts.union(ends)


def best_ranks(profiles: DataFrame, holder: str, asked: DataFrame) -> DataFrame:
    """The best (smallest) rank of each holder on each day asked for (holder, day).

    `rank` is NULL on days without one. Holders who never had a rank are left out.
    """
    ranked = profiles.filter(F.col(holder).isNotNull() & F.col("rank").isNotNull())
    questions = join_grouped(asked, ranked.select(holder, "rank").distinct(), holder).select(
        holder, "rank", "day", F.lit(0).alias("n"), F.lit(True).alias("asked")
    )
    days = (
        day_changes(ranked, [holder, "rank"]).withColumn("asked", F.lit(False)).union(questions)
        .groupBy(holder, "rank", "day").agg(F.sum("n").alias("n"), F.max("asked").alias("asked"))
    )
    so_far = Window.partitionBy(holder, "rank").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        days.withColumn("periods", F.sum("n").over(so_far))
        .filter("asked")
        .groupBy(holder, "day").agg(F.min(F.when(F.col("periods") > 0, F.col("rank"))).alias("rank"))
    )


def rank_timeline(db: Database) -> DataFrame:
    """Each person's best rank as periods that neither overlap nor touch at the same rank.

    Days without a rank are left out. `valid_to` is NULL where the rank still holds.
    """
    ranked = db.unit_profile.filter("person_id IS NOT NULL AND rank IS NOT NULL")
    days = day_changes(ranked, ["person_id"]).select("person_id", "day").distinct()
    career = Window.partitionBy("person_id").orderBy("day")
    return (
        best_ranks(ranked, "person_id", days)
        .withColumn("_before", F.lag("rank").over(career))
        .filter(~F.col("rank").eqNullSafe(F.col("_before")))
        .withColumn("valid_to", F.date_sub(F.lead("day").over(career), 1))
        .filter("rank IS NOT NULL")
        .select("person_id", F.col("day").alias("valid_from"), "valid_to", "rank")
    )


def agent_peak_load(db: Database) -> DataFrame:
    """Per agent, the most missions at once, and the first unbroken run of days with that many.

    Overlapping assignments of an agent to one mission count as one. `peak_to` is NULL if the run
    has no end.
    """
    assigned = db.agent_mission.filter("agent_id IS NOT NULL AND mission_id IS NOT NULL")
    pair = ["agent_id", "mission_id"]
    so_far = (Window.unboundedPreceding, 0)
    after = F.sum("n").over(Window.partitionBy(*pair).orderBy("day").rowsBetween(*so_far))
    on_mission = day_changes(assigned, pair).groupBy(*pair, "day").agg(F.sum("n").alias("n")).withColumn("after", after)
    joined_or_left = (F.col("after") > 0).cast("int") - (F.col("after") > F.col("n")).cast("int")
    loads = on_mission.groupBy("agent_id", "day").agg(F.sum(joined_or_left).alias("n")).filter("n <> 0")
    career = Window.partitionBy("agent_id").orderBy("day")
    runs = loads.select(
        "agent_id", "day", F.sum("n").over(career.rowsBetween(*so_far)).alias("load"),
        F.date_sub(F.lead("day").over(career), 1).alias("until"),
    )
    peak = F.min(F.struct((-F.col("load")).alias("negated"), "day", "until")).alias("peak")
    return runs.groupBy("agent_id").agg(peak).select(
        "agent_id", (-F.col("peak.negated")).alias("peak_missions"), F.col("peak.day").alias("peak_from"),
        F.col("peak.until").alias("peak_to"),
    )


RANK_TIMELINE_SQL = """
WITH p AS (SELECT * FROM unit_profile WHERE person_id IS NOT NULL AND rank IS NOT NULL AND (date_to IS NULL OR date_to >= date_from)),
d AS (SELECT person_id, date_from AS day FROM p UNION SELECT person_id, date_to + 1 FROM p WHERE date_to IS NOT NULL),
r AS (SELECT person_id, day, (SELECT min(rank) FROM p WHERE p.person_id = d.person_id AND p.date_from <= d.day
                              AND (p.date_to IS NULL OR p.date_to >= d.day)) AS rank FROM d WHERE day IS NOT NULL),
c AS (SELECT *, lag(rank) OVER (PARTITION BY person_id ORDER BY day) AS old FROM r),
s AS (SELECT *, lead(day) OVER (PARTITION BY person_id ORDER BY day) - 1 AS valid_to FROM c WHERE rank IS DISTINCT FROM old)
SELECT person_id, day AS valid_from, valid_to::DATE AS valid_to, rank FROM s WHERE rank IS NOT NULL
"""

AGENT_PEAK_LOAD_SQL = """
WITH a AS (SELECT * FROM agent_mission WHERE agent_id IS NOT NULL AND (date_to IS NULL OR date_to >= date_from)),
d AS (SELECT agent_id, date_from AS day FROM a UNION SELECT agent_id, date_to + 1 FROM a WHERE date_to IS NOT NULL),
l AS (SELECT agent_id, day, (SELECT count(DISTINCT mission_id) FROM a WHERE a.agent_id = d.agent_id AND a.date_from <= d.day
                             AND (a.date_to IS NULL OR a.date_to >= d.day)) AS load FROM d WHERE day IS NOT NULL),
m AS (SELECT agent_id, max(load) AS peak FROM l GROUP BY agent_id HAVING max(load) > 0),
f AS (SELECT m.agent_id, peak, min(day) AS first FROM m JOIN l ON l.agent_id = m.agent_id AND l.load = peak GROUP BY ALL)
SELECT agent_id, peak AS peak_missions, first::DATE AS peak_from,
       (SELECT min(day) - 1 FROM l WHERE l.agent_id = f.agent_id AND day > first AND load <> peak)::DATE AS peak_to
FROM f
"""
