"""Who can be traced from an exposed agent through shared missions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.database import Database
from dossier.plans.lineage import cut_lineage, scratch_path
from dossier.plans.skew import join_grouped

_REACHED = "agent_id bigint, through_agent_id bigint, steps int"


def latest_known_agent(db: Database) -> int | None:
    """The highest agent_id that has both an assignment and an agent row."""
    return db.agent_mission.join(db.agent.select("agent_id"), "agent_id", "left_semi").agg(F.max("agent_id")).first()[0]


def exposure_chain(db: Database, exposed: int | None = None) -> DataFrame:
    """Everyone linked to `exposed`, how many links away, and the acquaintance one link closer.

    Agents know each other if both were ever assigned to one mission. Each round passes through
    missions, not through pairs of agents: a mission takes the lowest agent who reached it last, and
    hands it to all others assigned. Rounds are kept as written tables, so a lost executor repeats
    one round at most. An agent without assignments reaches only themselves; without any known agent
    the result is empty.
    """
    spark = db.spark
    exposed = latest_known_agent(db) if exposed is None else exposed
    if exposed is None:
        return spark.createDataFrame([], _REACHED).select("agent_id", "steps", "through_agent_id")
    assigned = cut_lineage(db.agent_mission.filter("agent_id IS NOT NULL AND mission_id IS NOT NULL").select("agent_id", "mission_id").distinct())
    path = scratch_path(spark, "exposure")
    newest = spark.createDataFrame([(exposed, None)], "agent_id bigint, through_agent_id bigint")
    steps = 0
    while True:
        newest.write.parquet(f"{path}/steps={steps}")
        newest = spark.read.schema("agent_id bigint, through_agent_id bigint").parquet(f"{path}/steps={steps}")
        reached = spark.read.schema(_REACHED).parquet(path)
        if newest.isEmpty():
            return reached.select("agent_id", "steps", "through_agent_id")
        missions = join_grouped(assigned, newest.select("agent_id"), "agent_id").groupBy("mission_id").agg(
            F.min("agent_id").alias("through_agent_id")
        )
        met = join_grouped(assigned, missions, "mission_id").groupBy("agent_id").agg(F.min("through_agent_id").alias("through_agent_id"))
        newest = met.join(reached.select("agent_id"), "agent_id", "left_anti")
        steps += 1


EXPOSURE_CHAIN_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT agent_id, mission_id FROM agent_mission WHERE agent_id IS NOT NULL AND mission_id IS NOT NULL),
k AS (SELECT DISTINCT a.agent_id AS one, b.agent_id AS other FROM e a JOIN e b ON a.mission_id = b.mission_id AND a.agent_id <> b.agent_id),
w(agent_id, steps) USING KEY (agent_id) AS (
    SELECT max(agent_id), 0 FROM agent_mission WHERE agent_id IN (SELECT agent_id FROM agent)
    UNION
    SELECT k.other, min(w.steps) + 1 FROM w JOIN k ON k.one = w.agent_id
    WHERE NOT EXISTS (SELECT 1 FROM recurring.w r WHERE r.agent_id = k.other) GROUP BY k.other)
SELECT w.agent_id, w.steps, (SELECT min(k.one) FROM k JOIN w c ON c.agent_id = k.one
                             WHERE k.other = w.agent_id AND c.steps = w.steps - 1) AS through_agent_id
FROM w WHERE w.agent_id IS NOT NULL
"""
