"""Queries keep whole, exact results when one key holds a third of a table's rows.

The hot keys are made up for the test: every third assignment is moved to one agent, every third
one of the rest to one mission, every third stage report to that mission with one shared time
text, and every third loot to one report. Broadcasts are switched off and adaptive skew splitting
is forced, as on a cluster where these tables are too large to broadcast.
"""

import pytest
from pyspark.sql import functions as F
from dossier.plans.skew import broadcast_if_few, join_all_pairs
from dossier.sources.parquet import load_database
from dossier.schema import LOAD_ORDER
from tests.conftest import rows_of

HOT_CASES = (
    "successful_agent_missions", "role_conflicts", "agents_always_loot", "agent_mission_counts",
    "loot_by_agent", "lootless_assignments", "mission_roster", "assignments_ending_after",
    "results_chronological", "latest_results", "integrity_audit",
)

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def hot_root(spark, data_dir, tmp_path_factory):
    root = f"{data_dir}/sf0.001"
    out = str(tmp_path_factory.mktemp("hot"))
    db = load_database(spark, root, convert_times=False)
    agent = db.agent.agg(F.min("agent_id")).first()[0]
    mission = db.mission.agg(F.min("mission_id")).first()[0]
    result = db.mission_result.agg(F.min("mission_result_id")).first()[0]
    changed = {
        "agent_mission": db.agent_mission.withColumn(
            "agent_id", F.when(F.col("agent_mission_id") % 3 == 0, F.lit(agent)).otherwise(F.col("agent_id"))
        ).withColumn(
            "mission_id", F.when(F.col("agent_mission_id") % 3 == 1, F.lit(mission)).otherwise(F.col("mission_id"))
        ),
        "mission_result": db.mission_result.withColumn(
            "mission_id", F.when(F.col("mission_result_id") % 3 == 0, F.lit(mission)).otherwise(F.col("mission_id"))
        ).withColumn(
            "time", F.when(F.col("mission_result_id") % 3 == 0, F.lit("01-01-2010 00:00:00")).otherwise(F.col("time"))
        ),
        "loot": db.loot.withColumn(
            "mission_result_id", F.when(F.col("loot_id") % 3 == 0, F.lit(result)).otherwise(F.col("mission_result_id"))
        ),
    }
    for name in LOAD_ORDER:
        changed.get(name, db[name]).write.parquet(f"{out}/{name}.parquet")
    for name in ("profile_request", "events"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    return out


def test_all_pairs_of_a_hot_key_are_made_in_many_places(spark):
    for n_left, n_right in ((60, 40), (40, 60)):
        left = spark.createDataFrame([(1, i) for i in range(n_left)] + [(2, 0), (2, 0), (3, 1), (None, 1)], "k int, a int")
        right = spark.createDataFrame([(1, i) for i in range(n_right)] + [(2, 0), (2, 0), (4, 1), (None, 1)], "k int, b int")
        got = join_all_pairs(left, right, "k", pairs_per_part=100)
        assert rows_of(got) == rows_of(left.join(right, "k"))
        assert got.filter("k = 1").select(F.spark_partition_id()).distinct().count() > 1


def test_few_stored_rows_spare_the_other_side_a_shuffle(spark, capsys):
    few = spark.range(3).checkpoint()
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        spark.range(100).join(broadcast_if_few(few), "id", "left").explain()
        assert "BroadcastHashJoin" in capsys.readouterr().out
        spark.range(100).join(broadcast_if_few(few, most=2), "id", "left").explain()
        assert "BroadcastHashJoin" not in capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
