"""A board of all missions, kept current while stage reports stream in.

The stream keeps one running row per mission and, per batch, appends the rows that changed to the
stored board. The latest row of a mission is its current state, so the board can be read at any
time, and a batch repeated after a stop adds the same rows again without changing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions.sql import TYPED_RESULTS_SQL
from dossier.functions.times import result_time
from dossier.schema import TABLES

_CHANGES = "mission_id bigint, reports bigint, latest struct<time: timestamp_ntz, mission_result_id: bigint, info: string>, batch bigint"


def update_board(
    spark: SparkSession,
    source_dir: str,
    board_dir: str,
    checkpoint_dir: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Take in every report file now in `source_dir` that was not taken in before.

    `source_dir` may be a pattern that matches several files or folders.
    Reports are told apart by id and never dropped for being late, so the ids stay in the state.
    Reports without a readable time or a mission are left out.
    """
    reader = spark.readStream.schema(TABLES["mission_result"].schema(stored=True)).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reports = reader.parquet(source_dir).withColumn("time", result_time(F.col("time"))).filter("time IS NOT NULL AND mission_id IS NOT NULL")
    running = reports.dropDuplicates(["mission_result_id"]).groupBy("mission_id").agg(
        F.count("*").alias("reports"), F.max(F.struct("time", "mission_result_id", "info")).alias("latest")
    )

    def store(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("bigint")).write.mode("append").parquet(board_dir)

    spark.createDataFrame([], _CHANGES).write.mode("append").parquet(board_dir)  # readable from the start
    query = (
        running.writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_board(missions: DataFrame, board_dir: str) -> DataFrame:
    """The current row of every mission that has reports."""
    changes = missions.sparkSession.read.schema(_CHANGES).parquet(board_dir)
    current = changes.groupBy("mission_id").agg(F.max_by(F.struct("reports", "latest"), "batch").alias("now"))
    return missions.select("mission_id", "name", "mission_status").join(current, "mission_id").select(
        "mission_id", "name", "mission_status", "now.reports", F.col("now.latest.mission_result_id").alias("last_report_id"),
        F.col("now.latest.time").alias("last_time"), F.col("now.latest.info").alias("last_info"),
    )


STREAM_MISSION_BOARD_SQL = f"""
WITH r AS (SELECT * FROM ({TYPED_RESULTS_SQL}) WHERE time IS NOT NULL),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY mission_id ORDER BY time DESC, mission_result_id DESC) = 1)
SELECT m.mission_id, m.name, m.mission_status, (SELECT count(DISTINCT mission_result_id) FROM r WHERE r.mission_id = m.mission_id) AS reports,
       l.mission_result_id AS last_report_id, l.time AS last_time, l.info AS last_info
FROM mission m JOIN l ON l.mission_id = m.mission_id
"""
