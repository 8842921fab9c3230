"""Stage reports as a stream: typed, each report kept once, unreadable times quarantined.

The file source, the deduplication state and the Parquet file sink are all tracked in the
checkpoint, so a stopped job resumes where it left off and no report is lost or written twice.
No watermark is set: a report is never dropped for being late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions.sql import TYPED_RESULTS_SQL
from dossier.functions.times import result_time
from dossier.schema import TABLES


def stream_mission_results(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every report file now in `source_dir` and return the typed result table.

    `source_dir` may be a pattern that matches several files or folders.

    Writes `<out_dir>/results` (mission_result_id, mission_id, info, time) and
    `<out_dir>/quarantine` (reports whose time cannot be read, with the stored text).
    """
    reader = spark.readStream.schema(TABLES["mission_result"].schema(stored=True)).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reports = reader.parquet(source_dir).withColumn("_time", result_time(F.col("time")))

    readable = (
        reports.filter(F.col("_time").isNotNull())
        .select("mission_result_id", "mission_id", "info", F.col("_time").alias("time"))
        .dropDuplicates(["mission_result_id"])
    )
    unreadable = (
        reports.filter(F.col("_time").isNull())
        .select("mission_result_id", "mission_id", "info", F.col("time").alias("time_text"))
        .dropDuplicates(["mission_result_id"])
    )
    queries = [
        frame.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/{name}")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(f"{out_dir}/{name}")
        for name, frame in (("results", readable), ("quarantine", unreadable))
    ]
    for query in queries:
        query.awaitTermination()
    return spark.read.schema(readable.schema).parquet(f"{out_dir}/results")  # there may be no report yet


STREAM_MISSION_RESULTS_SQL = f"""
SELECT * FROM ({TYPED_RESULTS_SQL}) WHERE time IS NOT NULL
"""
