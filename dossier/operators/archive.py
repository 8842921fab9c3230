"""Moving long finished missions, with everything that belongs to them, out of the live tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dossier.database import Database
from dossier.functions.sql import TYPED_RESULTS_SQL
from dossier.plans.lineage import cut_lineage
from dossier.plans.skew import join_grouped
from dossier.schema import FINISHED, TABLES
from dossier.sources.parquet import typed_results
from dossier.sources.writers import bulk_write

ARCHIVED_TABLES = ("mission", "agent_mission", "mission_result", "loot")


def marked_for_archive(db: Database, day: str | dt.date) -> dict[str, DataFrame]:
    """The four tables with `_mission` and `_year`, which are NULL on rows that stay.

    A mission goes if it is finished and its latest readable report is from before `day`; `_year` is
    the year of that report. Its assignments, reports and their loot go with it.
    """
    reports = db.mission_result.select("mission_id", "time")
    if isinstance(reports.schema["time"].dataType, T.StringType):
        reports = typed_results(reports)
    latest = reports.groupBy("mission_id").agg(F.max("time").alias("latest")).filter(
        F.col("latest") < F.lit(str(day)).cast("date").cast("timestamp_ntz")
    )
    finished = db.mission.filter(F.col("mission_status") == FINISHED).select("mission_id").distinct()
    old = cut_lineage(
        finished.join(latest, "mission_id").select("mission_id", F.col("mission_id").alias("_mission"), F.year("latest").alias("_year"))
    )
    marked = {name: join_grouped(db[name], old, "mission_id", "left") for name in ARCHIVED_TABLES[:3]}
    old_reports = join_grouped(db.mission_result.select("mission_result_id", "mission_id"), old, "mission_id").select(
        "mission_result_id", "_mission", "_year"
    )
    marked["loot"] = join_grouped(db.loot, old_reports.distinct(), "mission_result_id", "left")
    return marked


def archive_missions(db: Database, day: str | dt.date, out_dir: str) -> DataFrame:
    """Split the four tables into `archive/` (by year) and `live/`, and list the archived rows.

    The tables read are never changed. The manifest of `live/` is written last: without it, the run
    did not finish, and the tables read are still the whole truth.
    """
    marked = marked_for_archive(db, day)
    moved = None
    for name, rows in marked.items():
        gone = rows.filter("_year IS NOT NULL")
        gone.select(*TABLES[name].column_names, F.col("_year").alias("archive_year")).write.mode("errorifexists").partitionBy(
            "archive_year"
        ).parquet(f"{out_dir}/archive/{name}.parquet")
        listed = gone.select(
            F.lit(name).alias("table_name"), F.col(TABLES[name].key).alias("row_key"), F.col("_mission").alias("mission_id"),
            F.col("_year").alias("archive_year"),
        ).distinct()
        moved = listed if moved is None else moved.union(listed)
    moved.write.mode("errorifexists").parquet(f"{out_dir}/archived_rows.parquet")
    live = {name: rows.filter("_year IS NULL").select(*TABLES[name].column_names) for name, rows in marked.items()}
    bulk_write(Database(db.spark, live), f"{out_dir}/live")
    return db.spark.read.parquet(f"{out_dir}/archived_rows.parquet")


ARCHIVE_MISSIONS_SQL = f"""
WITH r AS ({TYPED_RESULTS_SQL}),
o AS (SELECT m.mission_id, year(max(r.time))::INTEGER AS archive_year FROM mission m JOIN r ON r.mission_id = m.mission_id
      WHERE m.mission_status = 'FINISHED' GROUP BY m.mission_id HAVING max(r.time) < TIMESTAMP '2010-01-01')
SELECT 'mission' AS table_name, mission_id AS row_key, mission_id, archive_year FROM o
UNION SELECT 'agent_mission', a.agent_mission_id, o.mission_id, archive_year FROM agent_mission a JOIN o ON o.mission_id = a.mission_id
UNION SELECT 'mission_result', r.mission_result_id, o.mission_id, archive_year FROM r JOIN o ON o.mission_id = r.mission_id
UNION SELECT 'loot', l.loot_id, o.mission_id, archive_year FROM loot l JOIN r ON r.mission_result_id = l.mission_result_id
      JOIN o ON o.mission_id = r.mission_id
"""
