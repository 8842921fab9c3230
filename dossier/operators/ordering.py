"""Sorted listings with an explicit position column, and the top-k latest reports.

Ties are broken by the primary key, so every order is total and positions are repeatable.
Strings sort by Unicode code point (binary), case-sensitive, unless a collation is named: with
`collation="ru"` names follow Russian dictionary order (ё beside е, case ignored first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dossier.database import Database
from dossier.functions.sql import TYPED_RESULTS_SQL
from dossier.plans.positions import with_position
from dossier.schema import TABLES


def _positioned(df: DataFrame, table: str, order) -> DataFrame:
    return with_position(df, order).select("position", *TABLES[table].column_names)


def packs_newest_first(db: Database) -> DataFrame:
    return _positioned(db.pack, "pack", [F.col("pack_id").desc()])


def _name(collation: str | None):
    return F.collate(F.col("name"), collation) if collation else F.col("name")


def agents_by_name(db: Database, collation: str | None = None) -> DataFrame:
    return _positioned(db.agent, "agent", [_name(collation), F.col("agent_id")])


def missions_by_rank(db: Database) -> DataFrame:
    return _positioned(db.mission, "mission", [F.col("rank"), F.col("mission_id")])


def missions_by_name(db: Database, collation: str | None = None) -> DataFrame:
    return _positioned(db.mission, "mission", [_name(collation), F.col("mission_id")])


def items_by_name(db: Database, collation: str | None = None) -> DataFrame:
    return _positioned(db.gear, "gear", [_name(collation), F.col("item_id")])


_RESULT_COLUMNS = ("mission_result_id", "mission_id", "info", "time")


def latest_results(db: Database, k: int = 10) -> DataFrame:
    """The k latest reports by converted time, ties by higher id; unreadable times excluded.

    `orderBy(...).limit(k)` plans as a per-partition top-k followed by a merge of k rows per task,
    so numbering the k survivors in one window is cheap.
    """
    order = [F.col("time").desc(), F.col("mission_result_id").desc()]
    top = db.mission_result.filter(F.col("time").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"), *_RESULT_COLUMNS)


def results_chronological(db: Database) -> DataFrame:
    """All reports with a readable time, oldest first, ties by id."""
    readable = db.mission_result.filter(F.col("time").isNotNull()).select(*_RESULT_COLUMNS)
    return with_position(readable, [F.col("time"), F.col("mission_result_id")]).select("position", *_RESULT_COLUMNS)


PACKS_NEWEST_FIRST_SQL = """
SELECT row_number() OVER (ORDER BY pack_id DESC) AS position, pack_id, name, info FROM pack
"""
AGENTS_BY_NAME_SQL = """
SELECT row_number() OVER (ORDER BY name, agent_id) AS position, agent_id, name, available, pack_id
FROM agent
"""
MISSIONS_BY_RANK_SQL = """
SELECT row_number() OVER (ORDER BY rank, mission_id) AS position, mission_id, name, rank, info,
       operator_id, mission_status FROM mission
"""
MISSIONS_BY_NAME_SQL = """
SELECT row_number() OVER (ORDER BY name, mission_id) AS position, mission_id, name, rank, info,
       operator_id, mission_status FROM mission
"""
ITEMS_BY_NAME_SQL = """
SELECT row_number() OVER (ORDER BY name, item_id) AS position, item_id, name, info, pack_id FROM gear
"""
LATEST_RESULTS_SQL = f"""
WITH r AS ({TYPED_RESULTS_SQL})
SELECT row_number() OVER (ORDER BY time DESC, mission_result_id DESC) AS position,
       mission_result_id, mission_id, info, time
FROM r WHERE time IS NOT NULL ORDER BY time DESC, mission_result_id DESC LIMIT 10
"""
RESULTS_CHRONOLOGICAL_SQL = f"""
WITH r AS ({TYPED_RESULTS_SQL})
SELECT row_number() OVER (ORDER BY time, mission_result_id) AS position,
       mission_result_id, mission_id, info, time
FROM r WHERE time IS NOT NULL
"""
