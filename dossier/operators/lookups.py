"""Listings, NULL filters and lookups by key or text for many requested values at once.

A lookup takes a DataFrame of requested values and answers with a semi join, so any number of
requests costs one scan and one join, and repeated requests give each match once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.database import Database
from dossier.schema import TABLES


def list_agents(db: Database, names_only: bool = False) -> DataFrame:
    return db.agent.select("name") if names_only else db.agent.select(*TABLES["agent"].column_names)


def list_operators(db: Database) -> DataFrame:
    return db.operator_role.select("operator_id", "info", "available")


def list_persons(db: Database) -> DataFrame:
    return db.person.select("person_id", "name")


def list_profiles(db: Database) -> DataFrame:
    return db.unit_profile.select(*TABLES["unit_profile"].column_names)


def agents_without_pack(db: Database) -> DataFrame:
    return db.agent.filter(F.col("pack_id").isNull())


def missions_without_operator(db: Database) -> DataFrame:
    return db.mission.filter(F.col("operator_id").isNull())


def items_without_pack(db: Database) -> DataFrame:
    return db.gear.filter(F.col("pack_id").isNull())


def _requested(values: DataFrame, column: str) -> DataFrame:
    return values.select(F.col(values.columns[0]).alias(column))


def lookup_by_key(db: Database, table: str, keys: DataFrame) -> DataFrame:
    """Whole rows of `table` whose primary key is among `keys` (first column); missing keys give nothing."""
    key = TABLES[table].key
    return db[table].join(_requested(keys, key), key, "left_semi").select(*db[table].columns)


def missions_by_operator(db: Database, operator_ids: DataFrame) -> DataFrame:
    return db.mission.join(_requested(operator_ids, "operator_id"), "operator_id", "left_semi").select(
        *TABLES["mission"].column_names
    )


def assignments_by_agent(db: Database, agent_ids: DataFrame) -> DataFrame:
    return db.agent_mission.join(_requested(agent_ids, "agent_id"), "agent_id", "left_semi").select(
        "agent_id", "mission_id", "info", "date_from", "date_to"
    )


def lookup_by_text(db: Database, table: str, column: str, values: DataFrame) -> DataFrame:
    """Rows of `table` whose `column` equals a requested value exactly (case, blanks, Unicode form)."""
    return db[table].join(_requested(values, column), column, "left_semi").select(*db[table].columns)


def resolve_ids(db: Database, table: str, column: str, values: DataFrame) -> DataFrame:
    """For each distinct requested text, the lowest key of `table` with exactly that `column`, or NULL."""
    key = TABLES[table].key
    wanted = _requested(values, column).distinct()
    # Only rows holding a requested text are aggregated; a text shared by very many rows is
    # reduced by the map-side partial minimum.
    lowest = db[table].select(column, key).join(wanted, column, "left_semi").groupBy(column).agg(F.min(key).alias(key))
    return wanted.join(lowest, column, "left").select(column, key)


LIST_AGENTS_SQL = "SELECT agent_id, name, available, pack_id FROM agent"
LIST_OPERATORS_SQL = "SELECT operator_id, info, available FROM operator_role"
LIST_PERSONS_SQL = "SELECT person_id, name FROM person"
LIST_PROFILES_SQL = """
SELECT unit_profile_id, info, rank, person_id, date_from, date_to, agent_id, operator_id FROM unit_profile
"""
AGENTS_WITHOUT_PACK_SQL = "SELECT * FROM agent WHERE pack_id IS NULL"
MISSIONS_WITHOUT_OPERATOR_SQL = "SELECT * FROM mission WHERE operator_id IS NULL"
ITEMS_WITHOUT_PACK_SQL = "SELECT * FROM gear WHERE pack_id IS NULL"
