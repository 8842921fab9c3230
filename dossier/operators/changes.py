"""Changes to data and schema, expressed as joins over whole tables.

Each operator takes the database and a DataFrame of changes and returns new DataFrames; nothing
is changed in place. Foreign-key actions follow the declared specs: cascade removes or rekeys
children, set_null clears the reference, no_action refuses the change while children exist.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier.database import Database
from dossier.operators.analytics import role_conflicts
from dossier.operators.integrity import apply_defaults, assign_keys, next_key, row_rules, rule_broken
from dossier.operators.validation import period_columns
from dossier.functions.numbers import integer_value
from dossier.plans.lineage import cut_lineage
from dossier.plans.skew import join_grouped
from dossier.schema import LOAD_ORDER, TABLES, ForeignKey

ACTION_COLUMNS = ("table_name", "row_key", "action")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _keys_of(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    return df.select(F.col(column).alias(alias or column)).filter(F.col(alias or column).isNotNull()).distinct()


# Inserts ---------------------------------------------------------------------------------------


def first_failure(db: Database, rows: DataFrame, table: str) -> Column:
    """The first rule a new row breaks: not_null, too_long, bad_status, then orphan; else NULL.

    Expects one boolean column `_has_<column>` per foreign key, added by `with_parent_flags`.
    """
    spec = TABLES[table]
    required = [c for c in spec.required if c != spec.key]
    chain = None
    for rule, column in row_rules(spec, required):
        cond = rule_broken(spec, rule, column)
        chain = F.when(cond, F.lit(rule)) if chain is None else chain.when(cond, F.lit(rule))
    for fk in db.parents_of(table):
        cond = F.col(fk.column).isNotNull() & ~F.coalesce(F.col(f"_has_{fk.column}"), F.lit(False))
        chain = F.when(cond, F.lit("orphan")) if chain is None else chain.when(cond, F.lit("orphan"))
    return chain


def with_parent_flags(db: Database, rows: DataFrame, table: str) -> DataFrame:
    """Add `_has_<column>`: whether each foreign key names an existing parent row."""
    for fk in db.parents_of(table):
        parents = _keys_of(db[fk.parent], fk.parent_key, fk.column).withColumn(f"_has_{fk.column}", F.lit(True))
        rows = join_grouped(rows, parents, fk.column, "left")
    return rows


def insert_entities(db: Database, table: str, rows: DataFrame, source_key: str, now=None):
    """Append new rows after defaults, column checks and parent checks.

    `rows` holds the table's columns except the key (omitted ones take defaults) plus
    `source_key`, which orders the new keys and identifies each row in the report. Returns
    (report: source_key, new_<key>, reason; the new table).
    """
    spec = TABLES[table]
    prepared = with_parent_flags(db, apply_defaults(rows, table, now), table)
    checked = cut_lineage(prepared.withColumn("reason", first_failure(db, prepared, table)))
    accepted = assign_keys(
        checked.filter(F.col("reason").isNull()), spec.key, [source_key], next_key(db[table], spec.key)
    )
    report = accepted.select(
        F.col(source_key).alias(f"source_{spec.key}"), F.col(spec.key).alias(f"new_{spec.key}"), "reason"
    ).unionByName(
        checked.filter(F.col("reason").isNotNull()).select(
            F.col(source_key).alias(f"source_{spec.key}"),
            F.lit(None).cast("bigint").alias(f"new_{spec.key}"),
            "reason",
        )
    )
    new_rows = accepted.select(*[F.col(field.name).cast(field.dataType) for field in db[table].schema])
    return report, db[table].unionByName(new_rows)


def assign_agents(db: Database, requests: DataFrame):
    """Append assignments (request_id, agent_id text, mission_id, period, info).

    Reject, first failure wins: the period rule, bad_agent, bad_mission. Accepted rows get ids
    above the largest agent_mission_id in request_id order. Returns (report, new agent_mission).
    """
    period = period_columns(F.col("period"))
    req = requests.select(
        "request_id",
        integer_value(F.col("agent_id")).alias("_agent"),
        F.col("mission_id").alias("_mission"),
        F.col("info"),
        period["date_from"].alias("date_from"),
        period["date_to"].alias("date_to"),
        period["reason"].alias("_period_reason"),
    )
    req = join_grouped(req, _keys_of(db.agent, "agent_id", "_agent").withColumn("_has_agent", F.lit(True)), "_agent", "left")
    missions = _keys_of(db.mission, "mission_id", "_mission").withColumn("_has_mission", F.lit(True))
    req = join_grouped(req, missions, "_mission", "left")
    reason = (
        F.when(F.col("_period_reason").isNotNull(), F.col("_period_reason"))
        .when(F.col("_has_agent").isNull(), F.lit("bad_agent"))
        .when(F.col("_has_mission").isNull(), F.lit("bad_mission"))
    )
    checked = cut_lineage(req.withColumn("reason", reason))
    accepted = assign_keys(
        checked.filter(F.col("reason").isNull()),
        "agent_mission_id",
        ["request_id"],
        next_key(db.agent_mission, "agent_mission_id"),
    )
    report = accepted.select("request_id", "agent_mission_id", "reason").unionByName(
        checked.filter(F.col("reason").isNotNull()).select(
            "request_id", F.lit(None).cast("bigint").alias("agent_mission_id"), "reason"
        )
    )
    new_rows = accepted.select(
        "agent_mission_id",
        F.col("_agent").alias("agent_id"),
        F.col("_mission").alias("mission_id"),
        "info",
        "date_from",
        "date_to",
    )
    return report, db.agent_mission.unionByName(new_rows)


# Updates ---------------------------------------------------------------------------------------


def set_columns(table: DataFrame, key: str, changes: DataFrame, columns: list[str]) -> DataFrame:
    """Set `columns` of the rows named by `changes` (key plus new values, NULL allowed).

    A matched flag, not `coalesce`, decides, so a change can set NULL. Changes naming no row do
    nothing. `changes` must hold at most one row per key.
    """
    renamed = changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_matched", F.lit(True))
    joined = table.join(renamed, key, "left")
    return joined.select(
        *[
            F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
            for c in table.columns
        ]
    )


def link_profile_roles(db: Database, changes: DataFrame):
    """Set the agent or operator of profiles, keeping the other role.

    `changes`: (unit_profile_id, role in {agent, operator}, new_id). A change naming a missing
    parent is rejected as orphan; two changes of one role of one profile are rejected as
    conflict. Returns (new unit_profile, rejected changes with reason).
    """
    parent = {"agent": ("agent", "agent_id"), "operator": ("operator_role", "operator_id")}
    flagged = []
    for role, (table, key) in parent.items():
        known = _keys_of(db[table], key, "new_id").withColumn("_exists", F.lit(True))
        flagged.append(join_grouped(changes.filter(F.col("role") == role), known, "new_id", "left"))
    checked = _union(flagged)
    repeats = checked.groupBy("unit_profile_id", "role").count().filter(F.col("count") > 1).drop("count")
    checked = checked.join(repeats.withColumn("_repeat", F.lit(True)), ["unit_profile_id", "role"], "left")
    checked = cut_lineage(
        checked.withColumn(
            "reason",
            F.when(F.col("_repeat"), F.lit("conflict")).when(F.col("_exists").isNull(), F.lit("orphan")),
        )
    )
    ok = checked.filter(F.col("reason").isNull())
    agent_changes = ok.filter(F.col("role") == "agent").select("unit_profile_id", F.col("new_id").alias("agent_id"))
    operator_changes = ok.filter(F.col("role") == "operator").select(
        "unit_profile_id", F.col("new_id").alias("operator_id")
    )
    profiles = set_columns(db.unit_profile, "unit_profile_id", agent_changes, ["agent_id"])
    profiles = set_columns(profiles, "unit_profile_id", operator_changes, ["operator_id"])
    rejected = checked.filter(F.col("reason").isNotNull()).select("unit_profile_id", "role", "new_id", "reason")
    return profiles, rejected


def assign_operators(db: Database, changes: DataFrame):
    """Set or replace missions' operators from (mission_id, operator_id).

    Unknown operators are rejected as orphan, several changes of one mission as conflict.
    """
    known = _keys_of(db.operator_role, "operator_id").withColumn("_exists", F.lit(True))
    repeats = changes.groupBy("mission_id").count().filter(F.col("count") > 1).select("mission_id", F.lit(True).alias("_repeat"))
    checked = join_grouped(join_grouped(changes, known, "operator_id", "left"), repeats, "mission_id", "left").withColumn(
        "reason", F.when(F.col("_repeat"), F.lit("conflict")).when(F.col("_exists").isNull(), F.lit("orphan"))
    )
    ok = checked.filter(F.col("reason").isNull()).select("mission_id", "operator_id")
    rejected = checked.filter(F.col("reason").isNotNull()).select("mission_id", "operator_id", "reason")
    return set_columns(db.mission, "mission_id", ok, ["operator_id"]), rejected


# Deletes ---------------------------------------------------------------------------------------


@dataclass
class CascadeResult:
    actions: DataFrame  # table_name, row_key, action (deleted, set_null, refused)
    blockers: DataFrame  # table_name, row_key, root_key: children that refused a delete
    database: Database


def cascade_delete(db: Database, table: str, keys: DataFrame) -> CascadeResult:
    """Delete rows of `table` whose key is in `keys` (first column) and follow every foreign key.

    Tables are visited parents first, carrying the root key, so a no_action child anywhere below
    a root refuses that root's whole delete while other roots proceed.
    """
    root_key = TABLES[table].key
    requested = keys.select(F.col(keys.columns[0]).alias("row_key")).distinct()
    deleted: dict[str, list[DataFrame]] = {
        table: [db[table].select(F.col(root_key).alias("row_key")).join(requested, "row_key", "left_semi")
                .withColumn("root_key", F.col("row_key")).distinct()]
    }
    nulled: list[DataFrame] = []
    blocked: list[DataFrame] = []
    for name in LOAD_ORDER:
        if name not in deleted:
            continue
        gone = _union(deleted[name]).distinct()
        for fk in db.children_of(name):
            child_key = TABLES[fk.table].key
            children = db[fk.table].select(F.col(child_key).alias("row_key"), F.col(fk.column).alias("_parent"))
            hits = join_grouped(children, gone.select(F.col("row_key").alias("_parent"), "root_key"), "_parent").select(
                "row_key", "root_key"
            )
            if fk.on_delete == "cascade":
                deleted.setdefault(fk.table, []).append(hits)
            elif fk.on_delete == "set_null":
                nulled.append(hits.select(F.lit(fk.table).alias("table_name"), F.lit(fk.column).alias("column"), "row_key", "root_key"))
            else:
                blocked.append(hits.select(F.lit(fk.table).alias("table_name"), "row_key", "root_key"))

    spark = db.spark
    blockers = (
        cut_lineage(_union(blocked).distinct())
        if blocked
        else spark.createDataFrame([], "table_name string, row_key bigint, root_key bigint")
    )
    refused = blockers.select("root_key").distinct()
    removals = {
        name: cut_lineage(_union(parts).join(refused, "root_key", "left_anti").select("row_key").distinct())
        for name, parts in deleted.items()
    }
    clears = (
        _union(nulled).join(refused, "root_key", "left_anti").select("table_name", "column", "row_key").distinct()
        if nulled
        else None
    )

    tables = dict(db)
    for name, rows in removals.items():
        key = TABLES[name].key
        tables[name] = tables[name].join(rows.withColumnRenamed("row_key", key), key, "left_anti")
    actions = [
        rows.select(F.lit(name).alias("table_name"), "row_key", F.lit("deleted").alias("action"))
        for name, rows in removals.items()
    ]
    if clears is not None:
        for fk in [fk for name in deleted for fk in db.children_of(name) if fk.on_delete == "set_null"]:
            key = TABLES[fk.table].key
            rows = clears.filter((F.col("table_name") == fk.table) & (F.col("column") == fk.column)).select(
                F.col("row_key").alias(key)
            )
            if fk.table in removals:
                rows = rows.join(removals[fk.table].withColumnRenamed("row_key", key), key, "left_anti")
            change = rows.withColumn(fk.column, F.lit(None).cast("bigint"))
            tables[fk.table] = set_columns(tables[fk.table], key, change, [fk.column])
            actions.append(rows.select(F.lit(fk.table).alias("table_name"), F.col(key).alias("row_key"), F.lit("set_null").alias("action")))
    actions.append(refused.select(F.lit(table).alias("table_name"), F.col("root_key").alias("row_key"), F.lit("refused").alias("action")))
    return CascadeResult(_union(actions).distinct(), blockers, db.replace(**tables))


def truncate_tables(db: Database, tables: list[str]):
    """Empty `tables` and every table that references an emptied one, whatever the action.

    Returns (report: table_name, rows_after; new database). Emptied tables keep their schema,
    and the next assigned key starts again from 1.
    """
    emptied = set(tables)
    for name in LOAD_ORDER:
        if any(fk.parent in emptied for fk in db.parents_of(name)):
            emptied.add(name)
    new = {name: (db.spark.createDataFrame([], df.schema) if name in emptied else df) for name, df in db.items()}
    report = _union(
        [
            new[name].agg(F.count(F.lit(1)).alias("rows_after")).select(F.lit(name).alias("table_name"), "rows_after")
            for name in LOAD_ORDER
        ]
    )
    return report, db.replace(**new)


def remove_role_conflicts(db: Database, scope: str = "agent"):
    """Remove assignments in role conflict: all of a conflicting agent's (`agent`) or only the
    conflicting pairs (`pair`). Returns (removed rows, new agent_mission)."""
    conflicts = role_conflicts(db).select("agent_id", "mission_id")
    if scope == "agent":
        on, target = ["agent_id"], conflicts.select("agent_id").distinct()
    elif scope == "pair":
        on, target = ["agent_id", "mission_id"], conflicts
    else:
        raise ValueError("scope must be 'agent' or 'pair'")
    columns = TABLES["agent_mission"].column_names
    removed = join_grouped(db.agent_mission, target, on, "left_semi").select(*columns)
    kept = join_grouped(db.agent_mission, target, on, "left_anti").select(*columns)
    return removed, kept


def cascade_rekey(db: Database, table: str, changes: DataFrame):
    """Change primary keys by (old_key, new_key) and carry the new ids to referencing rows.

    Rejected: conflict (one row is given several new ids), taken_key (the new id exists or is
    claimed twice), referenced (a no_action foreign key still points at the row). Returns (report: table_name, row_key, old_<key>, new_<key>;
    rejected changes; new database).
    """
    key = TABLES[table].key
    existing = _keys_of(db[table], key, "old_key")
    changes = changes.select("old_key", "new_key").distinct().join(existing, "old_key", "left_semi")
    taken = _keys_of(db[table], key, "new_key").withColumn("_taken", F.lit(True))
    claims = changes.groupBy("new_key").count().filter(F.col("count") > 1).select("new_key", F.lit(True).alias("_twice"))
    repeats = changes.groupBy("old_key").count().filter(F.col("count") > 1).select("old_key", F.lit(True).alias("_repeat"))
    checked = changes.join(taken, "new_key", "left").join(claims, "new_key", "left").join(repeats, "old_key", "left")
    reason = F.when(F.col("_repeat"), F.lit("conflict")).when(F.col("_taken") | F.col("_twice"), F.lit("taken_key"))
    for fk in db.children_of(table):
        if fk.on_update == "no_action":
            holders = _keys_of(db[fk.table], fk.column, "old_key").withColumn(f"_held_{fk.table}", F.lit(True))
            checked = checked.join(holders, "old_key", "left")
            reason = reason.when(F.col(f"_held_{fk.table}"), F.lit("referenced"))
    checked = cut_lineage(checked.withColumn("reason", reason))
    ok = checked.filter(F.col("reason").isNull()).select("old_key", "new_key")
    rejected = checked.filter(F.col("reason").isNotNull()).select("old_key", "new_key", "reason")

    tables = dict(db)
    old_col, new_col = f"old_{key}", f"new_{key}"
    parent = db[table].join(ok.withColumnRenamed("old_key", key), key, "left")
    tables[table] = parent.withColumn(key, F.coalesce("new_key", key)).select(*db[table].columns)
    reports = [
        ok.select(F.lit(table).alias("table_name"), F.col("new_key").alias("row_key"),
                  F.col("old_key").alias(old_col), F.col("new_key").alias(new_col))
    ]
    for fk in db.children_of(table):
        if fk.on_update != "cascade":
            continue
        child_key = TABLES[fk.table].key
        joined = db[fk.table].join(ok.withColumnRenamed("old_key", fk.column), fk.column, "left")
        tables[fk.table] = joined.withColumn(fk.column, F.coalesce("new_key", fk.column)).select(*db[fk.table].columns)
        reports.append(
            db[fk.table]
            .select(child_key, fk.column)
            .join(ok.withColumnRenamed("old_key", fk.column), fk.column)
            .select(F.lit(fk.table).alias("table_name"), F.col(child_key).alias("row_key"),
                    F.col(fk.column).alias(old_col), F.col("new_key").alias(new_col))
            .distinct()
        )
    return _union(reports), rejected, db.replace(**tables)


# Column migrations -----------------------------------------------------------------------------


def _move_foreign_key(db: Database, column: str, source: str, target: str) -> tuple[ForeignKey, ...]:
    """The database's foreign keys, that of `column` now declared on `target`."""
    return tuple(replace(fk, table=target) if (fk.table, fk.column) == (source, column) else fk for fk in db.foreign_keys)


def move_column_to_child(db: Database) -> tuple[Database, DataFrame]:
    """Move pack_id, with its foreign key, from agent to agent_mission.

    Returns the changed database, and the agents whose kit is lost because they have no assignment.
    """
    kits = db.agent.select("agent_id", "pack_id")
    assignments = db.agent_mission.join(kits, "agent_id", "left").select(*TABLES["agent_mission"].column_names, "pack_id")
    assigned = db.agent_mission.select("agent_id").distinct()
    lost = db.agent.filter(F.col("pack_id").isNotNull()).join(assigned, "agent_id", "left_anti")
    moved = db.replace(agent_mission=assignments, agent=db.agent.drop("pack_id"))
    return moved.with_foreign_keys(_move_foreign_key(db, "pack_id", "agent", "agent_mission")), lost


def move_column_to_parent(db: Database) -> tuple[Database, DataFrame]:
    """Move pack_id, with its foreign key, from assignments back to agents: the kit of the latest
    assignment by date_from, ties by higher agent_mission_id.

    Returns the changed database, and the agents whose assignments carry differing kits.
    """
    per_agent = db.agent_mission.groupBy("agent_id").agg(
        F.max_by("pack_id", F.struct("date_from", "agent_mission_id")).alias("pack_id"),
        F.count_distinct(F.coalesce(F.col("pack_id").cast("string"), F.lit("none"))).alias("_kits"),
    )
    agents = db.agent.drop("pack_id").join(per_agent, "agent_id", "left").select(*TABLES["agent"].column_names)
    moved = db.replace(agent=agents, agent_mission=db.agent_mission.drop("pack_id"))
    differing = per_agent.filter(F.col("_kits") > 1).select("agent_id")
    return moved.with_foreign_keys(_move_foreign_key(db, "pack_id", "agent_mission", "agent")), differing


REMOVE_ROLE_CONFLICTS_SQL = """
WITH c AS (SELECT DISTINCT am.agent_id FROM agent_mission am JOIN mission m ON m.mission_id = am.mission_id
           JOIN unit_profile up ON up.agent_id = am.agent_id AND up.operator_id = m.operator_id)
SELECT * FROM agent_mission WHERE agent_id IN (SELECT agent_id FROM c)
"""

TRUNCATE_TABLES_SQL = """
SELECT 'person' AS table_name, 0::BIGINT AS rows_after
UNION ALL SELECT 'operator_role', count(*) FROM operator_role
UNION ALL SELECT 'pack', count(*) FROM pack
UNION ALL SELECT 'med_record', 0 UNION ALL SELECT 'mission', 0
UNION ALL SELECT 'agent', count(*) FROM agent
UNION ALL SELECT 'gear', count(*) FROM gear
UNION ALL SELECT 'unit_profile', 0 UNION ALL SELECT 'agent_mission', 0
UNION ALL SELECT 'mission_result', 0 UNION ALL SELECT 'loot', 0
"""

MOVE_COLUMN_TO_CHILD_SQL = """
SELECT am.agent_mission_id, am.agent_id, am.mission_id, am.info, am.date_from, am.date_to, a.pack_id
FROM agent_mission am LEFT JOIN agent a ON a.agent_id = am.agent_id
"""

MOVE_COLUMN_TO_PARENT_SQL = """
WITH c AS (SELECT am.agent_id, am.agent_mission_id, am.date_from, a.pack_id
           FROM agent_mission am LEFT JOIN agent a ON a.agent_id = am.agent_id),
l AS (SELECT agent_id, pack_id FROM (
        SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY date_from DESC, agent_mission_id DESC) AS n
        FROM c) WHERE n = 1)
SELECT a.agent_id, a.name, a.available, l.pack_id FROM agent a LEFT JOIN l ON l.agent_id = a.agent_id
"""
