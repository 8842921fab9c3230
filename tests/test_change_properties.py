"""After any accepted change, the integrity rules find nothing new.

The stored tables carry some planted defects, so the property is per (table, rule, column): a
change may remove violations (by deleting rows) but never add one. The changes are built here
from the tables themselves.
"""

import pytest
from pyspark.sql import functions as F

from dossier.operators import changes, integrity
from dossier.sources.parquet import load_database


def violation_counts(db):
    audit = integrity.integrity_audit(db).groupBy("table_name", "rule", "column_name").count()
    return {(r["table_name"], r["rule"], r["column_name"]): r["count"] for r in audit.collect()}


@pytest.fixture(scope="module")
def base(spark, data_dir):
    return load_database(spark, f"{data_dir}/sf0.001")


def changed_databases(base):
    """(label, database after the change) for one change of every kind."""
    yield "delete missions", changes.cascade_delete(base, "mission", base.mission.filter(F.col("mission_id") % 5 == 0).select("mission_id")).database
    yield "delete operators", changes.cascade_delete(base, "operator_role", base.operator_role.filter(F.col("operator_id") % 3 == 0).select("operator_id")).database
    yield "delete agents", changes.cascade_delete(base, "agent", base.agent.select("agent_id")).database
    yield "delete persons", changes.cascade_delete(base, "person", base.person.filter(F.col("person_id") % 2 == 0).select("person_id")).database
    _, _, rekeyed = changes.cascade_rekey(
        base, "mission", base.mission.select(F.col("mission_id").alias("old_key"), (F.col("mission_id") + 10**12).alias("new_key"))
    )
    yield "rekey missions", rekeyed
    report, gear = changes.insert_entities(
        base, "gear", base.gear.select(F.col("item_id").alias("source_item_id"), "name", "info", "pack_id"), "source_item_id"
    )
    yield "insert items", base.replace(gear=gear)
    first_agent = base.agent.agg(F.min("agent_id")).first()[0]
    links = base.unit_profile.select("unit_profile_id", F.lit("agent").alias("role"), F.lit(first_agent).cast("bigint").alias("new_id"))
    profiles, _ = changes.link_profile_roles(base, links)
    yield "link roles", base.replace(unit_profile=profiles)
    assigned, _ = changes.assign_operators(
        base, base.mission.select("mission_id", (F.col("mission_id") % 7 + 1).cast("bigint").alias("operator_id"))
    )
    yield "assign operators", base.replace(mission=assigned)
    _, kept = changes.remove_role_conflicts(base)
    yield "remove role conflicts", base.replace(agent_mission=kept)


def test_accepted_changes_add_no_violation(base):
    before = violation_counts(base)
    for label, after_db in changed_databases(base):
        after = violation_counts(after_db)
        grown = {k: (before.get(k, 0), n) for k, n in after.items() if n > before.get(k, 0)}
        assert not grown, (label, grown)
