"""Runnable jobs: each takes a Spark session and the folder holding the stored tables.

These are the entry points a scheduler calls. Each loads the tables it needs with their declared
schemas and returns a lazy DataFrame; jobs that must write tables do so under a new directory in
the session's checkpoint location (or the `out_dir` given) and return their report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.database import Database
from dossier.operators import analytics, archive, changes, exposure, generate, ingest, integrity, joins, lookups, ordering
from dossier.operators import repair, reports, staffing, timelines, validation
from dossier.schema import LOAD_ORDER
from dossier.plans.lineage import scratch_path
from dossier.sources import writers
from dossier.streaming import board as board_stream
from dossier.streaming import requests as requests_stream
from dossier.streaming import results as results_stream
from dossier.sources.parquet import load_database, read_table, write_foreign_keys


def successful_agent_missions(spark: SparkSession, root: str, threshold: float = 0.35) -> DataFrame:
    return analytics.successful_agent_missions(load_database(spark, root), threshold)


def role_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.role_conflicts(load_database(spark, root))


def agents_always_loot(spark: SparkSession, root: str) -> DataFrame:
    return analytics.agents_always_loot(load_database(spark, root))


def agent_mission_pairs(spark: SparkSession, root: str, finished_only: bool = False) -> DataFrame:
    return analytics.agent_mission_pairs(load_database(spark, root), finished_only)


def agent_mission_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.agent_mission_counts(load_database(spark, root))


def dual_role_pairs(spark: SparkSession, root: str) -> DataFrame:
    return analytics.dual_role_pairs(load_database(spark, root))


def agents_with_finished_mission(spark: SparkSession, root: str) -> DataFrame:
    return analytics.agents_with_finished_mission(load_database(spark, root))


def loot_by_agent(spark: SparkSession, root: str) -> DataFrame:
    return analytics.loot_by_agent(load_database(spark, root))


def lootless_assignments(spark: SparkSession, root: str) -> DataFrame:
    return analytics.lootless_assignments(load_database(spark, root))


def mission_summary(spark: SparkSession, root: str) -> DataFrame:
    return staffing.mission_summary(load_database(spark, root))


def rank_changes(spark: SparkSession, root: str) -> DataFrame:
    return staffing.rank_changes(load_database(spark, root))


def assignment_rank_check(spark: SparkSession, root: str) -> DataFrame:
    return staffing.assignment_rank_check(load_database(spark, root))


def open_assignments_on(spark: SparkSession, root: str, day: str = "2010-01-01") -> DataFrame:
    return staffing.open_assignments_on(load_database(spark, root), day)


def personnel_dossier(spark: SparkSession, root: str, day: str = "2010-01-01") -> DataFrame:
    return staffing.personnel_dossier(load_database(spark, root), day)


def refresh_agent_availability(
    spark: SparkSession, root: str, day: str = "2010-01-01", out_dir: str | None = None
) -> DataFrame:
    """Write the agent table with the agents who are ill on `day` unavailable; returns it as stored."""
    path = f"{out_dir or scratch_path(spark, 'availability')}/agent.parquet"
    staffing.refresh_agent_availability(load_database(spark, root), day).write.parquet(path)
    return spark.read.parquet(path)


def loot_access_review(spark: SparkSession, root: str, day: str = "2010-01-01") -> DataFrame:
    return staffing.loot_access_review(load_database(spark, root), day)


def staff_missions(spark: SparkSession, root: str, day: str = "2010-01-01", out_dir: str | None = None) -> DataFrame:
    """Staff the planned missions; writes agent_mission with the new assignments, returns who got whom."""
    out = _out(spark, out_dir, "staff-missions")
    report, assignments = staffing.staff_missions(load_database(spark, root), day)
    assignments.write.mode("errorifexists").parquet(f"{out}/agent_mission.parquet")
    return _saved(spark, report, out, "_report")


def rank_timeline(spark: SparkSession, root: str) -> DataFrame:
    return timelines.rank_timeline(load_database(spark, root))


def agent_peak_load(spark: SparkSession, root: str) -> DataFrame:
    return timelines.agent_peak_load(load_database(spark, root))


def exposure_chain(spark: SparkSession, root: str, exposed: int | None = None) -> DataFrame:
    return exposure.exposure_chain(load_database(spark, root), exposed)


def archive_missions(spark: SparkSession, root: str, day: str = "2010-01-01", out_dir: str | None = None) -> DataFrame:
    """Move missions finished before `day` to `archive/`, the rest to `live/`; returns the archived rows."""
    db = load_database(spark, root, convert_times=False)
    return archive.archive_missions(db, day, _out(spark, out_dir, "archive"))


def repair_database(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw tables and write them without any reference to a missing row; returns the changes."""
    out = _out(spark, out_dir, "repair")
    ingest.load_raw_database(spark, root, f"{out}/loaded")
    return repair.repair_database(load_database(spark, f"{out}/loaded/tables"), out)


# Parameterised lookups. Defaults: the first person's name, the first agent's call sign, and
# fixed dates inside the stored periods. A default name is fetched as one value (a one-row
# aggregate) so that the lookup filters on a literal, which reaches the Parquet scan and its
# statistics and bloom filters.
def _one_name(names: DataFrame) -> str | None:
    row = names.first()
    return None if row is None else row["name"]


def agents_of_person(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    db = load_database(spark, root)
    return joins.agents_of_person(db, name if name is not None else _one_name(joins.first_person_name(db)))


def operator_medical_history(spark: SparkSession, root: str, before: str = "2000-01-01") -> DataFrame:
    return joins.operator_medical_history(load_database(spark, root), before)


def agent_equipment(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    db = load_database(spark, root)
    return joins.agent_equipment(db, name if name is not None else _one_name(joins.first_agent_name(db)))


def results_in_period(
    spark: SparkSession, root: str, start: str = "2014-03-04 00:05:23", end: str = "2017-09-04 00:05:23"
) -> DataFrame:
    return joins.results_in_period(load_database(spark, root), start, end)


def assignments_ending_after(spark: SparkSession, root: str, after: str = "2004-06-30") -> DataFrame:
    return joins.assignments_ending_after(load_database(spark, root), after)


def mission_roster(spark: SparkSession, root: str) -> DataFrame:
    return joins.mission_roster(load_database(spark, root))


# Listings and NULL filters.
def list_agents(spark: SparkSession, root: str, names_only: bool = False) -> DataFrame:
    return lookups.list_agents(load_database(spark, root), names_only)


def list_operators(spark: SparkSession, root: str) -> DataFrame:
    return lookups.list_operators(load_database(spark, root))


def list_persons(spark: SparkSession, root: str) -> DataFrame:
    return lookups.list_persons(load_database(spark, root))


def list_profiles(spark: SparkSession, root: str) -> DataFrame:
    return lookups.list_profiles(load_database(spark, root))


def agents_without_pack(spark: SparkSession, root: str) -> DataFrame:
    return lookups.agents_without_pack(load_database(spark, root))


def missions_without_operator(spark: SparkSession, root: str) -> DataFrame:
    return lookups.missions_without_operator(load_database(spark, root))


def items_without_pack(spark: SparkSession, root: str) -> DataFrame:
    return lookups.items_without_pack(load_database(spark, root))


# Sorted listings.
def packs_newest_first(spark: SparkSession, root: str) -> DataFrame:
    return ordering.packs_newest_first(load_database(spark, root))


def agents_by_name(spark: SparkSession, root: str, collation: str | None = None) -> DataFrame:
    return ordering.agents_by_name(load_database(spark, root), collation)


def missions_by_rank(spark: SparkSession, root: str) -> DataFrame:
    return ordering.missions_by_rank(load_database(spark, root))


def missions_by_name(spark: SparkSession, root: str, collation: str | None = None) -> DataFrame:
    return ordering.missions_by_name(load_database(spark, root), collation)


def items_by_name(spark: SparkSession, root: str, collation: str | None = None) -> DataFrame:
    return ordering.items_by_name(load_database(spark, root), collation)


def latest_results(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ordering.latest_results(load_database(spark, root), k)


def results_chronological(spark: SparkSession, root: str) -> DataFrame:
    return ordering.results_chronological(load_database(spark, root))


# Validation of staged input and stored times.
def validate_periods(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_periods(read_table(spark, root, "profile_request"))


def validate_fields(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_fields(read_table(spark, root, "profile_request"))


def normalize_result_times(spark: SparkSession, root: str) -> DataFrame:
    return validation.normalize_result_times(read_table(spark, root, "mission_result"))


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    return integrity.integrity_audit(load_database(spark, root, convert_times=False))


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir or scratch_path(spark, label)


def load_raw_database(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed tables, quarantined rows and a per-table report written under `out_dir`."""
    return ingest.load_raw_database(spark, root, _out(spark, out_dir, "load"))


def apply_profile_requests(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply staged profile submissions; writes unit_profile, rejected requests and outcomes."""
    out = _out(spark, out_dir, "profile-requests")
    db = load_database(spark, root)
    outcomes, profiles, rejected = ingest.apply_profile_requests(db, read_table(spark, root, "profile_request"))
    ingest.write_tables({"unit_profile": profiles, "rejected_requests": rejected, "outcomes": outcomes}, out)
    return spark.read.parquet(f"{out}/outcomes.parquet")


def update_profiles(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """unit_profile with the valid edit requests applied, written as a new table."""
    out = _out(spark, out_dir, "update-profiles")
    db = load_database(spark, root)
    updated = ingest.update_profiles(db, read_table(spark, root, "profile_request"))
    ingest.write_tables({"unit_profile": updated}, out)
    return spark.read.parquet(f"{out}/unit_profile.parquet")


# Changes. Each writes the tables it changes, parents first, under a new directory and returns
# its report read back from storage.
def _write_changed(before, after, out: str, parallel: int = 4) -> None:
    changed = [name for name in LOAD_ORDER if after[name] is not before[name]]
    for level in writers.foreign_key_levels(changed):
        writers.run_concurrently(
            [lambda name=name: after[name].write.mode("errorifexists").parquet(f"{out}/{name}.parquet") for name in level],
            parallel,
        )


def _saved(spark: SparkSession, df: DataFrame, out: str, name: str, **options: str) -> DataFrame:
    df.write.mode("errorifexists").options(**options).parquet(f"{out}/{name}.parquet")
    return spark.read.parquet(f"{out}/{name}.parquet")


def delete_rows(spark: SparkSession, root: str, table: str, keys: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Delete rows of `table` by key, following every foreign key by its declared action."""
    out = _out(spark, out_dir, f"delete-{table}")
    db = load_database(spark, root)
    result = changes.cascade_delete(db, table, keys)
    _write_changed(db, result.database, out)
    result.blockers.write.mode("errorifexists").parquet(f"{out}/_blockers.parquet")
    return _saved(spark, result.actions, out, "_actions")


def insert_rows(
    spark: SparkSession, root: str, table: str, rows: DataFrame, source_key: str, out_dir: str | None = None
) -> DataFrame:
    """Append checked rows to `table`; writes the new table and returns accepted ids and rejects."""
    out = _out(spark, out_dir, f"insert-{table}")
    db = load_database(spark, root)
    report, new_table = changes.insert_entities(db, table, rows, source_key)
    new_table.write.mode("errorifexists").parquet(f"{out}/{table}.parquet")
    return _saved(spark, report, out, "_report")


def assign_agents(spark: SparkSession, root: str, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "assign-agents")
    report, assignments = changes.assign_agents(load_database(spark, root), requests)
    assignments.write.mode("errorifexists").parquet(f"{out}/agent_mission.parquet")
    return _saved(spark, report, out, "_report")


def link_profile_roles(spark: SparkSession, root: str, role_changes: DataFrame, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "link-roles")
    profiles, rejected = changes.link_profile_roles(load_database(spark, root), role_changes)
    rejected.write.mode("errorifexists").parquet(f"{out}/_rejected.parquet")
    return _saved(spark, profiles, out, "unit_profile")


def assign_operators(spark: SparkSession, root: str, operator_changes: DataFrame, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "assign-operators")
    missions, rejected = changes.assign_operators(load_database(spark, root), operator_changes)
    rejected.write.mode("errorifexists").parquet(f"{out}/_rejected.parquet")
    return _saved(spark, missions, out, "mission")


def rekey_rows(spark: SparkSession, root: str, table: str, key_changes: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Change primary keys of `table` by (old_key, new_key) and carry them to referencing rows."""
    out = _out(spark, out_dir, f"rekey-{table}")
    db = load_database(spark, root)
    report, rejected, new_db = changes.cascade_rekey(db, table, key_changes)
    _write_changed(db, new_db, out)
    rejected.write.mode("errorifexists").parquet(f"{out}/_rejected.parquet")
    return _saved(spark, report, out, "_report")


def truncate_tables(
    spark: SparkSession, root: str, tables: tuple[str, ...] = ("person", "mission"), out_dir: str | None = None
) -> DataFrame:
    """Empty `tables` and everything that references them; writes the emptied tables."""
    out = _out(spark, out_dir, "truncate")
    db = load_database(spark, root)
    report, new_db = changes.truncate_tables(db, list(tables))
    _write_changed(db, new_db, out)
    return _saved(spark, report, out, "_report")


def remove_role_conflicts(spark: SparkSession, root: str, scope: str = "agent", out_dir: str | None = None) -> DataFrame:
    """Remove assignments in role conflict; writes the new agent_mission, returns removed rows."""
    out = _out(spark, out_dir, "role-conflicts")
    removed, kept = changes.remove_role_conflicts(load_database(spark, root), scope)
    kept.write.mode("errorifexists").parquet(f"{out}/agent_mission.parquet")
    return _saved(spark, removed, out, "_removed")


def _moved_to_child(spark: SparkSession, root: str, out: str) -> Database:
    moved, lost = changes.move_column_to_child(load_database(spark, root))
    moved.agent.write.mode("errorifexists").parquet(f"{out}/agent.parquet")
    lost.write.mode("errorifexists").parquet(f"{out}/_lost_kits.parquet")
    write_foreign_keys(moved, out)
    assignments = _saved(spark, moved.agent_mission, out, "agent_mission")
    return moved.replace(agent=spark.read.parquet(f"{out}/agent.parquet"), agent_mission=assignments)


def move_column_to_child(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Move pack_id and its foreign key from agent to agent_mission.

    Writes both tables, the foreign keys and the agents whose kit is lost.
    """
    return _moved_to_child(spark, root, _out(spark, out_dir, "move-to-child")).agent_mission


def move_column_to_parent(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Move pack_id down to agent_mission and back up to agent; writes both tables, the foreign keys
    and the agents whose assignments carry differing kits."""
    out = _out(spark, out_dir, "move-to-parent")
    moved, differing = changes.move_column_to_parent(_moved_to_child(spark, root, f"{out}/down"))
    moved.agent_mission.write.mode("errorifexists").parquet(f"{out}/agent_mission.parquet")
    differing.write.mode("errorifexists").parquet(f"{out}/_differing_kits.parquet")
    write_foreign_keys(moved, out)
    return _saved(spark, moved.agent, out, "agent")


def export_text_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Missions as labelled text blocks by mission_id, cut into 4,096-character pages.

    Writes the pages as text files (in page order, form-feed separated) and as a table.
    """
    out = _out(spark, out_dir, "mission-report")
    pages = reports.report_pages(load_database(spark, root).mission, "missions", ["mission_id"], unique_order=True)
    saved = _saved(spark, pages, out, "pages", compression="zstd")
    reports.write_pages(pages, f"{out}/text", presorted=True)
    return saved


def export_listing_reports(
    spark: SparkSession, root: str, kinds: list[str] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Every listing (missions, roster, persons, profiles, results, agents, operators,
    assignments, kits, items) as labelled text blocks cut into 4,096-character pages.

    Writes the pages as text files per kind (in page order, form-feed separated) and as a table
    of (kind, page_no, text).
    """
    out = _out(spark, out_dir, "listing-reports")
    pages = reports.listing_reports(load_database(spark, root), kinds)
    saved = _saved(spark, pages, out, "pages", compression="zstd")
    reports.write_listing_pages(pages, f"{out}/text", presorted=True)
    return saved


# Sinks.
def bulk_write(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Copy all eleven tables, as stored, to a new location parents first; rows written per table."""
    out = _out(spark, out_dir, "bulk-write")
    return writers.bulk_write(load_database(spark, root, convert_times=False), out)


def clustered_write(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the looked-up tables clustered by their filter columns; rows written per table."""
    out = _out(spark, out_dir, "clustered")
    return writers.clustered_write(load_database(spark, root), out)


# Streams. A stored table is a file or a folder of files; both match the pattern given as source.
def _arriving(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}*.parquet"


def stream_mission_results(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "result-stream")
    return results_stream.stream_mission_results(spark, _arriving(root, "mission_result"), out, f"{out}/_checkpoint")


def stream_mission_board(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Bring the stored board up to date with the report files under `root`; returns the board."""
    out = _out(spark, out_dir, "mission-board")
    board_stream.update_board(spark, _arriving(root, "mission_result"), f"{out}/board", f"{out}/_checkpoint")
    return board_stream.read_board(read_table(spark, root, "mission"), f"{out}/board")


def stream_profile_requests(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "request-stream")
    db = load_database(spark, root)
    requests_stream.consume_requests(spark, db, _arriving(root, "profile_request"), out, f"{out}/_checkpoint")
    return requests_stream.finalize_requests(spark, db, out)


def generate_database(
    spark: SparkSession, root: str, seed: int = 7, today: str = "2021-01-01", out_dir: str | None = None
) -> DataFrame:
    """Generate a new database as large as the one under `root`, with its names as vocabularies.

    Writes all tables parents first with a commit manifest and returns rows per table. Names and
    call signs too long for their column cannot be used; they are listed with the reason in
    `rejected_words` beside the tables.
    """
    out = _out(spark, out_dir, "generated")
    db = load_database(spark, root, convert_times=False)
    sizes = {name: db[name].count() for name in LOAD_ORDER}
    per_mission = sizes["mission_result"] // max(sizes["mission"], 1)
    counts = generate.Counts(
        persons=sizes["person"],
        operators=sizes["operator_role"],
        packs=sizes["pack"],
        missions=sizes["mission"],
        results=2 * per_mission,
        agents=sizes["agent"],
        assignments=2 * sizes["agent_mission"],
        profiles=sizes["unit_profile"],
        items=sizes["gear"],
    )
    names = db.person.select("name")
    call_signs = db.agent.select(F.regexp_replace("name", "[\r\n]+$", "").alias("name"))
    too_long = F.length("name") > 50
    rejected = [
        words.filter(too_long).select(F.lit(table).alias("table_name"), F.col("name").alias("word"), F.lit("too_long").alias("reason"))
        for table, words in (("person", names), ("agent", call_signs))
    ]
    rejected[0].unionByName(rejected[1]).write.parquet(f"{out}/rejected_words")
    names, call_signs = names.filter(~too_long), call_signs.filter(~too_long)
    new = generate.generate_database(spark, counts, seed, dt.date.fromisoformat(today), names, call_signs)
    return writers.bulk_write(new, out)
