import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dossier.operators import generate, integrity
from dossier.functions.times import result_time
from dossier.sources import writers
from dossier.sources.parquet import load_database, read_table
from dossier.sources.vocabulary import read_vocabulary
from tests.conftest import rows_of

COUNTS = generate.Counts(persons=30, operators=5, packs=6, missions=20, results=3, agents=12, assignments=40, profiles=25, items=15)


def generated(spark, root, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        db = load_database(spark, root)
        new = generate.generate_database(
            spark, COUNTS, 11, dt.date(2021, 1, 1), db.person.select("name"), db.agent.select("name")
        )
        return {name: rows_of(df) for name, df in new.items()}, new
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_generation_is_repeatable_and_consistent(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first, db = generated(spark, root, 3)
    second, _ = generated(spark, root, 7)
    assert first == second
    assert len(first["person"]) == 30 and len(first["med_record"]) == 30
    k = len(first["mission_result"]) // 20
    assert len(first["mission_result"]) == 20 * k and 0 <= k <= 3
    typed = db.replace(mission_result=db.mission_result.withColumn("time", result_time("time")))
    audit = integrity.integrity_audit(typed).filter(F.col("rule") != "too_long")
    assert audit.count() == 0
    roles = {(r["agent_id"] is None, r["operator_id"] is None) for r in db.unit_profile.collect()}
    assert (True, True) not in roles


def test_bulk_write_round_trip(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    db = load_database(spark, root, convert_times=False)
    report = {r["table_name"]: r["rows_written"] for r in writers.bulk_write(db, f"{scratch}/copy").collect()}
    back = writers.read_committed(spark, f"{scratch}/copy")
    for name, df in db.items():
        assert report[name] == df.count()
        assert back[name].schema == df.schema
        assert rows_of(back[name]) == rows_of(df)


def test_clustered_files_cover_narrow_ranges(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    writers.clustered_write(load_database(spark, root), f"{scratch}/clustered", files_per_table=4)
    agents = spark.read.parquet(f"{scratch}/clustered/agent.parquet")
    per_file = agents.groupBy(F.input_file_name().alias("f")).agg(F.min("name").alias("lo"), F.max("name").alias("hi"))
    spans = sorted((r["lo"], r["hi"]) for r in per_file.collect())
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    assert rows_of(agents) == rows_of(read_table(spark, root, "agent"))


def test_clustered_file_count_follows_table_size(spark, data_dir, scratch):
    """Without a fixed file count, neighbouring ranges merge up to the advisory size: a small
    advisory size gives several files, still covering disjoint ranges."""
    root = f"{data_dir}/sf0.01"
    conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    saved = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        writers.clustered_write(load_database(spark, root), f"{scratch}/clustered")
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
    people = spark.read.parquet(f"{scratch}/clustered/person.parquet")
    per_file = people.groupBy(F.input_file_name().alias("f")).agg(F.min("name").alias("lo"), F.max("name").alias("hi"))
    spans = sorted((r["lo"], r["hi"]) for r in per_file.collect())
    assert len(spans) > 1
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    assert rows_of(people) == rows_of(read_table(spark, root, "person"))


def test_vocabulary_keeps_order_repeats_and_blank_lines(spark, scratch):
    path = f"{scratch}/words.txt"
    # Made-up word list with repeats, an empty line and trailing blanks.
    words = ["Сокол", "Ворон", "", "Сокол", "Лис  ", "ёж"] * 50
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(words) + "\n")
    got = read_vocabulary(spark, path).orderBy("line_no").collect()
    assert [r["word"] for r in got] == words
    assert [r["line_no"] for r in got] == list(range(1, len(words) + 1))


def _nulls_first(value):
    return (value is not None, value)


def test_appended_generation_keeps_keys_references_and_proportions(spark, data_dir):
    """Appending to existing tables: old rows stay, new keys continue above the old maximum,
    children draw among old and new parents, and the documented proportions hold (within five
    standard deviations)."""
    root = f"{data_dir}/sf0.001"
    base = load_database(spark, root, convert_times=False)
    old_max = {name: base[name].agg(F.max(base[name].columns[0])).first()[0] for name in ("agent", "mission", "agent_mission")}
    old_rows = {name: base[name].count() for name in ("agent", "mission", "agent_mission", "unit_profile")}
    counts = generate.Counts(persons=200, operators=50, packs=40, missions=400, results=3, agents=100, assignments=4000, profiles=2000, items=300)
    new = generate.generate_database(
        spark, counts, 5, dt.date(2021, 1, 1), base.person.select("name"), base.agent.select("name"), base=base
    )
    assert new.agent.count() == old_rows["agent"] + 100 and new.mission.count() == old_rows["mission"] + 400
    added = new.agent_mission.filter(F.col("agent_mission_id") > old_max["agent_mission"]).collect()
    ids = sorted(r["agent_mission_id"] for r in added)
    assert ids == list(range(old_max["agent_mission"] + 1, old_max["agent_mission"] + 1 + len(ids)))
    assert abs(len(added) - 2000) <= 5 * (4000 * 0.25) ** 0.5
    agents = {r["agent_id"] for r in new.agent.select("agent_id").collect()}
    missions = {r["mission_id"] for r in new.mission.select("mission_id").collect()}
    assert all(r["agent_id"] in agents and r["mission_id"] in missions for r in added)
    assert any(r["agent_id"] <= old_max["agent"] for r in added) and any(r["agent_id"] > old_max["agent"] for r in added)
    profiles = new.unit_profile.orderBy(F.col("unit_profile_id").desc()).collect()[:2000]
    both = sum(r["agent_id"] is not None and r["operator_id"] is not None for r in profiles)
    agent_only = sum(r["agent_id"] is not None and r["operator_id"] is None for r in profiles)
    operator_only = sum(r["agent_id"] is None and r["operator_id"] is not None for r in profiles)
    spread = 5 * (2000 * 0.25) ** 0.5
    assert abs(both - 500) <= spread and abs(agent_only - 500) <= spread and abs(operator_only - 1000) <= spread
    results = new.mission_result.count() - base.mission_result.count()
    loot = new.loot.count() - base.loot.count()
    if results:
        assert abs(loot - 0.15 * results) <= 5 * (results * 0.15 * 0.85) ** 0.5 + 1


def test_missing_tables_read_as_empty_on_any_file_system(spark, data_dir):
    """Paths given as URIs are checked through the Hadoop file system API, as on a cluster."""
    present = load_database(spark, f"file://{data_dir}/sf0.001")
    assert present.person.count() == read_table(spark, f"{data_dir}/sf0.001", "person").count() > 0
    missing = read_table(spark, f"file://{data_dir}/sf0.001/no-such-folder", "person")
    assert missing.count() == 0 and missing.columns == present.person.columns
