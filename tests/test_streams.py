"""Streams stopped and restarted part-way give the batch results, copies included."""

import os

import pytest
from pyspark.sql import functions as F

from dossier import jobs
from dossier.operators import ingest
from dossier.sources.parquet import load_database, read_table
from dossier.streaming import board as board_stream
from dossier.streaming import requests as requests_stream
from dossier.streaming import results as results_stream
from dossier.functions.times import result_time
from tests.conftest import rows_of


def split_into_files(df, folder, parts):
    for i in range(parts):
        df.filter(F.col(df.columns[0]) % parts == i).coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def test_result_stream_restart_and_copies(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    raw = read_table(spark, root, "mission_result")
    staging = f"{scratch}/staging"
    pieces = split_into_files(raw, staging, 4)
    source = f"{scratch}/source"
    os.makedirs(source)

    def publish(i, name):
        for f in os.listdir(pieces[i]):
            if f.endswith(".parquet"):
                os.link(f"{pieces[i]}/{f}", f"{source}/{name}.parquet")

    publish(0, "a")
    publish(1, "b")
    out, checkpoint = f"{scratch}/out", f"{scratch}/checkpoint"
    results_stream.stream_mission_results(spark, source, out, checkpoint, max_files_per_trigger=1)
    publish(2, "c")
    publish(3, "d")
    publish(1, "b-again")  # a resent file: every report in it was seen before
    got = results_stream.stream_mission_results(spark, source, out, checkpoint, max_files_per_trigger=1)
    expected = raw.select("mission_result_id", "mission_id", "info", result_time("time").alias("time")).filter(
        F.col("time").isNotNull()
    )
    assert rows_of(got) == rows_of(expected)
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.count() == raw.filter(result_time("time").isNull()).count()


def test_request_stream_restart_matches_batch(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    db = load_database(spark, root)
    raw = read_table(spark, root, "profile_request")
    pieces = split_into_files(raw, f"{scratch}/staging", 3)
    source = f"{scratch}/source"
    os.makedirs(source)

    def publish(i, name):
        for f in os.listdir(pieces[i]):
            if f.endswith(".parquet"):
                os.link(f"{pieces[i]}/{f}", f"{source}/{name}.parquet")

    out, checkpoint = f"{scratch}/out", f"{scratch}/checkpoint"
    publish(2, "late")  # the newest third arrives first
    requests_stream.consume_requests(spark, db, source, out, checkpoint)
    publish(0, "early")
    publish(2, "late-again")
    requests_stream.consume_requests(spark, db, source, out, checkpoint)
    publish(1, "middle")
    got = None
    requests_stream.consume_requests(spark, db, source, out, checkpoint)
    got = requests_stream.finalize_requests(spark, db, out)
    outcomes, _, _ = ingest.apply_profile_requests(db, raw)
    assert rows_of(got) == rows_of(outcomes)


def test_board_is_the_same_after_restarts_late_reports_and_copies(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    raw = read_table(spark, root, "mission_result")
    pieces = split_into_files(raw, f"{scratch}/staging", 3)
    source = f"{scratch}/source"
    os.makedirs(source)
    missions = read_table(spark, root, "mission")
    seen = []
    for name, piece in (("a", 2), ("b", 0), ("b-again", 0), ("c", 1)):
        for f in os.listdir(pieces[piece]):
            if f.endswith(".parquet"):
                os.link(f"{pieces[piece]}/{f}", f"{source}/{name}.parquet")
        board_stream.update_board(spark, source, f"{scratch}/board", f"{scratch}/checkpoint")
        seen.append(board_stream.read_board(missions, f"{scratch}/board").agg(F.sum("reports")).first()[0])
    assert 0 < seen[0] < seen[1] == seen[2] < seen[3]
    assert rows_of(board_stream.read_board(missions, f"{scratch}/board")) == rows_of(jobs.stream_mission_board(spark, root))


def _stored_in_folders(spark, data_dir, scratch):
    """The smallest tables, each stored as a folder of two files."""
    for name in os.listdir(f"{data_dir}/sf0.001"):
        if name.endswith(".parquet"):
            spark.read.parquet(f"{data_dir}/sf0.001/{name}").repartition(2).write.parquet(f"{scratch}/tables/{name}")
    return f"{scratch}/tables"


@pytest.mark.parametrize("job", [jobs.stream_mission_results, jobs.stream_mission_board])
def test_reports_stored_in_folders_are_streamed(spark, data_dir, scratch, job):
    got = rows_of(job(spark, _stored_in_folders(spark, data_dir, scratch)))
    assert got and got == rows_of(job(spark, f"{data_dir}/sf0.001"))


def test_result_stream_without_reports_is_empty(spark, scratch):
    assert rows_of(jobs.stream_mission_results(spark, scratch)) == []


def test_requests_stored_in_folders_are_streamed(spark, data_dir, scratch):
    got = rows_of(jobs.stream_profile_requests(spark, _stored_in_folders(spark, data_dir, scratch)))
    assert got and got == rows_of(jobs.stream_profile_requests(spark, f"{data_dir}/sf0.001"))


def test_request_stream_without_requests_is_empty(spark, scratch):
    assert rows_of(jobs.stream_profile_requests(spark, scratch)) == []
