import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from dossier.database import Database
from dossier.functions.times import result_time
from dossier.schema import LOAD_ORDER, TABLES

DATA_TABLES = LOAD_ORDER + ("profile_request", "events")


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("dossier-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dossier-test-checkpoint-"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="dossier-test-")


def duck_views(root):
    con = duckdb.connect()
    for name in DATA_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    return con


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=sort_key)


def _d(text):
    return None if text is None else dt.date.fromisoformat(text)


def edge_database(spark) -> Database:
    """A tiny hand-made database whose expected query results are worked out by hand.

    All rows are made up for the test; omitted required columns get a fixed valid constant.
    """
    start = dt.date(2000, 1, 1)
    rows = {
        "person": [(1, "x", "Ann"), (2, "x", "Bob"), (3, "x", "Ann"), (4, "x", "Dee")],
        "med_record": [(1, "t", None, 1, start, _d("2010-02-01")), (2, "t", None, 2, start, None)],
        "operator_role": [(1, "north", True), (2, "south", True), (3, "idle", True)],
        "pack": [(1, "climb", None), (2, "scout", None), (3, "empty", None)],
        "gear": [(1, "rope", None, 1), (2, "lamp", None, 1), (3, "map", None, 2), (4, "coin", None, None)],
        "agent": [(1, "Fox", True, 1), (2, "Owl", True, 2), (3, "Elk", True, None), (4, "Fox\n", True, 1), (5, "Yak", True, 3)],
        "mission": [
            (1, "m", 1, None, 1, "FINISHED"),
            (2, "m", 1, None, 2, "PERFORMING"),
            (3, "m", 1, None, None, "FINISHED"),
            (4, "m", 1, None, 1, "PLANNING"),
        ],
        "unit_profile": [
            (1, None, 3, 1, start, None, 1, 1),
            (2, None, 2, 1, start, None, 1, 1),
            (3, None, 4, 2, start, None, None, 2),
            (4, None, 1, 3, start, None, 3, None),
            (5, None, 5, 4, start, None, 4, None),
        ],
        "agent_mission": [
            (1, 1, 1, None, start, _d("2005-01-01")),
            (2, 1, 1, None, start, _d("2006-01-01")),
            (3, 1, 2, None, start, None),
            (4, 2, 1, None, start, _d("2004-01-01")),
            (5, 2, 2, None, start, _d("2007-01-01")),
            (6, 2, 4, None, start, None),
            (7, 3, 3, None, start, _d("2008-01-01")),
            (8, 5, 2, None, start, None),
        ],
        "mission_result": [
            (1, 1, None, "02-01-2015 10:00:00"),
            (2, 1, None, "01-06-2016 09:00:00"),
            (3, 2, None, "31-12-1999 23:59:59"),
            (4, 3, None, "2015-07-08 12:00:00.5+03"),
        ],
        "loot": [(1, 1, 1, None, "l"), (2, 3, 1, None, "l")],
    }
    tables = {name: spark.createDataFrame(rows[name], TABLES[name].schema(stored=True)) for name in LOAD_ORDER}
    tables["mission_result"] = tables["mission_result"].withColumn("time", result_time("time"))
    return Database(spark, tables)
