"""Writing tables: parents before children with a commit manifest, and a clustered layout."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dossier.database import Database
from dossier.schema import LOAD_ORDER, parents_of

MANIFEST = "_manifest.json"
REPORT_SCHEMA = "table_name string, rows_written bigint"

# Filter columns of the parameterised lookups; each table is laid out by its column.
CLUSTER_COLUMNS = {
    "person": "name",
    "med_record": "date_to",
    "agent": "name",
    "mission_result": "time",
    "agent_mission": "date_to",
}
# Text columns looked up by equality get Parquet bloom filters as well as min/max statistics.
BLOOM_COLUMNS = {"person": "name", "agent": "name"}


def _counts(spark: SparkSession, out_dir: str, names: list[str]) -> list[tuple[str, int]]:
    return [(name, spark.read.parquet(f"{out_dir}/{name}.parquet").count()) for name in names]


def _commit(spark: SparkSession, out_dir: str, counts: list[tuple[str, int]]) -> DataFrame:
    """Write the manifest last: a table is visible to `read_committed` only once all are written."""
    report = spark.createDataFrame(counts, REPORT_SCHEMA)
    report.coalesce(1).write.mode("errorifexists").json(f"{out_dir}/{MANIFEST}")
    return spark.read.schema(REPORT_SCHEMA).json(f"{out_dir}/{MANIFEST}")


def foreign_key_levels(names: list[str]) -> list[list[str]]:
    """Tables grouped by foreign-key depth: parents' level before every child's."""
    depth: dict[str, int] = {}
    for name in LOAD_ORDER:
        depth[name] = 1 + max((depth[fk.parent] for fk in parents_of(name) if fk.parent != name), default=-1)
    return [[n for n in names if depth[n] == d] for d in sorted({depth[n] for n in names})]


def run_concurrently(tasks, parallel: int) -> None:
    """Run independent writes as concurrent Spark jobs; a failure in any is raised."""
    with ThreadPoolExecutor(max_workers=max(parallel, 1)) as pool:
        for done in [pool.submit(task) for task in tasks]:
            done.result()


def bulk_write(db: Database, out_dir: str, parallel: int = 4) -> DataFrame:
    """Write every table to a new location in foreign-key order; returns rows written per table.

    Each table goes to `<out_dir>/<name>.parquet` with Spark's commit protocol. A level of the
    foreign-key graph starts only after every parent level is written; the tables of one level
    are written as up to `parallel` concurrent jobs, which count their rows on the way. The manifest,
    written after the last table, marks the set as complete.
    """
    names = [name for name in LOAD_ORDER if name in db]
    written = {name: Observation() for name in names}

    def write(name: str) -> None:
        rows = db[name].observe(written[name], F.count(F.lit(1)).alias("rows"))
        rows.write.mode("errorifexists").parquet(f"{out_dir}/{name}.parquet")

    for level in foreign_key_levels(names):
        run_concurrently([lambda name=name: write(name) for name in level], parallel)
    return _commit(db.spark, out_dir, [(name, written[name].get["rows"]) for name in names])


def read_committed(spark: SparkSession, out_dir: str) -> Database:
    """Tables of a completed `bulk_write` or `clustered_write`; fails if the manifest is missing."""
    listed = [row["table_name"] for row in spark.read.schema(REPORT_SCHEMA).json(f"{out_dir}/{MANIFEST}").collect()]
    return Database(spark, {name: spark.read.parquet(f"{out_dir}/{name}.parquet") for name in listed})


def clustered_write(
    db: Database, out_dir: str, files_per_table: int | None = None, parallel: int = 4
) -> DataFrame:
    """Rewrite the looked-up tables range-clustered and sorted by their filter column.

    Each output file then covers a narrow, disjoint range of the column, so Parquet min/max
    statistics (and bloom filters on names) let filters skip most files and row groups. Without
    `files_per_table`, adaptive execution merges neighbouring ranges up to its advisory partition
    size (with `spark.sql.adaptive.coalescePartitions.parallelismFirst` off, as `build_session`
    sets it), so the number of files follows each table's size. The tables are written as up to
    `parallel` concurrent jobs.
    """
    spark = db.spark

    def write(name: str, column: str) -> None:
        key = db[name].columns[0]
        # Exact copies share the column and the key; the scan-order id breaks their tie so the
        # range partitioner can split a row with very many copies over several files.
        tied = db[name].withColumn("_tie", F.monotonically_increasing_id())
        order = [F.col(column), F.col(key), F.col("_tie")]
        spread = tied.repartitionByRange(files_per_table, *order) if files_per_table else tied.repartitionByRange(*order)
        writer = spread.sortWithinPartitions(column, key).drop("_tie").write.mode("errorifexists")
        if name in BLOOM_COLUMNS:
            writer = writer.option(f"parquet.bloom.filter.enabled#{BLOOM_COLUMNS[name]}", "true")
        writer.parquet(f"{out_dir}/{name}.parquet")

    run_concurrently([lambda name=name, column=column: write(name, column) for name, column in CLUSTER_COLUMNS.items()], parallel)
    return _commit(spark, out_dir, _counts(spark, out_dir, list(CLUSTER_COLUMNS)))


def _count_sql(names) -> str:
    return "\nUNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS rows_written FROM {n}" for n in names)


BULK_WRITE_SQL = _count_sql(LOAD_ORDER)
CLUSTERED_WRITE_SQL = _count_sql(CLUSTER_COLUMNS)
