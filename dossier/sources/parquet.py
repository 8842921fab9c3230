"""Reading the stored tables with their declared schemas (never inferred)."""

from __future__ import annotations

import os
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dossier.database import Database
from dossier.functions.times import result_time
from dossier.schema import FOREIGN_KEYS, LOAD_ORDER, ForeignKey, spec_of


KEYS_FILE = "_foreign_keys.json"
_KEYS_SCHEMA = "table_name string, column_name string, parent string, parent_key string, on_update string, on_delete string"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, on the local disk or any Hadoop file system (hdfs, s3a, abfs, ...)."""
    if "://" not in path:
        return os.path.exists(path.removeprefix("file:"))
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def write_foreign_keys(db: Database, root: str) -> None:
    """Store the database's foreign keys beside its tables, for `load_database` to find."""
    rows = [astuple(fk) for fk in db.foreign_keys]
    db.spark.createDataFrame(rows, _KEYS_SCHEMA).coalesce(1).write.mode("errorifexists").json(f"{root}/{KEYS_FILE}")


def read_foreign_keys(spark: SparkSession, root: str) -> tuple[ForeignKey, ...]:
    """The foreign keys stored beside the tables, or the declared ones."""
    path = f"{root.rstrip('/')}/{KEYS_FILE}"
    if not _exists(spark, path):
        return FOREIGN_KEYS
    return tuple(ForeignKey(*row) for row in spark.read.schema(_KEYS_SCHEMA).json(path).collect())


def _with_references(schema: T.StructType, name: str, foreign_keys: tuple[ForeignKey, ...]) -> T.StructType:
    """The declared columns, but for references that moved to or from another table."""
    own, declared = ({fk.column for fk in keys if fk.table == name} for keys in (foreign_keys, FOREIGN_KEYS))
    kept = [field for field in schema if field.name not in declared - own]
    return T.StructType(kept + [T.StructField(column, T.LongType()) for column in sorted(own - declared)])


def holds_typed_times(spark: SparkSession, root: str, name: str) -> bool:
    """True when the files of `name` already store its text-kept columns (result times) typed,
    as the typed tables written by the raw load do. Only a Parquet footer is read."""
    text_kept = [c for c in spec_of(name).columns if c.stored_as_text]
    path = table_path(root, name)
    if not text_kept or not _exists(spark, path):
        return False
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    return all(c.name in stored and not isinstance(stored[c.name], T.StringType) for c in text_kept)


def read_table(
    spark: SparkSession, root: str, name: str, typed: bool = False, foreign_keys: tuple[ForeignKey, ...] = FOREIGN_KEYS
) -> DataFrame:
    """One stored table, typed by its declared schema; a missing table reads as empty.

    With `typed`, text-kept columns (result times) are read with their real type.
    """
    schema = _with_references(spec_of(name).schema(stored=not typed), name, foreign_keys)
    path = table_path(root, name)
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def typed_results(results: DataFrame) -> DataFrame:
    """Stage reports with `time` converted from its stored text (NULL when unreadable)."""
    return results.withColumn("time", result_time(F.col("time")))


def load_database(spark: SparkSession, root: str, convert_times: bool = True) -> Database:
    """All eleven tables under `root`. With `convert_times`, result times are TIMESTAMP_NTZ.

    Result times already stored typed are read typed, whatever `convert_times` says, so range
    filters on them reach the Parquet scan.
    """
    foreign_keys = read_foreign_keys(spark, root)

    def opener(name: str):
        if name == "mission_result":
            def results() -> DataFrame:
                if holds_typed_times(spark, root, name):
                    return read_table(spark, root, name, typed=True)
                stored = read_table(spark, root, name)
                return typed_results(stored) if convert_times else stored

            return results
        return lambda: read_table(spark, root, name, foreign_keys=foreign_keys)

    return Database(spark, {name: opener(name) for name in LOAD_ORDER}, foreign_keys)


def load_tables(spark: SparkSession, root: str) -> Database:
    """Load every table and expose each as a temporary view of the same name."""
    db = load_database(spark, root)
    db.register_views()
    return db
