"""Loading literal seed rows that name only some columns.

Seeds arrive as (seed_id, table_name, values: map<string,string>): one map per row, holding only
the columns the row names, as text. Omitted columns take declared defaults (an explicit NULL
stays NULL). Rows naming unknown columns, missing required ones, or breaking a length, status, key
or parent rule are rejected. Rows without a key get new keys above all stored and given ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.database import Database
from dossier.operators.changes import first_failure, with_parent_flags
from dossier.operators.integrity import assign_keys, next_key
from dossier.plans.lineage import cut_lineage
from dossier.plans.skew import join_grouped
from dossier.schema import LOAD_ORDER, TABLES
from dossier.sources.writers import bulk_write

REPORT_COLUMNS = ("seed_id", "table_name", "row_key", "reason")


def _typed(values, column) -> F.Column:
    raw = values[column.name]
    if column.dtype.typeName() == "boolean":
        return F.lower(F.trim(raw)).try_cast("boolean")
    return raw.try_cast(column.dtype)


def _default(column) -> F.Column:
    """The declared default; an omitted time is the time of loading."""
    if column.name == "time":
        return F.localtimestamp().cast(column.dtype)
    return F.lit(column.default if column.has_default else None).cast(column.dtype)


def _with_reason(db: Database, rows: DataFrame, table: str) -> DataFrame:
    """Add the first rule that each typed row breaks; a given key must be new and given once."""
    key = TABLES[table].key
    stored = db[table].select(key).distinct().withColumn("_stored", F.lit(True))
    given = rows.groupBy(key).agg(F.count("*").alias("_given"))
    flagged = join_grouped(join_grouped(with_parent_flags(db, rows, table), stored, key, "left"), given, key, "left")
    repeated = F.col("_stored") | (F.col("_given") > 1)
    return flagged.withColumn("reason", F.when(repeated, F.lit("duplicate_key")).otherwise(first_failure(db, flagged, table)))


def seed_table(db: Database, seeds: DataFrame, table: str):
    """Typed rows for one table and the report of every seed row for it."""
    spec = TABLES[table]
    rows = seeds.filter(F.col("table_name") == table)
    values = F.col("values")
    known = F.array(*[F.lit(c) for c in spec.column_names])
    unknown = F.size(F.array_except(F.map_keys(values), known)) > 0
    checks = F.when(unknown, F.lit("unknown_column"))
    for col in spec.columns:
        named = F.map_contains_key(values, col.name)
        if col.required and not col.has_default and col.name != spec.key:
            checks = checks.when(~named, F.lit("missing_required"))
        if col.required and col.name != spec.key:
            checks = checks.when(named & values[col.name].isNull(), F.lit("not_null"))
        checks = checks.when(named & values[col.name].isNotNull() & _typed(values, col).isNull(), F.lit("bad_value"))
    checked = rows.withColumn("reason", checks)
    typed = checked.filter(F.col("reason").isNull()).select(
        "seed_id",
        *[
            F.when(F.map_contains_key(values, c.name), _typed(values, c))
            .otherwise(_default(c))
            .alias(c.name)
            for c in spec.columns
        ],
    )
    settled = cut_lineage(_with_reason(db, typed, table))
    good = settled.filter(F.col("reason").isNull()).select("seed_id", *spec.column_names)
    keyed = good.filter(F.col(spec.key).isNotNull())
    start = max(next_key(db[table], spec.key), next_key(keyed, spec.key))
    unkeyed = assign_keys(good.filter(F.col(spec.key).isNull()).drop(spec.key), spec.key, ["seed_id"], start)
    accepted = keyed.unionByName(unkeyed)
    rejected = checked.select("seed_id", "reason").unionByName(settled.select("seed_id", "reason")).filter(F.col("reason").isNotNull())
    report = accepted.select(
        "seed_id", F.lit(table).alias("table_name"), F.col(spec.key).alias("row_key"), F.lit(None).cast("string").alias("reason")
    ).unionByName(
        rejected.select("seed_id", F.lit(table).alias("table_name"), F.lit(None).cast("bigint").alias("row_key"), "reason")
    )
    return accepted.select(*spec.column_names), report


def seed_load(db: Database, seeds: DataFrame):
    """Load seeds for every table they name, parents first, so seeds may refer to earlier ones.

    Returns (new database, report per seed row).
    """
    tables = dict(db)
    reports = []
    # At most one row per declared table reaches the driver; unknown names are reported below.
    declared = seeds.filter(F.col("table_name").isin(*TABLES)).select("table_name").distinct()
    named = {row["table_name"] for row in declared.collect()}
    for table in [t for t in LOAD_ORDER if t in named]:
        rows, report = seed_table(Database(db.spark, tables), seeds, table)
        tables[table] = db[table].unionByName(rows)
        reports.append(report)
    unknown_table = seeds.filter(~F.col("table_name").isin(*TABLES)).select(
        "seed_id", "table_name", F.lit(None).cast("bigint").alias("row_key"), F.lit("unknown_table").alias("reason")
    )
    return Database(db.spark, tables), reduce(DataFrame.unionByName, reports + [unknown_table])


def store_seeds(db: Database, seeds: DataFrame, out_dir: str) -> DataFrame:
    """Load seeds and write every table that gained rows to `out_dir`; returns the report."""
    loaded, report = seed_load(db, seeds)
    bulk_write(Database(db.spark, {name: loaded[name] for name in loaded if loaded[name] is not db[name]}), out_dir)
    return report
