"""Making a loaded database consistent: no reference without its parent."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier.database import Database
from dossier.plans.lineage import cut_lineage
from dossier.plans.skew import broadcast_if_few, join_grouped
from dossier.schema import LOAD_ORDER, TABLES, ForeignKey
from dossier.sources.writers import foreign_key_levels, run_concurrently


def _is_cleared(fk: ForeignKey) -> bool:
    """Whether a row outlives its parent, losing only the reference."""
    return fk.on_delete != "cascade" and not TABLES[fk.table].column(fk.column).required


def missing_parents(db: Database, table: str) -> DataFrame:
    """(column, value) of the references of `table` that name no row of their parent, each once.

    References and parents' keys are grouped together, which needs one shuffle of distinct values.
    """
    keys = db.parents_of(table)
    references = F.array(*[F.struct(F.lit(fk.column).alias("column"), F.col(fk.column).alias("value")) for fk in keys])
    named = db[table].select(F.inline(references), F.lit(False).alias("known"))
    known = [db[fk.parent].select(F.lit(fk.column), fk.parent_key, F.lit(True)) for fk in keys]
    return (
        reduce(DataFrame.union, [named, *known])
        .filter(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.max("known").alias("known"))
        .filter(~F.col("known"))
        .select("column", "value")
    )


def failed_references(db: Database, table: str) -> DataFrame:
    """The rows of `table` with `failed` and `removed`.

    `failed` lists the columns that name a missing parent and is NULL where none does. `removed` tells
    whether one of them takes the row along. Missing parents are usually few, so the rows are marked
    while they are read.
    """
    rows, keys = db[table], db.parents_of(table)
    columns = rows.columns
    lost: dict[str, Column] = {}
    if keys:
        missing = cut_lineage(missing_parents(db, table))
        found = {row["column"] for row in missing.select("column").distinct().collect()}
        for name in (fk.column for fk in keys if fk.column in found):
            values = missing.filter(F.col("column") == name).select(F.col("value").alias(name), F.lit(name).alias(f"_lost_{name}"))
            rows = join_grouped(rows, broadcast_if_few(values), name, "left")
            lost[name] = F.col(f"_lost_{name}")
    fatal = [lost[fk.column] for fk in keys if fk.column in lost and not _is_cleared(fk)]
    any_of = lambda names: F.coalesce(*names, F.lit(None).cast("string")).isNotNull()
    failed = F.array_compact(F.array(*lost.values()).cast("array<string>"))
    return rows.select(*columns, F.when(any_of(lost.values()), failed).alias("failed"), any_of(fatal).alias("removed"))


def _repair_table(db: Database, table: str, out_dir: str) -> DataFrame:
    """Write the repaired and the removed rows of one table; returns its changes."""
    spec = TABLES[table]
    rows = failed_references(db, table)
    cleared = {fk.column for fk in db.parents_of(table) if _is_cleared(fk)}
    columns = [
        F.when(~F.coalesce(F.array_contains("failed", name), F.lit(False)), F.col(name)).alias(name) if name in cleared else F.col(name)
        for name in spec.column_names
    ]
    rows.filter(~F.col("removed")).select(*columns).write.mode("errorifexists").parquet(f"{out_dir}/tables/{table}.parquet")
    broken = cut_lineage(rows.filter(F.col("failed").isNotNull()))
    gone = broken.filter("removed").select(*spec.column_names, F.col("failed").alias("failed_references"))
    gone.write.mode("errorifexists").parquet(f"{out_dir}/removed/{table}.parquet")
    change = F.when(F.col("removed"), F.lit("removed")).otherwise(F.lit("cleared"))
    return broken.select(F.lit(table).alias("table_name"), F.col(spec.key).alias("row_key"), change.alias("change"))


def repair_database(db: Database, out_dir: str, parallel: int = 4) -> DataFrame:
    """Clear or remove every row that refers to a missing row, and list what changed.

    `db` holds loaded tables with unique keys. Tables are repaired parents first, each against its
    parents as repaired, so one pass reaches everything below a removed row. Optional references
    that a delete would not cascade through are set to NULL; any other row without its parent is
    removed. Writes `tables/`, and `removed/` with the references that failed.
    """
    changes: dict[str, DataFrame] = {}

    def repair(table: str) -> None:
        changes[table] = _repair_table(db, table, out_dir)

    for level in foreign_key_levels(list(LOAD_ORDER)):
        run_concurrently([lambda table=table: repair(table) for table in level], parallel)
        db = db.replace(**{table: db.spark.read.parquet(f"{out_dir}/tables/{table}.parquet") for table in level})
    reduce(DataFrame.union, changes.values()).write.mode("errorifexists").parquet(f"{out_dir}/changes.parquet")
    return db.spark.read.parquet(f"{out_dir}/changes.parquet")
