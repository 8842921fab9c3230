"""Keys, defaults and integrity rules that the storage layer does not enforce.

Parquet tables accept any rows, so the declared NOT NULL, length, status, primary-key and
foreign-key rules are checked here as distributed jobs: one scan of each table, and one grouping of
all keys and references together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier.database import Database
from dossier.plans.lineage import cut_lineage, scratch_path
from dossier.plans.positions import with_position
from dossier.plans.skew import join_grouped
from dossier.schema import FOREIGN_KEYS, LOAD_ORDER, TABLES, TableSpec

VIOLATION_COLUMNS = ("table_name", "row_key", "rule", "column_name")


def next_key(df: DataFrame, key: str) -> int:
    """One more than the largest key, or 1 for an empty table."""
    row = df.agg(F.max(key).alias("m")).first()
    return 1 if row is None or row["m"] is None else int(row["m"]) + 1


def assign_keys(rows: DataFrame, key: str, order: list[str | Column], start: int) -> DataFrame:
    """Give `rows` dense ids start, start + 1, ... in `order` (a total order), as column `key`."""
    return with_position(rows, order, name=key, start=start)


def apply_defaults(rows: DataFrame, table: str, now=None) -> DataFrame:
    """Add the declared default for every column `rows` omits; explicit NULLs stay NULL.

    `now` is the value for an omitted result time.
    """
    spec = TABLES[table]
    out = rows
    for col in spec.columns:
        if not col.has_default or col.name in rows.columns:
            continue
        value = now if col.name == "time" else col.default
        out = out.withColumn(col.name, F.lit(value).cast(col.dtype))
    return out


def row_rules(spec: TableSpec, required: list[str] | None = None) -> list[tuple[str, str]]:
    """(rule, column) for the per-row rules of one table, in reporting order."""
    rules = [("not_null", name) for name in (required if required is not None else spec.required)]
    rules += [("too_long", name) for name in spec.length_limits]
    rules += [("bad_status", col.name) for col in spec.columns if col.allowed]
    return rules


def rule_broken(spec: TableSpec, rule: str, column: str) -> Column:
    """Condition under which a row breaks `rule` on `column`."""
    if rule == "not_null":
        return F.col(column).isNull()
    if rule == "too_long":
        return F.length(column) > spec.column(column).max_length
    return ~F.col(column).isin(*spec.column(column).allowed)


def failed_rules(spec: TableSpec, required: list[str] | None = None) -> Column:
    """Array of structs (rule, column_name) for every rule the row breaks, in rule order."""
    return F.array_compact(
        F.array(
            *[
                F.when(
                    rule_broken(spec, rule, column),
                    F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")),
                )
                for rule, column in row_rules(spec, required)
            ]
        )
    )


def _entries(db: Database, table: str) -> DataFrame:
    """The ledger entries of one table, from a single scan: its keys, references and broken rules."""
    spec = TABLES[table]

    def entry(rule: str, column: str, parent: str | None) -> Column:
        value = F.col(column) if parent else F.lit(None)
        return F.struct(
            F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), F.lit(parent).cast("string").alias("parent"),
            value.cast("bigint").alias("value"),
        )

    found = [F.when(F.col(spec.key).isNotNull(), entry("key", spec.key, table))]
    found += [F.when(F.col(fk.column).isNotNull(), entry("reference", fk.column, fk.parent)) for fk in db.parents_of(table)]
    held = db[table].columns
    found += [
        F.when(rule_broken(spec, rule, column), entry(rule, column, None)) for rule, column in row_rules(spec) if column in held
    ]
    return db[table].select(
        F.lit(table).alias("table_name"), F.col(spec.key).alias("row_key"), F.inline(F.array_compact(F.array(*found)))
    )


def integrity_audit(db: Database) -> DataFrame:
    """Every violation in all eleven tables: (table_name, row_key, rule, column_name).

    One scan of each table fills a ledger of all keys and references, tagged by the table that they
    name, and of the rules each row breaks. Grouped once by table and value, it shows repeated keys and
    values that are referenced but are no key. Those are few, and only their references are looked up
    again, in the ledger. Copies of a row report each rule once.
    """
    path = scratch_path(db.spark, "ledger")
    reduce(DataFrame.unionByName, [_entries(db, table) for table in LOAD_ORDER if table in db]).write.parquet(path)
    ledger = db.spark.read.parquet(path)
    is_key = F.col("rule") == "key"
    values = (
        ledger.filter(F.col("parent").isNotNull())
        .groupBy("parent", "value")
        .agg(F.count_if(is_key).alias("keys"), F.max(F.when(is_key, F.col("column_name"))).alias("column_name"))
        .filter(F.col("keys") != 1)
    )
    values = cut_lineage(values)
    repeated = values.filter(F.col("keys") > 1).select(
        F.col("parent").alias("table_name"), F.col("value").alias("row_key"), F.lit("repeated_key").alias("rule"), "column_name"
    )
    missing = values.filter(F.col("keys") == 0).select("parent", "value")
    orphans = join_grouped(ledger.filter(F.col("rule") == "reference"), missing, ["parent", "value"], "left_semi").withColumn(
        "rule", F.lit("orphan")
    )
    broken = ledger.filter(F.col("parent").isNull())
    return reduce(DataFrame.unionByName, [repeated, *(part.select(*VIOLATION_COLUMNS) for part in (orphans, broken))]).distinct()


def _audit_sql() -> str:
    parts = []
    for table in LOAD_ORDER:
        spec = TABLES[table]
        for rule, column in row_rules(spec):
            if rule == "not_null":
                cond = f"{column} IS NULL"
            elif rule == "too_long":
                cond = f"length({column}) > {spec.column(column).max_length}"
            else:
                allowed = ", ".join(f"'{s}'" for s in spec.column(column).allowed)
                cond = f"{column} NOT IN ({allowed})"
            parts.append(f"SELECT '{table}', {spec.key}, '{rule}', '{column}' FROM {table} WHERE {cond}")
        parts.append(
            f"SELECT '{table}', {spec.key}, 'repeated_key', '{spec.key}' FROM {table} "
            f"WHERE {spec.key} IS NOT NULL GROUP BY {spec.key} HAVING count(*) > 1"
        )
    for fk in FOREIGN_KEYS:
        key = TABLES[fk.table].key
        parts.append(
            f"SELECT '{fk.table}', {key}, 'orphan', '{fk.column}' FROM {fk.table} c "
            f"WHERE {fk.column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_key} = c.{fk.column})"
        )
    body = "\nUNION\n".join(parts)
    return f"SELECT * FROM ({body}) AS v(table_name, row_key, rule, column_name)"


INTEGRITY_AUDIT_SQL = _audit_sql()
