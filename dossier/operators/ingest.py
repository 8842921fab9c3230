"""Loading raw exports into typed tables, and applying staged profile submissions.

Both jobs write new tables (never over a path they read) and return a small report.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dossier.database import Database
from dossier.functions.numbers import integer_value, is_integer_text, trim_blanks
from dossier.functions.times import result_time
from dossier.operators.integrity import assign_keys, next_key, row_rules, rule_broken
from dossier.operators.validation import RANK_MAX, RANK_MIN, distinct_requests, field_columns, period_columns
from dossier.plans.lineage import cut_lineage, scratch_path
from dossier.plans.skew import broadcast_if_few, join_grouped, split_by_keys
from dossier.schema import LOAD_ORDER, TABLES
from dossier.sources.parquet import read_table, typed_results

REPORT_SCHEMA = "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint, rows_duplicate bigint"


def _broken_rules(table: str, time: Column) -> list[Column]:
    """For each column rule, its name where a raw row breaks it, else NULL. `time` is the converted result time."""
    spec = TABLES[table]
    reasons = [F.when(rule_broken(spec, rule, col), F.lit(f"{rule}:{col}")) for rule, col in row_rules(spec)]
    if table == "mission_result":
        reasons.append(F.when(F.col("time").isNotNull() & time.isNull(), F.lit("bad_time:time")))
    return reasons


def suspect_keys(raw: DataFrame, table: str) -> DataFrame:
    """Keys of the raw rows that break a column rule or share their key with another row or copy.

    All other rows can be loaded as they are. Only the key and the checked columns are read.
    """
    key = TABLES[table].key
    broken = F.coalesce(*_broken_rules(table, result_time("time"))).isNotNull()
    return (
        raw.select(key, broken.alias("_broken"))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"), F.max("_broken").alias("_broken"))
        .filter((F.col("_rows") > 1) | F.col("_broken"))
        .select(key)
    )


def classify_rows(raw: DataFrame, table: str) -> DataFrame:
    """Distinct rows of a raw table with their copy count and the list of column rules each breaks.

    Whole-row copies collapse in one aggregation on all columns.
    """
    rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    if table == "mission_result":
        rows = rows.withColumn("_time", result_time(F.col("time")))
    return rows.withColumn("reasons", F.array_compact(F.array(*_broken_rules(table, F.col("_time")))))


def with_repeated_keys(classified: DataFrame, table: str) -> DataFrame:
    """Add the reason of all rows whose key appears in two differing rows.

    Only the key column is read to find such keys. Where there are none, the rows stay as they are.
    """
    key = TABLES[table].key
    repeated = cut_lineage(
        classified.select(key).filter(F.col(key).isNotNull()).groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    if repeated.isEmpty():
        return classified
    flagged = join_grouped(classified, broadcast_if_few(repeated).withColumn("_repeated", F.lit(True)), key, "left")
    reason = F.when(F.col("_repeated"), F.array(F.lit(f"repeated_key:{key}"))).otherwise(F.array().cast("array<string>"))
    return flagged.withColumn("reasons", F.concat("reasons", reason)).drop("_repeated")


def _typed_rows(rows: DataFrame, table: str) -> DataFrame:
    return rows.select(*[F.col(c.name).cast(c.dtype) for c in TABLES[table].columns])


def loaded_rows(classified: DataFrame, table: str) -> DataFrame:
    ok = classified.filter(F.size("reasons") == 0)
    if table == "mission_result":
        ok = ok.withColumn("time", F.col("_time"))
    return _typed_rows(ok, table)


def quarantined_rows(classified: DataFrame, table: str) -> DataFrame:
    spec = TABLES[table]
    return classified.filter(F.size("reasons") > 0).select(
        F.lit(table).alias("table_name"), *spec.column_names, "_copies", "reasons"
    )


def load_raw_table(spark: SparkSession, root: str, out_dir: str, table: str) -> tuple[str, int, int, int, int]:
    """Load one raw table: write its typed and quarantined rows, return its report row.

    Rows that keep all rules and whose key comes once go straight from the raw file to the typed
    table. Only the others are grouped, to collapse copies and to find differing rows with one key. They
    are stored classified, and their typed rows, their quarantined ones and their counts are read from there.
    """
    raw = read_table(spark, root, table)
    plain, suspects = split_by_keys(raw, cut_lineage(suspect_keys(raw, table)), TABLES[table].key)
    path = f"{scratch_path(spark, 'classified')}/{table}.parquet"
    classify_rows(suspects, table).write.option("compression", "zstd").parquet(path)
    classified = with_repeated_keys(spark.read.parquet(path), table)
    if table == "mission_result":
        plain = typed_results(plain)
    seen = Observation()
    typed = _typed_rows(plain, table).observe(seen, F.count(F.lit(1)).alias("plain"))
    typed.union(loaded_rows(classified, table)).write.mode("errorifexists").parquet(f"{out_dir}/tables/{table}.parquet")
    quarantined_rows(classified, table).write.mode("errorifexists").parquet(f"{out_dir}/quarantine/{table}.parquet")
    good = F.size("reasons") == 0
    row = classified.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("read"),
        F.count_if(good).alias("loaded"),
        F.count_if(~good).alias("quarantined"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("duplicate"),
    ).first()
    alone = seen.get["plain"]
    return table, int(row["read"]) + alone, int(row["loaded"]) + alone, int(row["quarantined"]), int(row["duplicate"])


def load_raw_database(spark: SparkSession, root: str, out_dir: str, parallel_tables: int = 4) -> DataFrame:
    """Load the eleven raw tables under `root` into typed tables under `out_dir`.

    Writes `tables/<name>.parquet` and `quarantine/<name>.parquet` (rows with table name and
    reasons), and `report.parquet`: rows_read = rows_loaded + rows_quarantined + rows_duplicate.
    The tables are independent, so up to `parallel_tables` of them are loaded as concurrent
    Spark jobs; small tables then fill the executors a large table leaves free.
    """
    if out_dir.rstrip("/") == root.rstrip("/"):
        raise ValueError("out_dir must differ from the folder being read")
    with ThreadPoolExecutor(max_workers=max(parallel_tables, 1)) as pool:
        stats = list(pool.map(lambda table: load_raw_table(spark, root, out_dir, table), LOAD_ORDER))
    spark.createDataFrame(stats, REPORT_SCHEMA).coalesce(1).write.parquet(f"{out_dir}/report.parquet")
    return spark.read.parquet(f"{out_dir}/report.parquet")


# Profile submissions ----------------------------------------------------------------------------

OUTCOME_COLUMNS = ("request_id", "action", "reason", "unit_profile_id")
EDITED_COLUMNS = ("info", "rank", "person_id", "date_from", "date_to")


def _flagged_keys(df: DataFrame, key: str, alias: str, flag: str) -> DataFrame:
    return df.select(F.col(key).alias(alias)).filter(F.col(alias).isNotNull()).distinct().withColumn(flag, F.lit(True))


def checked_requests(db: Database, requests: DataFrame) -> DataFrame:
    """Distinct submissions with typed fields, existence flags and the first failing rule.

    Rules, first failure wins: the period's own rule, bad_rank, bad_person, empty_info, bad_role,
    bad_profile.
    """
    period = period_columns(F.col("period"))
    rank_value = trim_blanks(F.col("rank")).try_cast("decimal(38,0)")
    req = distinct_requests(requests).select(
        "*",
        period["date_from"].alias("_date_from"),
        period["date_to"].alias("_date_to"),
        period["reason"].alias("_period_reason"),
        # A number too large for the type is no rank either.
        F.coalesce(is_integer_text(F.col("rank")) & rank_value.between(RANK_MIN, RANK_MAX), F.lit(False)).alias("_rank_ok"),
        integer_value(F.col("rank"), "int").alias("_rank"),
        integer_value(F.col("person_id")).alias("_person"),
        integer_value(F.col("agent_id")).alias("_agent"),
        integer_value(F.col("operator_id")).alias("_operator"),
        (F.coalesce(F.length(trim_blanks(F.col("unit_profile_id"))), F.lit(0)) == 0).alias("_is_new"),
        integer_value(F.col("unit_profile_id")).alias("_profile"),
    )
    # Half of the role ids are NULL; a splittable join keeps them from meeting in one task.
    for table, key, typed, flag in (
        (db.person, "person_id", "_person", "_has_person"),
        (db.agent, "agent_id", "_agent", "_has_agent"),
        (db.operator_role, "operator_id", "_operator", "_has_operator"),
        (db.unit_profile, "unit_profile_id", "_profile", "_has_profile"),
    ):
        req = join_grouped(req, _flagged_keys(table, key, typed, flag), typed, "left")

    def missing(flag):
        return F.coalesce(F.col(flag), F.lit(False)) == F.lit(False)

    bad_agent = F.col("agent_id").isNotNull() & missing("_has_agent")
    bad_operator = F.col("operator_id").isNotNull() & missing("_has_operator")
    reason = (
        F.when(F.col("_period_reason").isNotNull(), F.col("_period_reason"))
        .when(~F.col("_rank_ok"), F.lit("bad_rank"))
        .when(missing("_has_person"), F.lit("bad_person"))
        .when(F.coalesce(F.length(trim_blanks(F.col("info"))), F.lit(0)) == 0, F.lit("empty_info"))
        .when(
            (F.col("agent_id").isNull() & F.col("operator_id").isNull()) | bad_agent | bad_operator,
            F.lit("bad_role"),
        )
        .when(~F.col("_is_new") & missing("_has_profile"), F.lit("bad_profile"))
    )
    action = F.when(reason.isNotNull(), F.lit("reject")).when(F.col("_is_new"), F.lit("insert")).otherwise(
        F.lit("update")
    )
    return req.withColumn("reason", reason).withColumn("action", action)


def latest_edits(edits: DataFrame) -> DataFrame:
    """Per edited profile, the edit received last (ties: higher request_id).

    `max_by` aggregates partially on the map side, so a profile edited very often stays cheap.
    """
    return edits.groupBy(F.col("_profile").alias("unit_profile_id")).agg(
        F.max_by(
            F.struct(*[F.col(f"_{c}").alias(c) for c in EDITED_COLUMNS]),
            F.struct("received_at", "request_id"),
        ).alias("_edit")
    )


def apply_edits(profiles: DataFrame, winners: DataFrame) -> DataFrame:
    """Profiles with the winning edit's fields set; role columns and unedited rows unchanged."""
    joined = profiles.join(winners, "unit_profile_id", "left")
    edited = F.col("_edit").isNotNull()
    cols = [
        F.when(edited, F.col(f"_edit.{c}")).otherwise(F.col(c)).alias(c) if c in EDITED_COLUMNS else F.col(c)
        for c in TABLES["unit_profile"].column_names
    ]
    return joined.select(*cols)


def _typed_edit_columns(df: DataFrame) -> DataFrame:
    return df.withColumn("_info", F.col("info")).withColumn("_person_id", F.col("_person"))


def outcomes_of_checked(db: Database, checked: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Outcomes, new unit_profile and rejected requests from checked submissions.

    Inserts get new ids above every existing profile, dense in request_id order; each edited
    profile takes its latest edit.
    """
    checked = cut_lineage(checked)
    inserts = checked.filter(F.col("action") == "insert")
    numbered = assign_keys(inserts, "_new_id", ["request_id"], next_key(db.unit_profile, "unit_profile_id"))
    outcomes = numbered.select(*OUTCOME_COLUMNS[:3], F.col("_new_id").alias("unit_profile_id")).unionByName(
        checked.filter(F.col("action") != "insert").select(
            *OUTCOME_COLUMNS[:3], F.when(F.col("action") == "update", F.col("_profile")).alias("unit_profile_id")
        )
    )
    edits = _typed_edit_columns(checked.filter(F.col("action") == "update"))
    updated = apply_edits(db.unit_profile, latest_edits(edits))
    inserted = numbered.select(
        F.col("_new_id").alias("unit_profile_id"),
        "info",
        F.col("_rank").alias("rank"),
        F.col("_person").alias("person_id"),
        F.col("_date_from").alias("date_from"),
        F.col("_date_to").alias("date_to"),
        F.col("_agent").alias("agent_id"),
        F.col("_operator").alias("operator_id"),
    )
    rejected = checked.filter(F.col("action") == "reject").select("request_id", "received_at", "info", "reason")
    return outcomes, updated.unionByName(inserted), rejected


def apply_profile_requests(db: Database, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Outcomes per request, the new unit_profile table, and the rejected requests."""
    return outcomes_of_checked(db, checked_requests(db, requests))


def update_profiles(db: Database, requests: DataFrame) -> DataFrame:
    """unit_profile with valid edits applied: latest received_at wins, ties by higher request_id.

    An edit names a profile, passes the period and field checks, and names existing profile and
    person rows; roles are not edited.
    """
    period = period_columns(F.col("period"))
    fields = field_columns(F.col("rank"), F.col("person_id"), F.col("agent_id"), F.col("operator_id"), F.col("info"))
    req = distinct_requests(requests).filter(F.coalesce(F.length(trim_blanks(F.col("unit_profile_id"))), F.lit(0)) > 0)
    req = req.select(
        "request_id",
        "received_at",
        F.col("info").alias("_info"),
        fields["rank"].alias("_rank"),
        fields["person_id"].alias("_person_id"),
        period["date_from"].alias("_date_from"),
        period["date_to"].alias("_date_to"),
        integer_value(F.col("unit_profile_id")).alias("_profile"),
        (period["reason"].isNull() & fields["reason"].isNull()).alias("_valid"),
    ).filter("_valid")
    req = req.join(
        db.unit_profile.select(F.col("unit_profile_id").alias("_profile")).distinct(), "_profile", "left_semi"
    ).join(db.person.select(F.col("person_id").alias("_person_id")).distinct(), "_person_id", "left_semi")
    return apply_edits(db.unit_profile, latest_edits(req))


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> None:
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}.parquet")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _apply_requests_sql() -> str:
    from dossier.operators.validation import _period_sql

    num = "'\\s*[+-]?[0-9]+\\s*'"

    def as_int(c):
        return f"CASE WHEN regexp_full_match({c}, {num}) THEN try_cast(trim({c}) AS BIGINT) END"

    return f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM profile_request),
v AS (SELECT r.*, {_period_sql('period')} AS preason,
        coalesce(regexp_full_match(rank, {num})
                 AND try_cast(trim(rank) AS DECIMAL(38,0)) BETWEEN 1 AND 4, false) AS rank_ok,
        {as_int('person_id')} AS pnum, {as_int('agent_id')} AS anum, {as_int('operator_id')} AS onum,
        length(trim(coalesce(unit_profile_id, ''))) = 0 AS is_new, {as_int('unit_profile_id')} AS upnum
      FROM r),
c AS (SELECT request_id, is_new, upnum, CASE
        WHEN preason IS NOT NULL THEN preason
        WHEN NOT rank_ok THEN 'bad_rank'
        WHEN pnum IS NULL OR pnum NOT IN (SELECT person_id FROM person) THEN 'bad_person'
        WHEN length(trim(coalesce(info, ''))) = 0 THEN 'empty_info'
        WHEN (agent_id IS NULL AND operator_id IS NULL)
          OR (agent_id IS NOT NULL AND (anum IS NULL OR anum NOT IN (SELECT agent_id FROM agent)))
          OR (operator_id IS NOT NULL AND (onum IS NULL OR onum NOT IN (SELECT operator_id FROM operator_role)))
          THEN 'bad_role'
        WHEN NOT is_new AND (upnum IS NULL OR upnum NOT IN (SELECT unit_profile_id FROM unit_profile))
          THEN 'bad_profile' END AS reason
      FROM v)
SELECT request_id,
       CASE WHEN reason IS NOT NULL THEN 'reject' WHEN is_new THEN 'insert' ELSE 'update' END AS action,
       reason,
       CASE WHEN reason IS NOT NULL THEN NULL
            WHEN is_new THEN (SELECT coalesce(max(unit_profile_id), 0) FROM unit_profile)
                 + row_number() OVER (PARTITION BY reason IS NULL AND is_new ORDER BY request_id)
            ELSE upnum END AS unit_profile_id
FROM c
"""


APPLY_PROFILE_REQUESTS_SQL = _apply_requests_sql()


def _update_profiles_sql() -> str:
    from dossier.operators.validation import _fields_sql, _period_date_sql, _period_sql

    num = "'\\s*[+-]?[0-9]+\\s*'"
    profile = f"CASE WHEN regexp_full_match(unit_profile_id, {num}) THEN try_cast(trim(unit_profile_id) AS BIGINT) END"
    return f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM profile_request),
v AS (SELECT request_id, received_at, info, rank, person_id, {profile} AS upnum,
        {_period_sql('period')} AS preason, {_fields_sql()} AS freason,
        {_period_date_sql('period', True)} AS d1, {_period_date_sql('period', False)} AS d2
      FROM r WHERE length(trim(coalesce(unit_profile_id, ''))) > 0),
e AS (SELECT upnum, info, CAST(trim(rank) AS INTEGER) AS rank, CAST(trim(person_id) AS BIGINT) AS person_id,
        d1, d2, row_number() OVER (PARTITION BY upnum ORDER BY received_at DESC, request_id DESC) AS k
      FROM v
      WHERE preason IS NULL AND freason IS NULL
        AND upnum IN (SELECT unit_profile_id FROM unit_profile)
        AND CAST(trim(person_id) AS BIGINT) IN (SELECT person_id FROM person))
SELECT p.unit_profile_id,
       CASE WHEN e.upnum IS NULL THEN p.info ELSE e.info END AS info,
       CASE WHEN e.upnum IS NULL THEN p.rank ELSE e.rank END AS rank,
       CASE WHEN e.upnum IS NULL THEN p.person_id ELSE e.person_id END AS person_id,
       CASE WHEN e.upnum IS NULL THEN p.date_from ELSE e.d1 END AS date_from,
       CASE WHEN e.upnum IS NULL THEN p.date_to ELSE e.d2 END AS date_to,
       p.agent_id, p.operator_id
FROM unit_profile p LEFT JOIN (SELECT * FROM e WHERE k = 1) e ON p.unit_profile_id = e.upnum
"""


UPDATE_PROFILES_SQL = _update_profiles_sql()


def _load_report_sql() -> str:
    from dossier.functions.sql import result_time_sql

    parts = []
    for table in LOAD_ORDER:
        spec = TABLES[table]
        conds = []
        for rule, col in row_rules(spec):
            if rule == "not_null":
                conds.append(f"{col} IS NULL")
            elif rule == "too_long":
                conds.append(f"coalesce(length({col}) > {spec.column(col).max_length}, false)")
            else:
                allowed = ", ".join(f"'{s}'" for s in spec.column(col).allowed)
                conds.append(f"coalesce({col} NOT IN ({allowed}), false)")
        if table == "mission_result":
            conds.append(f"(time IS NOT NULL AND ({result_time_sql('time')}) IS NULL)")
        conds.append(f"coalesce({spec.key} IN (SELECT {spec.key} FROM k_{table}), false)")
        cols = ", ".join(spec.column_names)
        parts.append(
            f"""(WITH d AS (SELECT {cols}, count(*) AS copies FROM {table} GROUP BY ALL),
k_{table} AS (SELECT {spec.key} FROM d WHERE {spec.key} IS NOT NULL GROUP BY {spec.key} HAVING count(*) > 1),
c AS (SELECT copies, ({' OR '.join(conds)}) AS bad FROM d)
SELECT '{table}' AS table_name, sum(copies)::BIGINT AS rows_read, count(*) FILTER (WHERE NOT bad) AS rows_loaded,
       count(*) FILTER (WHERE bad) AS rows_quarantined, sum(copies - 1)::BIGINT AS rows_duplicate FROM c)"""
        )
    return "\nUNION ALL\n".join(parts)


LOAD_RAW_DATABASE_SQL = _load_report_sql()
