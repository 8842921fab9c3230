"""Bulk validation of typed input: periods, numeric fields and stored result times.

Each check is a chain of column expressions evaluated in one projection, so a staging table of
any size is validated in a single scan with no shuffle beyond removing resent copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier.functions.sql import result_time_sql
from dossier.functions.numbers import integer_value, is_integer_text, trim_blanks
from dossier.functions.text import ascii_digits
from dossier.functions.times import result_time

# dd.mm.yyyy-dd.mm.yyyy, whole text, after Unicode digits are read as ASCII.
PERIOD_TEXT = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})-([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z"

# Period rules, in the order they are applied; the first failure is the reason.
PERIOD_RULES = ("bad_format", "year_high", "year_low", "bad_month", "bad_day", "bad_february", "no_such_date")
YEAR_MIN, YEAR_MAX = 1990, 2050
RANK_MIN, RANK_MAX = 1, 4


def _date_of(y: Column, m: Column, d: Column) -> Column:
    return F.try_to_date(F.format_string("%04d-%02d-%02d", y, m, d), "yyyy-MM-dd")


def period_columns(period: Column) -> dict[str, Column]:
    """date_from, date_to, is_reversed and reason for typed period text."""
    text = ascii_digits(period)
    part = [F.regexp_extract(text, PERIOD_TEXT, i).cast("int") for i in range(1, 7)]
    d1, m1, y1, d2, m2, y2 = part
    first, second = _date_of(y1, m1, d1), _date_of(y2, m2, d2)

    def either(rule):
        return rule(d1, m1, y1) | rule(d2, m2, y2)

    reason = (
        F.when(period.isNull() | ~text.rlike(PERIOD_TEXT), F.lit("bad_format"))
        .when(either(lambda d, m, y: y > YEAR_MAX), F.lit("year_high"))
        .when(either(lambda d, m, y: y < YEAR_MIN), F.lit("year_low"))
        .when(either(lambda d, m, y: ~m.between(1, 12)), F.lit("bad_month"))
        .when(either(lambda d, m, y: ~d.between(1, 31)), F.lit("bad_day"))
        .when(either(lambda d, m, y: (m == 2) & (d > 29)), F.lit("bad_february"))
        .when(first.isNull() | second.isNull(), F.lit("no_such_date"))
    )
    ok = reason.isNull()
    return {
        "date_from": F.when(ok, first),
        "date_to": F.when(ok, second),
        "is_reversed": F.when(ok, second < first),
        "reason": reason,
    }


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; rows sharing a request_id are resent copies."""
    return requests.dropDuplicates(["request_id"])


def validate_periods(requests: DataFrame) -> DataFrame:
    cols = period_columns(F.col("period"))
    return distinct_requests(requests).select(
        "request_id", *[cols[name].alias(name) for name in ("date_from", "date_to", "is_reversed", "reason")]
    )


def field_columns(
    rank: Column, person_id: Column, agent_id: Column, operator_id: Column, info: Column
) -> dict[str, Column]:
    """Typed rank and ids plus the first failing rule for typed profile fields."""
    rank_value = trim_blanks(rank).try_cast("decimal(38,0)")
    reason = (
        F.when(~F.coalesce(is_integer_text(rank), F.lit(False)), F.lit("bad_rank"))
        .when(rank_value.isNull() | ~rank_value.between(RANK_MIN, RANK_MAX), F.lit("rank_out_of_range"))
        .when(integer_value(person_id).isNull(), F.lit("bad_person_id"))
        .when(agent_id.isNotNull() & integer_value(agent_id).isNull(), F.lit("bad_agent_id"))
        .when(operator_id.isNotNull() & integer_value(operator_id).isNull(), F.lit("bad_operator_id"))
        .when(F.coalesce(F.length(trim_blanks(info)), F.lit(0)) == 0, F.lit("empty_info"))
    )
    ok = reason.isNull()
    return {
        "rank": F.when(ok, integer_value(rank, "int")),
        "person_id": F.when(ok, integer_value(person_id)),
        "agent_id": F.when(ok, integer_value(agent_id)),
        "operator_id": F.when(ok, integer_value(operator_id)),
        "reason": reason,
    }


def validate_fields(requests: DataFrame) -> DataFrame:
    cols = field_columns(
        F.col("rank"), F.col("person_id"), F.col("agent_id"), F.col("operator_id"), F.col("info")
    )
    return distinct_requests(requests).select(
        "request_id",
        cols["rank"].alias("rank"),
        cols["person_id"].alias("person_id"),
        cols["agent_id"].alias("agent_id"),
        cols["operator_id"].alias("operator_id"),
        cols["reason"].alias("reason"),
    )


def normalize_result_times(results: DataFrame) -> DataFrame:
    """Stored result-time text beside the converted timestamp; ok is false when unreadable."""
    converted = result_time(F.col("time"))
    return results.select(
        "mission_result_id",
        F.col("time").alias("time_text"),
        converted.alias("time"),
        converted.isNotNull().alias("ok"),
    )


def _period_sql(c: str) -> str:
    """DuckDB expression giving the period rule that fails first, or NULL."""
    t = f"translate({c}, '０１２３４５６７８９', '0123456789')"
    pat = "'([0-9]{2})\\.([0-9]{2})\\.([0-9]{4})-([0-9]{2})\\.([0-9]{2})\\.([0-9]{4})'"
    g = [f"TRY_CAST(regexp_extract({t}, {pat}, {i}) AS INTEGER)" for i in range(1, 7)]
    d1, m1, y1, d2, m2, y2 = g
    return (
        f"CASE WHEN {c} IS NULL OR NOT regexp_full_match({t}, {pat}) THEN 'bad_format' "
        f"WHEN {y1} > 2050 OR {y2} > 2050 THEN 'year_high' "
        f"WHEN {y1} < 1990 OR {y2} < 1990 THEN 'year_low' "
        f"WHEN {m1} NOT BETWEEN 1 AND 12 OR {m2} NOT BETWEEN 1 AND 12 THEN 'bad_month' "
        f"WHEN {d1} NOT BETWEEN 1 AND 31 OR {d2} NOT BETWEEN 1 AND 31 THEN 'bad_day' "
        f"WHEN ({m1} = 2 AND {d1} > 29) OR ({m2} = 2 AND {d2} > 29) THEN 'bad_february' "
        f"WHEN try_cast(printf('%04d-%02d-%02d', {y1}, {m1}, {d1}) AS DATE) IS NULL "
        f"OR try_cast(printf('%04d-%02d-%02d', {y2}, {m2}, {d2}) AS DATE) IS NULL THEN 'no_such_date' END"
    )


def _period_date_sql(c: str, first: bool) -> str:
    t = f"translate({c}, '０１２３４５６７８９', '0123456789')"
    pat = "'([0-9]{2})\\.([0-9]{2})\\.([0-9]{4})-([0-9]{2})\\.([0-9]{2})\\.([0-9]{4})'"
    base = 0 if first else 3
    d, m, y = (f"TRY_CAST(regexp_extract({t}, {pat}, {base + i}) AS INTEGER)" for i in (1, 2, 3))
    return f"try_cast(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE)"


VALIDATE_PERIODS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, period FROM profile_request),
v AS (SELECT request_id, {_period_sql('period')} AS reason,
             {_period_date_sql('period', True)} AS d1, {_period_date_sql('period', False)} AS d2 FROM r)
SELECT request_id, CASE WHEN reason IS NULL THEN d1 END AS date_from,
       CASE WHEN reason IS NULL THEN d2 END AS date_to,
       CASE WHEN reason IS NULL THEN d2 < d1 END AS is_reversed, reason
FROM v
"""

_INT = "'\\s*[+-]?[0-9]+\\s*'"


def _fields_sql() -> str:
    """DuckDB expression giving the field rule of a profile submission that fails first, or NULL."""
    return f"""CASE WHEN NOT regexp_full_match(rank, {_INT}) THEN 'bad_rank'
       WHEN try_cast(trim(rank) AS DECIMAL(38,0)) NOT BETWEEN 1 AND 4 THEN 'rank_out_of_range'
       WHEN NOT regexp_full_match(person_id, {_INT}) OR try_cast(trim(person_id) AS BIGINT) IS NULL
            THEN 'bad_person_id'
       WHEN agent_id IS NOT NULL AND (NOT regexp_full_match(agent_id, {_INT})
            OR try_cast(trim(agent_id) AS BIGINT) IS NULL) THEN 'bad_agent_id'
       WHEN operator_id IS NOT NULL AND (NOT regexp_full_match(operator_id, {_INT})
            OR try_cast(trim(operator_id) AS BIGINT) IS NULL) THEN 'bad_operator_id'
       WHEN length(trim(coalesce(info, ''))) = 0 THEN 'empty_info' END"""


VALIDATE_FIELDS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM profile_request),
v AS (SELECT request_id, rank, person_id, agent_id, operator_id,
  {_fields_sql()} AS reason
  FROM r)
SELECT request_id,
       CASE WHEN reason IS NULL THEN CAST(trim(rank) AS INTEGER) END AS rank,
       CASE WHEN reason IS NULL THEN CAST(trim(person_id) AS BIGINT) END AS person_id,
       CASE WHEN reason IS NULL THEN CAST(trim(agent_id) AS BIGINT) END AS agent_id,
       CASE WHEN reason IS NULL THEN CAST(trim(operator_id) AS BIGINT) END AS operator_id,
       reason
FROM v
"""

NORMALIZE_RESULT_TIMES_SQL = f"""
SELECT mission_result_id, time AS time_text, {result_time_sql('time')} AS time,
       ({result_time_sql('time')}) IS NOT NULL AS ok
FROM mission_result
"""
