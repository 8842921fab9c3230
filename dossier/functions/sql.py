"""Shared fragments of the reference SQL (DuckDB dialect) that tests compare the jobs with."""


def result_time_sql(column: str = "time") -> str:
    """DuckDB expression equal to `dossier.functions.times.result_time`."""
    c = column
    return (
        f"CASE WHEN regexp_full_match({c}, '\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({c}, '%d-%m-%Y %H:%M:%S') "
        f"WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?[+-]\\d{{2}}') "
        f"THEN try_cast(substr({c}, 1, length({c}) - 3) AS TIMESTAMP) "
        f"- to_hours(CAST(right({c}, 3) AS INTEGER)) END"
    )


TYPED_RESULTS_SQL = f"""
SELECT mission_result_id, mission_id, info, {result_time_sql('time')} AS time FROM mission_result
"""
