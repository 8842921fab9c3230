import datetime as dt

import pytest

from dossier.functions.times import result_time
from dossier.operators import validation

# Typed period strings and the rule that fails first (made-up input).
PERIODS = [
    ("01.01.1990-31.12.2050", None),
    ("29.02.2020-01.03.2020", None),
    ("05.05.2021-01.01.2020", None),
    ("01.01.2020-02.01.2020-x", "bad_format"),
    ("01.01.2020-02.01.2020x", "bad_format"),
    ("1.1.2020-2.1.2020", "bad_format"),
    ("01.13.2051-01.01.1980", "year_high"),
    ("01.01.1989-01.01.2000", "year_low"),
    ("01.13.2020-01.01.2021", "bad_month"),
    ("00.01.2020-01.01.2021", "bad_day"),
    ("30.02.2020-01.03.2020", "bad_february"),
    ("29.02.2021-01.03.2021", "no_such_date"),
    ("31.04.2020-01.05.2020", "no_such_date"),
    ("０１.０２.２００３-０４.０５.２００６", None),
    (" 01.02.2003-04.05.2006", "bad_format"),
    ("01.02.2003 - 04.05.2006", "bad_format"),
    ("", "bad_format"),
]


def test_period_rules(spark):
    rows = [(i, p) for i, (p, _) in enumerate(PERIODS)]
    df = spark.createDataFrame(rows, "request_id bigint, period string")
    got = {r["request_id"]: r for r in validation.validate_periods(df).collect()}
    for i, (text, reason) in enumerate(PERIODS):
        assert got[i]["reason"] == reason, text
    assert got[2]["is_reversed"] is True and got[0]["is_reversed"] is False
    assert got[13]["date_from"] == dt.date(2003, 2, 1)
    assert got[3]["date_from"] is None and got[3]["is_reversed"] is None


def test_field_rules(spark):
    rows = [
        (1, "4", "12", "3", None, "info"),
        (2, "два", "12", "3", None, "info"),
        (3, "5", "12", "3", None, "info"),
        (4, " 2 ", "abc", "3", None, "info"),
        (5, "+2", "12", "x", None, "info"),
        (6, "2", "12", None, "1.5", "info"),
        (7, "2", "-5", None, "7", "   "),
        (8, "2.0", "12", "3", None, "info"),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, rank string, person_id string, agent_id string, operator_id string, info string")
    got = {r["request_id"]: r for r in validation.validate_fields(df).collect()}
    assert [got[i]["reason"] for i in range(1, 9)] == [
        None, "bad_rank", "rank_out_of_range", "bad_person_id", "bad_agent_id", "bad_operator_id", "empty_info", "bad_rank",
    ]
    assert (got[1]["rank"], got[1]["person_id"], got[1]["agent_id"], got[1]["operator_id"]) == (4, 12, 3, None)
    assert got[2]["rank"] is None


@pytest.mark.parametrize(
    "text, expected",
    [
        ("02-01-2015 10:00:00", dt.datetime(2015, 1, 2, 10)),
        ("2015-07-08 12:00:00.5+03", dt.datetime(2015, 7, 8, 9, 0, 0, 500000)),
        ("2012-12-02 11:15:45.812623+03", dt.datetime(2012, 12, 2, 8, 15, 45, 812623)),
        ("2015-07-08 01:00:00-02", dt.datetime(2015, 7, 8, 3)),
        ("2015-07-08 01:00:00+03", dt.datetime(2015, 7, 7, 22)),
        ("31-02-2015 10:00:00", None),
        ("02-01-2015 24:00:00", None),
        ("02-01-2015 10:00:60", None),
        ("2015-13-01 00:00:00", None),
        (" 02-01-2015 10:00:00", None),
        ("2-01-2015 10:00:00", None),
        ("", None),
        ("сегодня", None),
    ],
)
def test_result_time(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(result_time("t").alias("v")).first()["v"]
    assert got == expected


def test_result_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2015-07-08 12:00:00+03",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(result_time("t").alias("v")).first()["v"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2015, 7, 8, 9)
