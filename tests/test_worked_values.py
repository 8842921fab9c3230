"""Reports and lookups on the hand-made database, with results worked out by hand."""

import datetime as dt

import pytest

from dossier.operators import  lookups, staffing
from tests.conftest import edge_database, rows_of

DAY = "2010-01-01"


@pytest.fixture(scope="module")
def db(spark):
    return edge_database(spark)


def test_personnel_dossier(db):
    assert rows_of(staffing.personnel_dossier(db, DAY)) == [
        (1, "Ann", 2, 1, 1, 2, 2, True),
        (2, "Bob", 4, 0, 1, 0, 1, True),
        (3, "Ann", 1, 1, 0, 1, 0, False),
        (4, "Dee", 5, 1, 0, 0, 0, False),
    ]


def test_missions_shared_by_several_roles_of_a_person_count_once(db, spark):
    # Bob also held the roles of Fox (missions 1, 2), Owl (1, 2, 4) and Elk (3).
    start = dt.date(2000, 1, 1)
    more = spark.createDataFrame([(10 + a, None, 4, 2, start, None, a, None) for a in (1, 2, 3)], db.unit_profile.schema)
    got = staffing.personnel_dossier(db.replace(unit_profile=db.unit_profile.union(more)), DAY).filter("person_id = 2").first()
    assert (got["agent_roles"], got["missions_as_agent"], got["missions_as_operator"]) == (3, 4, 1)


def test_mission_summary(db):
    assert rows_of(staffing.mission_summary(db)) == [
        (1, "m", "FINISHED", 2, 3, 2, dt.datetime(2015, 1, 2, 10), dt.datetime(2016, 6, 1, 9), 1),
        (2, "m", "PERFORMING", 3, 3, 1, dt.datetime(1999, 12, 31, 23, 59, 59), dt.datetime(1999, 12, 31, 23, 59, 59), 1),
        (3, "m", "FINISHED", 1, 1, 1, dt.datetime(2015, 7, 8, 9, 0, 0, 500000), dt.datetime(2015, 7, 8, 9, 0, 0, 500000), 0),
        (4, "m", "PLANNING", 1, 1, 0, None, None, 0),
    ]


def test_ranks_and_availability(db):
    assert rows_of(staffing.rank_changes(db)) == [(1, 2, dt.date(2000, 1, 1), 3, 2, "promotion")]
    checked = staffing.assignment_rank_check(db).select("agent_mission_id", "agent_rank", "qualified")
    assert rows_of(checked) == [
        (1, 2, False), (2, 2, False), (3, 2, False), (4, None, None), (5, None, None), (6, None, None), (7, 1, True), (8, None, None),
    ]
    assert rows_of(staffing.open_assignments_on(db, DAY)) == [(1, 1, 1), (2, 1, 1), (5, 1, 1)]
    unavailable = staffing.refresh_agent_availability(db, DAY).filter("NOT available").select("agent_id")
    assert rows_of(unavailable) == [(1,)]


def test_lookups_of_many_values(db, spark):
    def asked(*values):
        return spark.createDataFrame([(v,) for v in values], "v string" if isinstance(values[0], str) else "v bigint")

    assert rows_of(lookups.lookup_by_key(db, "mission", asked(2, 99, 2)).select("mission_id")) == [(2,)]
    assert rows_of(lookups.missions_by_operator(db, asked(1)).select("mission_id")) == [(1,), (4,)]
    assert rows_of(lookups.assignments_by_agent(db, asked(3))) == [(3, 3, None, dt.date(2000, 1, 1), dt.date(2008, 1, 1))]
    assert rows_of(lookups.lookup_by_text(db, "gear", "name", asked("rope", "Rope", "lamp ")).select("item_id")) == [(1,)]
    assert rows_of(lookups.resolve_ids(db, "person", "name", asked("Ann", "Zoe"))) == [("Ann", 1), ("Zoe", None)]
