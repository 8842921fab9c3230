"""Declared schema of the agency database: tables, keys, column rules and foreign keys.

The specs are plain data. Loading, integrity checks, inserts, cascades and the generator are all
driven by them, so every rule lives in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Mission states, in their declared order.
MISSION_STATUSES = ("PLANNING", "STARTING", "PERFORMING", "CANCELLING", "FINISHED")
FINISHED = "FINISHED"


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    max_length: int | None = None
    default: object = None
    has_default: bool = False
    allowed: tuple[str, ...] | None = None
    stored_as_text: bool = False


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str
    parent_key: str
    on_update: str
    on_delete: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: str = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "key", self.columns[0].name)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def length_limits(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length}

    @property
    def defaults(self) -> dict[str, object]:
        return {c.name: c.default for c in self.columns if c.has_default}

    def schema(self, stored: bool = True) -> T.StructType:
        """Spark schema; `stored` keeps result times as the text the raw files hold."""
        fields = []
        for c in self.columns:
            dtype = c.dtype
            if stored and c.stored_as_text:
                dtype = T.StringType()
            fields.append(T.StructField(c.name, dtype, True))
        return T.StructType(fields)


def _key(name):
    return Column(name, T.LongType(), required=True)


def _ref(name, required=False):
    return Column(name, T.LongType(), required=required)


def _text(name, required=False, max_length=None):
    return Column(name, T.StringType(), required=required, max_length=max_length)


def _date(name, required=False):
    return Column(name, T.DateType(), required=required)


TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        TableSpec("person", (_key("person_id"), _text("bio"), _text("name", True, 50))),
        TableSpec(
            "med_record",
            (
                _key("med_record_id"),
                _text("title", True, 30),
                _text("info"),
                _ref("person_id", True),
                _date("date_from", True),
                _date("date_to"),
            ),
        ),
        TableSpec(
            "operator_role",
            (
                _key("operator_id"),
                _text("info"),
                Column("available", T.BooleanType(), True, default=True, has_default=True),
            ),
        ),
        TableSpec("pack", (_key("pack_id"), _text("name", True, 50), _text("info"))),
        TableSpec(
            "agent",
            (
                _key("agent_id"),
                _text("name", True, 50),
                Column("available", T.BooleanType(), True, default=True, has_default=True),
                _ref("pack_id"),
            ),
        ),
        TableSpec(
            "gear",
            (_key("item_id"), _text("name", True, 50), _text("info"), _ref("pack_id")),
        ),
        TableSpec(
            "mission",
            (
                _key("mission_id"),
                _text("name", True, 50),
                Column("rank", T.IntegerType(), True),
                _text("info"),
                _ref("operator_id"),
                Column(
                    "mission_status",
                    T.StringType(),
                    True,
                    default="PLANNING",
                    has_default=True,
                    allowed=MISSION_STATUSES,
                ),
            ),
        ),
        TableSpec(
            "unit_profile",
            (
                _key("unit_profile_id"),
                _text("info"),
                Column("rank", T.IntegerType(), True),
                _ref("person_id", True),
                _date("date_from", True),
                _date("date_to"),
                _ref("agent_id"),
                _ref("operator_id"),
            ),
        ),
        TableSpec(
            "agent_mission",
            (
                _key("agent_mission_id"),
                _ref("agent_id", True),
                _ref("mission_id", True),
                _text("info"),
                _date("date_from", True),
                _date("date_to"),
            ),
        ),
        TableSpec(
            "mission_result",
            (
                _key("mission_result_id"),
                _ref("mission_id", True),
                _text("info"),
                # Stored as text in two forms; typed tables hold the converted time.
                Column("time", T.TimestampNTZType(), True, has_default=True, stored_as_text=True),
            ),
        ),
        TableSpec(
            "loot",
            (
                _key("loot_id"),
                _ref("mission_result_id", True),
                Column("rank", T.IntegerType(), True),
                _text("info"),
                _text("name", True, 50),
            ),
        ),
    )
}

# Foreign keys with their declared update and delete actions.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("med_record", "person_id", "person", "person_id", "cascade", "cascade"),
    ForeignKey("mission", "operator_id", "operator_role", "operator_id", "cascade", "set_null"),
    ForeignKey("agent", "pack_id", "pack", "pack_id", "no_action", "no_action"),
    ForeignKey("unit_profile", "person_id", "person", "person_id", "cascade", "cascade"),
    ForeignKey("unit_profile", "agent_id", "agent", "agent_id", "cascade", "cascade"),
    ForeignKey("unit_profile", "operator_id", "operator_role", "operator_id", "cascade", "cascade"),
    ForeignKey("agent_mission", "agent_id", "agent", "agent_id", "cascade", "no_action"),
    ForeignKey("agent_mission", "mission_id", "mission", "mission_id", "cascade", "cascade"),
    ForeignKey("mission_result", "mission_id", "mission", "mission_id", "cascade", "cascade"),
    ForeignKey("loot", "mission_result_id", "mission_result", "mission_result_id", "cascade", "cascade"),
    ForeignKey("gear", "pack_id", "pack", "pack_id", "cascade", "set_null"),
)

# Parents before children: the order for loading, writing and cascading.
LOAD_ORDER: tuple[str, ...] = (
    "person",
    "operator_role",
    "pack",
    "med_record",
    "mission",
    "agent",
    "gear",
    "unit_profile",
    "agent_mission",
    "mission_result",
    "loot",
)


def children_of(table: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.parent == table]


def parents_of(table: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.table == table]


# Staging tables: typed input as received, checked before it changes the database.
STAGING: dict[str, TableSpec] = {
    "profile_request": TableSpec(
        "profile_request",
        (
            _key("request_id"),
            Column("received_at", T.TimestampNTZType(), True),
            _text("unit_profile_id"),
            _text("info"),
            _text("rank"),
            _text("person_id"),
            _text("period"),
            _text("agent_id"),
            _text("operator_id"),
        ),
    ),
    # Timed application events; the latency jobs read request logs derived from it.
    "events": TableSpec(
        "events",
        (
            _key("event_id"),
            Column("ts", T.TimestampNTZType()),
            _ref("user_id"),
            _text("event_type"),
            Column("value", T.DoubleType()),
            _text("props"),
        ),
    ),
}


def spec_of(name: str) -> TableSpec:
    return TABLES[name] if name in TABLES else STAGING[name]
