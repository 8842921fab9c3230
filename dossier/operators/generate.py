"""Repeatable synthetic agency databases, generated on the executors from `spark.range`.

Every random draw is a hash of (seed, table, column, row id), so the data depends only on the
seed and counts, never on the number of partitions or tasks. Parents are generated before
children; a child draws its parent uniformly (with replacement) from all parent rows that exist,
old and new, by joining a drawn index to the parents numbered 0..n-1.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dossier.database import Database
from dossier.operators.integrity import next_key
from dossier.plans.positions import with_position
from dossier.schema import LOAD_ORDER, MISSION_STATUSES, TABLES

# The 33 letters of the Russian alphabet, in order; random text draws from them.
ALPHABET = "абвгдеёжзийклмнопрстуфхцчшщъыьэюя"
TEXT_MAX = 120
LABEL_LENGTH = 50
TITLE_MAX = 30
OLD_FROM_DAYS, OLD_TO_DAYS = 99 * 365, 14 * 365
RESULT_START, RESULT_END = dt.datetime(1990, 1, 1), dt.datetime(2021, 1, 1)
_SCALE = float(1 << 53)


@dataclass(frozen=True)
class Counts:
    persons: int = 0
    operators: int = 0
    packs: int = 0
    missions: int = 0
    results: int = 0
    agents: int = 0
    assignments: int = 0
    profiles: int = 0
    items: int = 0


@dataclass
class Generator:
    spark: SparkSession
    seed: int
    today: dt.date
    names: DataFrame  # vocabulary of person names: (word)
    call_signs: DataFrame  # vocabulary of call signs: (word)
    tables: dict = field(default_factory=dict)
    _indexed: dict = field(default_factory=dict)
    # Tables whose keys are known to be exactly first, first + 1, ..., first + n - 1: (first, n).
    dense: dict = field(default_factory=dict)
    # Per table, the first key and the number of rows added by the latest `rows` call; those
    # keys are contiguous.
    latest: dict = field(default_factory=dict)

    def _numbered(self, label: str, frame: DataFrame, column: str, index: str) -> tuple[DataFrame, int]:
        """`frame` numbered 0..n-1 by `column`, with n; reused while the frame is unchanged."""
        cached = self._indexed.get(label)
        if cached is not None and cached[0] is frame:
            return cached[1], cached[2]
        # Equal values (a name many persons share) are interchangeable; the scan-order id only
        # breaks their tie so the range partitioner can split a very common value.
        tied = frame.select(F.col(column), F.monotonically_increasing_id().alias("_tie"))
        numbered = with_position(tied, [column, "_tie"], index, start=0).drop("_tie")
        n = numbered.count()
        self._indexed[label] = (frame, numbered, n)
        return numbered, n

    # Draws ----------------------------------------------------------------------------------

    def hash(self, table: str, column: str, row: Column, *extra: Column) -> Column:
        return F.xxhash64(F.lit(self.seed), F.lit(table), F.lit(column), row, *extra)

    def uniform(self, table: str, column: str, row: Column) -> Column:
        """A uniform double in [0, 1)."""
        return F.pmod(self.hash(table, column, row), F.lit(1 << 53)).cast("double") / F.lit(_SCALE)

    def integer(self, table: str, column: str, row: Column, low: int, high: int) -> Column:
        """A uniform integer in [low, high]."""
        return (F.pmod(self.hash(table, column, row), F.lit(high - low + 1)) + F.lit(low)).cast("int")

    def letters(self, table: str, column: str, row: Column, length: Column) -> Column:
        """`length` random letters; each letter is its own draw."""
        def pick(i):
            index = F.pmod(self.hash(table, column, row, i), F.lit(len(ALPHABET))) + F.lit(1)
            return F.substring(F.lit(ALPHABET), index.cast("int"), 1)

        return F.array_join(F.transform(F.sequence(F.lit(1), length), pick), "")

    def text(self, table: str, column: str, row: Column) -> Column:
        return self.letters(table, column, row, self.integer(table, f"{column}#len", row, 1, TEXT_MAX))

    def label(self, table: str, column: str, row: Column) -> Column:
        return self.letters(table, column, row, F.lit(LABEL_LENGTH))

    def old_date(self, table: str, column: str, row: Column) -> Column:
        days = self.integer(table, column, row, 0, OLD_FROM_DAYS - OLD_TO_DAYS - 1)
        return F.date_add(F.lit(self.today - dt.timedelta(days=OLD_FROM_DAYS)), days)

    def word(self, df: DataFrame, vocabulary: DataFrame, table: str, column: str) -> DataFrame:
        """Add `column` drawn uniformly from the vocabulary's entries (repeats weigh more)."""
        words, n = self._numbered(f"words:{column}", vocabulary.select(F.col(vocabulary.columns[0]).alias("_word")), "_word", "_w")
        drawn = df.withColumn("_w", F.pmod(self.hash(table, column, F.col("_row")), F.lit(max(n, 1))))
        return drawn.join(words, "_w", "left").withColumn(column, F.col("_word")).drop("_w", "_word")

    def parent_key(self, df: DataFrame, parent: str, table: str, column: str) -> DataFrame:
        """Add `column` = the key of a parent row drawn uniformly from all current parent rows.

        Index i stands for the parent with the i-th smallest key. When the parent's keys are known
        to be dense, that key is computed directly; otherwise the parents are numbered and joined.
        """
        if parent in self.dense:
            first, n = self.dense[parent]
            if n == 0:
                return df.withColumn(column, F.lit(None).cast("bigint"))
            drawn = F.pmod(self.hash(table, column, F.col("_row")), F.lit(n)) + F.lit(first)
            return df.withColumn(column, drawn.cast("bigint"))
        key = TABLES[parent].key
        parents, n = self._numbered(f"parent:{parent}", self.tables[parent], key, "_p")
        parents = parents.withColumnRenamed(key, "_pk")
        if n == 0:
            return df.withColumn(column, F.lit(None).cast("bigint"))
        drawn = df.withColumn("_p", F.pmod(self.hash(table, column, F.col("_row")), F.lit(n)))
        return drawn.join(parents, "_p", "left").withColumn(column, F.col("_pk")).drop("_p", "_pk")

    def start_key(self, table: str) -> int:
        """The first key for new rows of `table`: one above its largest key."""
        if table in self.dense:
            first, n = self.dense[table]
            return first + n
        return next_key(self.tables[table], TABLES[table].key) if table in self.tables else 1

    def rows(self, table: str, count: int) -> DataFrame:
        """`count` new rows with `_row` (0-based draw id) and keys above the table's largest."""
        start = self.start_key(table)
        self.latest[table] = (start, count)
        return self.spark.range(count).select(
            F.col("id").alias("_row"), (F.col("id") + F.lit(start)).alias(TABLES[table].key)
        )

    def add(self, table: str, new_rows: DataFrame, count: int | None = None) -> DataFrame:
        """Append rows to `table`. `count` is given when the new keys are exactly the next
        `count` keys, so a table that was dense stays dense."""
        spec = TABLES[table]
        typed = new_rows.select(*[F.col(c.name).cast(spec.schema(stored=True)[c.name].dataType) for c in spec.columns])
        self.tables[table] = self.tables[table].unionByName(typed) if table in self.tables else typed
        if count is not None and table in self.dense:
            first, n = self.dense[table]
            self.dense[table] = (first, n + count)
        else:
            self.dense.pop(table, None)
        return typed

    # Tables -----------------------------------------------------------------------------------

    def persons(self, count: int) -> DataFrame:
        rows = self.rows("person", count)
        rows = self.word(rows, self.names, "person", "name")
        return self.add("person", rows.withColumn("bio", self.text("person", "bio", F.col("_row"))), count)

    def med_records(self, persons: DataFrame) -> DataFrame:
        """Exactly one record per new person (`persons`: the rows the latest `persons` call made).

        Those persons hold contiguous keys, so the i-th of them gets the i-th new record key.
        """
        start = self.start_key("med_record")
        first_person, count = self.latest["person"]
        row = F.col("person_id")
        return self.add(
            "med_record",
            persons.select(
                (row - F.lit(first_person) + F.lit(start)).alias("med_record_id"),
                self.letters("med_record", "title", row, self.integer("med_record", "title#len", row, 1, TITLE_MAX)).alias("title"),
                self.text("med_record", "info", row).alias("info"),
                "person_id",
                self.old_date("med_record", "date_from", row).alias("date_from"),
                self.old_date("med_record", "date_to", row).alias("date_to"),
            ),
            count,
        )

    def operators(self, count: int) -> DataFrame:
        r = F.col("_row")
        rows = self.rows("operator_role", count)
        return self.add(
            "operator_role",
            rows.select("operator_id", self.text("operator_role", "info", r).alias("info"),
                        (self.uniform("operator_role", "available", r) < 0.5).alias("available")),
            count,
        )

    def packs(self, count: int) -> DataFrame:
        r = F.col("_row")
        rows = self.rows("pack", count)
        return self.add("pack", rows.select("pack_id", self.label("pack", "name", r).alias("name"),
                                            self.text("pack", "info", r).alias("info")), count)

    def missions(self, count: int) -> DataFrame:
        r = F.col("_row")
        rows = self.parent_key(self.rows("mission", count), "operator_role", "mission", "operator_id")
        statuses = F.array(*[F.lit(s) for s in MISSION_STATUSES])
        return self.add(
            "mission",
            rows.select(
                "mission_id",
                self.label("mission", "name", r).alias("name"),
                self.integer("mission", "rank", r, 1, 5).alias("rank"),
                self.text("mission", "info", r).alias("info"),
                "operator_id",
                F.element_at(statuses, self.integer("mission", "mission_status", r, 1, len(MISSION_STATUSES))).alias("mission_status"),
            ),
            count,
        )

    def results(self, missions: DataFrame, number: int) -> DataFrame:
        """Every mission gets the same drawn number k in 0..number of results.

        The reference chain (each time uniform between the previous one and the end) has the
        closed form end - span * prod(1 - u_j), a running sum of logs over each mission's k steps.
        """
        k = int(self.spark.range(1).select(self.integer("mission_result", "k", F.lit(0), 0, number)).first()[0])
        if k == 0:
            return self.add("mission_result", self.spark.createDataFrame([], "mission_result_id bigint, mission_id bigint, info string, time string"), 0)
        steps = missions.select("mission_id", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("_step"))
        draw = F.col("mission_id") * F.lit(k) + F.col("_step")
        steps = steps.withColumn("_log", F.log1p(-self.uniform("mission_result", "time", draw)))
        chain = Window.partitionBy("mission_id").orderBy("_step").rowsBetween(Window.unboundedPreceding, 0)
        span = (RESULT_END - RESULT_START).total_seconds()
        end = RESULT_END.replace(tzinfo=dt.timezone.utc).timestamp()
        seconds = F.floor(F.lit(end) - F.lit(span) * F.exp(F.sum("_log").over(chain)))
        # `missions` are the rows the latest `missions` call made, with contiguous keys, and each
        # has exactly k steps: result keys follow (mission, step) order without numbering.
        start = self.start_key("mission_result")
        first_mission, count = self.latest["mission"]
        position = (F.col("mission_id") - F.lit(first_mission)) * F.lit(k) + F.col("_step") - F.lit(1)
        keyed = steps.withColumn("_seconds", seconds).withColumn("mission_result_id", position + F.lit(start))
        return self.add(
            "mission_result",
            keyed.select(
                "mission_result_id",
                "mission_id",
                self.text("mission_result", "info", draw).alias("info"),
                F.date_format(F.timestamp_seconds("_seconds").cast("timestamp_ntz"), "dd-MM-yyyy HH:mm:ss").alias("time"),
            ),
            count * k,
        )

    def agents(self, count: int) -> DataFrame:
        r = F.col("_row")
        rows = self.word(self.rows("agent", count), self.call_signs, "agent", "name")
        rows = self.parent_key(rows, "pack", "agent", "pack_id")
        return self.add(
            "agent",
            rows.select("agent_id", F.regexp_replace("name", "[\r\n]+$", "").alias("name"),
                        (self.uniform("agent", "available", r) < 0.5).alias("available"), "pack_id"),
            count,
        )

    def assignments(self, trials: int) -> DataFrame:
        """`trials` draws, each kept with p = 0.5; kept rows get dense keys in trial order."""
        r = F.col("_row")
        rows = self.spark.range(trials).select(F.col("id").alias("_row")).filter(self.uniform("agent_mission", "keep", r) < 0.5)
        rows = self.parent_key(rows, "agent", "agent_mission", "agent_id")
        rows = self.parent_key(rows, "mission", "agent_mission", "mission_id")
        start = self.start_key("agent_mission")
        keyed = with_position(rows, ["_row"], "agent_mission_id", start=start)
        return self.add(
            "agent_mission",
            keyed.select("agent_mission_id", "agent_id", "mission_id",
                         self.text("agent_mission", "info", r).alias("info"),
                         self.old_date("agent_mission", "date_from", r).alias("date_from"),
                         self.old_date("agent_mission", "date_to", r).alias("date_to")),
        )

    def profiles(self, count: int) -> DataFrame:
        """Agent only with p = 1/4, both roles 1/4, operator only 1/2."""
        r = F.col("_row")
        rows = self.parent_key(self.rows("unit_profile", count), "person", "unit_profile", "person_id")
        rows = self.parent_key(rows, "agent", "unit_profile", "_agent")
        rows = self.parent_key(rows, "operator_role", "unit_profile", "_operator")
        role = self.uniform("unit_profile", "role", r)
        return self.add(
            "unit_profile",
            rows.select(
                "unit_profile_id",
                self.text("unit_profile", "info", r).alias("info"),
                self.integer("unit_profile", "rank", r, 1, 5).alias("rank"),
                "person_id",
                self.old_date("unit_profile", "date_from", r).alias("date_from"),
                self.old_date("unit_profile", "date_to", r).alias("date_to"),
                F.when(role < 0.5, F.col("_agent")).alias("agent_id"),
                F.when(role >= 0.25, F.col("_operator")).alias("operator_id"),
            ),
            count,
        )

    def items(self, count: int) -> DataFrame:
        r = F.col("_row")
        rows = self.parent_key(self.rows("gear", count), "pack", "gear", "pack_id")
        return self.add("gear", rows.select("item_id", self.label("gear", "name", r).alias("name"),
                                            self.text("gear", "info", r).alias("info"), "pack_id"), count)

    def loot(self, results: DataFrame) -> DataFrame:
        """One loot for each new result with p = 0.15."""
        r = F.col("mission_result_id")
        kept = results.select("mission_result_id").filter(self.uniform("loot", "keep", r) < 0.15)
        start = self.start_key("loot")
        keyed = with_position(kept, ["mission_result_id"], "loot_id", start=start)
        return self.add(
            "loot",
            keyed.select("loot_id", "mission_result_id", self.integer("loot", "rank", r, 1, 5).alias("rank"),
                         self.text("loot", "info", r).alias("info"), self.label("loot", "name", r).alias("name")),
        )


def generate_database(
    spark: SparkSession,
    counts: Counts,
    seed: int,
    today: dt.date,
    names: DataFrame,
    call_signs: DataFrame,
    base: Database | None = None,
) -> Database:
    """Generate all eleven tables, parents first, appended to `base` (or replacing it when None).

    Each count controls its own table; children draw parents among old and new rows alike.
    """
    gen = Generator(spark, seed, today, names, call_signs, dict(base) if base is not None else {})
    empty = {name: spark.createDataFrame([], TABLES[name].schema(stored=True)) for name in LOAD_ORDER}
    for name, df in empty.items():
        if name not in gen.tables:
            gen.tables[name] = df
            gen.dense[name] = (1, 0)
    persons = gen.persons(counts.persons)
    gen.operators(counts.operators)
    gen.packs(counts.packs)
    gen.med_records(persons)
    missions = gen.missions(counts.missions)
    gen.agents(counts.agents)
    gen.items(counts.items)
    gen.profiles(counts.profiles)
    gen.assignments(counts.assignments)
    results = gen.results(missions, counts.results)
    gen.loot(results)
    return Database(spark, {name: gen.tables[name] for name in LOAD_ORDER})
