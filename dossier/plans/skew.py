"""Joins against a grouped side that adaptive execution can still split at hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to so many rows of a few short columns fit every executor.
FEW_ROWS = 1_000_000
# Most pairs that the rows of one key make in one task.
PAIRS_PER_PART = 5_000_000


def join_grouped(left: DataFrame, grouped: DataFrame, keys: str | list[str], how: str = "inner") -> DataFrame:
    """Join `left` with a side that was just grouped (or made distinct) on `keys`.

    A grouped side is already dealt out by its keys, so Spark joins it in place, and a join without
    a shuffle of its own right below it is never split: one task gets every left row of a hot key.
    Here both sides are also matched on one bit made from the keys. That changes no result, but both
    sides are then dealt out for this join, and adaptive execution splits the partitions of hot
    keys. A single bit hardly adds to what is shuffled.
    Null keys match nothing, as in any join.
    """
    keys = [keys] if isinstance(keys, str) else keys
    spread = F.xxhash64(*keys).bitwiseAND(1)
    joined = left.withColumn("_spread", spread).join(grouped.withColumn("_spread", spread), [*keys, "_spread"], how)
    return joined.drop("_spread")


def join_all_pairs(left: DataFrame, right: DataFrame, key: str, pairs_per_part: int = PAIRS_PER_PART) -> DataFrame:
    """Inner join on `key` where one key may have very many rows on both sides.

    Such rows take little space, so Spark leaves them in one task, which then makes all their pairs.
    Here the longer side of a key with over `pairs_per_part` pairs is dealt out over parts, and each part
    gets the shorter side. The partitions are not merged by size, since the pairs are the work.
    """
    sizes = left.groupBy(key).agg(F.count("*").alias("_left")).join(right.groupBy(key).agg(F.count("*").alias("_right")), key)
    parts = F.ceil(F.col("_left") * F.col("_right") / pairs_per_part)
    # Each of these keys makes millions of rows, so they are few.
    hot = F.broadcast(sizes.select(key, parts.alias("_parts"), (F.col("_left") >= F.col("_right")).alias("_left_longer")).filter("_parts > 1"))

    def placed(rows: DataFrame, dealt: str) -> DataFrame:
        own = F.array(F.pmod(F.xxhash64(*rows.columns), "_parts"))
        part = F.when(F.col("_parts").isNull(), F.array(F.lit(0))).when(F.expr(dealt), own).otherwise(F.sequence(F.lit(0), F.col("_parts") - 1))
        tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return rows.join(hot, key, "left").select(*rows.columns, F.explode(part).alias("_part")).repartition(tasks, key, "_part")

    return placed(left, "_left_longer").join(placed(right, "NOT _left_longer"), [key, "_part"]).drop("_part")


def broadcast_if_few(stored: DataFrame, most: int = FEW_ROWS) -> DataFrame:
    """Short rows, already stored, to be sent to every task that joins them if there are few.

    Spark guesses the size of a checkpoint from the tables behind it, and would shuffle the other side too.
    """
    return F.broadcast(stored) if stored.limit(most + 1).count() <= most else stored


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str, most: int = FEW_ROWS) -> tuple[DataFrame, DataFrame]:
    """(`rows` without one of the stored, distinct `keys`, `rows` with one). A row without a key is in the second part.

    Few keys are sent to the tasks that read the rows, so nothing is shuffled. With more than `most`
    keys, all rows are in the second part, so what is done to it must be right for any row.
    """
    found = keys.limit(most + 1).count()
    if found == 0:
        return rows, rows.limit(0)
    if found > most:
        return rows.limit(0), rows
    marked = rows.join(F.broadcast(keys.select(key).withColumn("_listed", F.lit(True))), key, "left")
    listed = F.col("_listed").isNotNull() | F.col(key).isNull()
    return tuple(marked.filter(part).select(*rows.columns) for part in (~listed, listed))
