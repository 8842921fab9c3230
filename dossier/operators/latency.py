"""Latency analytics over a request log (request_id, config, run, worker, tick, latency_ms).

Means are exact decimal arithmetic (sum over count), rounded half up to three decimals at the
end, so results do not depend on how rows are split over tasks. Means of means are unweighted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEAN_TYPE = "decimal(15,3)"


def _mean(total: Column, count: Column) -> Column:
    return total / count.cast("decimal(20,0)")


def _rounded(mean: Column) -> Column:
    return F.round(mean, 3).cast(MEAN_TYPE)


def extract_latency(plans: DataFrame) -> DataFrame:
    """Planning plus execution time from plan text (request_id, plan_text).

    Reads the third blank-separated token of the last two lines; NULL when either is missing or
    not a number.
    """
    lines = F.split(F.col("plan_text"), "\n")

    def third_token(line: Column) -> Column:
        return F.try_element_at(F.split(F.trim(line), r"\s+"), F.lit(3)).try_cast("decimal(12,3)")

    planning = third_token(F.try_element_at(lines, F.lit(-2)))
    execution = third_token(F.try_element_at(lines, F.lit(-1)))
    enough = F.size(lines) >= 2
    return plans.select(
        "request_id", F.when(enough, (planning + execution).cast("decimal(12,3)")).alias("latency_ms")
    )


def _answered(log: DataFrame) -> DataFrame:
    return log.filter(F.col("latency_ms").isNotNull())


def worker_latency(log: DataFrame, per_tick: bool = False) -> DataFrame:
    """Requests and mean latency per (config, run, worker), or per tick as well."""
    keys = ["config", "run", "worker"] + (["tick"] if per_tick else [])
    return _answered(log).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"),
        _rounded(_mean(F.sum("latency_ms"), F.count(F.lit(1)))).alias("mean_ms"),
    )


def _worker_means(log: DataFrame, keys: list[str]) -> DataFrame:
    return _answered(log).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), _mean(F.sum("latency_ms"), F.count(F.lit(1))).alias("m")
    )


def latency_by_throughput(log: DataFrame) -> DataFrame:
    """Per (config, run, tick): total requests and the unweighted mean of worker means."""
    per_worker = _worker_means(log, ["config", "run", "tick", "worker"])
    return per_worker.groupBy("config", "run", "tick").agg(
        F.sum("n").alias("total_requests"),
        _rounded(_mean(F.sum("m"), F.count(F.lit(1)))).alias("mean_ms"),
    )


def throughput_frontier(by_tick: DataFrame) -> DataFrame:
    """Ticks whose total beats every earlier tick of the same config and run (first tick kept).

    Ticks without a time (NULL) have no place in the order and are left out. The window holds
    one run's ticks, a small group whatever the log size.
    """
    earlier = Window.partitionBy("config", "run").orderBy("tick").rowsBetween(Window.unboundedPreceding, -1)
    best_before = F.max("total_requests").over(earlier)
    return (
        by_tick.filter(F.col("tick").isNotNull())
        .withColumn("_best_before", best_before)
        .filter(F.col("_best_before").isNull() | (F.col("total_requests") > F.col("_best_before")))
        .drop("_best_before")
    )


def latency_by_concurrency(log: DataFrame) -> DataFrame:
    """Per (config, run): number of workers and the unweighted mean of their mean latencies."""
    per_worker = _worker_means(log, ["config", "run", "worker"])
    return per_worker.groupBy("config", "run").agg(
        F.count(F.lit(1)).alias("workers"),
        _rounded(_mean(F.sum("m"), F.count(F.lit(1)))).alias("mean_ms"),
    )


CONFIGS = ("plain", "indexed", "prepared")


def concurrency_series(log: DataFrame, configs: tuple[str, ...] = CONFIGS) -> DataFrame:
    """One row per run with one mean-latency column per configuration, to compare them side by
    side (NULL where a configuration has no such run). The configurations are given, so the
    pivot needs no extra pass to find them."""
    return (
        latency_by_concurrency(log)
        .groupBy("run")
        .pivot("config", list(configs))
        .agg(F.first("mean_ms"))
    )
