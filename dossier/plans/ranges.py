"""Range joins against a table of requests, and counts for ranges without a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier.plans.lineage import cut_lineage
from dossier.plans.positions import with_running_start


def _month(c: Column) -> Column:
    return (F.year(c) * 12 + F.month(c) - 1).cast("int")


def range_join(
    rows: DataFrame,
    requests: DataFrame,
    value: str,
    low: str | None,
    high: str | None,
    low_inclusive: bool = True,
    high_inclusive: bool = True,
) -> DataFrame:
    """Pair each row with every request whose [low, high] range holds `rows[value]`.

    A missing bound is open. Both sides are cut into calendar months: each request is repeated for
    the months its range covers (open ends stop at the rows' own extremes) and joined on the month,
    so no task compares all pairs.
    """
    v = F.col(value)

    def matches(lo_col, hi_col):
        cond = F.lit(True)
        if lo_col is not None:
            cond = cond & ((v >= lo_col) if low_inclusive else (v > lo_col))
        if hi_col is not None:
            cond = cond & ((v <= hi_col) if high_inclusive else (v < hi_col))
        return cond

    lo = F.col(low) if low else None
    hi = F.col(high) if high else None
    candidates = rows.filter(v.isNotNull())
    extremes = candidates.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    if extremes is None or extremes["lo"] is None:
        return candidates.join(requests, F.lit(False))
    first = F.lit(extremes["lo"])
    last = F.lit(extremes["hi"])
    start = _month(F.greatest(lo, first) if lo is not None else first)
    end = _month(F.least(hi, last) if hi is not None else last)
    binned = requests.withColumn("_month", F.explode(F.sequence(start, F.greatest(start, end))))
    return (
        candidates.withColumn("_month", _month(v))
        .join(binned, "_month")
        .filter(matches(lo, hi))
        .drop("_month")
    )


def sums_at(weighted: DataFrame, bounds: DataFrame) -> DataFrame:
    """The sums of `weight` below, up to and above each distinct bound: (value, below, upto, above).

    `weighted` holds (value, weight), `bounds` holds (value). Both are grouped by value and sorted
    together, so the work grows with the two tables and not with their product. NULLs are left out.
    """
    totals = cut_lineage(
        weighted.select("value", F.col("weight").cast("bigint").alias("weight"), F.lit(False).alias("_bound"))
        .union(bounds.select("value", F.lit(0).cast("bigint"), F.lit(True)))
        .filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.sum("weight").alias("weight"), F.max("_bound").alias("_bound"))
    )
    total = totals.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    upto = F.col("below") + F.col("weight")
    return with_running_start(totals, ["value"], "weight", "below").filter("_bound").select(
        "value", "below", upto.alias("upto"), (F.lit(total) - upto).alias("above")
    )
