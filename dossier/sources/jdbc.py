"""Relational databases over JDBC: parallel reads by key ranges and batched appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.schema import LOAD_ORDER, TABLES


def jdbc_read(
    spark: SparkSession,
    url: str,
    table: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a domain table in `num_partitions` parallel key ranges, typed as declared.

    The key bounds come from one small query; Spark then issues one range query per partition.
    The first and last ranges are open-ended, so no row is lost or read twice whatever the split.
    """
    props = dict(properties or {})
    spec = TABLES[table]
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({spec.key}) AS lo, MAX({spec.key}) AS hi FROM {table}) b", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], spec.schema(stored=False))
    raw = spark.read.jdbc(
        url,
        table,
        column=spec.key,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )
    lowered = {c.lower(): c for c in raw.columns}
    return raw.select(*[F.col(lowered[c.name.lower()]).cast(c.dtype).alias(c.name) for c in spec.columns])


def jdbc_append(
    tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None, batch_size: int = 10_000
) -> None:
    """Append tables in foreign-key order (parents first), in batches of `batch_size` rows."""
    for name in LOAD_ORDER:
        if name in tables:
            tables[name].write.option("batchsize", batch_size).jdbc(url, name, mode="append", properties=properties or {})
