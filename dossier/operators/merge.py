"""Bring a stored database up to date with a newer full export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.database import Database
from dossier.plans.lineage import cut_lineage
from dossier.plans.skew import split_by_keys
from dossier.sources.writers import bulk_write, run_concurrently

_STORED, _EXPORT = 1, 2
_CHANGED = f"lowest <> {_STORED | _EXPORT}"
_REPEATED = "exported > 1"


def _compared_keys(stored: DataFrame, export: DataFrame) -> DataFrame:
    """(row_key, found, lowest, exported): in which states a key and its rows are, and its rows in the export with copies."""
    # Rows are compared by digest, so only keys and digests are shuffled. Both groupings combine
    # rows before the shuffle, which keeps a row with very many copies small.
    key = stored.columns[0]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*stored.columns)), 256))
    side = lambda rows, number: rows.select(F.col(key).alias("row_key"), digest.alias("row"), F.lit(number).alias("side"))
    return (
        side(stored, _STORED).union(side(export.select(stored.columns), _EXPORT))
        .groupBy("row_key", "row").agg(F.bit_or("side").alias("sides"), F.count_if(F.col("side") == _EXPORT).alias("exported"))
        .groupBy("row_key")
        .agg(F.bit_or("sides").alias("found"), F.min("sides").alias("lowest"), F.sum("exported").alias("exported"))
    )


def _changes(name: str, compared: DataFrame) -> DataFrame:
    return compared.where(_CHANGED).select(
        F.lit(name).alias("table_name"),
        "row_key",
        F.when(F.col("found") == _STORED, "deleted").when(F.col("found") == _EXPORT, "inserted").otherwise("updated").alias("change"),
    )


def export_changes(stored: Database, export: Database) -> DataFrame:
    """Keys whose rows differ between two states: `inserted`, `deleted` or `updated`.

    A row's key is its table's first column. Text is compared exactly and NULL equals NULL. Copies
    of a row count as one; a key with several different rows is unchanged only if both states hold
    the same ones.
    """
    return reduce(DataFrame.union, [_changes(name, _compared_keys(stored[name], export[name])) for name in export])


def _distinct_rows(rows: DataFrame, compared: DataFrame) -> DataFrame:
    """The distinct rows of the export; only rows that share their key with another are grouped."""
    key = rows.columns[0]
    alone, others = split_by_keys(rows, compared.where(_REPEATED).select(F.col("row_key").alias(key)), key)
    return alone.union(others.distinct())


def merge_export(stored: Database, export: Database, out_dir: str, parallel: int = 4) -> DataFrame:
    """Write the merged tables to a new location and return what changed.

    A full export decides for each table, so the merged tables hold its distinct rows, and a row
    that vanished removes no others. The stored tables are only read: after a failed merge they are
    as before, and `read_committed` refuses the unfinished new ones. The states are compared once,
    which also shows the keys that the export repeats.
    """
    compared: dict[str, DataFrame] = {}

    def compare(name: str) -> None:
        compared[name] = cut_lineage(_compared_keys(stored[name], export[name]).where(f"{_CHANGED} OR {_REPEATED}"))

    run_concurrently([lambda name=name: compare(name) for name in export], parallel)
    bulk_write(Database(export.spark, {name: _distinct_rows(rows, compared[name]) for name, rows in export.items()}), out_dir, parallel)
    return reduce(DataFrame.union, [_changes(name, compared[name]) for name in export])
