"""An immutable set of named table DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from dossier.schema import FOREIGN_KEYS, TABLES, ForeignKey


class Database(Mapping[str, DataFrame]):
    """Maps table names to DataFrames. Changes return a new Database; nothing is mutated.

    A table may be given as a function returning its DataFrame; it is then opened on first use,
    so a query touching three tables does not list the files of all eleven. The foreign keys travel
    with the tables, since a column that moves to another table takes its foreign key along.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
        foreign_keys: tuple[ForeignKey, ...] = FOREIGN_KEYS,
    ):
        self.spark = spark
        self.foreign_keys = foreign_keys
        self._tables = dict(tables._tables) if isinstance(tables, Database) else dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        table = self._tables[name]
        if not isinstance(table, DataFrame):
            table = table()
            self._tables[name] = table
        return table

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def __getattr__(self, name: str) -> DataFrame:
        tables = self.__dict__.get("_tables", {})
        if name in tables:
            return self[name]
        raise AttributeError(name)

    def replace(self, **tables: DataFrame) -> Database:
        merged = dict(self._tables)
        merged.update(tables)
        return Database(self.spark, merged, self.foreign_keys)

    def with_foreign_keys(self, foreign_keys: tuple[ForeignKey, ...]) -> Database:
        return Database(self.spark, self._tables, foreign_keys)

    def children_of(self, table: str) -> list[ForeignKey]:
        return [fk for fk in self.foreign_keys if fk.parent == table]

    def parents_of(self, table: str) -> list[ForeignKey]:
        return [fk for fk in self.foreign_keys if fk.table == table]

    def register_views(self) -> None:
        """Expose every table as a temporary view for ad hoc `spark.sql`."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)

    def empty(self, name: str, stored: bool = False) -> DataFrame:
        return self.spark.createDataFrame([], TABLES[name].schema(stored=stored))
