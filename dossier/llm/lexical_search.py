"""Ranked full-text search: the best documents for each query, scored in whole numbers.

Documents with equal length normaliser `m` form a stratum. Within it a posting's worth depends on
its term and count `tf` alone, so it is computed once for each count rather than for each document.
The highest count of each term bounds what any document of the stratum can score. Strata are visited
from the highest bound down, and those that cannot reach a query's worst result so far are left out.

Queries are answered in blocks, each against all documents. A task keeps the best documents of its
strata; the best of all tasks are the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dossier.plans.lineage import cut_lineage

RESULTS = 50
BLOCK_QUERIES = 2000
HELD_POSTINGS = 4_000_000

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def terms_of(text: bytes) -> list[bytes]:
    """All terms of a UTF-8 text in order; only A-Z are made small."""
    return text.translate(_LETTERS).split()


def _counted(numbers: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document its number of terms, and the wanted terms with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts, ends = [], [], [], [0]
            for text in batch.column(1):
                found = terms_of(text.as_py())
                sizes.append(len(found))
                for term, times in Counter(found).items():
                    if term in numbers:
                        terms.append(numbers[term])
                        counts.append(times)
                ends.append(len(terms))
            bounds = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(column, pa.int32())) for column in (terms, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "terms", "counts"]
            )

    return count


def worth(times: np.ndarray, m: int) -> np.ndarray:
    """What a term's weight is multiplied by, for its count in a document of normaliser `m`."""
    times = times.astype(np.int64)
    return 1_000_000_000 * times // (1000 * times + 20 * m)


@dataclass
class Stratum:
    """Documents of one normaliser, with their postings ordered by term and then by count."""

    keys: np.ndarray
    documents: np.ndarray
    worths: np.ndarray
    first: np.ndarray
    highest: np.ndarray

    @classmethod
    def build(cls, m: int, keys: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_terms: int) -> Stratum:
        documents = np.repeat(np.arange(len(keys)), sizes)
        order = np.lexsort((counts, terms))
        terms, counts, documents = terms[order], counts[order], documents[order]
        changes = np.append(True, (terms[1:] != terms[:-1]) | (counts[1:] != counts[:-1]))[: len(terms)]
        by_count = worth(counts[changes], m)
        worths = by_count[np.cumsum(changes) - 1]
        first = np.searchsorted(terms, np.arange(n_terms + 1))
        highest = np.zeros(n_terms, np.int64)
        held = first[1:] > first[:-1]
        highest[held] = worths[first[1:][held] - 1]
        return cls(keys, documents, worths, first, highest)

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.keys), np.int64)
        for term, weight in zip(terms, weights):
            at = slice(self.first[term], self.first[term + 1])
            # A document has one posting of a term at most.
            total[self.documents[at]] += weight * self.worths[at]
        return total


def _best(scores: np.ndarray, keys: np.ndarray, results: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores with their documents, equal ones by key."""
    if len(scores) > results:
        worst = np.partition(scores, len(scores) - results)[len(scores) - results]
        high = scores >= worst
        scores, keys = scores[high], keys[high]
    order = np.lexsort((keys, -scores))[:results]
    return scores[order], keys[order]


class Ranking:
    """The best documents of each query among the strata seen so far."""

    def __init__(self, queries: list[tuple[np.ndarray, np.ndarray]], results: int):
        self.queries, self.results = queries, results
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]

    def visit(self, strata: list[Stratum]) -> None:
        for number, (terms, weights) in enumerate(self.queries):
            bounds = np.array([weights @ stratum.highest[terms] for stratum in strata])
            for at in np.argsort(-bounds, kind="stable"):
                scores, keys = self.best[number]
                if bounds[at] == 0 or (len(scores) == self.results and bounds[at] < scores[-1]):
                    break
                stratum = strata[at]
                new = stratum.scores(terms, weights)
                found = np.flatnonzero(new >= (scores[-1] if len(scores) == self.results else 1))
                self.best[number] = _best(
                    np.concatenate((scores, new[found])), np.concatenate((keys, stratum.keys[found])), self.results
                )


def _ranked(
    queries: list, weights: np.ndarray, results: int, held_postings: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking([(terms, weights[terms]) for _, terms in queries], results)
        held, postings = [], 0

        def visit() -> None:
            ms, keys, sizes, terms, counts = (np.concatenate(column) for column in zip(*held))
            cuts = np.concatenate(([0], np.flatnonzero(ms[1:] != ms[:-1]) + 1, [len(ms)]))
            ends = np.concatenate(([0], np.cumsum(sizes)))
            ranking.visit(
                [
                    Stratum.build(
                        int(ms[a]), keys[a:b], sizes[a:b], terms[ends[a] : ends[b]], counts[ends[a] : ends[b]], len(weights)
                    )
                    for a, b in zip(cuts[:-1], cuts[1:])
                ]
            )

        for batch in batches:
            if not batch.num_rows:
                continue
            m, key, terms, counts = batch.columns
            sizes = terms.value_lengths().to_numpy()
            held.append((m.to_numpy(), key.to_numpy(), sizes, terms.flatten().to_numpy(), counts.flatten().to_numpy()))
            postings += len(held[-1][3])
            if postings > held_postings:
                visit()
                held, postings = [], 0
        if held:
            visit()
        for number, (scores, keys) in enumerate(ranking.best):
            if len(keys):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), number, np.int32)), pa.array(keys), pa.array(scores)], names=["query", "doc_id", "score"]
                )

    return rank


def _answer(texts: DataFrame, queries: list[tuple[object, bytes]], results: int) -> DataFrame:
    """Results (query, doc_id, score, rank) for a block of queries, numbered by their place in it."""
    numbers: dict[bytes, int] = {}
    chosen = []
    for key, text in queries:
        wanted = dict.fromkeys(terms_of(text))
        chosen.append((key, np.array([numbers.setdefault(term, len(numbers)) for term in wanted], np.int64)))
    counted = cut_lineage(
        texts.mapInArrow(_counted(numbers), "doc_id bigint, n bigint, terms array<int>, counts array<int>").where("n > 0")
    )
    documents, length = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(numbers), np.int64)
    for term, number in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held[term] = number
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    m = F.lit(50) + F.expr(f"(50 * n * {documents}) div {max(length, 1)}")
    # Documents without a wanted term score nothing. A large stratum is spread by its documents.
    strata = (
        counted.where(F.size("terms") > 0).select(m.alias("m"), "doc_id", "terms", "counts")
        .repartitionByRange("m", "doc_id").sortWithinPartitions("m", "doc_id")
    )
    found = strata.mapInArrow(_ranked(chosen, weights, results, HELD_POSTINGS), "query int, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)


def search(
    documents: DataFrame, queries: DataFrame, key: str = "doc_id", query_key: str = "item_id",
    results: int = RESULTS, block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """The `results` best documents of each query: query key, rank, doc_id and score.

    A rare term weighs more than a common one, repeats in a document add less each time, and long
    documents need more of them. Both tables have a column `text`. Null and empty texts have no
    terms, are not counted and match nothing. Rows with a null key are left out. Queries with equal
    keys are answered each on their own; repeated documents are ranked each on their own, in any
    order. Empty tables give an empty result; further columns are ignored. Document keys must hold
    integers.
    """
    spark = documents.sparkSession
    as_bytes = F.expr("coalesce(cast(text as binary), X'')").alias("text")
    texts = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc_id"), as_bytes)
    asked = queries.where(F.col(query_key).isNotNull()).select(F.col(query_key).alias("query_key"), as_bytes)
    key_type = asked.schema["query_key"].dataType.simpleString()
    found = spark.createDataFrame([], f"`{query_key}` {key_type}, rank int, doc_id bigint, score bigint")
    block: list[tuple[object, bytes]] = []

    def answered() -> DataFrame:
        keys = spark.createDataFrame([(i, k) for i, (k, _) in enumerate(block)], f"query int, `{query_key}` {key_type}")
        return _answer(texts, block, results).join(F.broadcast(keys), "query").select(query_key, "rank", "doc_id", "score")

    # Only one block of queries is held here at a time.
    for row in asked.toLocalIterator():
        block.append((row["query_key"], bytes(row["text"])))
        if len(block) == block_queries:
            found = found.union(cut_lineage(answered()))
            block = []
    return found.union(answered()) if block else found


def benchmark_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the corpus that match each item of the benchmark best."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
