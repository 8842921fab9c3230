"""Quality rules per document, judged with the record of the host a document comes from.

Every text is measured on its own first: words, symbols, repeated lines and repeated word runs.
A document that breaks a hard rule (too short, or mostly repeated runs) goes. A document that only
breaks a soft rule goes unless its host breaks them clearly less often than hosts usually do; the same
slip from a host with a clean record is forgiven. A host's rate is shrunk towards the rate of all hosts
with a beta prior fitted to the hosts themselves, so that few documents make no record. The prior
also sets the limit: half its standard deviation below its mean.
A document that breaks no rule always stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.llm.bytetext import IS_WORD, Texts, ngram_hashes, slices
from dossier.plans.lineage import cut_lineage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.3
MAX_REPEATED_LINES_PER_WORD = 0.02

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_BEGINS_CHARACTER = (np.arange(256) & 0xC0) != 0x80

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _count(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same row."""
    breaks = np.flatnonzero(texts.data == ord("\n"))
    starts = np.unique(np.concatenate((texts.offsets[:-1], breaks + 1)))
    starts = starts[starts < len(texts.data)]
    ends = np.append(starts[1:], len(texts.data))[: len(starts)]
    ends = ends - (texts.data[ends - 1] == ord("\n"))
    words = np.concatenate(([0], np.cumsum(IS_WORD[texts.data], dtype=np.int64)))
    filled = words[ends] > words[starts]
    starts, ends = starts[filled], ends[filled]
    rows = texts.row_of(starts)
    keys = texts.long_hashes(starts, ends)
    order = np.lexsort((keys, rows))
    keys, rows = keys[order], rows[order]
    same = (keys[1:] == keys[:-1]) & (rows[1:] == rows[:-1])
    return np.bincount(rows[1:][same], minlength=texts.rows)


def _repeated_words(texts: Texts) -> np.ndarray:
    """Words that lie in a run of three words found twice or more in their row."""
    runs = ngram_hashes(texts.long_hashes(*texts.words), 3)
    found = np.zeros(texts.rows, np.int64)
    for row, (first, last) in enumerate(zip(texts.word_rows[:-1], texts.word_rows[1:])):
        if last - first < 4:
            continue
        own = runs[first : last - 2]
        order = np.argsort(own)
        twice = own[order][1:] == own[order][:-1]
        repeated = np.zeros(last - first, bool)
        for at in (order[1:][twice], order[:-1][twice]):
            for i in range(3):
                repeated[at + i] = True
        found[row] = repeated.sum()
    return found


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(batch.schema.get_field_index("text"))):
            measures = (
                np.diff(texts.word_rows),
                _count(_BEGINS_CHARACTER[texts.data] & IS_WORD[texts.data], texts.offsets),
                _count(_SYMBOLS[texts.data], texts.offsets),
                _repeated_lines(texts),
                _repeated_words(texts),
            )
            kept = batch.slice(texts.first, texts.rows)
            keys = [kept.column(i) for i, name in enumerate(kept.schema.names) if name != "text"]
            names = [name for name in kept.schema.names if name != "text"] + list(MEASURES)
            yield pa.RecordBatch.from_arrays(keys + [pa.array(m, pa.int64()) for m in measures], names=names)


def measure(documents: DataFrame, *keys: str) -> DataFrame:
    """The given key columns and the five measures of each whole text; a null text has no words."""
    chosen = documents.select(*keys, F.expr("coalesce(cast(text as binary), X'')").alias("text"))
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema if f.name != "text"]
        + [f"{name} bigint" for name in MEASURES]
    )
    return chosen.mapInArrow(_measure, schema)


def _breaks_hard_rule() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)


def _breaks_soft_rule() -> Column:
    return (F.col("n_symbols") > F.col("n_words") * MAX_SYMBOLS_PER_WORD) | (
        F.col("n_dup_lines") > 1 + F.col("n_words") * MAX_REPEATED_LINES_PER_WORD
    )


def host_rates(measured: DataFrame) -> DataFrame:
    """Per host: documents, soft failures and the failure rate shrunk by an empirical beta prior.

    The prior's mean and weight match the mean and variance of the hosts' own rates (method of
    moments). Documents without a host count as one host of their own.
    """
    hosts = measured.groupBy("host").agg(
        F.count("*").alias("host_docs"), F.sum(F.col("soft_failed").cast("long")).alias("host_failed")
    )
    rate = F.col("host_failed") / F.col("host_docs")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("var")).select(
        "mean",
        F.greatest(
            F.lit(2.0),
            F.least(F.lit(1000.0), F.col("mean") * (1 - F.col("mean")) / F.greatest("var", F.lit(1e-9)) - 1),
        ).alias("weight"),
    )
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    # The prior is a single row.
    return hosts.join(F.broadcast(prior)).select(
        "host",
        "host_docs",
        "host_failed",
        ((F.col("host_failed") + F.col("mean") * F.col("weight")) / (F.col("host_docs") + F.col("weight"))).alias(
            "host_rate"
        ),
        (F.col("mean") - deviation / 2).alias("host_limit"),
    )


def judge(documents: DataFrame, host: str = "source", key: str = "doc_id") -> DataFrame:
    """One row per document: its measures, its host's shrunk failure rate, and whether it is kept.

    Null and empty texts have no words and fail. Repeated rows are judged each on their own, a null
    host is a host like any other, an empty table gives an empty result, and further columns of the
    input are ignored.
    """
    chosen = documents.select(F.col(key).alias("doc_id"), F.col(host).cast("string").alias("host"), "text")
    # The measures are a few numbers per document: storing them saves measuring every text twice.
    measured = cut_lineage(
        measure(chosen, "doc_id", "host")
        .withColumn("base_failed", _breaks_hard_rule())
        .withColumn("soft_failed", _breaks_soft_rule())
    )
    rates = host_rates(measured).withColumnRenamed("host", "_host")
    return (
        measured.join(rates, F.col("host").eqNullSafe(F.col("_host")), "left")
        .withColumn("kept", ~F.col("base_failed") & ~(F.col("soft_failed") & (F.col("host_rate") > F.col("host_limit"))))
        .select("doc_id", *MEASURES, "base_failed", "kept", "soft_failed", "host", "host_rate", "host_limit")
    )


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document of the corpus, with `source` as the host."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
