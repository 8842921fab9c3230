"""Remove passages that already occur earlier in the corpus, wherever they start.

A byte goes when it lies in a string of `LENGTH` bytes that also starts earlier: in a document with
a smaller id, or earlier in the same one. To find all such strings without sorting the whole corpus
in one place, each string is assigned to the smallest of its `ANCHOR` byte pieces by hash; equal
strings have equal anchors. Neighbouring strings with the same anchor form a section. Sections that
are equal as a whole are settled by their first occurrence. Where sections with one anchor differ,
at the ends of repeated passages, suffix arrays over these sections show which strings they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.llm.bytetext import slices
from dossier.llm.suffix_array import common_prefix, suffix_array
from dossier.plans.lineage import scratch_path
from dossier.plans.skew import join_grouped

LENGTH = 100
ANCHOR = 20
SHARD_BYTES = 2 << 20

_PLACE_BITS = np.uint64(28)
_SECTION = "anchor bigint, code bigint, doc_id bigint, start int, length int"


def _sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for texts in slices(batch.column(1)):
            size = len(texts.data)
            if size < LENGTH:
                continue
            places = np.arange(size - ANCHOR + 1)
            hashes = texts.hashes(places, places + ANCHOR)
            lowest = (hashes >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64)
            # The smallest of each run of pieces, from runs of doubling length.
            width, pieces = 1, LENGTH - ANCHOR + 1
            while width * 2 <= pieces:
                lowest = np.minimum(lowest[:-width], lowest[width:])
                width *= 2
            lowest = np.minimum(lowest[: size - LENGTH + 1], lowest[pieces - width :])
            anchors = (lowest & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
            rows = np.repeat(np.arange(texts.rows), np.diff(texts.offsets))[: len(anchors)]
            valid = np.arange(len(anchors)) + LENGTH <= texts.offsets[rows + 1]
            changes = np.ones(len(anchors), bool)
            changes[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1]) | ~valid[:-1]
            start = np.flatnonzero(changes & valid)
            ends = np.flatnonzero(valid & np.append(changes[1:] | ~valid[1:], True))
            row = rows[start]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes[anchors[start]].view(np.int64)),
                    pa.array(texts.hashes(start, ends + LENGTH).view(np.int64)),
                    pa.array(keys[texts.first + row]),
                    pa.array((start - texts.offsets[row]).astype(np.int32)),
                    pa.array((ends + LENGTH - start).astype(np.int32)),
                ],
                names=["anchor", "code", "doc_id", "start", "length"],
            )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted sections of each document."""
    for batch in batches:
        for key, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            data = text.as_buffer().to_pybytes()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([w["anchor"] for w in wanted], pa.int64()),
                    pa.array([key] * len(wanted), pa.int64()),
                    pa.array([w["start"] for w in wanted], pa.int32()),
                    pa.array([data[w["start"] : w["start"] + w["length"]] for w in wanted], pa.binary()),
                ],
                names=["anchor", "doc_id", "start", "bytes"],
            )


def _repeats(keys: np.ndarray, starts: np.ndarray, parts: list[bytes]) -> pa.RecordBatch:
    """Ranges of strings that start earlier in another place of the shard."""
    # With the parts in the order of the corpus, the earlier of two strings is the one with the smaller place.
    by_place = np.lexsort((starts, keys))
    keys, starts, parts = keys[by_place], starts[by_place], [parts[i] for i in by_place]
    text = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(part) for part in parts])
    offsets = np.cumsum(sizes) - sizes
    part = np.repeat(np.arange(len(parts)), sizes)
    within = np.arange(len(text)) - offsets[part]
    order = suffix_array(text, LENGTH)
    order = order[within[order] + LENGTH <= sizes[part[order]]]
    shared = common_prefix(text, order[1:], order[:-1], np.full(len(order) - 1, LENGTH))
    groups = np.concatenate(([0], np.flatnonzero(shared < LENGTH) + 1))
    is_repeated = np.zeros(len(text), bool)
    is_repeated[order] = True
    is_repeated[np.minimum.reduceat(order, groups)] = False
    repeated = np.flatnonzero(is_repeated)
    breaks = np.ones(len(repeated), bool)
    breaks[1:] = (repeated[1:] != repeated[:-1] + 1) | (part[repeated[1:]] != part[repeated[:-1]])
    begin = repeated[breaks]
    end = repeated[np.append(breaks[1:], True)] if len(repeated) else repeated
    return pa.RecordBatch.from_arrays(
        [
            pa.array(keys[part[begin]], pa.int64()),
            pa.array(starts[part[begin]] + within[begin], pa.int32()),
            pa.array(starts[part[begin]] + within[end] + LENGTH, pa.int32()),
        ],
        names=["doc_id", "start", "stop"],
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards of whole anchors; the rows arrive ordered by anchor."""
    keys, starts, parts, held, last = [], [], [], 0, None
    for batch in batches:
        for anchor, key, start, data in zip(*(column.to_pylist() for column in batch.columns)):
            if held > SHARD_BYTES and anchor != last:
                yield _repeats(np.array(keys), np.array(starts), parts)
                keys, starts, parts, held = [], [], [], 0
            keys.append(key)
            starts.append(start)
            parts.append(data)
            held += len(data)
            last = anchor
    if parts:
        yield _repeats(np.array(keys), np.array(starts), parts)


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column(1), batch.column(2).to_pylist()):
            data = text.as_buffer().to_pybytes()
            kept, at, removed, spans, end = [], 0, 0, 0, -1
            for start, stop in sorted((r["start"], r["stop"]) for r in ranges or ()):
                spans += start > end
                end = max(end, stop)
                if stop > at:
                    kept.append(data[at : max(at, start)])
                    removed += stop - max(at, start)
                    at = stop
            kept.append(data[at:])
            rows.append((len(data), removed, spans, b"".join(kept)))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))] if rows else []
        if rows:
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document its size, the bytes and runs removed, and the bytes that are left (`kept`).

    Texts are taken as UTF-8 bytes, so a cut may split a character. Null texts are empty. Ids must
    be whole numbers and differ, since they decide which of two copies is the earlier one; rows with
    a null id are left out. An empty table gives an empty result; further columns are ignored.
    """
    texts = documents.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("doc_id"), F.expr("coalesce(cast(text as binary), X'')").alias("text")
    )
    sections = texts.mapInArrow(_sections, _SECTION)
    often = sections.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    # Stored as a table, whose columns take about half the space of a checkpoint.
    path = scratch_path(documents.sparkSession, "sections")
    join_grouped(sections, often, "anchor", "left_semi").write.parquet(path)
    repeated = documents.sparkSession.read.parquet(path)

    firsts = repeated.groupBy("anchor", "code").agg(F.min(F.struct("doc_id", "start", "length")).alias("first"))
    copies = (
        join_grouped(repeated, firsts, ["anchor", "code"])
        .where("doc_id != first.doc_id OR start != first.start")
        .select("doc_id", "start", (F.col("start") + F.col("length")).alias("stop"))
    )
    differing = firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    # A section of more than one string may also repeat within itself.
    wanted = (
        join_grouped(firsts, differing, "anchor", "left_semi")
        .groupBy("first.doc_id")
        .agg(F.collect_list(F.struct("anchor", "first.start", "first.length")).alias("wanted"))
    )
    parts = texts.join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(
        _cut, "anchor bigint, doc_id bigint, start int, bytes binary"
    )
    shared = parts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare, "doc_id bigint, start int, stop int")
    ranges = copies.union(shared).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    return (
        texts.join(ranges, "doc_id", "left")
        .select("doc_id", "text", "ranges")
        .mapInArrow(_clean, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from each document of the corpus, with a digest of what is left."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
