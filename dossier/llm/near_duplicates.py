"""Groups of near-duplicate documents by the shingles that they share.

A document's set holds the hashes of its distinct runs of five words. Its signature has `SYMBOLS`
minhash symbols of 16 bits; two sets agree in a symbol as often as they overlap. To find all pairs
whose signatures are near, a signature is cut into `CHUNKS` parts. Signatures that differ in fewer
than two symbols for each part have one part with one difference or none. Each part is therefore
looked up once for each symbol that may differ, with that symbol left out. Pairs found this way are
confirmed on their full sets.

Documents with equal sets count as one. First each is compared with one likely relative, which joins
nearly all groups. Documents with too many shingles that nobody else has are settled without
comparison. The rest are dealt into blocks, and blocks that share a part are compared inside tasks:
only links leave them, never the pairs of a large group, and no link between groups is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.llm.bytetext import mix, ngram_hashes, slices
from dossier.llm.components import connected_components
from dossier.llm.linking import stars
from dossier.plans.lineage import cut_lineage
from dossier.plans.positions import with_running_start
from dossier.plans.skew import join_grouped

SHINGLE_WORDS = 5
# Signatures of sets that overlap by 80 percent differ in 22 of 48 symbols at most, nearly for certain,
# and twelve parts find all pairs that differ in up to 23.
CHUNKS = 12
CHUNK_SYMBOLS = 4
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
MIN_PERCENT = 85
BLOCK_SHINGLES = 200_000

_FACTORS = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Each row's sorted set of shingle hashes; a text of fewer words is one shingle."""
    for texts in slices(batch.column(batch.schema.get_field_index("text")), lower=True):
        words = texts.long_hashes(*texts.words)
        shingles = ngram_hashes(words, SHINGLE_WORDS)
        for first, last in zip(texts.word_rows[:-1], texts.word_rows[1:]):
            if last - first >= SHINGLE_WORDS:
                yield np.unique(shingles[first : last - SHINGLE_WORDS + 1])
            else:
                yield ngram_hashes(words[first:last], last - first) if last > first else np.zeros(0, np.uint64)


def _signature(shingles: np.ndarray) -> np.ndarray:
    lowest = np.full(SYMBOLS, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        part = shingles[None, start : start + 4096] * _FACTORS[:, None]
        lowest = np.minimum(lowest, part.min(axis=1))
    return (mix(lowest) >> np.uint64(48)).astype(np.uint16)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, codes, signatures = [], [], []
        for shingles in _sets(batch):
            sizes.append(len(shingles))
            codes.append(np.array([np.bitwise_xor.reduce(mix(shingles)), shingles.sum()], np.uint64).tobytes())
            signatures.append(_signature(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(codes, pa.binary()), pa.array(signatures, pa.binary())],
            names=["doc_id", "n_shingles", "code", "signature"],
        )


def _shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = []
        for row, shingles in enumerate(_sets(batch)):
            sets.append(shingles.tobytes())
            if len(sets) == 256 or row == batch.num_rows - 1:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row + 1 - len(sets), len(sets)), pa.array(sets, pa.binary())], names=["id", "shingles"]
                )
                sets = []


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key for each part of a signature and each symbol left out of it."""
    for batch in batches:
        signatures = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint16).astype(np.uint64)
        parts = signatures.reshape(-1, CHUNKS, CHUNK_SYMBOLS)
        keys = np.empty((len(parts), CHUNKS, CHUNK_SYMBOLS), np.uint64)
        for left_out in range(CHUNK_SYMBOLS):
            key = np.full((len(parts), CHUNKS), np.uint64(left_out)) + np.arange(CHUNKS, dtype=np.uint64) * np.uint64(64)
            for i in range(CHUNK_SYMBOLS):
                if i != left_out:
                    key = mix(key * np.uint64(0x2545F4914F6CDD1D) + parts[:, :, i])
            keys[:, :, left_out] = key
        each = CHUNKS * CHUNK_SYMBOLS
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.reshape(-1).view(np.int64)), pa.array(np.repeat(batch.column(0).to_numpy(), each))], names=["key", "id"]
        )


def _max_distance(percent: int) -> int:
    """Symbols in which the signatures of two sets with this overlap differ at most, but for a few in a million."""
    differs = 1 - percent / 100
    return int(SYMBOLS * differs + 4.75 * math.sqrt(SYMBOLS * differs * (1 - differs)))


def _confirm(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return confirm


def _distance(a: str, b: str) -> Column:
    """Symbols of two bytes in which two binary signatures differ."""
    symbol = lambda name, i: F.substring(name, 2 * i + 1, 2)
    return sum((symbol(a, i) != symbol(b, i)).cast("int") for i in range(SYMBOLS))


def _single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of each set."""
    for batch in batches:
        for key, shingles in zip(batch.column(0).to_pylist(), batch.column(1)):
            hashes = np.frombuffer(shingles.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.full(len(hashes), key))], names=["shingle", "id"])


def _could_link(size_a: str, common_a: str, size_b: str, common_b: str, percent: int) -> Column:
    """Whether two sets can overlap enough, given how many shingles each shares with any set at all."""
    common = F.least(common_a, common_b)
    return common * 100 >= (F.col(size_a) + F.col(size_b) - common) * percent


def _only_linkable(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Drop documents that cannot be linked with any other one of their key.

    Shingles that no other compared document has cannot overlap. An edited copy with too many of
    them is linked to nothing, which settles it without comparing it with the rest of its family.
    """
    compared = sets.join(rows.select("id").distinct(), "id", "left_semi")
    alone = compared.mapInArrow(_single, "shingle bigint, id bigint").groupBy("shingle").agg(
        F.count("*").alias("sets"), F.min("id").alias("id")
    )
    own = alone.where("sets = 1").groupBy("id").agg(F.count("*").alias("own"))
    rows = rows.join(own, "id", "left").withColumn("common", F.col("size") - F.coalesce("own", F.lit(0))).drop("own")
    smallest = rows.groupBy("key").agg(F.min("size").alias("smallest"))
    # A set can only be linked with one of nearly its own size.
    partner = F.greatest("smallest", F.col("size") * percent / 100)
    return (
        join_grouped(rows, smallest, "key").withColumn("partner", partner)
        .where(_could_link("size", "common", "partner", "common", percent)).drop("smallest", "partner")
    )


def _links(signed: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Links between documents with different sets, enough of them to join all that belong together."""
    keys = signed.mapInArrow(_parts, "key bigint, id bigint")
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("members")).where("members > 1")
    shared_keys = cut_lineage(join_grouped(keys, shared, "key").select("key", "id", "first"))
    wanted = shared_keys.select(F.col("id").alias("doc_id")).distinct()
    sets = cut_lineage(documents.join(wanted, "doc_id", "left_semi").mapInArrow(_shingle, "id bigint, shingles binary"))
    traits = signed.select("id", F.col("n_shingles").alias("size"), "signature")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs whose signatures are near and whose sets overlap enough."""
        near = (
            pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
            .join(traits.toDF("a", "size_a", "signature_a"), "a")
            .join(traits.toDF("b", "size_b", "signature_b"), "b")
            .where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
            .where(_distance("signature_a", "signature_b") <= _max_distance(percent))
            .select("a", "b")
        )
        with_sets = near.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        return cut_lineage(with_sets.select("a", "b", "set_a", "set_b").mapInArrow(_confirm(percent), "a bigint, b bigint"))

    def undecided(rows: DataFrame, links: DataFrame) -> DataFrame:
        """Rows of keys whose documents do not all belong together yet, with the group of each."""
        groups = connected_components(links).toDF("id", "_group")
        grouped = rows.join(groups, "id", "left").withColumn("group", F.coalesce("_group", "id")).drop("_group")
        mixed = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
        return join_grouped(grouped, mixed.select("key"), "key", "left_semi")

    # Every document is compared with one other: the first document of most of its keys.
    likely = shared_keys.where("id != first").groupBy(F.col("id").alias("b")).agg(F.mode("first").alias("a"))
    links = confirmed(likely)
    rows = undecided(shared_keys.select("key", "id"), links).drop("group")
    rows = cut_lineage(_only_linkable(rows.join(traits.drop("signature"), "id"), sets, percent))
    return links if rows.isEmpty() else links.union(_links_between_blocks(rows, sets, percent))


def _links_between_blocks(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents of the same key (`key`, `id`, `size`), found by comparing whole blocks."""
    # Relatives share keys and thus often their smallest one, which puts them into the same block.
    documents = rows.groupBy("id").agg(F.min("key").alias("first"), F.max("size").alias("size"))
    placed = cut_lineage(
        with_running_start(documents, ["first", "id"], "size", "start").select("id", F.expr(f"start div {BLOCK_SHINGLES}").alias("block"))
    )
    held = cut_lineage(rows.join(placed, "id").groupBy("key", "block").agg(F.count("*").alias("members")))
    low, high = held.toDF("key", "low", "members"), held.select("key", F.col("block").alias("high"))
    meetings = low.join(high, "key").where("low < high OR (low = high AND members > 1)").select("low", "high").distinct()
    invited = meetings.select(F.explode(F.array_distinct(F.array("low", "high"))).alias("block"), "low", "high")
    return cut_lineage(
        placed.join(invited, "block").join(sets, "id").select("low", "high", "block", "id", "shingles")
        .repartition("low", "high").sortWithinPartitions("low", "high", "block")
        .mapInArrow(_compare_blocks(percent), "a bigint, b bigint")
    )


def _linked_sets(blocks: list[int], keys: list[int], sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within a single block of sets, or between two blocks."""
    keys, sizes = np.array(keys, np.int64), np.array([len(shingles) for shingles in sets])
    # With two blocks, those of the first are compared with those of the second.
    first = blocks.index(blocks[-1])
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    present = np.zeros(len(numbers) + 1, bool)
    links = [(keys[:0], keys[:0])]
    for i in range(first or len(sets)):
        own = numbers[ends[i] - sizes[i] : ends[i]]
        start = first or i + 1
        if start == len(sets):
            break
        present[own] = True
        both = np.add.reduceat(present[numbers[ends[start - 1] :]], ends[start - 1 : -1] - ends[start - 1], dtype=np.int64)
        present[own] = False
        near = start + np.flatnonzero(100 * both >= percent * (sizes[i] + sizes[start:] - both))
        links.append((np.full(len(near), keys[i]), keys[near]))
    return stars(*(np.concatenate(side) for side in zip(*links)))


def _compare_blocks(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between the sets of each meeting of blocks, whose rows arrive together."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meeting, rows = None, []

        def compared() -> pa.RecordBatch:
            a, b = _linked_sets(*map(list, zip(*rows)), percent)
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            low, high, block, key = (batch.column(i).to_pylist() for i in range(4))
            for i, shingles in enumerate(batch.column(4)):
                if rows and (low[i], high[i]) != meeting:
                    yield compared()
                    rows = []
                meeting = (low[i], high[i])
                rows.append((block[i], key[i], np.frombuffer(shingles.as_py(), np.uint64)))
        if rows:
            yield compared()

    return compare


def group(documents: DataFrame, key: str = "doc_id", percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: its set's size, its group's smallest id, and whether it is that one.

    Documents are linked when their sets overlap by at least `percent` percent of their union.
    Texts without words have an empty set and stay alone. Rows with equal texts share a group, rows
    with equal ids too; an empty table gives an empty result; further columns are ignored. The key
    must hold integers; rows with a null key are left out, as nothing could refer to them.
    """
    chosen = documents.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("doc_id"), F.expr("coalesce(cast(text as binary), X'')").alias("text")
    )
    signed = cut_lineage(chosen.mapInArrow(_sign, "doc_id bigint, n_shingles bigint, code binary, signature binary"))
    classes = cut_lineage(
        signed.where("n_shingles > 0")
        .groupBy("code")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    )
    links = _links(classes.select("id", "n_shingles", "signature"), chosen, percent)
    groups = classes.select("code", "id").join(connected_components(links).toDF("id", "component"), "id", "left")
    members = groups.select("code", F.coalesce("component", "id").alias("component"))
    return (
        join_grouped(signed.select("doc_id", "n_shingles", "code"), members, "code", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents of the corpus."""
    return group(spark.read.parquet(f"{data_dir}/documents.parquet"))
