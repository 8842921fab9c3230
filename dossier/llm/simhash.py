"""Groups of near-duplicate documents by 64-bit fingerprints that differ in few bits.

To compare only fingerprints that may be near, each meets others at anchors: the words of a covering
code, so chosen that every 64-bit word has an anchor within the code's radius. Two fingerprints that
differ in `MAX_BITS` bits have a word between them, at most `REACH` bits from either, and the anchor
of that word lies within the radius plus `REACH` of both. Each fingerprint is therefore copied to
all anchors that near, and every linked pair meets at one of them at least.

The code is a product of four perfect codes over parts of the word, so the anchors around a word
follow from small tables: they are the word with an error pattern of each part removed.

Where an anchor has more than a block of fingerprints, its blocks are compared with each other in
tasks of their own. Only links that join groups leave a task, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.llm.components import connected_components
from dossier.llm.linking import stars
from dossier.plans.lineage import cut_lineage
from dossier.plans.skew import join_grouped

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 3
REACH = (MAX_BITS + 1) // 2
BLOCK_ROWS = 8192

PIECE_BYTES = 1 << 20
_ANCHORED_ROWS = 2000
_HELD_LINKS = 1 << 20

# Perfect cyclic codes: length, radius and generator polynomial (bit i is the coefficient of x^i).
# Two Golay codes, a Hamming code and a repetition code cover 23 + 23 + 15 + 3 = 64 bits.
CODES = ((23, 3, 0b110001110101), (23, 3, 0b110001110101), (15, 1, 0b10011), (3, 1, 0b111))


def _pieces(text: bytes) -> Iterator[bytes]:
    """The text in pieces of about a megabyte, cut between words."""
    at = 0
    while at < len(text):
        end = min(at + PIECE_BYTES, len(text))
        while end < len(text) and not text[end : end + 1].isspace():
            end += 1
        yield text[at:end]
        at = end


def fingerprint(text: bytes) -> int:
    """The word whose bits are those set in more than half of the shingles' hashes.

    A text of fewer than three words is one shingle; one without words has the fingerprint 0.
    """
    ones, shingles, words = np.zeros(64, np.int64), 0, []
    for piece in _pieces(text):
        words = words[1 - SHINGLE_WORDS :] + piece.lower().split() if shingles else words + piece.lower().split()
        if len(words) < SHINGLE_WORDS:
            continue
        joined = memoryview(b" ".join(words))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        places = zip((ends - sizes)[: 1 - SHINGLE_WORDS].tolist(), ends[SHINGLE_WORDS - 1 :].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[start:end], SEED) for start, end in places], np.uint64)
        for at in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
        shingles += len(hashes)
    if not shingles:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int(np.packbits(2 * ones > shingles, bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.fromiter((fingerprint(text.as_py()) for text in batch.column(1)), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])


class Part:
    """One code of the product: for each syndrome, the error patterns that lead to an anchor near enough."""

    def __init__(self, first_bit: int, length: int, radius: int, generator: int):
        self.first_bit, self.length = np.uint64(first_bit), length
        degree = generator.bit_length() - 1
        column, columns = 1, []
        for _ in range(length):
            columns.append(column)
            column <<= 1
            if column >> degree:
                column ^= generator
        # Syndromes by byte of the part; each is the sum of those of the single bits.
        self.by_byte = np.zeros((3, 256), np.int64)
        for bit in range(length):
            self.by_byte[bit // 8] ^= np.where(np.arange(256) >> bit % 8 & 1, columns[bit], 0)
        found = []
        for weight in range(min(radius + REACH, length) + 1):
            for bits in combinations(range(length), weight):
                syndrome = 0
                for bit in bits:
                    syndrome ^= columns[bit]
                found.append((syndrome, max(0, weight - radius), sum(1 << bit for bit in bits)))
        syndromes, excess, patterns = np.array(sorted(found), np.int64).T
        self.excess, self.patterns = excess, patterns.astype(np.uint64) << self.first_bit
        self.first = np.searchsorted(syndromes, np.arange(1 << degree))
        # How many patterns of each syndrome exceed the radius by no more than 0, 1, ... bits.
        self.within = np.array([np.bincount(syndromes[excess <= most], minlength=1 << degree) for most in range(REACH + 1)])

    def syndromes(self, words: np.ndarray) -> np.ndarray:
        bits = (words >> self.first_bit).astype(np.int64) & ((1 << self.length) - 1)
        return self.by_byte[0][bits & 255] ^ self.by_byte[1][bits >> 8 & 255] ^ self.by_byte[2][bits >> 16]


def parts() -> list[Part]:
    first = np.cumsum([0] + [length for length, _, _ in CODES])
    return [Part(int(bit), *code) for bit, code in zip(first, CODES)]


def anchors(words: np.ndarray, code: list[Part]) -> tuple[np.ndarray, np.ndarray]:
    """All anchors within the radius plus `REACH` of each word, and the place of that word."""
    row, anchor, left = np.arange(len(words)), words.copy(), np.full(len(words), REACH)
    for part in code:
        syndrome = part.syndromes(words)[row]
        sizes = part.within[left, syndrome]
        before = np.cumsum(sizes) - sizes
        chosen = np.repeat(part.first[syndrome] - before, sizes) + np.arange(int(sizes.sum()))
        row, anchor, left = (np.repeat(column, sizes) for column in (row, anchor, left))
        anchor, left = anchor ^ part.patterns[chosen], left - part.excess[chosen]
    return row, anchor


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    code = parts()
    for batch in batches:
        words = batch.column(0).to_numpy().view(np.uint64)
        for at in range(0, len(words), _ANCHORED_ROWS):
            some = words[at : at + _ANCHORED_ROWS]
            row, anchor = anchors(some, code)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(some[row].view(np.int64))], names=["anchor", "fingerprint"]
            )


def near_links(keys: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between words of equal keys that differ in at most `MAX_BITS` bits; keys are in order."""
    links, held = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    first, step = np.arange(len(keys)), 0
    while len(first):
        step += 1
        first = first[first + step < len(keys)]
        first = first[keys[first + step] == keys[first]]
        near = first[np.bitwise_count((words[first] ^ words[first + step]).view(np.uint64)) <= MAX_BITS]
        links.append((words[near], words[near + step]))
        held += len(near)
        if held > _HELD_LINKS:
            links = [stars(*(np.concatenate(ends) for ends in zip(*links)))]
            held = 0
    return stars(*(np.concatenate(ends) for ends in zip(*links)))


_COMPARED = "a bigint, b bigint, anchor bigint, block bigint"


def _compare(block_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links (a, b) between the fingerprints of each anchor, whose rows arrive together.

    An anchor with more than `block_rows` of them is compared block by block; its fingerprints are
    returned as well, with the number of their block, so that blocks can be compared with each other.
    """

    def linked(keys: np.ndarray, words: np.ndarray) -> pa.RecordBatch:
        a, b = near_links(keys, words)
        none = pa.nulls(len(a), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), none, none], names=["a", "b", "anchor", "block"])

    def as_block(keys: np.ndarray, words: np.ndarray, block: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(words), pa.nulls(len(words), pa.int64()), pa.array(keys), pa.array(np.full(len(keys), block))],
            names=["a", "b", "anchor", "block"],
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, words = np.zeros(0, np.int64), np.zeros(0, np.int64)
        opened, block = None, 0

        def blocks_of_opened(size: int) -> Iterator[pa.RecordBatch]:
            nonlocal block
            for at in range(0, size, block_rows):
                part = slice(at, min(at + block_rows, size))
                yield linked(keys[part], words[part])
                yield as_block(keys[part], words[part], block)
                block += 1

        for batch in batches:
            keys = np.concatenate((keys, batch.column(0).to_numpy()))
            words = np.concatenate((words, batch.column(1).to_numpy()))
            if not len(keys):
                continue
            # All anchors but the last are complete; that one may go on in the next batch.
            whole = int(np.searchsorted(keys, keys[-1]))
            rest = int(np.searchsorted(keys[:whole], opened, side="right")) if whole and keys[0] == opened else 0
            yield from blocks_of_opened(rest)
            if whole > rest:
                yield linked(keys[rest:whole], words[rest:whole])
            keys, words = keys[whole:], words[whole:]
            full = len(keys) // block_rows * block_rows
            if full:
                if keys[0] != opened:
                    opened, block = keys[0], 0
                yield from blocks_of_opened(full)
                keys, words = keys[full:], words[full:]
        if len(keys) and keys[0] == opened:
            yield from blocks_of_opened(len(keys))
        elif len(keys):
            yield linked(keys, words)

    return compare


def _links(words: DataFrame, block_rows: int) -> DataFrame:
    """Links (a, b) that join all groups of near fingerprints."""
    anchored = words.mapInArrow(_anchored, "anchor bigint, fingerprint bigint")
    compared = cut_lineage(
        anchored.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(block_rows), _COMPARED)
    )
    links = compared.where("block IS NULL").select("a", "b")
    blocks = compared.where("block IS NOT NULL").select("anchor", "block", F.col("a").alias("fingerprint"))
    if blocks.isEmpty():
        return links
    # Blocks of an anchor need to meet only where their fingerprints are not all joined yet.
    grouped = blocks.join(connected_components(links).toDF("fingerprint", "_group"), "fingerprint", "left").withColumn(
        "_group", F.coalesce("_group", "fingerprint")
    )
    open_anchors = (
        grouped.groupBy("anchor")
        .agg(F.min("_group").alias("low"), F.max("_group").alias("high"), F.max("block").alias("last"))
        .where("low != high AND last > 0")
    )
    met = (
        join_grouped(blocks, open_anchors.select("anchor", "last"), "anchor")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
        .where("other != block")
        .select(F.xxhash64("anchor", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"), "fingerprint")
    )
    across = met.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(_compare(2 * block_rows + 1), _COMPARED)
    return links.union(across.where("block IS NULL").select("a", "b"))


def group(documents: DataFrame, key: str = "doc_id", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per document: its fingerprint and the smallest id of its group.

    Documents are linked when their fingerprints differ in at most `MAX_BITS` bits. Null and empty
    texts have the fingerprint 0, which is linked like any other. Repeated rows share a group; an
    empty table gives an empty result; further columns are ignored. The key must hold integers; rows
    with a null key are left out, as nothing could refer to them.
    """
    chosen = documents.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("doc_id"), F.expr("coalesce(cast(text as binary), X'')").alias("text")
    )
    signed = cut_lineage(chosen.mapInArrow(_fingerprints, "doc_id bigint, fingerprint bigint"))
    classes = cut_lineage(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    links = _links(classes.select("fingerprint"), block_rows)
    by_id = links.join(classes.toDF("a", "id_a"), "a").join(classes.toDF("b", "id_b"), "b").select("id_a", "id_b").toDF("a", "b")
    groups = classes.join(connected_components(by_id).toDF("id", "component"), "id", "left")
    members = groups.select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return join_grouped(signed, members, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of all documents of the corpus."""
    return group(spark.read.parquet(f"{data_dir}/documents.parquet"))
