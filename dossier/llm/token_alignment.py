"""Align the tokens of two tokenizers over the same texts, and find each token's usual partners.

Both tokenizers cut a text into runs of bytes, so each token is an end offset. Merging the ends of
both in order gives the stretches that belong to one token of either side: these are the links. Where
both sides end, a group closes. The merge is divided into pieces of equal work: a binary search along
a diagonal tells how many ends of each side come before a piece, so pieces are merged independently,
however long one text is, and groups that run over a border are put together afterwards.

Neither tokenizer joins bytes across a single space between words. Words repeat, so each task encodes
and aligns its distinct words only; a text is the sum of its words.

Documents are handled in blocks. A block stores its distinct pairs of tokens once. The pairs are
counted over the corpus, and each block gets back the counts of its own pairs, not those of all.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dossier.plans.lineage import scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

PIECE_ENDS = 1 << 16
BLOCK_BYTES = 8 << 20
# A task starts its list of aligned words anew beyond this number, which bounds its memory.
KNOWN_WORDS = 400_000
_LEARNED_WORDS = 50_000
# A stored block takes several MB, and many times that once read. A row group is read at once, and Parquet
# by default looks at its size only after 100 rows; so each block gets a row group of its own.
_GROUP_PER_BLOCK = {"parquet.block.size": 1, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_B_BITS = 32


def diagonal(a: np.ndarray, b: np.ndarray, taken: int) -> int:
    """How many of the first `taken` ends of the merge come from `a`; equal ends of `a` come first."""
    low, high = max(0, taken - len(b)), min(taken, len(a))
    while low < high:
        middle = (low + high) // 2
        if a[middle] <= b[taken - middle - 1]:
            low = middle + 1
        else:
            high = middle
    return low


def _overlaps(a: np.ndarray, b: np.ndarray, a_first: int, a_last: int, b_first: int, b_last: int) -> tuple[np.ndarray, ...]:
    """One piece of the merge: the tokens over the stretch before each end, and whether both sides end there."""
    own_a, own_b = a[a_first:a_last], b[b_first:b_last]
    # An end on both sides is one stretch; it counts with `a`, perhaps in the piece before.
    single = own_b if a_last == 0 else own_b[a[np.maximum(np.searchsorted(a[:a_last], own_b, side="right") - 1, 0)] != own_b]
    ends = np.sort(np.concatenate((own_a, single)), kind="stable")
    at_a, at_b = np.searchsorted(a, ends), np.searchsorted(b, ends)
    return at_a, at_b, (a[at_a] == ends) & (b[at_b] == ends)


def align(a: np.ndarray, b: np.ndarray, piece_ends: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All links between tokens given by their ends: places in `a` and in `b`, and whether a group closes.

    Both lists of ends ascend strictly and finish at the same byte.
    """
    total = len(a) + len(b)
    cuts = [(diagonal(a, b, taken), taken) for taken in [*range(0, total, piece_ends), total]]
    pieces = [
        _overlaps(a, b, a_first, a_last, first - a_first, last - a_last)
        for (a_first, first), (a_last, last) in zip(cuts[:-1], cuts[1:])
    ]
    if not pieces:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    return tuple(np.concatenate(column) for column in zip(*pieces))


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable bytes stand for themselves; the others follow in order from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


# How the byte-level tokenizer cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokenizers:
    """Both tokenizers with the bytes of each token. Strings of special tokens are plain text."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as file:
            model = json.load(file)
        alphabet, special = byte_alphabet(), {token["id"] for token in model["added_tokens"] if token["special"]}
        # Tokens are numbered in the order in which they are merged.
        ranks = {bytes(map(alphabet.get, token)): i for token, i in model["model"]["vocab"].items() if i not in special}
        self.a = tiktoken.Encoding("byte", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_TOKENIZER))
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(self.b.id_to_piece(i) for i in range(self.b.vocab_size()))
        ]

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of each word with a space before it."""
        return [self.a.encode_ordinary(" " + word) for word in words], self.b.encode(words, num_threads=1)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums over consecutive stretches of the values."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def _expanded(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each first one on, as many as its count."""
    before = np.cumsum(counts) - counts
    return np.repeat(first - before, counts) + np.arange(int(counts.sum()))


class Side:
    """The tokens of many words on one side, one word after the other."""

    def __init__(self, ids: list[list[int]], token_bytes: list[bytes]):
        self.counts = np.fromiter(map(len, ids), np.int64, len(ids))
        self.ids = np.fromiter(chain.from_iterable(ids), np.int64, int(self.counts.sum()))
        self.token_bytes = token_bytes
        self.sizes = np.fromiter(map(len, token_bytes), np.int64, len(token_bytes))

    def keep(self, words: np.ndarray) -> None:
        self.ids, self.counts = self.ids[np.repeat(words, self.counts)], self.counts[words]

    def differs(self, written: list[bytes]) -> np.ndarray:
        """Words whose tokens do not give back their bytes."""
        lengths = np.fromiter(map(len, written), np.int64, len(written))
        wrong = _sums(self.sizes[self.ids], self.counts) != lengths
        same_length = np.flatnonzero(~wrong)
        tokens = self.ids[np.repeat(~wrong, self.counts)].tolist()
        a, b = (
            np.frombuffer(b"".join(parts), np.uint8)
            for parts in ([self.token_bytes[i] for i in tokens], [written[i] for i in same_length.tolist()])
        )
        wrong[same_length] = _sums(a != b, lengths[same_length]) > 0
        return wrong


class Words:
    """Alignments of the distinct words met so far: word i has links first[i]:first[i + 1]."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        n_a, n_b = len(tokenizers.a_bytes), len(tokenizers.b_bytes)
        # Each token as written in a group: followed by another one, or last on its side.
        self.written = pa.array(
            [f"{i}{mark}".encode() for size, marks in ((n_a, ",|"), (n_b, ",;")) for mark in marks for i in range(size)]
        )
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.counts = np.zeros((4, 0), np.int64)
        self.exact = np.zeros(0, bool)
        self.links = np.zeros(0, np.int64)
        self.groups: list[bytes] = []

    def learn(self, words: list[str]) -> None:
        written = [b" " + word.encode() for word in words]
        a, b = (Side(*side) for side in zip(self.tokenizers.encode(words), (self.tokenizers.a_bytes, self.tokenizers.b_bytes)))
        exact = ~(a.differs(written) | b.differs(written))
        a.keep(exact)
        b.keep(exact)
        ends_a, ends_b = np.cumsum(a.sizes[a.ids]), np.cumsum(b.sizes[b.ids])
        at_a, at_b, closes = align(ends_a, ends_b)
        # Each word ends on both sides, so no link or group runs over its end.
        word = np.repeat(np.arange(len(a.counts)), a.counts)[at_a]
        counts = np.zeros((4, len(words)), np.int64)
        counts[:, exact] = a.counts, b.counts, np.bincount(word[closes], minlength=len(a.counts)), np.bincount(word, minlength=len(a.counts))

        closed = ends_a[at_a[closes]]
        group_a, group_b = np.searchsorted(closed, ends_a), np.searchsorted(closed, ends_b)
        last_a, last_b = (np.append(group[1:] != group[:-1], True)[: len(group)] for group in (group_a, group_b))
        n_a, n_b = len(a.token_bytes), len(b.token_bytes)
        tokens = np.concatenate((a.ids + n_a * last_a, 2 * n_a + b.ids + n_b * last_b))
        order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
        bounds = np.concatenate(([0], np.cumsum(counts[0] + counts[1])))
        parts = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), self.written.take(pa.array(tokens[order])))

        self.numbers |= {word: len(self.numbers) + i for i, word in enumerate(words)}
        self.counts = np.concatenate((self.counts, counts), axis=1)
        self.exact = np.append(self.exact, exact)
        self.links = np.append(self.links, a.ids[at_a] << _B_BITS | b.ids[at_b])
        self.groups += pc.binary_join(parts, b"").to_pylist()


_BLOCK = (
    "block string, doc_id array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, "
    "groups_sha256 array<string>, pairs array<bigint>, documents array<int>, places array<int>, times array<int>, n_places array<int>"
)
_INTEGERS = {"documents", "places", "times", "n_places"}


def _block(keys: list[int], texts: list[str], words: Words) -> pa.RecordBatch:
    """One row for some documents, whose pairs of tokens are numbered together."""
    parts = [_BETWEEN_WORDS.split(text) if text else [] for text in texts]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    new = [word for word in dict.fromkeys(chain.from_iterable(parts)) if word not in words.numbers]
    for at in range(0, len(new), _LEARNED_WORDS):
        words.learn(new[at : at + _LEARNED_WORDS])
    number = np.fromiter(map(words.numbers.__getitem__, chain.from_iterable(parts)), np.int64, int(sizes.sum()))
    del parts, new

    # Texts with a word that does not come back have no tokens at all.
    fine = _sums(~words.exact[number], sizes) == 0
    number, sizes = number[np.repeat(fine, sizes)], np.where(fine, sizes, 0)
    columns = {"doc_id": keys} | {
        name: _sums(words.counts[i][number], sizes) for i, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))
    }
    digests, at = [], 0
    for size in sizes.tolist():
        groups = b"".join([words.groups[i] for i in number[at : at + size].tolist()])
        digests.append(hashlib.sha256(groups[:-1]).hexdigest() if size else "")
        at += size
    columns["groups_sha256"] = digests

    # The pairs of each distinct word are numbered once.
    n_links = words.counts[3]
    used, own = np.unique(number, return_inverse=True)
    first = np.cumsum(n_links) - n_links
    pairs, place = np.unique(words.links[_expanded(first[used], n_links[used])], return_inverse=True)
    own_first = np.cumsum(n_links[used]) - n_links[used]
    places = place[_expanded(own_first[own], n_links[number])]
    document = np.repeat(np.arange(len(keys)), columns["n_links"])
    held, times = np.unique(document * max(len(pairs), 1) + places, return_counts=True)
    document, places = np.divmod(held, max(len(pairs), 1))
    columns |= {
        "pairs": pairs, "documents": np.bincount(places, minlength=len(pairs)), "places": places, "times": times,
        "n_places": np.bincount(document, minlength=len(keys)),
    }
    arrays = [pa.array([os.urandom(16).hex()])]
    for name, values in columns.items():
        values = pa.array(values, pa.string() if name == "groups_sha256" else pa.int32() if name in _INTEGERS else pa.int64())
        arrays.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
    return pa.RecordBatch.from_arrays(arrays, names=["block", *columns])


def _aligned(folder: str, block_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(Tokenizers(folder))
        keys, texts, size = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(key)
                texts.append(text.as_py())
                size += len(texts[-1])
                if size > block_bytes:
                    yield _block(keys, texts, words)
                    keys, texts, size = [], [], 0
                    if len(words.numbers) > KNOWN_WORDS:
                        words.forget()
        if keys:
            yield _block(keys, texts, words)

    return apply


_MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _scored(key: tuple, blocks: pa.Table, pairs: pa.Table) -> pa.Table:
    """The documents of a block with the counts of their links."""
    row = {name: blocks.column(name).combine_chunks().flatten() for name in blocks.column_names if name != "block"}
    sizes = row["n_places"].to_numpy()
    count, best = np.zeros(len(row["pairs"]), np.int64), np.zeros(len(row["pairs"]), np.int64)
    place = np.searchsorted(row["pairs"].to_numpy(), pairs.column("pair").to_numpy())
    count[place], best[place] = pairs.column("count").to_numpy(), pairs.column("best").to_numpy()
    places, times = row["places"].to_numpy(), row["times"].to_numpy().astype(np.int64)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    sums = []
    for values in (best, count):
        total = np.concatenate(([0], np.cumsum(values[places] * times)))
        sums.append(pa.array(total[bounds[1:]] - total[bounds[:-1]]))
    return pa.table([row["doc_id"], *(row[name] for name in _MEASURES[:4]), *sums, row["groups_sha256"]], names=["doc_id", *_MEASURES, "groups_sha256"])


def align_documents(documents: DataFrame, key: str = "doc_id", folder: str | None = None) -> DataFrame:
    """One row per document: tokens on both sides, groups, links, and how usual its links are.

    `count_sum` adds up, over all links, in how many documents the same two tokens are linked;
    `n_best` counts the links whose first token has no partner in more documents. `groups_sha256` is a
    digest of all groups. The tokenizers' files are read from `folder`, by default the one that
    TOKENIZER_DIR names. Null and empty texts have no tokens, nor have texts that a tokenizer cannot
    give back byte for byte. Repeated rows are counted each on their own. Very long texts are merged in
    pieces. An empty table gives an empty result; further columns are ignored. The key must hold
    integers and may be null.
    """
    spark = documents.sparkSession
    folder = folder or os.environ["TOKENIZER_DIR"]
    texts = documents.select(F.col(key).cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    path = scratch_path(spark, "aligned")
    texts.mapInArrow(_aligned(folder, BLOCK_BYTES), _BLOCK).write.options(**_GROUP_PER_BLOCK).parquet(path)
    blocks = spark.read.schema(_BLOCK).parquet(path)

    own = blocks.select("block", F.explode(F.arrays_zip("pairs", "documents")).alias("own")).select(
        "block", F.col("own.pairs").alias("pair"), F.col("own.documents").alias("documents")
    )
    counts = own.groupBy("pair").agg(F.sum("documents").alias("count"))
    # A token has no more partners than the other vocabulary has tokens.
    partners = Window.partitionBy(F.shiftright("pair", _B_BITS))
    counts = counts.withColumn("best", (F.col("count") == F.max("count").over(partners)).cast("long"))
    known = own.select("block", "pair").join(counts, "pair").withColumnRenamed("block", "owner")
    schema = ", ".join(["doc_id bigint", *(f"{name} bigint" for name in _MEASURES), "groups_sha256 string"])
    return blocks.groupBy("block").cogroup(known.groupBy("owner")).applyInArrow(_scored, schema)


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alignment of every document of the corpus."""
    return align_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
