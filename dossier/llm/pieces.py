"""Encode texts with the pieces of a SentencePiece model, and decode them again.

Every distinct word becomes a lattice: its substrings are looked up in the table of pieces, and each
piece found is an edge from its start to its end. A fold from left to right keeps, for each place in
a word, the last piece of the encoding up to there. The model merges pieces by rank, so a piece may
follow another only if no merge across their border would come before the merges inside them; this
leaves exactly one edge for each place. The result equals the model's own encoding.

Encoding needs no shuffle: words repeat so often that each task encodes its own distinct ones.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dossier.llm.bytetext import Texts, slices

MODEL = "piece_bpe_32k.model"
SPACE = 32
# A task starts its list of encoded words anew beyond this number, which bounds its memory.
KNOWN_WORDS = 500_000
LATTICE_WORDS = 16_000
DECODED_ROWS = 256
_BITS = np.uint64((1 << 20) - 1)


class Lookup:
    """Numbers for 64-bit keys, -1 for others. Keys that share a slot of the table form a chain."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys & _BITS, kind="stable")
        self.keys, self.values = keys[order], values[order]
        slots = (self.keys & _BITS).astype(np.int64)
        self.more = np.append(slots[1:] == slots[:-1], False)
        self.table = np.full(int(_BITS) + 1, -1, np.int32)
        self.table[slots[::-1]] = np.arange(len(keys), dtype=np.int32)[::-1]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int32)
        at = self.table[keys & _BITS]
        going = np.flatnonzero(at >= 0)
        at = at[going]
        while len(going):
            hit = self.keys[at] == keys[going]
            found[going[hit]] = self.values[at[hit]]
            on = ~hit & self.more[at]
            going, at = going[on], at[on] + 1
        return found


def _pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    key = ((a.astype(np.uint64) << np.uint64(32)) | b.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return key ^ (key >> np.uint64(32))


def merge(symbols: list[str], rank: dict[str, float]) -> tuple[list[str], tuple[str, str] | None]:
    """Merge neighbours, lowest rank and then leftmost first; also return the last pair merged."""
    last = None
    while len(symbols) > 1:
        best = min(range(len(symbols) - 1), key=lambda i: rank.get(symbols[i] + symbols[i + 1], np.inf))
        if symbols[best] + symbols[best + 1] not in rank:
            break
        last = (symbols[best], symbols[best + 1])
        symbols[best : best + 2] = ["".join(last)]
    return symbols, last


class Pieces:
    """The pieces of a model, how each came about, and which neighbours merge."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = model.vocab_size()
        names = [model.id_to_piece(i) for i in range(count)]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        special = {i for i in range(count) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        self.ids = {name.replace("▁", " "): i for i, name in enumerate(names) if i not in special}
        self.rank_of = {text: -model.get_score(i) for text, i in self.ids.items()}
        self.texts = [b""] * count
        for text, i in self.ids.items():
            self.texts[i] = text.encode()
        for b, i in enumerate(self.byte_ids):
            self.texts[i] = bytes([b])
        # One more entry stands for a character without a piece.
        self.unknown = count
        self.rank = np.full(count + 1, -1.0)
        self.left = np.full(count + 1, -1, np.int32)
        self.right = np.full(count + 1, -1, np.int32)
        pairs, merged = [], []
        for text, i in self.ids.items():
            if len(text) == 1:
                continue
            parts, last = merge(list(text), self.rank_of)
            self.rank[i] = self.rank_of[text]
            if len(parts) == 1 and last and all(part in self.ids for part in last):
                self.left[i], self.right[i] = self.ids[last[0]], self.ids[last[1]]
            for cut in range(1, len(text)):
                if text[:cut] in self.ids and text[cut:] in self.ids:
                    pairs.append((self.ids[text[:cut]], self.ids[text[cut:]]))
                    merged.append(i)
        a, b = np.array(pairs).T
        self.merged = Lookup(_pair_key(a, b), np.array(merged, np.int32))
        encoded = [text.encode() for text in self.ids]
        sizes = np.array([len(text) for text in encoded])
        ends = np.cumsum(sizes)
        table = Texts(0, np.frombuffer(b"".join(encoded), np.uint8), np.array([0, ends[-1]]))
        self.longest = int(sizes.max())
        self.by_hash = Lookup(table.hashes(ends - sizes, ends), np.array(list(self.ids.values()), np.int32))

    def may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether piece `b` can stand right after piece `a` in an encoding."""
        fine = np.ones(len(a), bool)
        going = np.flatnonzero((a != self.unknown) & (b != self.unknown))
        a, b = a[going], b[going]
        until_a, until_b = np.full(len(a), np.inf), np.full(len(a), np.inf)
        while len(going):
            across = self.merged(_pair_key(a, b))
            rank = np.where(across >= 0, self.rank[across], np.inf)
            crossed = (rank < until_a) & (rank <= until_b) & (across >= 0)
            fine[going[crossed]] = False
            # Undo the latest merge at the border, the right one first if both are the same.
            undo_b = self.rank[b] >= self.rank[a]
            more = ~crossed & np.where(undo_b, self.left[b] >= 0, self.right[a] >= 0)
            going, a, b, undo_b, until_a, until_b = (x[more] for x in (going, a, b, undo_b, until_a, until_b))
            until_a, until_b = np.where(undo_b, until_a, self.rank[a]), np.where(undo_b, self.rank[b], until_b)
            a, b = np.where(undo_b, a, self.right[a]), np.where(undo_b, self.left[b], b)
        return fine


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def _encode_words(pieces: Pieces, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all given words one after the other, and how many each has."""
    data = texts.data
    places = _ranges(starts, ends - starts)
    word_start, word_end = np.repeat(starts, ends - starts), np.repeat(ends, ends - starts)
    begins = (data[places] & 0xC0) != 0x80
    places, word_start, word_end = places[begins], word_start[begins], word_end[begins]
    edges = []
    width = np.select([data[places] < 0x80, data[places] < 0xE0, data[places] < 0xF0], [1, 2, 3], 4)
    alone = np.zeros(len(places), bool)
    for size in range(1, pieces.longest + 1):
        fits = np.flatnonzero(places + size <= word_end)
        piece = pieces.by_hash(texts.hashes(places[fits], places[fits] + size))
        fits, piece = fits[piece >= 0], piece[piece >= 0]
        alone[fits[width[fits] == size]] = True
        edges.append((fits, np.full(len(fits), size), piece))
    lost = np.flatnonzero(~alone)
    edges.append((lost, np.minimum(width[lost], word_end[lost] - places[lost]), np.full(len(lost), pieces.unknown, np.int32)))
    at, size, piece = (np.concatenate(column) for column in zip(*edges))

    begin = places[at]
    end = begin + size
    reach = end - word_start[at]
    order = np.argsort(reach, kind="stable")
    last = np.full(len(data) + 1, -1, np.int32)
    length = np.zeros(len(data) + 1, np.int32)
    first = begin == word_start[at]
    for group in np.split(order, np.flatnonzero(np.diff(reach[order])) + 1):
        known = group[first[group] | (last[begin[group]] >= 0)]
        inner = known[~first[known]]
        good = np.concatenate((known[first[known]], inner[pieces.may_follow(last[begin[inner]], piece[inner])]))
        last[end[good]], length[end[good]] = piece[good], size[good]

    taken = np.zeros(len(data) + 1, bool)
    here, stop = ends.copy(), starts
    while len(here):
        taken[here] = True
        here = here - np.maximum(length[here], 1)
        more = here > stop
        here, stop = here[more], stop[more]
    token_end = np.flatnonzero(taken)
    ids, lost = last[token_end], last[token_end] == pieces.unknown
    counts = np.where(lost, length[token_end], 1)
    flat = np.repeat(ids, counts)
    as_bytes = np.repeat(lost, counts)
    flat[as_bytes] = pieces.byte_ids[data[_ranges(token_end[lost] - length[token_end[lost]], length[token_end[lost]])]]
    total = np.concatenate(([0], np.cumsum(counts)))
    bounds = np.searchsorted(token_end, np.stack((starts, ends)), side="right")
    return flat, total[bounds[1]] - total[bounds[0]]


class Encoder:
    """Encodes the texts of a task. Words keep their ids from one slice of texts to the next."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self._forget()

    def _forget(self) -> None:
        # Words by hash, in order; word i has the ids from first[i] on, counts[i] of them.
        self.hashes = np.zeros(0, np.uint64)
        self.first, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, texts: Texts, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new words, given in the order of their places in the texts."""
        pieces, data = self.pieces, texts.data
        # Lattices take many times the room of their words, so only some are built at once.
        parts = [slice(at, at + LATTICE_WORDS) for at in range(0, len(starts), LATTICE_WORDS)]
        ids, counts = (np.concatenate(c) for c in zip(*(_encode_words(pieces, texts, starts[part], ends[part]) for part in parts)))
        first = np.cumsum(counts) - counts
        # Pieces of several spaces share one rank, which the lattice cannot order: merge these as they are.
        runs = np.flatnonzero((data[starts] == SPACE) & (ends - starts > 1) & (data[np.minimum(starts + 1, len(data) - 1)] == SPACE))
        extra, size = [ids], len(ids)
        for i in runs:
            symbols, _ = merge(list(data[starts[i] : ends[i]].tobytes().decode("utf-8", "replace")), pieces.rank_of)
            merged = [j for s in symbols for j in ([pieces.ids[s]] if s in pieces.ids else pieces.byte_ids[list(s.encode())])]
            first[i], counts[i] = size, len(merged)
            extra.append(np.array(merged, np.int32))
            size += len(merged)
        hashes = np.concatenate((self.hashes, hashes))
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.first = np.concatenate((self.first, first + len(self.ids)))[order]
        self.counts = np.concatenate((self.counts, counts))[order]
        self.ids = np.concatenate((self.ids, *extra))

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word stands among the known ones, and whether it does."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def rows(self, texts: Texts) -> pa.ListArray:
        """The ids of each row of the slice."""
        filled = np.diff(texts.offsets) > 0
        data = np.insert(texts.data, texts.offsets[:-1][filled], SPACE)
        offsets = texts.offsets + np.concatenate(([0], np.cumsum(filled)))
        if not len(data):
            return pa.array([[]] * texts.rows, pa.list_(pa.int32()))
        own = Texts(texts.first, data, offsets)
        # A word is a run of spaces with what follows it; no piece has a space after another character.
        space = data == SPACE
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[offsets[:-1][filled]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        words, sample, word = np.unique(own.long_hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_WORDS:
            self._forget()
        new = np.flatnonzero(~self._find(words)[1])
        if len(new):
            new = new[np.argsort(sample[new])]
            self._learn(own, words[new], starts[sample[new]], ends[sample[new]])
        at = self._find(words)[0][word]
        values = self.ids[_ranges(self.first[at], self.counts[at])]
        total = np.concatenate(([0], np.cumsum(self.counts[at])))
        bounds = total[np.searchsorted(starts, offsets)]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))


def _model_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def _texts_of(ids: pa.ListArray, table: pa.Array) -> pa.Array:
    """The bytes of each list of ids, with the space before the first word; null lists are empty."""
    bounds = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(False))))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), table.take(ids.flatten())), pa.scalar(b"", table.type))


def encode(documents: DataFrame, model_path: str | None = None, keep: list[str] | None = None, exact: str | None = None) -> DataFrame:
    """The same rows with their texts' piece ids in a new column `ids`.

    The model file is read on the driver, by default from the folder that TOKENIZER_DIR names, and
    its table of pieces, whose size the model fixes, goes to every task. Null and empty texts have
    no ids. Texts are encoded whole, in slices of half a megabyte but at least one text each. With
    `keep`, only the columns named there are returned beside the ids. With `exact`, a column of that
    name tells whether the ids decode to the text; the sign that stands for a space in pieces is encoded
    byte by byte, so that it comes back too. Columns with the names of new ones are replaced.
    """
    pieces = Pieces(_model_path(model_path))
    added = ["ids", *([exact] if exact else [])]
    others = [name for name in (documents.columns if keep is None else keep) if name not in added]
    rows = documents.select(*others, *([] if "text" in others else ["text"]))
    place = rows.columns.index("text")
    schema = rows.select(*others).schema.add("ids", T.ArrayType(T.IntegerType()))
    if exact:
        schema = schema.add(exact, T.BooleanType())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = Encoder(pieces), pa.array(pieces.texts, pa.large_binary())
        nothing = pa.scalar(b"", table.type)
        for batch in batches:
            for texts in slices(batch.column(place)):
                part = batch.slice(texts.first, texts.rows)
                ids = encoder.rows(texts)
                columns = [*part.columns[: len(others)], ids]
                if exact:
                    text = pc.fill_null(part.column(place).cast(table.type), nothing)
                    written = pc.if_else(pc.equal(text, nothing), text, pc.binary_join_element_wise(pa.scalar(b" ", table.type), text, nothing))
                    columns.append(pc.equal(_texts_of(ids, table), written))
                yield pa.RecordBatch.from_arrays(columns, names=[*others, *added])

    return rows.mapInArrow(apply, schema)


def decode(encoded: DataFrame, model_path: str | None = None, output: str = "decoded") -> DataFrame:
    """The same rows with the text of their `ids` in a new column; null ids give an empty text."""
    table = pa.array(Pieces(_model_path(model_path)).texts, pa.large_binary())
    others = [name for name in encoded.columns if name != output]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(first, DECODED_ROWS)
                ids = part.column(part.schema.get_field_index("ids"))
                decoded = _texts_of(ids, table).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=[*others, output])

    decoded = encoded.select(*others).mapInArrow(apply, encoded.select(*others).schema.add(output, T.BinaryType()))
    # The first space is not part of the text.
    return decoded.withColumn(output, F.substr(output, F.lit(2)).cast("string"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document of the corpus, and whether they decode to its text."""
    encoded = encode(spark.read.parquet(f"{data_dir}/documents.parquet"), keep=["doc_id"], exact="exact")
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_pieces"), "exact")
