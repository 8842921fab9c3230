import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from dossier.llm import token_alignment


def expected_alignments(texts):
    """Encode whole texts and compare every token with every other that may overlap it."""
    tokenizers = token_alignment.Tokenizers(os.environ["TOKENIZER_DIR"])
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.BYTE_TOKENIZER))
    whole.encode_special_tokens = True
    aligned, documents = [], Counter()
    for key, text in texts:
        text = text or ""
        a = whole.encode(" " + text, add_special_tokens=False).ids if text else []
        b = tokenizers.b.encode(text) if text else []
        sides = [[tokenizers.a_bytes[i] for i in a], [tokenizers.b_bytes[i] for i in b]]
        if any(b"".join(side) != (" " + text).encode() for side in sides):
            a, b, sides = [], [], [[], []]
        ends = [np.cumsum([len(token) for token in side]).astype(int).tolist() for side in sides]
        links, first = [], 0
        for i, end in enumerate(ends[0]):
            start = end - len(sides[0][i])
            while first < len(b) and ends[1][first] <= start:
                first += 1
            j = first
            while j < len(b) and ends[1][j] - len(sides[1][j]) < end:
                links.append((a[i], b[j]))
                j += 1
        groups, a_first, b_first = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            a_last, b_last = ends[0].index(end, a_first) + 1, ends[1].index(end, b_first) + 1
            groups.append(f"{','.join(map(str, a[a_first:a_last]))}|{','.join(map(str, b[b_first:b_last]))}")
            a_first, b_first = a_last, b_last
        documents.update(set(links))
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        aligned.append((key, len(a), len(b), len(groups), links, digest))
    highest = defaultdict(int)
    for (a, _), count in documents.items():
        highest[a] = max(highest[a], count)
    return sorted(
        (key, n_a, n_b, n_groups, len(links), sum(documents[link] == highest[link[0]] for link in links),
         sum(documents[link] for link in links), digest)
        for key, n_a, n_b, n_groups, links, digest in aligned
    )


def compared(documents):
    found = sorted(tuple(row) for row in token_alignment.align_documents(documents).collect())
    assert found == expected_alignments([(row.doc_id, row.text) for row in documents.collect()])


def test_corpus_equals_whole_texts(spark, data_dir, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 200_000)
    compared(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"))


def test_odd_texts(spark, odd_documents):
    """Invented texts with special tokens, white space of all kinds and characters that do not come back."""
    more = [
        "a <|endoftext|> b", "<s> x </s>", "two  spaces   three ", " first", "tab\t x\n\n y   z", "it's we'll  's",
        "under▁score", "café café", "　 wide   x", "12 345 6,7", "\x1c a \x85 b", "a​ b",
    ]
    extra = spark.createDataFrame([(100 + i, text) for i, text in enumerate(more)], "doc_id long, text string")
    compared(odd_documents.select("doc_id", "text").union(extra))
    assert token_alignment.align_documents(odd_documents.limit(0)).collect() == []


@pytest.mark.parametrize("piece_ends", [1, 2, 7, 1000])
def test_pieces_of_the_merge(piece_ends):
    choose = np.random.default_rng(piece_ends)
    for size in (1, 2, 30, 400):
        a, b = (np.unique(np.append(choose.integers(1, size + 1, size), size + 1)) for _ in range(2))
        found = token_alignment.align(a, b, piece_ends)
        ends = np.union1d(a, b)
        assert found[0].tolist() == np.searchsorted(a, ends).tolist()
        assert found[1].tolist() == np.searchsorted(b, ends).tolist()
        assert found[2].tolist() == [end in a and end in b for end in ends]


def test_each_stored_block_is_read_on_its_own(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 10)
    monkeypatch.setattr(token_alignment, "scratch_path", lambda *_: f"{scratch}/aligned")
    rows = spark.createDataFrame([(i, f"words of text {i}") for i in range(40)], "doc_id long, text string")
    assert token_alignment.align_documents(rows.coalesce(1)).count() == 40
    (file,) = (name for name in os.listdir(f"{scratch}/aligned") if name.endswith(".parquet"))
    stored = pq.ParquetFile(f"{scratch}/aligned/{file}").metadata
    assert stored.num_row_groups == stored.num_rows == 40
