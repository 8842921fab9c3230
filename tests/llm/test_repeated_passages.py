import random

import numpy as np
import pytest

from dossier.llm import repeated_passages
from dossier.llm.suffix_array import suffix_array


def expected(texts):
    """Look every string of 100 bytes up among all earlier ones."""
    seen, result = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(data)))
        result[key] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return result


def found(documents):
    rows = repeated_passages.remove_repeats(documents).collect()
    return {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) for row in rows}


@pytest.mark.parametrize("letters", [1, 2, 3, 200])
def test_suffix_array_equals_sorting(letters):
    draw = np.random.default_rng(letters)
    for size in (0, 1, 2, 3, 50, 400):
        text = draw.integers(0, letters, size).astype(np.uint8)
        data = text.tobytes()
        assert suffix_array(text, 400).tolist() == sorted(range(size), key=lambda i: data[i:])


def test_passages_shared_at_odd_places(spark):
    """Invented texts cut from a few passages, with repeats inside one text and periodic stretches."""
    draw = random.Random(2)
    passages = ["".join(draw.choice("abcdé ") for _ in range(draw.randrange(60, 400))) for _ in range(8)] + ["xy" * 150, "z" * 130]
    texts = {}
    for i in range(80):
        picked = [draw.choice(passages) for _ in range(draw.randrange(4))]
        pieces = [p[draw.randrange(len(p) // 2) :][: draw.randrange(20, 400)] for p in picked]
        texts[i * 13 % 997] = "-".join(pieces + [str(draw.random())])
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert found(documents) == expected(texts)


def test_corpus_and_odd_texts(spark, data_dir, odd_documents):
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    assert found(documents) == expected({row.doc_id: row.text for row in documents.collect()})
    assert found(odd_documents) == expected({row.doc_id: row.text for row in odd_documents.collect()})
    assert found(odd_documents.limit(0)) == {}
