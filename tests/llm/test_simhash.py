import random
import re

import numpy as np
import pytest
import xxhash

from dossier.llm import simhash


def expected_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def expected_groups(fingerprints):
    """Compare every pair of fingerprints and follow the links."""
    group = {key: key for key in fingerprints}

    def root(key):
        while group[key] != key:
            key = group[key]
        return key

    keys = sorted(fingerprints)
    words = np.array([fingerprints[key] for key in keys], np.uint64)
    for i, key in enumerate(keys):
        for j in np.flatnonzero(np.bitwise_count(words[:i] ^ words[i]) <= 3):
            low, high = sorted((root(key), root(keys[j])))
            group[high] = low
    return {key: (f"{fingerprints[key]:016x}", root(key)) for key in fingerprints}


def found_groups(documents, **options):
    return {row.doc_id: (row.fingerprint, row.component_id) for row in simhash.group(documents, **options).collect()}


def expected_of(documents):
    return expected_groups({row.doc_id: expected_fingerprint(row.text) for row in documents.collect()})


def test_corpus_groups_equal_all_pairs(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    assert found_groups(documents) == expected_of(documents)


def test_odd_texts(spark, odd_documents):
    assert found_groups(odd_documents) == expected_of(odd_documents)
    assert found_groups(odd_documents.limit(0)) == {}


def test_long_texts_are_cut_between_words(monkeypatch):
    text = " ".join(f"Word{i % 977}é" for i in range(5000))
    monkeypatch.setattr(simhash, "PIECE_BYTES", 100)
    assert simhash.fingerprint(text.encode()) == expected_fingerprint(text)
    assert simhash.fingerprint(b"a" * 500 + b" b") == expected_fingerprint("a" * 500 + " b")


def test_near_words_share_an_anchor():
    choose = np.random.default_rng(3)
    words = choose.integers(0, 1 << 64, 300, np.uint64)
    others = words.copy()
    for row in range(len(words)):
        for bit in choose.choice(64, row % 4, replace=False):
            others[row] ^= np.uint64(1 << int(bit))
    code = simhash.parts()
    near = [set(zip(*(column.tolist() for column in simhash.anchors(side, code)))) for side in (words, others)]
    assert {row for row, _ in near[0] & near[1]} == set(range(len(words)))


@pytest.mark.parametrize("block_rows", [5, 8192])
def test_dense_families_in_blocks(spark, block_rows):
    """Invented fingerprints around few centres, so that anchors hold more than one block."""
    choose = random.Random(block_rows)
    words = set()
    for _ in range(4):
        centre = choose.getrandbits(64)
        for _ in range(120):
            word = centre
            for bit in choose.sample(range(64), choose.randrange(7)):
                word ^= 1 << bit
            words.add(word)
    signed = [word - (1 << 64) if word >> 63 else word for word in words]
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        links = simhash._links(spark.createDataFrame([(word,) for word in signed], "fingerprint long"), block_rows).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    expected = {key: component for key, (_, component) in expected_groups({w: w % (1 << 64) for w in signed}).items()}
    group = {word: word for word in signed}
    for _ in range(len(signed)):
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
        if not changed:
            break
    assert group == expected
