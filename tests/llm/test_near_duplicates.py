import random
import re

from dossier.llm import near_duplicates, pieces, quality_rules
from dossier.llm.components import connected_components


def expected_groups(texts):
    """Compare every pair of sets and follow the links."""
    sets = {}
    for key, text in texts.items():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {key: key for key in texts}

    def root(key):
        while group[key] != key:
            key = group[key]
        return key

    by_shingle = {}
    for key, shingles in sets.items():
        for shingle in shingles:
            by_shingle.setdefault(shingle, []).append(key)
    for key, shingles in sets.items():
        for other in {k for shingle in shingles for k in by_shingle[shingle] if k < key}:
            both = len(shingles & sets[other])
            if 100 * both >= 85 * len(shingles | sets[other]):
                low, high = sorted((root(key), root(other)))
                group[high] = low
    return {key: (len(sets[key]), root(key), root(key) == key) for key in texts}


def found_groups(documents):
    return {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in near_duplicates.group(documents).collect()}


def test_corpus_groups_equal_all_pairs(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    texts = {row.doc_id: row.text for row in documents.collect()}
    assert found_groups(documents) == expected_groups(texts)


def test_chains_of_ever_more_edits(spark):
    """Invented families in which far relatives are linked only through others."""
    choose = random.Random(5)
    texts = {}
    for family in range(6):
        words = [f"w{choose.randrange(10**6)}" for _ in range(150)]
        for _ in range(60):
            texts[len(texts) * 7 % 3001] = " ".join(words)
            words[choose.randrange(150)] = f"w{choose.randrange(10**6)}"
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert found_groups(documents) == expected_groups(texts)


def test_small_blocks_meet(spark, monkeypatch):
    """Invented copies of one text with edits of their own, dealt into many blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 700)
    choose = random.Random(8)
    words = [f"w{i}" for i in range(200)]
    texts = {}
    for key in range(150):
        edited = list(words)
        for place in choose.sample(range(200), choose.randrange(1, 5)):
            edited[place] = f"x{choose.randrange(5)}"
        texts[key] = " ".join(edited)
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert found_groups(documents) == expected_groups(texts)


def colliding_words():
    """Two different words of 2,048 letters, made so that hashes modulo 2^64 agree for any odd base."""
    signs = [bin(i).count("1") % 2 for i in range(2048)]
    return tuple("".join("ab"[sign ^ turned] for sign in signs) for turned in (0, 1))


def test_words_that_defeat_simple_hashes(spark):
    texts = dict(enumerate(colliding_words()))
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert found_groups(documents) == expected_groups(texts)
    lines = spark.createDataFrame([(0, "\n".join(texts.values()))], "doc_id long, text string")
    assert quality_rules.measure(lines, "doc_id").first()["n_dup_lines"] == 0
    both = spark.createDataFrame([(0, " ".join(texts.values()))], "doc_id long, text string")
    assert pieces.decode(pieces.encode(both)).first()["decoded"] == " ".join(texts.values())


def test_odd_texts(spark, odd_documents):
    texts = {row.doc_id: row.text for row in odd_documents.collect()}
    assert found_groups(odd_documents) == expected_groups(texts)
    assert found_groups(odd_documents.limit(0)) == {}


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)] + [(5, 5), (260, 261), (259, 260)]
    links = spark.createDataFrame(path + star, "a long, b long")
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, 7: 7, **{i: 7 for i in range(200, 262)}}
