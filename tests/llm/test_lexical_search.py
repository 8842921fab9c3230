import math
import re
from collections import Counter

import pytest

from dossier.llm import lexical_search


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def expected_results(documents, queries, results=50):
    """Score every document for every query."""
    counts = [(key, Counter(terms(text))) for key, text in documents]
    counts = [(key, found) for key, found in counts if found]
    n_docs, length = len(counts), sum(found.total() for _, found in counts)
    held = Counter(term for _, found in counts for term in found)
    expected = []
    for query, text in queries:
        scores = []
        for key, found in counts:
            m = 50 + 50 * found.total() * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1))) * (10**9 * found[term] // (1000 * found[term] + 20 * m))
                for term in set(terms(text)) if found[term]
            )
            if score > 0:
                scores.append((-score, key))
        expected += [(query, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:results], 1)]
    return sorted(expected)


def table(df, key):
    return [(row[key], row["text"]) for row in df.collect()]


@pytest.mark.parametrize("block_queries, held", [(2000, 4_000_000), (15, 4_000_000), (2000, 3000)])
def test_corpus_results_equal_scoring_all(spark, data_dir, monkeypatch, block_queries, held):
    monkeypatch.setattr(lexical_search, "HELD_POSTINGS", held)
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/sf0.01/benchmark.parquet")
    found = sorted(tuple(row) for row in lexical_search.search(documents, benchmark, block_queries=block_queries).collect())
    assert found == expected_results(table(documents, "doc_id"), table(benchmark, "item_id"))


def test_odd_texts_and_ties(spark, odd_documents):
    queries = spark.createDataFrame(
        [("a", "one TWO x"), ("b", None), ("c", "??"), ("d", "É 漢字 line LA la"), ("a", "three"), (None, "one")], "item_id string, text string"
    )
    found = sorted(tuple(row) for row in lexical_search.search(odd_documents, queries, results=2).collect())
    kept = [query for query in table(queries, "item_id") if query[0]]
    assert found == expected_results(table(odd_documents, "doc_id"), kept, results=2)
    assert lexical_search.search(odd_documents.limit(0), queries).collect() == []
    assert lexical_search.search(odd_documents, queries.limit(0)).collect() == []
