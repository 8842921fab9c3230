import re
from collections import Counter

from dossier.llm import quality_rules


def expected_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    filled = [line for line in lines if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(filled) - len(set(filled)),
        len(covered),
    )


def test_measures_equal_a_plain_count(spark, odd_documents):
    texts = {row.doc_id: row.text for row in odd_documents.collect()}
    for row in quality_rules.judge(odd_documents).collect():
        found = tuple(row[name] for name in quality_rules.MEASURES)
        assert found == expected_measures(texts[row.doc_id]), texts[row.doc_id]
        failed = row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        assert row.base_failed == failed
        assert not (failed and row.kept)


def test_measures_of_the_corpus(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    texts = {row.doc_id: row.text for row in documents.collect()}
    rows = quality_rules.document_verdicts(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row[name] for name in quality_rules.MEASURES) == expected_measures(texts[row.doc_id])


def test_a_soft_slip_is_forgiven_only_on_a_clean_host(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    noisy = " ".join(f"word{i}***" for i in range(80))
    rows = [(i, clean, "good.example") for i in range(2000)] + [(5000, noisy, "good.example")]
    rows += [(6000 + i, noisy if i % 2 else clean, "bad.example") for i in range(200)]
    verdicts = {
        row.doc_id: row.kept
        for row in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    }
    assert verdicts[5000]
    assert not verdicts[6001]
    assert verdicts[6000] and all(verdicts[i] for i in range(2000))


def test_hosts_of_the_corpus_change_verdicts(spark, data_dir):
    rows = quality_rules.document_verdicts(spark, f"{data_dir}/sf0.01").where("soft_failed AND NOT base_failed").collect()
    assert {row.kept for row in rows} == {True, False}
    assert all(row.kept == (row.host_rate <= row.host_limit) for row in rows)


def test_empty_table(spark, odd_documents):
    assert quality_rules.judge(odd_documents.limit(0)).collect() == []
