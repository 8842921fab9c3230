import numpy as np

from dossier.llm import quality_model


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scored = quality_model.document_scores(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    assert scored.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    good = [row.score for row in rows if row.quality == 1]
    bad = [row.score for row in rows if row.quality == 0]
    ranked = np.mean([[(g > b) + 0.5 * (g == b) for b in bad] for g in good])
    assert ranked > 0.95
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.9
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows)


def test_attention_finds_the_deciding_passage():
    """Bags are bad when one of their passages is; only the bag carries the label."""
    random = np.random.default_rng(3)
    bags, labels = [], []
    for i in range(300):
        bag = random.normal(0, 0.1, (random.integers(1, 9), quality_model.FEATURES)).astype(np.float32)
        if i % 2:
            bag[random.integers(len(bag)), 5:9] += 2
        bags.append(bag)
        labels.append(1 - i % 2)
    labels = np.array(labels, np.float32)
    model = quality_model.train(bags[:200], labels[:200])
    first = np.concatenate(([0], np.cumsum([len(bag) for bag in bags[200:]])))
    score = quality_model._forward(model, np.concatenate(bags[200:]), first)[-1]
    assert np.mean((score > 0.5) == labels[200:]) > 0.95


def test_odd_texts_and_missing_labels(spark, odd_documents):
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    model = quality_model.fit(odd_documents, none)
    rows = quality_model.score(odd_documents, model, "doc_id").collect()
    assert len(rows) == odd_documents.count()
    assert {row.score for row in rows} == {0.5}
    assert quality_model.score(odd_documents.limit(0), model, "doc_id").collect() == []
