import corpus_pipeline


def test_stages_on_the_corpus(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    documents = spark.read.parquet(f"{root}/documents.parquet")
    result = corpus_pipeline.run(spark, root)
    assert result.columns == [*documents.columns, "ids"]
    rows = result.collect()
    assert 0 < len(rows) < documents.count()
    assert len({row.doc_id for row in rows}) == len(rows)
    assert all("@mail" not in row.text and row.n_chars == len(row.text) and row.ids for row in rows)


def test_documents_that_overlap_by_four_fifths(spark):
    """Invented texts of 104 words; other last words leave 90 or 85 of their 100 shingles in common."""
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words[: 104 - n] + [f"x{n}{i}" for i in range(n)]) for n in (0, 10, 15)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents.where("doc_id != 2"), "")
    assert [row.doc_id for row in kept.collect()] == [0]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents.where("doc_id != 1"), "")
    assert sorted(row.doc_id for row in kept.collect()) == [0, 2]


def test_odd_documents(spark, data_dir, odd_documents):
    docs = odd_documents
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_dir}/sf0.001")
        assert docs.columns[: len(odd_documents.columns)] == odd_documents.columns or name == "personal data"
        docs.count()
        assert stage(spark, docs.drop("ids").limit(0), f"{data_dir}/sf0.001").count() == 0
