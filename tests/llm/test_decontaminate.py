from dossier.llm import decontaminate

# Invented benchmark questions.
ITEMS = [
    (1, "Every morning the farmer sells 12 boxes of apples to Maria for 30 euros and keeps 12 boxes for the market near the old mill."),
    (2, "Which planet is closest to the sun?"),
    (3, None),
    (4, ""),
    (2, "Which planet is closest to the sun?"),
]
AROUND = "some words before it that mean nothing much. {} And then other words follow after it."


def found(spark, documents, items=ITEMS):
    documents = spark.createDataFrame([(i, text, "x") for i, text in documents], "doc_id long, text string, window string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    return {(row.doc_id, row.item_id): row.changed for row in decontaminate.find(documents, benchmark).collect()}


def test_copies_and_changed_values(spark):
    question = ITEMS[0][1]
    documents = [
        (1, AROUND.format(question)),
        (2, AROUND.format(question.replace("12", "75").replace("Maria", "Peter").replace("30", "8"))),
        (3, AROUND.format(question.replace("12 boxes of", "75 boxes of").replace("keeps 12", "keeps 99"))),
        (4, "Every morning the farmer sells boxes. Nothing else is the same here at all."),
        (5, "WHICH planet is closest to the sun"),
        (6, None), (7, ""), (1, AROUND.format(question)),
    ]
    assert found(spark, documents) == {(1, 1): False, (2, 1): True, (5, 2): False}
    assert found(spark, []) == {} and found(spark, documents, []) == {}


def test_names_that_begin_sentences(spark):
    question = "Tom has 5 apples. Tom gives 2 to Anna. How many apples does Tom have?"
    documents = [
        (1, AROUND.format(question.replace("Tom", "Peter"))),
        (2, AROUND.format(question.replace("Tom has", "Peter has"))),
        (3, AROUND.format(question.lower())),
        (4, AROUND.format(question.upper())),
    ]
    assert found(spark, documents, [(1, question)]) == {(1, 1): True, (3, 1): False, (4, 1): False}


def test_short_questions_in_longer_texts(spark):
    items = [(1, "Which planet is closest to the sun?"), (2, "Who wrote Hamlet?"), (3, "In which town was Goethe born?"), (4, "What is 7 + 2?")]
    documents = [
        (1, "Exercise 3\nWhich planet is closest to the sun?"),
        (2, "Some heading\nWhich planet is closest to the sun? Nobody in the class knew it."),
        (3, "The teacher asked them: who wrote Hamlet? Nobody in the class knew it."),
        (4, "Exercise 3\nIn which town was Schiller born?"),
        (5, "Nobody in the class knew who wrote it."),
        (6, "They were asked what is 7 + 2? and knew it."),
        (7, "What is 9 + 3?"),
    ]
    assert found(spark, documents, items) == {
        (1, 1): False, (2, 1): False, (3, 2): False, (4, 3): True, (6, 4): False, (7, 4): True,
    }


def test_items_that_say_little_count_as_whole_lines(spark):
    items = [(1, "Paris"), (2, "2 4 8 16 32"), (3, "Anna Karenina"), (4, "1 2 3")]
    documents = [
        (1, "They went to Paris and stayed there for a week."),
        (2, "The shops sold 3 9 12 40 51 of them on those days, or 2 4 8 16 32 elsewhere."),
        (3, "Capital of France:\nparis.\nNext question"),
        (4, "2, 4, 8, 16, 32"),
        (5, "Read Anna Karenina before 1 2 3 go."),
        (6, None),
    ]
    assert found(spark, documents, items) == {(3, 1): False, (4, 2): False}


def test_large_benchmarks_are_joined_by_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "MAX_COPIED_WINDOWS", 0)
    test_copies_and_changed_values(spark)


def test_corpus_passages(spark, data_dir):
    """Documents that hold all of an item word for word are found; those without a run of it are not."""
    root = f"{data_dir}/sf0.01"
    items = {row.item_id: row.text for row in spark.read.parquet(f"{root}/benchmark.parquet").collect()}
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{root}/documents.parquet").collect()}
    pairs = {(row.doc_id, row.item_id) for row in decontaminate.contaminated_documents(spark, root).collect()}
    assert {(d, i) for d, text in texts.items() for i, item in items.items() if item in text} <= pairs
    for doc, item in pairs:
        words = items[item].lower().split()
        text = " ".join(texts[doc].lower().split())
        assert any(" ".join(words[i : i + 5]) in text for i in range(len(words) - 4))
