import os
import tracemalloc

import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from dossier.llm import pieces
from dossier.llm.bytetext import slices


def test_ids_equal_the_model_and_decode_to_the_text(spark, data_dir, odd_documents):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    corpus = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    made_up = spark.createDataFrame(
        [(1, "  two  spaces   and    more "), (2, "    "), (3, "aaaa abab ababab hello world"), (4, "def f(x):\n    return x\n\t漢𝒳 é")],
        "doc_id long, text string",
    )
    for documents in (corpus, odd_documents, made_up):
        encoded = pieces.encode(documents)
        assert encoded.columns == [*documents.columns, "ids"]
        rows = pieces.decode(encoded).collect()
        assert len(rows) == documents.count()
        for row in rows:
            assert row.ids == model.encode(row.text or ""), (row.text or "")[:200]
            assert row.decoded == (row.text or "")
    assert pieces.encode(odd_documents.limit(0)).collect() == []


def test_every_text_comes_back(spark, odd_documents):
    """Also one with the sign that stands for a space in pieces; columns named like helpers stay."""
    texts = odd_documents.select("doc_id", "text").union(spark.createDataFrame([(99, "a\u2581b")], "doc_id long, text string"))
    found = pieces.encode(texts.withColumn("_bytes", F.lit(1)), exact="exact").collect()
    assert len(found) == texts.count() and all(row.exact for row in found)
    assert {row["_bytes"] for row in found} == {1}


def test_a_large_batch_takes_little_memory():
    """Made-up words, four megabytes of them in one batch: only a small part is worked on at once."""
    texts = pa.array([" ".join(f"word{i * j % 5000}" for j in range(1000)).encode() for i in range(1, 500)])
    encoder = pieces.Encoder(pieces.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)))
    tracemalloc.start()
    try:
        assert sum(len(encoder.rows(part)) for part in slices(texts)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()
