"""A text quality classifier that learns from labels of whole documents which passages matter.

A text is cut into passages. Each passage is encoded, gated attention weighs the passages of a
document against each other, and the weighted sum of their encodings gives the score. Only
documents carry labels; the attention learns from those alone which passages decide.

The model is fitted on a bounded sample of labelled documents, at most `MAX_TRAINING_DOCUMENTS`,
whose passage features fit the driver. Scoring runs on all whole texts in one pass without shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.llm.bytetext import Texts, slices

MAX_TRAINING_DOCUMENTS = 3000
PASSAGE_WORDS = 100
ENCODED = 24
ATTENTION = 12
STEPS = 150
GOOD_SCORE = 0.7

# Bytes from 128 on share eight columns, so that no single letter of a language stands out.
_COLUMN = np.minimum(np.arange(256), 128 + (np.arange(256) & 7))
FEATURES = 136 + 4

Model = dict[str, np.ndarray]


def passages(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and where each row's passages begin; an empty text has one."""
    starts, ends = texts.words
    counts = np.diff(texts.word_rows)
    per_row = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.concatenate(([0], np.cumsum(per_row)))
    row = np.repeat(np.arange(texts.rows), per_row)
    within = np.arange(first[-1]) - first[row]
    word = texts.word_rows[row] + within * PASSAGE_WORDS
    safe = np.append(starts, len(texts.data))
    begin = np.where(within == 0, texts.offsets[row], safe[np.minimum(word, len(starts))])
    sizes = np.diff(np.append(begin, len(texts.data)))

    passage_of_byte = np.repeat(np.arange(len(row)), sizes)
    histogram = np.bincount(passage_of_byte * 136 + _COLUMN[texts.data], minlength=len(row) * 136)
    features = np.zeros((len(row), FEATURES), np.float32)
    features[:, :136] = np.sqrt(histogram.reshape(-1, 136) / np.maximum(1, sizes)[:, None])

    words = np.minimum(PASSAGE_WORDS, counts[row] - within * PASSAGE_WORDS)
    passage_of_word = np.repeat(np.arange(len(row)), words)
    hashes = texts.hashes(starts, ends)
    repeats = (hashes[1:] == hashes[:-1]) & (passage_of_word[1:] == passage_of_word[:-1])
    order = np.lexsort((hashes, passage_of_word))
    copies = (hashes[order][1:] == hashes[order][:-1]) & (passage_of_word[order][1:] == passage_of_word[order][:-1])
    some = np.maximum(1, words)
    features[:, 136] = np.bincount(passage_of_word[1:][repeats], minlength=len(row)) / some
    features[:, 137] = np.bincount(passage_of_word[order][1:][copies], minlength=len(row)) / some
    features[:, 138] = np.bincount(passage_of_word, weights=ends - starts, minlength=len(row)) / some / 10
    features[:, 139] = np.log1p(words) / 5
    return features, first


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        label = batch.column(1).to_numpy(zero_copy_only=False)
        for texts in slices(batch.column(0)):
            features, first = passages(texts)
            packed = [features[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(packed, pa.binary()), pa.array(label[texts.first : texts.first + texts.rows], pa.int32())],
                names=["features", "label"],
            )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(model: Model, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    encoded = np.tanh((features - model["mean"]) / model["scale"] @ model["encode"] + model["shift"])
    content = np.tanh(encoded @ model["content"])
    gate = _sigmoid(encoded @ model["gate"])
    weight = np.exp((content * gate) @ model["attend"])
    bag = np.repeat(np.arange(len(first) - 1), np.diff(first))
    weight /= np.add.reduceat(weight, first[:-1])[bag]
    summary = np.add.reduceat(weight[:, None] * encoded, first[:-1], axis=0)
    return encoded, content, gate, weight, bag, summary, _sigmoid(summary @ model["score"] + model["bias"])


def untrained() -> Model:
    """A model that scores every text 0.5."""
    random = np.random.default_rng(7)
    draw = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    return {
        "mean": np.zeros(FEATURES, np.float32),
        "scale": np.ones(FEATURES, np.float32),
        "encode": draw(FEATURES, ENCODED),
        "shift": np.zeros(ENCODED, np.float32),
        "content": draw(ENCODED, ATTENTION),
        "gate": draw(ENCODED, ATTENTION),
        "attend": draw(ATTENTION),
        "score": np.zeros(ENCODED, np.float32),
        "bias": np.zeros(1, np.float32),
    }


def train(bags: list[np.ndarray], labels: np.ndarray, steps: int = STEPS) -> Model:
    """Fit encoder, attention and score together by gradient descent (Adam) on the log loss.

    Without any bag the untrained model is returned.
    """
    model = untrained()
    if not bags:
        return model
    features = np.concatenate(bags)
    first = np.concatenate(([0], np.cumsum([len(bag) for bag in bags])))
    model["mean"] = features.mean(axis=0)
    model["scale"] = features.std(axis=0) + np.float32(1e-2)
    scaled = (features - model["mean"]) / model["scale"]
    learned = [name for name in model if name not in ("mean", "scale")]
    moments = {name: (np.zeros_like(model[name]), np.zeros_like(model[name])) for name in learned}
    for step in range(1, steps + 1):
        encoded, content, gate, weight, bag, summary, score = _forward(model, features, first)
        error = ((score - labels) / len(labels)).astype(np.float32)
        on_summary = (error[:, None] * model["score"])[bag]
        on_weight = (on_summary * encoded).sum(axis=1)
        on_logit = weight * (on_weight - np.add.reduceat(weight * on_weight, first[:-1])[bag])
        on_product = on_logit[:, None] * model["attend"]
        on_content = on_product * gate * (1 - content**2)
        on_gate = on_product * content * gate * (1 - gate)
        on_encoded = weight[:, None] * on_summary + on_content @ model["content"].T + on_gate @ model["gate"].T
        on_encoded *= 1 - encoded**2
        slopes = {
            "encode": scaled.T @ on_encoded + 1e-4 * model["encode"],
            "shift": on_encoded.sum(axis=0),
            "content": encoded.T @ on_content,
            "gate": encoded.T @ on_gate,
            "attend": (content * gate).T @ on_logit,
            "score": summary.T @ error,
            "bias": error.sum(keepdims=True),
        }
        for name in learned:
            mean, square = moments[name]
            mean += 0.1 * (slopes[name] - mean)
            square += 0.01 * (slopes[name] ** 2 - square)
            model[name] = model[name] - np.float32(0.02) * (mean / (1 - 0.9**step)) / (
                np.sqrt(square / (1 - 0.99**step)) + np.float32(1e-8)
            )
    return {name: value.astype(np.float32) for name, value in model.items()}


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", limit: int = MAX_TRAINING_DOCUMENTS) -> Model:
    """Train on at most `limit` labelled documents, drawn by a hash of their id.

    Only the passages' features of the drawn documents reach the driver. Null labels and labels of
    unknown documents are ignored; without any labelled document the model scores everything 0.5.
    """
    drawn = (
        labels.where(F.col(label).isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "_label")
        .limit(limit)
    )
    rows = (
        documents.select("doc_id", F.expr("coalesce(cast(text as binary), X'')").alias("_text"))
        .join(F.broadcast(drawn), "doc_id")
        .select("_text", "_label")
        .mapInArrow(_featurise, "features binary, label int")
        .collect()
    )
    rows.sort(key=lambda row: (bytes(row.features), row.label))
    bags = [np.frombuffer(row.features, np.float32).reshape(-1, FEATURES) for row in rows]
    return train(bags, np.array([row.label for row in rows], np.float32))


def score(documents: DataFrame, model: Model, *keys: str) -> DataFrame:
    """The given key columns and a score from 0 to 1 for every whole text, null texts included."""
    chosen = documents.select(*keys, F.expr("coalesce(cast(text as binary), X'')").alias("_text"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(len(keys))):
                scores = _forward(model, *passages(texts))[-1].astype(np.float64)
                kept = batch.slice(texts.first, texts.rows)
                yield pa.RecordBatch.from_arrays(kept.columns[: len(keys)] + [pa.array(scores)], names=[*keys, "score"])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema if f.name != "_text"]
    return chosen.mapInArrow(apply, ", ".join([*schema, "score double"]))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, chosen by their id, never trains the model."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of the corpus with a model trained on those not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~is_held_out())
    return score(documents, fit(documents, labels), "doc_id").select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )
