"""Document quality by attention over passages.

A document is a bag of passages with one label. Each passage is encoded by a
learned layer; gated attention weighs the passages, and the weighted sum is
scored. A page that is fine at first and debris further down is thus told by
the passages that matter, however long it is."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sinopse.llm.texts import id_remainder, runs, texts_of

PASSAGE = 1000
_BINS = 4096
#: Kinds of bytes, for counting which kind follows which.
_KINDS = np.full(256, 7)
_KINDS[list(range(97, 123))] = 0
_KINDS[list(range(65, 91))] = 1
_KINDS[list(range(48, 58))] = 2
_KINDS[32] = 3
_KINDS[[9, 10, 13]] = 4
_KINDS[list(b".,;:!?'\"()-")] = 5
_KINDS[list(b"#*$%&|<>=+_/\\@~^[]{}`")] = 6
FEATURES = 256 + 64 + 2


class Model(NamedTuple):
    """Feature scaling and the layers: encoder, the two attention gates, weights and output."""

    mean: np.ndarray
    scale: np.ndarray
    encoder: np.ndarray
    tanh_gate: np.ndarray
    sigmoid_gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage (1,000 bytes) of every text, and each text's number of passages.

    They are the shares of each byte value and of each pair of byte kinds, the
    share of different letter triples, which repetition lowers, and the length.
    An empty text is one empty passage."""
    counts = np.array([max(1, -(-len(text) // PASSAGE)) for text in texts])
    data = np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.int64)
    lengths = np.array([len(text) for text in texts])
    within = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    passage = np.repeat(np.cumsum(counts) - counts, lengths) + within // PASSAGE
    total = int(counts.sum())
    size = np.bincount(passage, minlength=total)
    kinds = _KINDS[data]
    inner = passage[1:] == passage[:-1]
    pairs = (passage[1:] * 64 + kinds[1:] * 8 + kinds[:-1])[inner]
    triples = (passage[2:] * _BINS + (data[2:] * 7919 + data[1:-1] * 104729 + data[:-2] * 1299709) % _BINS)[inner[1:]]
    different = np.count_nonzero(np.bincount(triples, minlength=total * _BINS).reshape(total, _BINS), axis=1)
    per = 1 / np.maximum(size, 1)[:, None]
    out = np.concatenate((
        np.sqrt(np.bincount(passage * 256 + data, minlength=total * 256).reshape(total, 256) * per),
        np.sqrt(np.bincount(pairs, minlength=total * 64).reshape(total, 64) * per),
        different[:, None] * per,
        np.log1p(size)[:, None],
    ), axis=1)
    return out.astype(np.float32), counts


def _forward(model: Model, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    starts = np.cumsum(counts) - counts
    encoded = np.tanh(x @ model.encoder)
    tanh = np.tanh(encoded @ model.tanh_gate)
    gate = 1 / (1 + np.exp(-encoded @ model.sigmoid_gate))
    raw = (tanh * gate) @ model.attention
    raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), counts))
    weight = raw / np.repeat(np.add.reduceat(raw, starts), counts)
    pooled = np.add.reduceat(weight[:, None] * encoded, starts)
    score = 1 / (1 + np.exp(-(pooled @ model.output + model.bias)))
    return {"starts": starts, "encoded": encoded, "tanh": tanh, "gate": gate, "weight": weight, "pooled": pooled, "score": score}


def _gradients(model: Model, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss, in the order of the model's layers."""
    f = _forward(model, x, counts)
    error = (f["score"] - labels) / len(labels)
    pooled = np.repeat(error[:, None] * model.output, counts, axis=0)
    pull = (pooled * f["encoded"]).sum(axis=1)
    raw = f["weight"] * (pull - np.repeat(np.add.reduceat(f["weight"] * pull, f["starts"]), counts))
    gated = raw[:, None] * model.attention
    tanh = gated * f["gate"] * (1 - f["tanh"] ** 2)
    gate = gated * f["tanh"] * f["gate"] * (1 - f["gate"])
    encoded = f["weight"][:, None] * pooled + tanh @ model.tanh_gate.T + gate @ model.sigmoid_gate.T
    return [
        x.T @ (encoded * (1 - f["encoded"] ** 2)),
        f["encoded"].T @ tanh,
        f["encoded"].T @ gate,
        (f["tanh"] * f["gate"]).T @ raw,
        f["pooled"].T @ error,
        error.sum(keepdims=True),
    ]


def fit(x: np.ndarray, counts: np.ndarray, labels: np.ndarray, width: int = 24, gates: int = 12, epochs: int = 40) -> Model:
    """Learn all layers together from labelled bags, by Adam on the log loss."""
    rng = np.random.default_rng(0)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 0.01
    layers = [rng.normal(0, n**-0.5, (n, m)).astype(np.float32) for n, m in ((x.shape[1], width), (width, gates), (width, gates))]
    layers += [rng.normal(0, 0.1, gates).astype(np.float32), rng.normal(0, 0.1, width).astype(np.float32), np.zeros(1, np.float32)]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    x, starts, step = ((x - mean) / scale).astype(np.float32), np.cumsum(counts) - counts, 0
    for epoch in range(epochs):
        order = rng.permutation(len(counts))
        for some in np.array_split(order, max(1, len(order) // 64)):
            step += 1
            rows = np.concatenate([np.arange(starts[i], starts[i] + counts[i]) for i in some])
            gradients = _gradients(Model(mean, scale, *layers), x[rows], counts[some], labels[some])
            for w, g, m, v in zip(layers, gradients, first, second):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Model(mean, scale, *layers)


def learn(docs: DataFrame, labels: DataFrame, most_rows: int = 4000, most_bytes: int = 100_000) -> Model | None:
    """A model from ``docs`` joined with ``labels`` (doc_id, quality 0 or 1).

    Fitting uses at most ``most_rows`` labelled documents, picked by a hash of
    their ids, and leaves out those over ``most_bytes``; this bounds what comes
    to the driver. Without labels of both kinds there is no model (None)."""
    picked = labels.filter("quality in (0, 1)").join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    picked = picked.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).filter(F.octet_length("text") <= most_bytes).join(picked, "doc_id")

    @F.arrow_udf("struct<passages:long,features:binary>")
    def encode(text: pa.Array) -> pa.Array:
        sizes, data = [], []
        for run in runs(texts_of(text), least=PASSAGE):
            features, counts = passage_features(run)
            sizes += counts.tolist()
            data += [part.tobytes() for part in np.split(features, np.cumsum(counts)[:-1])]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(data, pa.binary())], names=["passages", "features"])

    table = rows.select("doc_id", "quality", encode("text").alias("x")).select("doc_id", "quality", "x.*").toArrow().sort_by("doc_id")
    quality = table["quality"].to_numpy().astype(np.float32)
    if len(np.unique(quality)) < 2:
        return None
    x = np.frombuffer(b"".join(table["features"].to_pylist()), dtype=np.float32).reshape(-1, FEATURES)
    return fit(x, table["passages"].to_numpy(), quality)


def quality_score(model: Model | None):
    """A column function: text to the probability, 0 to 1, of quality label 1.

    Without a model every score is 0.5. A null text counts as empty."""

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        if model is None:
            return pa.array([0.5] * len(text), pa.float64())
        scores = []
        for run in runs(texts_of(text), least=PASSAGE):
            features, counts = passage_features(run)
            scores.append(_forward(model, (features - model.mean) / model.scale, counts)["score"])
        return pa.array(np.concatenate([np.empty(0), *scores]).astype(float), pa.float64())

    return score


def learn_from_folds(spark: SparkSession, docs: DataFrame, folder: str) -> Model | None:
    """A model from the table ``labels``, the held-out fifth of all ids left out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return learn(docs, labels.filter(id_remainder("doc_id", 5) != 0))


def score_documents(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every row of the table ``documents``: the probability of
    label 1, and whether it reaches ``threshold``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = docs.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), quality_score(learn_from_folds(spark, docs, folder))("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
