import os

import numpy as np
from pyspark.sql import functions as F

from sinopse.llm import quality


def _rank_share(scores: np.ndarray, labels: np.ndarray) -> float:
    """How often a document of label 1 scores above one of label 0."""
    good, bad = scores[labels == 1], scores[labels == 0]
    return float(((good[:, None] > bad) + 0.5 * (good[:, None] == bad)).mean())


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality.score_documents(spark, folder).join(labels.dropna(), "doc_id").toPandas()
    held_out = rows[rows.held_out]
    assert _rank_share(held_out.score.to_numpy(), held_out.quality.to_numpy()) > 0.85
    assert ((rows.score >= 0.3) == (rows.predicted == 1)).all()


def test_gradients_match_small_steps():
    rng = np.random.default_rng(1)
    x, counts, labels = rng.normal(size=(7, 5)), np.array([1, 4, 2]), np.array([0.0, 1.0, 1.0])
    layers = [rng.normal(size=shape) for shape in ((5, 4), (4, 3), (4, 3), 3, 4, 1)]

    def loss() -> float:
        score = quality._forward(quality.Model(0, 1, *layers), x, counts)["score"]
        return float(-np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score)))

    for layer, gradient in zip(layers, quality._gradients(quality.Model(0, 1, *layers), x, counts, labels)):
        at = tuple(0 for _ in layer.shape)
        layer[at] += 1e-6
        up = loss()
        layer[at] -= 2e-6
        assert abs((up - loss()) / 2e-6 - gradient[at]) < 1e-5
        layer[at] += 1e-6


def test_odd_rows(odd_texts):
    score = quality.quality_score(quality.learn(odd_texts, odd_texts.select("doc_id", (F.col("doc_id") % 2).alias("quality"))))
    scores = [r.s for r in odd_texts.select(score("text").alias("s")).collect()]
    assert len(scores) == odd_texts.count() and all(0 <= s <= 1 for s in scores)
    assert quality.learn(odd_texts, odd_texts.limit(0).withColumn("quality", F.lit(1))) is None
