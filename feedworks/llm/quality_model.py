"""Text quality by logistic regression over hashed word n-grams.

The weights are learned with follow-the-regularised-leader updates, so most
stay at zero; a text's score is the sparse dot product with its n-grams.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from feedworks.llm.shared import add_columns

#: Words, and runs of other characters between them, in UTF-8.
TOKENS = re.compile(rb"[A-Za-z0-9_\x80-\xff]+|[^A-Za-z0-9_\x80-\xff\s]+")
BITS = 18
#: Rows that the weights are learned from at most, and the tasks that learn side by side.
SAMPLE, TASKS = 12_000, 4
#: Learning rate and regularisation of the updates, and passes over the rows: of six
#: settings the one with the least log-loss on half of the training rows, learned from the rest.
ALPHA, BETA, L1, L2, PASSES = 1.0, 1.0, 0.3, 0.1, 4


def grams(text: str) -> np.ndarray:
    """Places of the words and word pairs of a text in the weights, repeats included.
    A word that equals the one before it, or the one before that, has a place
    that all such words share."""
    words = TOKENS.findall(text.encode())
    one = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    pair = np.where(one[:-1] == one[1:], np.uint64(1), one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:])
    again = np.full(np.count_nonzero(one[2:] == one[:-2]), 2, np.uint64)
    both = np.concatenate([one, pair, again]) * np.uint64(0xBF58476D1CE4E5B9)
    return (both >> np.uint64(64 - BITS)).astype(np.int64)


def margin(weights: np.ndarray, places: np.ndarray) -> float:
    """Log-odds of a text: bias (the last weight) plus its n-grams' weights over the root of their number."""
    return float(weights[-1] + weights[places].sum() / max(1.0, len(places)) ** 0.5)


def _learn(rows: list[tuple[str, int]]) -> np.ndarray:
    """Weights and bias after PASSES over the rows in order."""
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    seen = []
    for text, label in rows:
        places, counts = np.unique(grams(text), return_counts=True)
        values = counts / max(1.0, counts.sum()) ** 0.5
        seen.append((np.append(places, size - 1).astype(np.int32), np.append(values, 1.0).astype(np.float32), label))
    weigh = lambda z, n: np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))
    for places, values, label in seen * PASSES:
        w = weigh(z[places], n[places])
        gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
        grown = n[places] + gradient**2
        z[places] += gradient - (np.sqrt(grown) - np.sqrt(n[places])) / ALPHA * w
        n[places] = grown
    return weigh(z, n)


def train(examples: DataFrame, text: str = "text", label: str = "label") -> np.ndarray:
    """Weights from rows of text and label (1 good, 0 bad; other labels are ignored).

    ``examples`` should hold at most some SAMPLE rows: they are shared out to
    TASKS tasks and the learned weights averaged. Without rows all weights are
    zero, and every text scores one half.
    """
    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "text"])
        weights = _learn(list(zip(rows["text"], rows["label"])))
        return pd.DataFrame({"weights": [weights.astype("<f4").tobytes()]})

    order = F.xxhash64(text, F.lit("order"))
    rows = examples.where(F.col(label).isin(0, 1)).select(F.coalesce(text, F.lit("")).alias("text"), F.col(label).alias("label"), order.alias("order"))
    learned = rows.groupBy(F.pmod("order", F.lit(TASKS))).applyInPandas(learn, "weights binary").collect()
    if not learned:
        return np.zeros((1 << BITS) + 1, np.float32)
    return np.mean([np.frombuffer(r.weights, "<f4") for r in learned], axis=0)


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality. Null texts count as empty, which score by the bias."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        margins = np.array([margin(weights, grams(t.as_py() or "")) for t in texts])
        return [pa.array(1 / (1 + np.exp(-np.clip(margins, -700, 700))), pa.float64())]

    return add_columns(docs, [text], [StructField("score", DoubleType())], compute, keep)


def sample_labelled(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> DataFrame:
    """Text and label of at most ``most`` labelled documents, chosen by a hash of their id."""
    chosen = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning only from labels outside the held-out third."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = score(docs, train(sample_labelled(docs, labels)), keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
