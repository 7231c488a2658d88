"""Document quality from supervised subword embeddings.

Every word and every run of three or four bytes inside a word is hashed to a
row of a learned embedding table. A document is the average of its rows, and a
softmax over two classes reads off its quality. Averages are linear, so once
trained each row boils down to one number and a document's score to their mean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from benchlens.llm.arrow_text import BASE, BYTE_VALUES, INVERSE_BASE, SEPARATOR, find_words, mix, powers, text_slices
from benchlens.sources.tables import read_table

BUCKETS = 1 << 17
GRAMS = (3, 4)
#: Most labelled documents that the classifier is fitted on.
TRAINING_DOCUMENTS = 4000
WIDTH, EPOCHS, RATE = 8, 12, 0.5


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and table row of every word and subword; subwords may hold the blank before or after a word.

    A pair of equal words is a word n-gram whose row is the same for all words, so that mere repetition is learned.
    """
    words = find_words(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    again = text[1:][(words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])]
    texts, rows = [text, again], [words.hashes, np.zeros(len(again), dtype=np.uint64)]
    n = len(data)
    if n:
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(BYTE_VALUES[data] * powers(BASE, n))])
        blanks = np.concatenate([[0], np.cumsum(SEPARATOR[data])])
        for size in GRAMS:
            at = np.arange(max(n - size + 1, 0))
            at = at[(blanks[at + size - 1] == blanks[at + 1]) & (owner[at] == owner[at + size - 1])]
            texts.append(owner[at])
            rows.append(mix((sums[at + size] - sums[at]) * powers(INVERSE_BASE, n)[at]))
    return np.concatenate(texts), (np.concatenate(rows) >> np.uint64(64 - 17)).astype(np.int64)


def training_rows(docs: DataFrame) -> DataFrame:
    """Per ``(label, text)`` row: the label, distinct table rows and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                texts, rows = features(data, offsets)
                both, n = np.unique(texts * BUCKETS + rows, return_counts=True)
                cuts = np.searchsorted(both, np.arange(len(offsets)) * BUCKETS)
                lists = pa.array(cuts.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").slice(row, len(offsets) - 1), pa.ListArray.from_arrays(lists, pa.array((both % BUCKETS).astype(np.int32))), pa.ListArray.from_arrays(lists, pa.array(n.astype(np.float32)))],
                    ["label", "rows", "counts"],
                )

    return docs.mapInArrow(run, "label int, rows array<int>, counts array<float>")


def train(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, float]:
    """Fit on at most ``most`` rows ``(doc_id, label, text)``, chosen by a hash of their id.

    Returns each table row's weight for label 1 and a constant. Without rows all are 0.
    """
    usable = labelled.where("label is not null")
    share = min(1.0, 1.2 * most / max(usable.count(), 1))
    order = F.xxhash64("doc_id")
    sample = usable.where(F.pmod(order, F.lit(1_000_003)) < share * 1_000_003).orderBy(order).limit(most).select(F.col("label").cast("int").alias("label"), "text")
    rows = training_rows(sample).toArrow()
    labels = rows.column("label").to_numpy()
    lists = [(r.values.to_numpy(), c.values.to_numpy() / max(float(c.values.to_numpy().sum()), 1.0)) for r, c in zip(rows.column("rows"), rows.column("counts"))]
    random = np.random.default_rng(11)
    table = random.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    out, bias = np.zeros((2, WIDTH), dtype=np.float32), np.zeros(2, dtype=np.float32)
    steps, done = EPOCHS * max(len(labels), 1), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(labels)):
            own, weight = lists[i]
            average = weight.astype(np.float32) @ table[own]
            odds = np.exp(np.clip(out @ average + bias, -30, 30))
            wrong = odds / odds.sum()
            wrong[labels[i]] -= 1
            rate = RATE * (1 - done / steps)
            # A row's share of a long text is small; scale its step so that short and long texts teach alike.
            table[own] -= (rate * weight / max(float(weight @ weight), 1e-9) ** 0.5)[:, None].astype(np.float32) * (wrong @ out)
            out -= rate * np.outer(wrong, average)
            bias -= rate * wrong * 0.1
            done += 1
    return (table @ (out[1] - out[0])).astype(np.float32), float(bias[1] - bias[0])


def score_texts(docs: DataFrame, weights: np.ndarray, constant: float) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1. Null, empty and blank texts get the constant's probability.

    A column ``score`` of ``docs`` is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for _, data, offsets in text_slices(batch.column(place)):
                texts, rows = features(data, offsets)
                n = len(offsets) - 1
                mean = np.bincount(texts, shared.value[rows], minlength=n) / np.maximum(np.bincount(texts, minlength=n), 1)
                scores.append(1 / (1 + np.exp(-np.clip(mean + constant, -50, 50))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    weights, constant = train(docs.join(labels, "doc_id"))
    scored = score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), weights, constant)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
