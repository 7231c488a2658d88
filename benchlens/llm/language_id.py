"""Language identification by prediction by partial matching.

Every language has frozen counts of which byte follows which context of up to
three bytes. The code length of a byte is its information content in the longest
known context; each context that does not know the byte adds the length of an
escape. A text belongs to the language that codes it shortest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from benchlens.llm.arrow_text import LOWER_A_Z, text_slices
from benchlens.sources.tables import read_table

LONGEST = 4
#: Documents per language that the counts are taken from.
TRAINING_DOCUMENTS = 1500
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
ASCII_LETTER = np.zeros(256, dtype=bool)
ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True


class ContextModel(NamedTuple):
    """``grams[n]`` are known byte strings of length ``n`` (as integers), sorted; ``bits[n]`` their last byte's code
    length per language; ``escapes[n]`` the escape length after each string. ``unseen`` codes a byte without counts."""

    languages: list[str]
    grams: list[np.ndarray]
    bits: list[np.ndarray]
    escapes: list[np.ndarray]
    unseen: float = 8.0


def codes(data: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` bytes that end at each position, as one integer (wrong before ``length - 1``); A-Z count as a-z."""
    folded = LOWER_A_Z[data].astype(np.uint32)
    found = folded.copy()
    for back in range(1, length):
        found[back:] |= folded[:-back] << np.uint32(8 * back)
    return found


def reach(n: int, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of its own text precede and include each position."""
    return np.arange(1, n + 1) - np.repeat(offsets[:-1], np.diff(offsets))


def gram_counts(texts: DataFrame) -> DataFrame:
    """``(lang, length, gram, n)``: byte strings of 1 to ``LONGEST`` bytes in ``(lang, text)`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for row, data, offsets in text_slices(batch.column("text")):
                own = np.repeat(langs[row: row + len(offsets) - 1], np.diff(offsets))
                far = reach(len(data), offsets)
                for lang in set(own.tolist()):
                    for length in range(1, LONGEST + 1):
                        grams, n = np.unique(codes(data, length)[(own == lang) & (far >= length)], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(grams), pa.string()), pa.array([length] * len(grams), pa.int32()), pa.array(grams.astype(np.int64)), pa.array(n.astype(np.int64))],
                            ["lang", "length", "gram", "n"],
                        )

    counted = texts.mapInArrow(run, "lang string, length int, gram long, n long")
    return counted.groupBy("lang", "length", "gram").agg(F.sum("n").alias("n"))


def training_sample(docs: DataFrame, per_language: int) -> DataFrame:
    """At most ``per_language`` rows of each language, chosen by a hash of their id."""
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, 1.2 * per_language / n)).otherwise(share)
    order = F.xxhash64("doc_id")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id"))
    return docs.where(F.pmod(order, F.lit(1_000_003)) < share * 1_000_003).withColumn("place", place).where(F.col("place") <= per_language).drop("place")


def train(docs: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> ContextModel:
    """Freeze context statistics from ``(doc_id, lang, text)`` rows; rows with null language or text are ignored."""
    usable = docs.where("lang is not null and text is not null")
    counts = gram_counts(training_sample(usable, per_language).select("lang", "text")).toPandas()
    languages = sorted(counts["lang"].unique().tolist())
    grams, bits, escapes = [np.zeros(1, dtype=np.uint32)], [np.full((1, len(languages)), ContextModel(*[[]] * 4).unseen)], []
    for length in range(1, LONGEST + 1):
        own = counts[counts["length"] == length]
        known, place = np.unique(own["gram"].to_numpy().astype(np.uint32), return_inverse=True)
        n = np.zeros((len(known), len(languages)))
        n[place, np.searchsorted(languages, own["lang"].to_numpy().astype(str))] = own["n"]
        context = np.searchsorted(grams[-1], known >> np.uint32(8)) if length > 1 else np.zeros(len(known), dtype=int)
        total, kinds = np.zeros((len(grams[-1]), len(languages))), np.zeros((len(grams[-1]), len(languages)))
        np.add.at(total, context, n)
        np.add.at(kinds, context, n > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
            direct = np.log2((total + kinds)[context] / n)
        shorter = known & np.uint32((1 << 8 * (length - 1)) - 1)
        lower = bits[-1][np.searchsorted(grams[-1], shorter)] if length > 1 else np.full(n.shape, bits[0][0, 0] if len(languages) else 0)
        escapes.append(escape)
        grams.append(known)
        bits.append(np.where(n > 0, direct, escape[context] + lower))
    return ContextModel(languages, grams, [b.astype(np.float32) for b in bits], [e.astype(np.float32) for e in escapes])


def code_lengths(model: ContextModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits that each language needs for each text."""
    n, out = len(data), np.zeros((len(offsets) - 1, len(model.languages)))
    if not n or not model.languages:
        return out
    far = np.minimum(reach(n, offsets), LONGEST)
    spent = np.zeros((n, len(model.languages)), dtype=np.float32)
    for length in range(LONGEST, 0, -1):
        at = np.flatnonzero(far >= length) if length == LONGEST else np.concatenate([left, np.flatnonzero(far == length)])
        wanted = codes(data, length)[at]
        place = np.minimum(np.searchsorted(model.grams[length], wanted), len(model.grams[length]) - 1)
        known = model.grams[length][place] == wanted
        spent[at[known]] += model.bits[length][place[known]]
        left, missed = at[~known], wanted[~known] >> np.uint32(8)
        if length > 1:
            context = np.minimum(np.searchsorted(model.grams[length - 1], missed), len(model.grams[length - 1]) - 1)
            seen = model.grams[length - 1][context] == missed
            spent[left[seen]] += model.escapes[length - 1][context[seen]]
        else:
            spent[left] += model.escapes[0][0] + np.float32(model.unseen)
    filled = np.flatnonzero(np.diff(offsets))
    out[filled] = np.add.reduceat(spent, offsets[filled], axis=0, dtype=np.float64)
    return out


def identify(docs: DataFrame, model: ContextModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``.

    ``score`` is the probability of the predicted language if all are equally
    likely beforehand. Texts that are null or have no letter get ``und`` and 0.
    Columns of ``docs`` that have the new names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], dtype=object)
        for batch in batches:
            found, scores = [], []
            for row, data, offsets in text_slices(batch.column(place)):
                letters = np.concatenate([[0], np.cumsum(ASCII_LETTER[data])])[offsets]
                lettered = np.diff(letters) > 0
                for i in np.flatnonzero(~lettered & (np.diff(offsets) > 0)).tolist():
                    lettered[i] = LETTER.search(data[offsets[i]: offsets[i + 1]].tobytes().decode("utf-8", "replace")) is not None
                lengths = code_lengths(known, data, offsets)
                if not known.languages:
                    lengths = np.zeros((len(lettered), 1))
                    lettered[:] = False
                best = lengths.argmin(axis=1)
                odds = np.exp2(np.maximum(lengths.min(axis=1, keepdims=True) - lengths, -1000)).sum(axis=1)
                found += names[np.where(lettered, best, len(names) - 1)].tolist()
                scores.append(np.where(lettered, 1 / odds, 0.0))
            columns = [pa.array(found, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.where(~held_out).select("doc_id", "lang", "text"))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
