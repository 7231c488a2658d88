"""Benchmark items that leaked into training documents.

The benchmark is the index: a BM25 inverted index of its items, cut into blocks
whose largest term weights are known. Every window of every training document is
a query. A window is looked at closely only where the sum of largest weights,
first over all items and then over one block, can reach the threshold; the
postings of that block then give the exact scores. Retrieved items count as
leaked if enough of their whole text occurs in the document; one changed word
never hides a copy of three words or more.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from benchlens.llm.arrow_text import Words, find_words, mix, text_slices
from benchlens.sources.tables import read_table

#: Items per index, and items whose indexes are sent to the tasks at once; a larger benchmark takes more passes.
INDEX_ITEMS, PASS_ITEMS = 1_000, 50_000
BLOCK_ITEMS = 8
K1, B = 1.2, 0.75
#: Least BM25 score, as a share of the score that the item's own text reaches; less where one word of the item weighs more than the rest.
LEAST_SCORE = 0.6
#: Least share of the item's 3-word shingles that the document must hold.
LEAST_OVERLAP = 0.6
#: In items with fewer words, one edit can break most shingles; their words are counted in order instead.
SHORT_ITEM = 12
SHINGLE = 3
LEAK = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("item_id", T.LongType()), T.StructField("score", T.DoubleType()),
    T.StructField("question_overlap", T.DoubleType()), T.StructField("answer_overlap", T.DoubleType()), T.StructField("overlap", T.DoubleType()),
])


class ItemIndex(NamedTuple):
    """Terms are sorted word hashes. Postings of term ``t`` are ``postings[t]:postings[t + 1]``: item and weight as a
    share of the item's own score, times its ``scale``, which lifts the least score of every item to the same value.
    ``most`` has each term's largest weight in each block of items."""

    items: np.ndarray
    terms: np.ndarray
    postings: np.ndarray
    item: np.ndarray
    weight: np.ndarray
    scale: np.ndarray
    most: np.ndarray
    words: list[np.ndarray]
    question: list[np.ndarray]
    answer: list[np.ndarray]
    window: int


def shingles(hashes: np.ndarray) -> np.ndarray:
    """Hashes of the 3-word shingles of a word sequence; a shorter one is a single shingle."""
    size = min(SHINGLE, len(hashes))
    total = np.zeros(len(hashes) - size + 1 if size else 0, dtype=np.uint64)
    for place in range(size):
        total += hashes[place: place + len(total)] * np.uint64(2 * place + 3)
    return mix(total)


def build_index(items: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> ItemIndex:
    """Index of items, given as ids, word hashes and where each item's words start. The last quarter of an item's words is reported as its answer."""
    sizes = np.diff(first)
    terms, which = np.unique(hashes, return_inverse=True)
    owner = np.repeat(np.arange(len(items)), sizes)
    pairs, n = np.unique(which * len(items) + owner, return_counts=True)
    term, item = pairs // max(len(items), 1), pairs % max(len(items), 1)
    holders = np.bincount(term, minlength=len(terms))
    rarity = np.log1p((len(items) - holders + 0.5) / (holders + 0.5))
    saturated = n * (K1 + 1) / (n + K1 * (1 - B + B * sizes[item] / max(sizes.mean(), 1)))
    score = rarity[term] * saturated
    weight = score / np.bincount(item, score, minlength=len(items))[item]
    heaviest = np.zeros(len(items))
    np.maximum.at(heaviest, item, weight)
    scale = np.where(sizes >= SHINGLE, LEAST_SCORE / np.clip(0.999 * (1 - heaviest), 1e-3, LEAST_SCORE), 1.0)
    weight = weight * scale[item]
    most = np.zeros((len(terms), -(-len(items) // BLOCK_ITEMS)), dtype=np.float32)
    np.maximum.at(most, (term, item // BLOCK_ITEMS), weight)
    texts = [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
    cuts = [len(t) - -(-len(t) // 4) for t in texts]
    return ItemIndex(
        items, terms, np.searchsorted(term, np.arange(len(terms) + 1)), item, weight, scale, most, texts,
        [np.unique(shingles(t[:c])) for t, c in zip(texts, cuts)], [np.unique(shingles(t[c:])) for t, c in zip(texts, cuts)],
        int(2 * max(sizes.max(initial=1), 8)),
    )


def candidate_windows(index: ItemIndex, words: Words, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows that may reach the least score, as (text, first word, last word, block of items).

    Texts are cut into half windows; two neighbours make a window. Each counts
    the largest weights of its distinct terms, so their sum bounds the score.
    """
    half = index.window // 2
    sizes = np.diff(words.first)
    halves = -(-sizes // half)
    first_half = np.cumsum(halves) - halves
    text = np.repeat(np.arange(len(sizes)), sizes)
    own = first_half[text] + (np.arange(len(term)) - words.first[text]) // half
    known = term < len(index.terms)
    distinct = np.unique(own[known] * len(index.terms) + term[known])
    place, term = distinct // len(index.terms), distinct % len(index.terms)
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    bounds = np.zeros((int(halves.sum()) + 1, index.most.shape[1]), dtype=np.float32)
    if len(starts):
        bounds[place[starts]] = np.add.reduceat(index.most[term], starts, axis=0)
    bounds[:-1] += np.where(np.append(np.diff(np.repeat(np.arange(len(sizes)), halves)), 1)[:, None] == 0, bounds[1:], 0)
    window, block = np.nonzero(bounds[:-1] >= LEAST_SCORE - 1e-4)
    text = np.searchsorted(first_half + halves, window, side="right")
    start = words.first[text] + (window - first_half[text]) * half
    return text, start, np.minimum(start + 2 * half, words.first[text + 1]), block


def block_scores(index: ItemIndex, terms: np.ndarray, block: int) -> np.ndarray:
    """BM25 scores of one block's items for a window's distinct terms."""
    score = np.zeros(BLOCK_ITEMS)
    for t in terms[index.most[terms, block] > 0].tolist():
        a, b = index.postings[t: t + 2]
        first, last = a + np.searchsorted(index.item[a:b], [block * BLOCK_ITEMS, (block + 1) * BLOCK_ITEMS])
        score[index.item[first:last] - block * BLOCK_ITEMS] += index.weight[first:last]
    return score


def retrieve(index: ItemIndex, words: Words) -> dict[tuple[int, int], float]:
    """Best score of each ``(text, item)`` that reaches the least score in some window."""
    term = np.minimum(np.searchsorted(index.terms, words.hashes), len(index.terms) - 1)
    term = np.where(index.terms[term] == words.hashes, term, len(index.terms))
    found: dict[tuple[int, int], float] = {}
    for text, start, end, block in zip(*(x.tolist() for x in candidate_windows(index, words, term))):
        terms = np.unique(term[start:end])
        terms = terms[terms < len(index.terms)]
        if index.most[terms, block].sum() < LEAST_SCORE - 1e-4:
            continue
        score = block_scores(index, terms, block)
        for i in np.flatnonzero(score >= LEAST_SCORE).tolist():
            pair = (text, block * BLOCK_ITEMS + i)
            found[pair] = max(found.get(pair, 0.0), float(score[i] / index.scale[pair[1]]))
    return found


def held(own: np.ndarray, other: np.ndarray) -> float:
    return float(np.isin(own, other).mean()) if len(own) else 1.0


def words_in_order(item: np.ndarray, words: np.ndarray) -> float:
    """Largest share of an item's words that one passage, at most a word longer, holds in their order."""
    size = len(item) + 1
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    best = np.zeros((size + 1, len(words)), dtype=np.int8)
    for word in item:
        same, row = padded == word, np.zeros_like(best)
        for j in range(size):
            row[j + 1] = np.maximum(np.maximum(row[j], best[j + 1]), best[j] + same[j: j + len(words)])
        best = row
    return float(best[-1].max(initial=0) / len(item))


def leaks_of_indexes(docs: DataFrame, indexes: list[ItemIndex]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(indexes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, data, offsets in text_slices(batch.column("text")):
                words = find_words(data, offsets, fold_case=True)
                for index in shared.value:
                    for (text, number), score in retrieve(index, words).items():
                        passage, item = words.hashes[words.first[text]: words.first[text + 1]], index.words[number]
                        own = shingles(passage)
                        overlap = words_in_order(item, passage) if len(item) < SHORT_ITEM else held(shingles(item), own)
                        if overlap >= LEAST_OVERLAP:
                            question, answer = held(index.question[number], own), held(index.answer[number], own)
                            rows.append((batch.column("doc_id")[row + text].as_py(), int(index.items[number]), score, question, answer, overlap))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], LEAK.names)

    return docs.mapInArrow(run, LEAK)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that the document contains.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Case and white space do not matter.
    Null and blank texts and items match nothing; items with null id are
    ignored; repeated items each give their rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where(r"item_id is not null and text rlike '[^\\x20\\x09-\\x0D]'")
    passes = -(-items.count() // PASS_ITEMS)
    found = [docs.sparkSession.createDataFrame([], LEAK)]
    for number in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        indexes = []
        for start in range(0, len(own), INDEX_ITEMS):
            part = own.slice(start, INDEX_ITEMS).combine_chunks()
            slices = [find_words(data, offsets, fold_case=True) for _, data, offsets in text_slices(part.column("text").combine_chunks())]
            sizes = np.concatenate([[0], *[np.diff(w.first) for w in slices]])
            hashes = np.concatenate([w.hashes for w in slices])
            indexes.append(build_index(part.column("item_id").to_numpy(), hashes, np.cumsum(sizes)))
        found.append(leaks_of_indexes(docs, indexes))
    return functools.reduce(DataFrame.union, found[1:] or found)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain an item of the benchmark table."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
