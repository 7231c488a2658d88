"""Ranked lexical search over an index in strata of equal length normaliser.

A term's impact on a document depends on two whole numbers: how often the
document holds it (``tf``) and the document's length normaliser (``m``). The index
therefore stores documents by ``m``, and a task turns each stratum of equal ``m``
into postings by term and ``tf``, most frequent first. A stratum computes one
impact for each ``tf`` it holds, however many documents share it, and the first
group of each term bounds what the stratum can score.

Items visit the strata at hand by descending bound and stop at the first one
that can't reach their ``k``-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benchlens.llm.arrow_text import find_words, list_column, ranges, text_pieces
from benchlens.session import fresh_dir
from benchlens.sources.tables import read_table

#: Bytes that belong to terms keep their value, all others become blanks: terms are runs of digits, ASCII letters
#: and characters beyond ASCII.
TERM_BYTES = np.array([b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)], dtype=np.uint8)
#: Share of a document's length in its normaliser, in per cent.
LENGTH_SHARE = 25
#: Documents whose strata a task orders by their bounds at once; a larger stratum is visited in parts.
HELD_DOCUMENTS = 2048
#: Distinct terms of the items searched in one pass over the index; they go to every task (16 bytes each).
PASS_TERMS = 1 << 20
COUNTED = "id long, n long, terms array<long>, tfs array<int>"


def term_counts(texts: DataFrame, key: str) -> DataFrame:
    """``(id, n, terms, tfs)``: number of terms, distinct terms as 64-bit hashes, and how often each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, pieces in groupby(text_pieces(batch.column("text")), key=lambda piece: piece[0]):
                held = []
                for _, data, offsets in pieces:
                    words = find_words(TERM_BYTES[data], offsets, fold_case=True)
                    owners = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
                    held.append(summed(owners, words.hashes, np.ones(len(owners), dtype=np.int64)))
                owners, hashes, tfs = held[0] if len(held) == 1 else summed(*(np.concatenate(x) for x in zip(*held)))
                size = len(offsets) - 1
                ends = np.searchsorted(owners, np.arange(size + 1))
                n = np.bincount(owners, tfs, minlength=size).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, size), pa.array(n), list_column(hashes.view(np.int64), ends), list_column(tfs.astype(np.int32), ends)], ["id", "n", "terms", "tfs"])

    return texts.select(F.col(key).cast("long").alias("id"), "text").where("id is not null").mapInArrow(run, COUNTED)


def summed(rows: np.ndarray, hashes: np.ndarray, tfs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of each term of each row, by row and term."""
    order = np.lexsort([hashes, rows])
    rows, hashes, tfs = rows[order], hashes[order], tfs[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(len(rows), 1), dtype=bool), (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])]))
    return rows[first], hashes[first], np.add.reduceat(tfs, first) if len(first) else tfs


class Index(NamedTuple):
    """``strata`` is a stored table of the documents' terms; each of its files is in the order of their normaliser ``m``."""

    strata: DataFrame
    documents: int


def build_index(docs: DataFrame) -> Index:
    """Index the ``text`` of all rows of ``docs`` that have a ``doc_id`` and at least one term."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "term-counts")
    term_counts(docs, "doc_id").where("n > 0").write.parquet(path)
    counts = spark.read.parquet(path)
    documents, terms = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    normaliser = F.expr(f"{100 - LENGTH_SHARE} + ({LENGTH_SHARE} * n * {documents}L) div {max(terms, 1)}L")
    path = fresh_dir(spark, "term-strata")
    ordered = counts.select(normaliser.alias("m"), "id", "terms", "tfs").hint("rebalance", "m").sortWithinPartitions("m", "id")
    ordered.write.parquet(path)
    return Index(spark.read.parquet(path), documents)


class Items(NamedTuple):
    """Search items: item ``i`` owns ``terms[first[i]:first[i + 1]]``, places in the sorted ``vocabulary``, and their weights times repeats."""

    ids: np.ndarray
    first: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    vocabulary: np.ndarray


def load_items(weighted: pa.Table) -> Items:
    ids, terms = weighted.column("id").to_numpy(), weighted.column("term").to_numpy()
    order = np.argsort(ids, kind="stable")
    distinct, first = np.unique(ids[order], return_index=True)
    vocabulary, places = np.unique(terms[order], return_inverse=True)
    return Items(distinct, np.append(first, len(ids)), places, weighted.column("weight").to_numpy()[order], vocabulary)


class Stratum:
    """Postings of documents with equal normaliser ``m``, by term of the items and descending ``tf``."""

    def __init__(self, m: int, doc_ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, tfs: np.ndarray, items: Items):
        order = np.lexsort([docs, -tfs, terms])
        terms, tfs, self.docs, self.doc_ids = terms[order], tfs[order].astype(np.int64), docs[order], doc_ids
        self.starts = np.flatnonzero(np.concatenate([np.ones(min(len(terms), 1), dtype=bool), (terms[1:] != terms[:-1]) | (tfs[1:] != tfs[:-1])]))
        self.sizes = np.diff(self.starts, append=len(terms))
        groups, distinct = terms[self.starts], np.unique(tfs[self.starts], return_inverse=True)
        self.impacts = ((1_000_000_000 * distinct[0]) // (1000 * distinct[0] + 12 * m))[distinct[1]]
        self.first, self.last = (np.searchsorted(groups, np.arange(len(items.vocabulary)), side=side) for side in ("left", "right"))
        highest = np.zeros(len(items.vocabulary), dtype=np.int64)
        held = self.first < self.last
        highest[held] = self.impacts[self.first[held]]
        self.bounds = np.add.reduceat(items.weights * highest[items.terms], items.first[:-1])

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that hold any of the terms."""
        sizes = self.last[terms] - self.first[terms]
        groups = ranges(self.first[terms], sizes)
        values = np.repeat(weights, sizes) * self.impacts[groups]
        total = np.zeros(len(self.doc_ids), dtype=np.int64)
        np.add.at(total, self.docs[ranges(self.starts[groups], self.sizes[groups])], np.repeat(values, self.sizes[groups]))
        found = np.flatnonzero(total)
        return self.doc_ids[found], total[found]


def strata_of(batch: pa.RecordBatch, items: Items) -> Iterator[Stratum]:
    """Cut documents into strata, with the terms of the items only.

    A task may read several files into one batch, so the normaliser can fall again within it: a stratum ends wherever it changes.
    """
    m, ids = batch.column("m").to_numpy(), batch.column("id").to_numpy()
    terms, tfs = (batch.column(c).flatten().to_numpy() for c in ("terms", "tfs"))
    places = np.minimum(np.searchsorted(items.vocabulary, terms), len(items.vocabulary) - 1)
    known = items.vocabulary[places] == terms
    docs = np.repeat(np.arange(len(m)), batch.column("terms").value_lengths().to_numpy())[known]
    places, tfs = places[known], tfs[known]
    edges = [0, *(np.flatnonzero(m[1:] != m[:-1]) + 1).tolist(), len(m)]
    for start, stop in pairwise(edges):
        own = slice(*np.searchsorted(docs, [start, stop]))
        yield Stratum(int(m[start]), ids[start:stop], docs[own] - start, places[own], tfs[own], items)


def best_of(strata: Iterator[pa.RecordBatch], items: Items, k: int) -> Iterator[pa.RecordBatch]:
    """Each item's ``k`` best documents in the strata of one task."""
    best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * len(items.ids)

    def visit(held: list[Stratum]) -> None:
        bounds = np.array([s.bounds for s in held]).reshape(-1, len(items.ids))
        orders = np.argsort(-bounds, axis=0)
        for i in range(len(items.ids)):
            own = slice(items.first[i], items.first[i + 1])
            ids, scores = best[i]
            for s in orders[:, i]:
                if bounds[s, i] < (scores[-1] if len(scores) == k else 1):
                    break
                new, added = held[s].scores(items.terms[own], items.weights[own])
                if len(scores) == k:
                    reach = added >= scores[-1]
                    new, added = new[reach], added[reach]
                ids, scores = np.concatenate([ids, new]), np.concatenate([scores, added])
                order = np.lexsort([ids, -scores])[:k]
                ids, scores = ids[order], scores[order]
            best[i] = ids, scores

    for batch in strata:
        for start in range(0, batch.num_rows, HELD_DOCUMENTS):
            visit(list(strata_of(batch.slice(start, HELD_DOCUMENTS), items)))
    counts = [len(ids) for ids, _ in best]
    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(items.ids, counts)), *(pa.array(np.concatenate(x)) for x in zip(*best))], ["item_id", "doc_id", "score"])


def search(index: Index, items: DataFrame, k: int = 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents for each row of ``items`` (``item_id``, ``text``).

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z as
    a-z, compared by 64-bit hashes. A term's weight falls with the number of
    documents that hold it; documents score the sum over the item's terms,
    repeats included, of weight times impact. Scores are whole numbers above zero;
    equal ones are ranked by ascending ``doc_id``. Items without terms find
    nothing. Rows without id take no part. Rows of ``items`` with one id form one
    item with all their terms, and indexed rows with one id are ranked one by one.
    """
    spark = items.sparkSession
    asked = term_counts(items.select("item_id", "text"), "item_id")
    terms = asked.select("id", F.explode(F.arrays_zip("terms", "tfs")).alias("t")).groupBy("id", F.col("t.terms").alias("term")).agg(F.sum("t.tfs").alias("tf"))
    holders = index.strata.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * index.documents + 2) / (2 * F.col("df") + 1))) * F.col("tf")
    path = fresh_dir(spark, "item-terms")
    terms.join(holders, "term").select("id", "term", weight.alias("weight")).where("weight > 0").write.parquet(path)
    weighted = spark.read.parquet(path)
    passes = -(-weighted.count() // PASS_TERMS)

    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for part in range(passes):
        loaded = spark.sparkContext.broadcast(load_items(weighted.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == part).toArrow()))
        found = found.union(index.strata.mapInArrow(lambda strata, loaded=loaded: best_of(strata, loaded.value, k), "item_id long, doc_id long, score long"))
    ranked = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def documents_of_items(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents closest to each benchmark item."""
    return search(build_index(read_table(spark, folder, "documents")), read_table(spark, folder, "benchmark"))
