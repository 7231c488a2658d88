"""Exact search for the highest inner products, in three phases with a uniform threshold.

The components of the vectors are cut into parts. Each part gives every row a
part score, and the part scores of a row add up to its inner product.

1. Gather: in every block of rows, the rows that lead a part's list are added up
   in full. A query's k-th best sum over all blocks is a safe cutoff, as k rows
   reach it.
2. Collect: the cutoff goes back to all blocks with its query. A row can reach it
   only if one of its part scores reaches the cutoff divided by the number of
   parts, so these entries suffice.
3. Resolve: only for the collected entries are the missing parts added, and only
   those that reach the cutoff leave their block.

Blocks thus pass on about k rows per query in all, not k rows each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benchlens.llm.vector_blocks import grid, in_blocks, scored, sound_vectors, top
from benchlens.session import reliable_checkpoint
from benchlens.sources.tables import read_table

#: Parts of the components. More parts lower the threshold, and more entries reach it.
PARTS = 2
FOUND = "query_id long, vec_id long, score long"
#: Stand for the cutoff of a query that has fewer than k candidates.
NO_CUTOFF, LAST_ID = -(1 << 62), (1 << 63) - 1


def found_table(query_ids: list[np.ndarray], ids: list[np.ndarray], scores: list[np.ndarray]) -> pa.Table:
    columns = zip(("query_id", "vec_id", "score"), (query_ids, ids, scores))
    return pa.table({name: np.concatenate([np.zeros(0, dtype=np.int64), *(x.astype(np.int64) for x in values)]) for name, values in columns})


def leaders(rows: pa.Table, queries: pa.Table, scale: int, k: int) -> pa.Table:
    """Phase 1: for each query, the best ``k`` sums among the rows that lead the list of a part."""
    ids, query_ids = rows.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
    asked, found, scores = [], [], []
    for start, parts in scored(rows, queries, scale, PARTS):
        for q, lists in enumerate(zip(*parts)):
            places = np.unique(np.concatenate([top(part, k + 1) for part in lists]))
            places = places[ids[places] != query_ids[start + q]]
            sums = sum(part[places].astype(np.int64) for part in lists)
            best = top(sums, k)
            asked.append(np.full(len(best), query_ids[start + q]))
            found.append(ids[places[best]])
            scores.append(sums[best])
    return found_table(asked, found, scores)


def sufficient(rows: pa.Table, queries: pa.Table, scale: int) -> pa.Table:
    """Phases 2 and 3: all rows that reach the cutoff of a query."""
    ids, query_ids = rows.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
    cutoffs, ties = queries.column("cutoff").to_numpy(), queries.column("cutoff_id").to_numpy()
    asked, found, scores = [], [], []
    for start, parts in scored(rows, queries, scale, PARTS):
        cutoff = cutoffs[start: start + len(parts[0])]
        threshold = (-(-cutoff // PARTS)).astype(parts[0].dtype)[:, None]
        q, place = np.nonzero(np.logical_or.reduce([part >= threshold.astype(part.dtype) for part in parts]))
        sums = sum(part[q, place].astype(np.int64) for part in parts)
        reached = (sums > cutoff[q]) | ((sums == cutoff[q]) & (ids[place] <= ties[start + q]))
        reached &= ids[place] != query_ids[start + q]
        asked.append(query_ids[start + q[reached]])
        found.append(ids[place[reached]])
        scores.append(sums[reached])
    return found_table(asked, found, scores)


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of ``vectors`` with the highest scores for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``; other columns are ignored. Each
    component ``x`` counts as ``floor(scale * x)``, and a score is the inner
    product of these whole numbers. Equal scores are ranked by ascending id, and
    a row is no candidate for itself. Rows without id, null vectors and vectors
    with null or non-finite components take no part; of rows with one id the one
    with the smallest vector counts; shorter vectors are continued with zeros.
    """
    rows, asked = (reliable_checkpoint(sound_vectors(df)) for df in (vectors, queries))
    size = grid(rows, asked)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    first = in_blocks(rows, asked, size, lambda r, q: leaders(r, q, scale, k), FOUND)
    cutoffs = first.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).where(F.col("rank") == k)
    asked = asked.join(cutoffs.select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"), F.col("vec_id").alias("cutoff_id")), "vec_id", "left").fillna({"cutoff": NO_CUTOFF, "cutoff_id": LAST_ID})
    found = in_blocks(rows, asked, size, lambda r, q: sufficient(r, q, scale), FOUND)
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty embeddings with the highest inner products for every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return highest_products(vectors, vectors.where("vec_id % 20 = 0"))
