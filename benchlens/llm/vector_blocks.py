"""Exact inner products between two tables of vectors, a block of each at a time.

Both tables are dealt into stripes by id. Every pair of stripes meets in one
task, whose memory is bounded by the stripes' sizes. What the task returns
should be bounded per query, so that no list of all pairs ever exists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlens.llm.arrow_text import ranges

#: Most rows and queries that meet in one task, fewest rows worth a task of their own, and queries scored at once.
STRIPE_ROWS, STRIPE_QUERIES, LEAST_ROWS, CHUNK_QUERIES = 65_536, 16_384, 1024, 128
#: Scaled components are held within this bound, so that scores of up to 511 components fit 64 bits.
LARGEST = float(1 << 27)


class Grid(NamedTuple):
    """Number of stripes of rows and of queries."""

    down: int
    across: int


def sound_vectors(vectors: DataFrame, *others: str) -> DataFrame:
    """``(vec_id, *others, embedding)`` with one row per id.

    Rows without id or vector, and vectors with null or non-finite components,
    are left out. Of several rows with one id the smallest stays.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(F.col("vec_id").isNotNull() & finite).select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(*others, "embedding").alias("row"))
    return sound.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def grid(rows: DataFrame, queries: DataFrame) -> Grid:
    """Stripes for two tables: small enough for one task, and enough of them to use all cores."""
    n_rows, n_queries = rows.count(), queries.count()
    spread = min(-(-n_rows // LEAST_ROWS), 2 * rows.sparkSession.sparkContext.defaultParallelism)
    return Grid(max(-(-n_rows // STRIPE_ROWS), spread, 1), max(-(-n_queries // STRIPE_QUERIES), 1))


def in_blocks(rows: DataFrame, queries: DataFrame, size: Grid, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``work(rows, queries)`` for every pair of stripes; rows come in ascending order of id."""

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        return work(left.sort_by("vec_id"), right)

    place = F.xxhash64("vec_id")
    rows = rows.withColumn("down", F.pmod(place, F.lit(size.down))).withColumn("across", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(size.across - 1).cast("long"))))
    queries = queries.withColumn("across", F.pmod(place, F.lit(size.across))).withColumn("down", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(size.down - 1).cast("long"))))
    return rows.groupBy("down", "across").cogroup(queries.groupBy("down", "across")).applyInArrow(meet, schema)


def whole_numbers(column: pa.ChunkedArray, scale: int, width: int) -> np.ndarray:
    """``floor(scale * x)`` of all components, a row for each vector; shorter vectors end in zeros."""
    lengths = pc.list_value_length(column).to_numpy().astype(np.int64)
    flat = pc.list_flatten(column).to_numpy().astype(np.float64)
    out = np.zeros((len(lengths), width))
    out[np.repeat(np.arange(len(lengths)), lengths), ranges(np.zeros(len(lengths), dtype=np.int64), lengths)] = np.clip(np.floor(scale * flat), -LARGEST, LARGEST)
    return out


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers in the fastest number type that keeps them exact."""
    most = rows.shape[1] * np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0)
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    return queries.astype(kind) @ rows.astype(kind).T


def scored(rows: pa.Table, queries: pa.Table, scale: int, parts: int = 1) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For some queries at a time, the first one's place and a matrix of scores (query, row) for each part of the components."""
    width = max([1, *(pc.max(pc.list_value_length(t.column("embedding"))).as_py() or 0 for t in (rows, queries))])
    own, asked = (whole_numbers(t.column("embedding"), scale, width) for t in (rows, queries))
    cuts = [width * p // parts for p in range(parts + 1)]
    for start in range(0, len(asked), CHUNK_QUERIES):
        some = asked[start: start + CHUNK_QUERIES]
        yield start, [products(some[:, a:b], own[:, a:b]) for a, b in zip(cuts, cuts[1:])]


def top(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, equal ones in their order."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        places = np.arange(len(scores))
    return places[np.argsort(-scores[places], kind="stable")[:k]]
