"""Approximate nearest neighbours with randomly rotated one-bit codes.

Each vector is centred, scaled to length one and rotated at random; only the
signs stay, packed into bits, with two correction scalars. The codes give an
unbiased estimate of the inner product with a query and a bound on its error,
so only vectors whose closest possible distance can still enter a query's best
are compared exactly. Queries meet the indexed rows in blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benchlens.sources.tables import read_table

#: Rows of the index sample that gives the centre.
CENTRE_SAMPLE = 4096
#: Rows and queries that meet in one task; rows are read a part at a time.
STRIPE_ROWS, STRIPE_QUERIES, PART_ROWS = 32_768, 1024, 2048
#: Standard errors that the error bound covers.
CONFIDENCE = 3.5
SEED = 7


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, size)))[0].astype(np.float32)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of a list column with equally long lists."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def index_vectors(vectors: DataFrame, centre: np.ndarray) -> DataFrame:
    """``vectors`` with ``code`` (packed signs), ``length`` and ``fit`` (inner product of code and vector)."""
    size = len(centre)

    def run(batches):
        turn = rotation(size)
        for batch in batches:
            rest = matrix(batch.column("embedding")) - centre
            length = np.linalg.norm(rest, axis=1)
            turned = rest / np.maximum(length, 1e-300)[:, None] @ turn
            fit = np.maximum(np.abs(turned).sum(axis=1) / math.sqrt(size), 1e-6)
            code = pa.array([row.tobytes() for row in np.packbits(turned > 0, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, code, pa.array(length), pa.array(fit)], [*batch.schema.names, "code", "length", "fit"])

    return vectors.mapInArrow(run, "vec_id long, embedding array<float>, code binary, length double, fit double")


def nearest_in_stripe(rows: pa.Table, queries: pa.Table, centre: np.ndarray, k: int) -> pa.Table:
    """The ``k`` nearest of ``rows`` for each query, nearest first, ties to the smaller id."""
    size = len(centre)
    ids, query_ids = rows.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
    wanted = matrix(queries.column("embedding"))
    rest = wanted - centre
    turned, reach = (rest @ rotation(size)).astype(np.float32), np.linalg.norm(rest, axis=1)
    best = [(np.zeros(0), np.zeros(0, dtype=np.int64))] * len(wanted)
    for start in range(0, len(ids), PART_ROWS):
        part = rows.slice(start, PART_ROWS)
        exact, own = matrix(part.column("embedding")), ids[start: start + PART_ROWS]
        packed = np.frombuffer(b"".join(part.column("code").to_pylist()), dtype=np.uint8).reshape(len(own), -1)
        signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
        length, fit = part.column("length").to_numpy(), part.column("fit").to_numpy()
        inner = (turned @ signs.T) / math.sqrt(size) / fit
        middle = length**2 + reach[:, None] ** 2 - 2 * length * inner
        slack = 2 * length * np.sqrt(np.maximum(1 - fit**2, 0)) / fit * (CONFIDENCE / math.sqrt(max(size - 1, 1))) * reach[:, None] + 1e-5
        for q in range(len(wanted)):
            other = own != query_ids[q]
            known, limit = best[q], np.inf
            if other.sum() >= k:
                limit = np.partition(np.where(other, middle[q] + slack[q], np.inf), k - 1)[k - 1]
            if len(known[0]) == k:
                limit = min(limit, known[0][-1] ** 2 + 1e-9)
            chosen = np.flatnonzero(other & (middle[q] - slack[q] <= limit))
            distance = np.concatenate([known[0], np.sqrt(((exact[chosen] - wanted[q]) ** 2).sum(axis=1))])
            found = np.concatenate([known[1], own[chosen]])
            order = np.lexsort([found, distance])[:k]
            best[q] = distance[order], found[order]
    counts = [len(b[1]) for b in best]
    return pa.table({
        "query_id": np.repeat(query_ids, counts),
        "vec_id": np.concatenate([b[1] for b in best]),
        "score": np.concatenate([b[0] for b in best]),
    })


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: up to ``k`` nearest rows of ``vectors`` for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``; ``score`` is the exact Euclidean
    distance. A row is no neighbour of itself, and of rows with one id the one with
    the smallest vector counts. Vectors that are null,
    zero, hold null or non-finite components, or differ in length from most
    others take no part.
    """
    spark = vectors.sparkSession

    def sound(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding")).where(
            finite & F.exists("embedding", lambda x: x != 0)
        ).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    rows, asked = sound(vectors), sound(queries)
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").collect()
    empty = "query_id long, rank int, vec_id long, score double"
    n_queries = asked.count()
    if not sizes or not n_queries:
        return spark.createDataFrame([], empty)
    size, n_rows = sizes[0]["size"], sizes[0]["count"]
    rows, asked = rows.where(F.size("embedding") == size), asked.where(F.size("embedding") == size)
    centre = matrix(rows.limit(CENTRE_SAMPLE).select("embedding").toArrow().column(0)).mean(axis=0)

    down = max(-(-n_rows // STRIPE_ROWS), 2 * spark.sparkContext.defaultParallelism)
    across = -(-n_queries // STRIPE_QUERIES)
    place = F.xxhash64("vec_id")
    indexed = index_vectors(rows, centre).withColumn("down", F.pmod(place, F.lit(down))).withColumn("across", F.explode(F.sequence(F.lit(0), F.lit(across - 1))))
    asked = asked.withColumn("across", F.pmod(place, F.lit(across)).cast("int")).withColumn("down", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(down - 1).cast("long"))))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        return nearest_in_stripe(left, right, centre, k)

    found = indexed.groupBy("down", "across").cogroup(asked.groupBy("down", "across")).applyInArrow(meet, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
