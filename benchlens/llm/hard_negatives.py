"""Hard negatives for contrastive training, mined with a secondary sort.

An anchor's positives are the rows of its own label that score highest with it.
Each positive opens a window below its score, and the best rows of other labels
inside the window are its hard negatives: close to the anchor, but not so close
that they may be positives without the label.

Scores are shuffled under the key (anchor, descending score, id) and sorted within
partitions. One pass over a partition then meets an anchor's rows from the best
to the worst: positives open windows, and negatives are emitted for each open
window they fall into. Nothing but the open windows is held. Blocks send only rows
that can be among the first of a window, so an anchor's share of the shuffle
doesn't grow with the size of its label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benchlens.llm.vector_blocks import grid, in_blocks, scored, sound_vectors, top
from benchlens.session import reliable_checkpoint

PAIRS = "anchor_id long, score long, negative boolean, vec_id long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
#: Rows of a batch that the last pass returns.
BATCH_ROWS = 16_384


def pair_table(anchors: list[int], scores: list[np.ndarray], ids: list[np.ndarray], negative: bool) -> pa.Table:
    none = np.zeros(0, dtype=np.int64)
    anchor = np.repeat(np.array(anchors, dtype=np.int64), [len(x) for x in ids])
    return pa.table({"anchor_id": anchor, "score": np.concatenate([none, *scores]).astype(np.int64), "negative": np.full(len(anchor), negative), "vec_id": np.concatenate([none, *ids])})


def best_positives(rows: pa.Table, anchors: pa.Table, scale: int, k: int) -> pa.Table:
    """The ``k`` best rows with each anchor's label."""
    ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
    anchor_ids, own = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
    alike = {label: np.flatnonzero(labels == label) for label in np.unique(own)}
    scores, found = [], []
    for start, (block,) in scored(rows, anchors, scale):
        for a, line in enumerate(block, start):
            places = alike[own[a]]
            places = places[ids[places] != anchor_ids[a]]
            places = places[top(line[places], k)]
            scores.append(line[places])
            found.append(ids[places])
    return pair_table(anchor_ids.tolist(), scores, found, False)


def first_in_windows(rows: pa.Table, anchors: pa.Table, scale: int, k: int, band: tuple[int, int]) -> pa.Table:
    """The first ``k`` rows of other labels in the window of each of the anchors' ``positives``."""
    ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
    anchor_ids, own = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
    positives = anchors.column("positives").to_pylist()
    scores, found = [], []
    for start, (block,) in scored(rows, anchors, scale):
        for a, line in enumerate(block, start):
            windows = [window(p, band) for p in set(positives[a])]
            reach = np.flatnonzero((line <= max(high for _, high in windows)) & (line >= min(low for low, _ in windows)) & (labels != own[a]))
            near, places = line[reach], [reach[:0]]
            for low, high in windows:
                inside = reach[(near >= low) & (near <= high)]
                places.append(inside[top(line[inside], k)])
            chosen = np.unique(np.concatenate(places))
            scores.append(line[chosen])
            found.append(ids[chosen])
    return pair_table(anchor_ids.tolist(), scores, found, True)


def window(score: int, band: tuple[int, int]) -> tuple[int, int]:
    """Lowest and highest negative score from ``band[0]`` to ``band[1]`` per cent of a positive score."""
    return -(-band[0] * score // 100), band[1] * score // 100


def emit_negatives(batches: Iterator[pa.RecordBatch], k: int, band: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """One pass over pairs in the order of their key."""
    names = [field.split()[0] for field in MINED.split(", ")]
    anchor, windows, out = None, [], []

    def batch() -> pa.RecordBatch:
        columns = zip(*out) if out else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "rank" else pa.int64()) for n, c in zip(names, columns)], names)

    for pairs in batches:
        for pair_anchor, score, negative, vec_id in zip(*(c.to_pylist() for c in pairs.columns)):
            if pair_anchor != anchor:
                anchor, windows = pair_anchor, []
            if not negative:
                windows.append([vec_id, score, *window(score, band), 0])
                continue
            windows = [w for w in windows if w[4] < k and w[2] <= score]
            for w in windows:
                if score <= w[3]:
                    w[4] += 1
                    out.append((anchor, w[0], w[4], vec_id, w[1], score))
        if len(out) >= BATCH_ROWS:
            yield batch()
            out = []
    yield batch()


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for each row of ``anchors``.

    Both tables have ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored. Each component ``x`` counts as ``floor(scale * x)``, and a score is
    the inner product of these whole numbers; higher scores come first, ties by
    ascending id. An anchor's positives are its first ``positives`` other rows of
    the same label. For each positive, the first ``negatives`` rows of other
    labels follow whose score lies from ``band[0]`` to ``band[1]`` per cent of
    the positive's; a positive score below zero has no such rows.

    Rows without id or label, null vectors and vectors with null or non-finite
    components take no part; of rows with one id the smallest counts; shorter
    vectors are continued with zeros.
    """
    rows, asked = (reliable_checkpoint(sound_vectors(df.where("label is not null"), "label")) for df in (vectors, anchors))
    size = grid(rows, asked)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    alike = in_blocks(rows, asked, size, lambda r, a: best_positives(r, a, scale, positives), PAIRS)
    alike = reliable_checkpoint(alike.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives).drop("rank"))

    opened = alike.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("positives"))
    others = in_blocks(rows, asked.join(opened, "vec_id"), size, lambda r, a: first_in_windows(r, a, scale, negatives, band), PAIRS)
    key = ["anchor_id", F.desc("score"), "negative", "vec_id"]
    return alike.union(others).repartition("anchor_id").sortWithinPartitions(*key).mapInArrow(lambda pairs: emit_negatives(pairs, negatives, band), MINED)
