"""Exact similarity join of texts by the Jaccard similarity of their word n-grams.

The domain of n-gram hashes is cut into equal ranges. Two sets whose similarity
reaches the threshold differ in at most ``k`` elements, so among the first
``k + q`` ranges that a set fills, at least ``q`` hold the same elements in
both. Each set therefore emits one signature for every choice of ``q`` of these
ranges, and sufficiently similar sets of one size band share a signature.

Sets that share a signature are compared by small parity sketches first: the
sketches of two sets never differ in more bits than the sets do in elements. What
stays connected that way forms families, and only within a family are the texts
themselves compared, exactly and in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benchlens.llm.arrow_text import find_words, mix, text_slices
from benchlens.llm.components import connected_components
from benchlens.session import reliable_checkpoint
from benchlens.sources.tables import read_table

#: Sets compared with each other in one go, by sketch and exactly.
BLOCK_SKETCHES, BLOCK_SETS = 2048, 256
#: Fewest bins of a sketch.
SKETCH_BITS = 1024
#: Chance that a set fills too few ranges, so that a link of it could be lost.
TOO_FEW = math.log(1e-15)
WEIGHTS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


class Similarity(NamedTuple):
    """Sets link when ``of * shared elements >= least * all elements``; ``words`` is the n-gram length."""

    words: int = 5
    least: int = 80
    of: int = 100

    def largest_partner(self, size: int) -> int:
        return size * self.of // self.least

    def differing(self, size: int) -> int:
        """Most elements in which a set of ``size`` differs from a linked set."""
        return (self.of - self.least) * (size + self.largest_partner(size)) // (self.of + self.least)


class Band(NamedTuple):
    number: int
    largest: int
    ranges: int
    chosen: int


@lru_cache(maxsize=None)
def band(similarity: Similarity, number: int) -> Band:
    """Parameters of one size band: the bands grow by half.

    ``ranges`` is the smallest number of ranges of which every set fills enough;
    more are chosen at a time where one range would hold few elements.
    """
    least = 1 if number == 0 else band(similarity, number - 1).largest + 1
    largest = least * 3 // 2
    sizes = sorted({*np.linspace(-(-least * similarity.least // similarity.of), largest, 9).astype(int).tolist()})
    best = None
    for chosen in (1, 2, 3, 4):
        if math.comb(similarity.differing(largest) + chosen, chosen) > 36 and best:
            break
        ranges = similarity.differing(largest) + chosen
        while not all(fills_enough(size, ranges, similarity.differing(size) + chosen) for size in sizes):
            ranges += 1 + ranges // 16
            if ranges > 1 << 20:
                break
        if ranges <= 1 << 20:
            best = Band(number, largest, ranges, chosen)
            if chosen * sizes[0] >= 4 * ranges:
                break
    return best or Band(number, largest, 1 << 20, 1)


def fills_enough(size: int, ranges: int, needed: int) -> bool:
    """Whether ``size`` random elements fill ``needed`` of ``ranges`` ranges, but for a negligible chance."""
    few = needed - 1
    if few <= 0:
        return size >= needed
    if size < needed or ranges < needed:
        return False
    ways = math.lgamma(ranges + 1) - math.lgamma(few + 1) - math.lgamma(ranges - few + 1)
    return ways + size * math.log(few / ranges) < TOO_FEW


@lru_cache(maxsize=4096)
def choices(of: int, chosen: int) -> np.ndarray:
    return np.array([*combinations(range(of), chosen)], dtype=np.int64).reshape(-1, chosen)


def signatures(items: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Signatures of one set, given as sorted distinct hashes."""
    size, differing = len(items), similarity.differing(len(items))
    if differing == 0:
        return np.zeros(0, dtype=np.uint64)
    number = 0
    while band(similarity, number).largest < size:
        number += 1
    bands = [band(similarity, number)]
    if similarity.largest_partner(size) > bands[0].largest:
        bands.append(band(similarity, number + 1))
    found = []
    for one in bands:
        place = (items >> np.uint64(32)) * np.uint64(one.ranges) >> np.uint64(32)
        starts = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1])
        wanted = min(differing + one.chosen, len(starts))
        contents = mix(np.add.reduceat(mix(items), starts)[:wanted])
        picked = contents if one.chosen == 1 else contents[choices(wanted, min(one.chosen, wanted))].sum(axis=1, dtype=np.uint64)
        found.append(mix(picked + np.uint64(one.number + 1)))
    return np.concatenate(found)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its word n-grams; a shorter text is one n-gram."""
    words = find_words(data, offsets, fold_case=True)
    hashes, total = words.hashes, max(len(words.hashes) - length + 1, 0)
    grams = np.zeros(total, dtype=np.uint64)
    for place in range(length):
        grams += hashes[place: place + total] * WEIGHTS[place]
    grams = mix(grams)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= length:
            items = np.sort(grams[a: b - length + 1])
            sets.append(items[np.concatenate([[True], items[1:] != items[:-1]])])
        else:
            sets.append(mix((hashes[a:b] * WEIGHTS[: b - a]).sum(keepdims=True, dtype=np.uint64))[: b - a])
    return sets


def set_key(items: np.ndarray) -> int:
    """A 64-bit name of a whole set."""
    return int((mix(items ^ np.uint64(0x5BF03635)).sum(dtype=np.uint64) + np.uint64(len(items))).astype(np.int64))


def sketch(items: np.ndarray) -> bytes:
    """For each of a number of bins, whether it holds an odd number of elements.

    There are at least as many bins as elements, else sets of long texts would all look alike.
    """
    bins = max(SKETCH_BITS, 1 << (len(items) - 1).bit_length())
    odd = np.bincount((items & np.uint64(bins - 1)).astype(np.int64), minlength=bins) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def profile(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Per document: size, name and sketch of its set; name and sketch are null without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                sets = shingle_sets(data, offsets, similarity.words)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([sketch(s) if len(s) else None for s in sets], pa.binary()),
                ], ["doc_id", "n_shingles", "set_key", "sketch"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_key long, sketch binary")


def signature_rows(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """``(signature, set_key)`` of every document's set; equal sets of one batch appear once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(1)):
                distinct = {set_key(s): s for s in shingle_sets(data, offsets, similarity.words) if len(s)}
                own = [signatures(s, similarity) for s in distinct.values()]
                names = np.repeat(np.array([*distinct], dtype=np.int64), [len(x) for x in own])
                marks = np.concatenate([*own, np.zeros(0, dtype=np.uint64)]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(marks), pa.array(names)], ["signature", "set_key"])

    return docs.mapInArrow(run, "signature long, set_key long")


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of successive rows with equal ``key``, from sorted batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a == b:
                continue
            if held and held[-1].column(key)[0].as_py() != values[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def link_block(keys: list[int], sets: list[np.ndarray], similarity: Similarity) -> list[tuple[int, int]]:
    """Edges that join all linked sets of a block; every pair not joined already is compared exactly."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    universe, which = np.unique(np.concatenate(sets), return_inverse=True)
    group = np.arange(len(sets))
    edges = []
    for i in range(len(sets) - 1):
        if (group[i:] == group[i]).all():
            continue
        inside = np.zeros(len(universe), dtype=np.int64)
        inside[which[starts[i]: starts[i] + sizes[i]]] = 1
        shared = np.add.reduceat(inside[which], starts)
        linked = similarity.of * shared >= similarity.least * (sizes[i] + sizes - shared)
        for other in set(group[linked].tolist()) - {int(group[i])}:
            edges.append((keys[i], keys[int(np.flatnonzero(linked & (group == other))[0])]))
            group[group == other] = group[i]
    return edges


def fold_sketches(sketches: list[bytes], width: int) -> np.ndarray:
    """Sketches of ``width`` bytes and more, all brought to that width: bins that fall together add up."""
    sizes = np.array([len(s) for s in sketches])
    folded = np.zeros((len(sketches), width // 8), dtype=np.uint64)
    for size in set(sizes.tolist()):
        own = np.flatnonzero(sizes == size)
        bits = np.frombuffer(b"".join(sketches[i] for i in own.tolist()), dtype=np.uint64)
        folded[own] = np.bitwise_xor.reduce(bits.reshape(len(own), size // width, -1), axis=1)
    return folded


def link_sketches(keys: np.ndarray, sizes: np.ndarray, sketches: list[bytes], similarity: Similarity) -> list[tuple[int, int]]:
    """Edges that connect all sets of a block whose sizes and sketches do not rule out a link.

    Sets are taken from small to large, so each meets only partners whose sketch is as wide as its own or wider.
    """
    order = np.argsort(sizes, kind="stable")
    keys, sizes, sketches = keys[order], sizes[order], [sketches[i] for i in order.tolist()]
    ends = np.searchsorted(sizes, sizes * similarity.of // similarity.least, side="right")
    group = np.arange(len(keys))
    edges, width, start = [], 0, 0
    for i, end in enumerate(ends.tolist()):
        if len(sketches[i]) != width:
            width, start = len(sketches[i]), i
            last = max(j for j in range(i, len(keys)) if len(sketches[j]) == width)
            folded = fold_sketches(sketches[i: ends[last]], width)
        others = group[i + 1: end]
        if (others == group[i]).all():
            continue
        bits = np.bitwise_count(folded[i + 1 - start: end - start] ^ folded[i - start]).sum(axis=1, dtype=np.int64)
        near = bits * (similarity.of + similarity.least) <= (similarity.of - similarity.least) * (sizes[i + 1: end] + sizes[i])
        for other in set(others[near].tolist()) - {int(group[i])}:
            edges.append((int(keys[i]), int(keys[i + 1 + np.flatnonzero(near & (others == other))[0]])))
            group[group == other] = group[i]
    return edges


def edges_by_cell(cells: DataFrame, link: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
    """Edges ``(a, b)`` that ``link`` finds among the rows of each ``cell``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for table in runs(batches, "cell"):
            found += link(table)
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def blocks_that_meet(groups: DataFrame, members: Column, most: int) -> DataFrame:
    """``(cell, set_key)`` from ``(group, set_key)``: groups of over ``most`` sets are cut into blocks that meet in pairs."""
    blocks = F.ceil(members / most).cast("int")
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    return (
        groups.withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "set_key")
    )


def near_duplicates(docs: DataFrame, similarity: Similarity = Similarity(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included. A null, empty or blank text has no n-grams and links with
    nothing; texts with equal sets link whatever their number. Ids are expected
    to be distinct and not null; other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    members = reliable_checkpoint(profile(docs, similarity))
    classes = members.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("size"), F.min("sketch").alias("sketch"))

    same = Window.partitionBy("signature")
    shared = (
        signature_rows(docs, similarity).withColumns({"low": F.min("set_key").over(same), "high": F.max("set_key").over(same)})
        .where("low < high").select("signature", "set_key").dropDuplicates()
    )
    # Signatures shared by the same sets lead to the same comparisons: one is enough.
    count = F.count(F.lit(1)).over(same)
    groups = shared.select(F.xxhash64(F.bit_xor(F.xxhash64("set_key")).over(same), count).alias("group"), count.alias("members"), "set_key").dropDuplicates()
    cells = reliable_checkpoint(blocks_that_meet(groups, F.col("members"), BLOCK_SKETCHES))

    def by_sketch(table: pa.Table) -> list[tuple[int, int]]:
        return link_sketches(table.column("set_key").to_numpy(), table.column("size").to_numpy(), table.column("sketch").to_pylist(), similarity)

    def by_text(table: pa.Table) -> list[tuple[int, int]]:
        sets = []
        for _, data, offsets in text_slices(table.column("text").combine_chunks()):
            sets += shingle_sets(data, offsets, similarity.words)
        return link_block(table.column("set_key").to_pylist(), sets, similarity)

    sketched = cells.join(classes.select("set_key", "size", "sketch"), "set_key")
    families = connected_components(edges_by_cell(sketched, by_sketch), "a", "b").select(F.col("component").alias("group"), F.col("node").alias("set_key"))
    sizes = families.groupBy("group").agg(F.count(F.lit(1)).alias("members"))
    wanted = families.join(sizes, "group").join(classes.select("set_key", "doc_id"), "set_key")
    texts = docs.join(wanted.select("doc_id", "set_key"), "doc_id").select("set_key", "text")
    met = blocks_that_meet(wanted.select("group", "set_key", "members"), F.col("members"), BLOCK_SETS)
    components = connected_components(edges_by_cell(met.join(texts, "set_key"), by_text), "a", "b")

    classes = classes.select("set_key", "doc_id")
    firsts = components.withColumnRenamed("node", "set_key").join(classes, "set_key")
    lowest = firsts.groupBy("component").agg(F.min("doc_id").alias("lowest"))
    joined = firsts.join(lowest, "component").select("set_key", "lowest")
    named = classes.join(joined, "set_key", "left").select("set_key", F.coalesce("lowest", "doc_id").alias("component_id"))
    return members.join(named, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of 3-word shingles reach a Jaccard similarity of 0.9."""
    return near_duplicates(read_table(spark, folder, "documents"), Similarity(words=3, least=90))
