"""Text probabilities from a weighted backoff automaton over word n-grams.

The state of the automaton is the last word. It has an arc for every word pair
of the corpus, weighted with its smoothed probability, and a failure arc to the
state without context, weighted with the probability left over. One pass over a
text carries the state along and adds up logarithms.

Every task holds the frequent words and word pairs; what is frequent is a share
of all tokens, so they have a size bound however large the corpus. All other
words and pairs stay distributed and meet the texts that need them: an arc is
worth the failure arc and the single word, plus a gain from the pair's count, and
the gains of a text are added up where the pairs are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchlens.llm.arrow_text import find_words, list_column, mix, text_slices
from benchlens.llm.jaccard_join import runs
from benchlens.session import reliable_checkpoint
from benchlens.sources.tables import read_table

#: Least shares of all tokens: words whose counts go to every task (at most two million), words whose pairs may be
#: arcs in every task (at most twenty thousand) and word pairs that are such arcs (at most two million).
COUNTED, STATE, ARC = 5e-7, 5e-5, 5e-7
#: Taken off each word's count and given to words not seen.
DISCOUNT = 0.5
#: Occurrences of a context that weigh as much as the single words' frequencies.
PRIOR = 100
#: The hash that stands for the end of a text.
END = np.uint64(0x1D872B41)
#: Distinct hashes that a task gathers before it passes them on.
GATHERED = 1_000_000
#: Training tokens per bucket of word pairs.
BUCKET_TOKENS = 3_000_000
#: Stands for the word before a text's first.
START = np.uint64(0)
#: In the key of a pair whose second word is frequent, the bits of the first word (its place, or
#: a hash if it is rare); the others are the second word's place.
FIRST_BITS = np.uint64(43)


class Automaton(NamedTuple):
    """``words`` (sorted hashes) and ``counts`` of frequent words; ``state`` is a word's state or -1. ``arcs`` are
    sorted pairs ``state * states + next state`` with log10 weights ``weights``; ``failures`` are the log10 weights after each word."""

    words: np.ndarray
    counts: np.ndarray
    state: np.ndarray
    arcs: np.ndarray
    weights: np.ndarray
    failures: np.ndarray
    tokens: int
    distinct: int


class Counts(NamedTuple):
    """``words`` has ``(key, n)`` of every distinct token, ``pairs`` the packed word pairs that are no arcs."""

    words: DataFrame
    pairs: DataFrame


def tokens_of(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, token hashes, where each text's tokens start)``; every text closes with ``END``."""
    for row, data, offsets in text_slices(column):
        words = find_words(data, offsets, fold_case=True)
        first = words.first + np.arange(len(offsets))
        hashes = np.full(first[-1], END, dtype=np.uint64)
        hashes[np.arange(len(words.hashes)) + np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))] = words.hashes
        yield row, hashes, first


def counted(texts: DataFrame, keys: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``(key, n)`` over all texts; ``keys`` turns tokens and text starts into the keys to count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            for _, hashes, first in tokens_of(batch.column("text")):
                new, n = np.unique(keys(hashes, first), return_counts=True)
                both, which = np.unique(np.concatenate([held, new]), return_inverse=True)
                held, counts = both, np.bincount(which, np.concatenate([counts, n]), minlength=len(both)).astype(np.int64)
                if len(held) > GATHERED:
                    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts)], ["key", "n"])
                    held, counts = held[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts)], ["key", "n"])

    return texts.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def locate(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted value in a sorted array, or -1."""
    if not len(known):
        return np.full(len(wanted), -1)
    place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[place] == wanted, place, -1)


def pair_keys(words: np.ndarray, state: np.ndarray, states: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    def keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        place = locate(words, hashes)
        own = np.where(place >= 0, state[place], -1) if len(words) else place
        begins = np.zeros(len(hashes) + 1, dtype=bool)
        begins[first] = True
        inside = (own[:-1] >= 0) & (own[1:] >= 0) & ~begins[1:-1]
        return own[:-1][inside] * states + own[1:][inside]

    return keys


def arc_places(model: Automaton, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's place among the frequent words, and that of the arc which leads to it; -1 for none."""
    place = locate(model.words, hashes)
    state = np.where(place >= 0, model.state[place], -1) if len(model.words) else place
    before = np.concatenate([[-1], state[:-1]])
    before[first[:-1]] = -1
    states = int((model.state >= 0).sum())
    return place, locate(model.arcs, np.where((before >= 0) & (state >= 0), before * states + state, -1))


PACKED = "bucket long, block long, asked boolean, frequent boolean, size long, keys binary, words binary, owners binary, n binary, texts binary"


def squeeze(values: np.ndarray) -> bytes:
    """Compressed numbers, first bytes first: in sorted numbers most high bytes are equal."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return pa.compress(planes, codec="zstd", asbytes=True) if planes else b""


def expand(data: bytes, size: int, kind: type) -> np.ndarray:
    """The numbers that ``squeeze`` made ``data`` of."""
    width = np.dtype(kind).itemsize
    planes = pa.decompress(data, size * width, codec="zstd", asbytes=True) if data else b""
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(width, -1).T).view(kind).ravel()


def packed_pairs(texts: DataFrame, model: Automaton, asked: bool) -> DataFrame:
    """Word pairs that are no arcs, packed by bucket; ``asked`` ones name their text by its place in the block.

    A block holds the pairs that a task packs at once. The hashes of its texts go with its first row.
    Pairs with a frequent second word are dealt by pair. Others are dealt by
    their second word, so that its bucket knows its count, too.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    buckets = np.uint64(-(-model.tokens // BUCKET_TOKENS) or 1)

    def pack(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        first, words, place, owners = (np.concatenate(x) for x in zip(*held))
        texts, owners = np.unique(owners, return_inverse=True)
        block, texts = int(np.bitwise_xor.reduce(texts)), texts.tobytes()
        for frequent in (True, False):
            own = (place >= 0) == frequent
            keys, second, n = first[own], words[own], np.zeros(0, dtype=np.uint32)
            owner = owners[own] if asked else owners
            if frequent:
                keys = (place[own].astype(np.uint64) << FIRST_BITS) | keys
                if not asked:
                    keys, n = np.unique(keys, return_counts=True)
            bucket = (mix(keys if frequent else second) % buckets).astype(np.int64)
            order = np.lexsort([keys if frequent else second, bucket])
            names, starts = np.unique(bucket[order], return_index=True)
            columns = [keys, second[:0] if frequent else second, owner.astype(np.uint32), n.astype(np.uint32)]
            columns = [np.split(c[order], starts[1:]) if len(c) else [c] * len(names) for c in columns]
            if len(names):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array([block] * len(names)), pa.array([asked] * len(names)), pa.array([frequent] * len(names)), pa.array([len(x) for x in columns[0]]),
                     *[pa.array(list(map(squeeze, c)), pa.binary()) for c in columns], pa.array([texts, *[b""] * (len(names) - 1)], pa.binary())],
                    ["bucket", "block", "asked", "frequent", "size", "keys", "words", "owners", "n", "texts"],
                )
                texts = b""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            text_keys = batch.column("text_key").to_numpy()
            for row, hashes, first in tokens_of(batch.column("text")):
                place, arc = arc_places(shared.value, hashes, first)
                before = np.concatenate([[START], hashes[:-1]])
                before[first[:-1]] = START
                use = (arc < 0) & ((before != START) | ((place < 0) & (not asked)))
                owners = np.repeat(text_keys[row: row + len(first) - 1], np.diff(first))[use] if asked else np.zeros(0, dtype=np.int64)
                known = np.concatenate([[-1], place[:-1]])
                known[first[:-1]] = -1
                code = np.where(known >= 0, known.astype(np.uint64), mix(before) >> (np.uint64(65) - FIRST_BITS) | np.uint64(1) << (FIRST_BITS - np.uint64(1)))
                held.append((code[use], hashes[use], place[use], owners))
                size += len(held[-1][0])
                if size > GATHERED:
                    yield from pack(held)
                    held, size = [], 0
        if held:
            yield from pack(held)

    return texts.select("text", F.xxhash64("text").alias("text_key")).mapInArrow(run, PACKED)


def pair_gains(texts: DataFrame, model: Automaton, pairs: DataFrame) -> DataFrame:
    """``(text_key, gain)``: what the counts of pairs that are no arcs add to the log10 weights of all texts with that hash.

    A bucket answers each block of texts with one row, and the answers of a block are added up together.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def unpack(rows: pa.Table, name: str, kind: type) -> np.ndarray:
        return np.concatenate([np.zeros(0, dtype=kind), *[expand(x, n, kind) for x, n in zip(rows.column(name).to_pylist(), rows.column("size").to_pylist())]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "bucket"):
            asked, frequent = (table.column(c).to_numpy() for c in ("asked", "frequent"))
            for kind in (True, False):
                seen, wanted = (table.filter(pa.array((asked == side) & (frequent == kind))) for side in (False, True))
                known, keys = unpack(seen, "keys", np.uint64), unpack(wanted, "keys", np.uint64)
                if kind:
                    known, which = np.unique(known, return_inverse=True)
                    n = np.bincount(which, unpack(seen, "n", np.uint32), minlength=len(known))
                else:
                    words, second = unpack(seen, "words", np.uint64), unpack(wanted, "words", np.uint64)
                    known, n = np.unique(mix(known + words * np.uint64(3)), return_counts=True)
                    keys = mix(keys + second * np.uint64(3))
                place = locate(known, keys)
                found = place >= 0
                if not found.any() and not any(wanted.column("texts").to_pylist()):
                    continue
                if kind:
                    uses = shared.value.counts[(keys[found] >> FIRST_BITS).astype(np.int64)]
                else:
                    words, total = np.unique(words, return_counts=True)
                    uses = total[locate(words, second[found])]
                gain = np.log10(1 + n[place[found]] * shared.value.tokens / (PRIOR * (uses - DISCOUNT)))
                row = np.repeat(np.arange(wanted.num_rows), wanted.column("size").to_numpy())[found]
                starts, owners = np.searchsorted(row, np.arange(wanted.num_rows + 1)), unpack(wanted, "owners", np.uint32)[found]
                sizes, places, gains = [], [], []
                for start, stop in zip(starts, starts[1:]):
                    own, which = np.unique(owners[start:stop], return_inverse=True)
                    sizes.append(len(own))
                    places.append(squeeze(own))
                    gains.append(np.bincount(which, gain[start:stop]).astype(np.float32).tobytes())
                columns = [*(wanted.column(c).combine_chunks() for c in ("block", "texts")), pa.array(sizes, pa.int64()), pa.array(places, pa.binary()), pa.array(gains, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["block", "texts", "size", "owners", "gains"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "block"):
            texts = np.frombuffer(max(table.column("texts").to_pylist(), key=len), dtype=np.int64)
            gains = np.frombuffer(b"".join(table.column("gains").to_pylist()), dtype=np.float32)
            sums = np.bincount(unpack(table, "owners", np.uint32), gains, minlength=len(texts))
            yield pa.RecordBatch.from_arrays([pa.array(texts), pa.array(sums)], ["text_key", "gain"])

    met = pairs.union(packed_pairs(texts, model, True)).repartition("bucket").sortWithinPartitions("bucket")
    answers = met.mapInArrow(run, "block long, texts binary, size long, owners binary, gains binary").repartition("block").sortWithinPartitions("block")
    return answers.mapInArrow(total, "text_key long, gain double").groupBy("text_key").agg(F.sum("gain").alias("gain"))


def train(texts: DataFrame) -> tuple[Automaton, Counts]:
    """The automaton, and the counts of every distinct token and word pair in the ``text`` column."""
    counts = reliable_checkpoint(counted(texts, lambda hashes, first: hashes.view(np.int64)))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = counts.where((F.col("n") >= COUNTED * total) | (F.col("key") == int(END))).toArrow()
    words = frequent.column("key").to_numpy().view(np.uint64)
    order = np.argsort(words)
    words, n = words[order], frequent.column("n").to_numpy()[order]
    state = np.where(n >= STATE * total, 0, -1)
    states = int((state == 0).sum())
    state[state == 0] = np.arange(states)
    pairs = counted(texts, pair_keys(words, state, states)).where(F.col("n") >= max(ARC * total, 1)).toArrow()
    arcs, seen = pairs.column("key").to_numpy(), pairs.column("n").to_numpy()
    order = np.argsort(arcs)
    arcs, seen = arcs[order], seen[order]
    uses = n[state >= 0]
    source, target = (arcs // states, arcs % states) if states else (arcs, arcs)
    weights = np.log10((seen + PRIOR * (uses[target] - DISCOUNT) / max(total, 1)) / (uses[source] + PRIOR))
    model = Automaton(words, n, state, arcs, weights, np.log10(PRIOR / (n + PRIOR)), total, distinct)
    return model, Counts(counts, packed_pairs(texts, model, False))


def score_texts(texts: DataFrame, model: Automaton, counts: Counts) -> DataFrame:
    """``texts`` without ``text``, with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``base_score`` adds up smoothed frequencies of single tokens; ``score`` is
    the automaton's log10 probability, in which all unseen words are one event.
    Null, empty and blank texts consist of their end alone. Repeated rows are
    scored one by one. Columns of ``texts`` that have the new names are replaced.
    """
    texts = texts.drop("n_tokens", "n_known", "base_score", "score", "n_frequent", "base", "steps", "rare", "row", "text_key")
    shared = texts.sparkSession.sparkContext.broadcast(model)
    tokens, distinct = model.tokens, model.distinct
    gains = pair_gains(texts, model, counts.pairs)
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    others = [c for c in texts.columns if c != "text"]
    base_total = float(np.log10(tokens + 0.1 * (distinct + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for row, hashes, first in tokens_of(batch.column("text")):
                place, arc = arc_places(known, hashes, first)
                found = place >= 0
                n = np.where(found, known.counts[place], 1) if len(known.words) else np.ones(len(hashes), dtype=np.int64)
                before = np.concatenate([[-1], place[:-1]])
                before[first[:-1]] = -1
                alone = np.where(found, np.log10((n - DISCOUNT) / max(tokens, 1)), 0.0)
                failure = np.where(before >= 0, known.failures[before], 0.0) if len(known.words) else 0.0
                step = np.where(arc >= 0, known.weights[arc], failure + alone) if len(known.arcs) else failure + alone
                base = np.where(found, np.log10(n + 0.1), 0.0)
                rare = np.concatenate([[0], np.cumsum(~found)])[first]
                size = len(first) - 1
                columns = [batch.column(c).slice(row, size) for c in others]
                columns += [pa.array(x) for x in (np.diff(first), np.add.reduceat(found.astype(np.int64), first[:-1]), np.add.reduceat(base, first[:-1]), np.add.reduceat(step, first[:-1]))]
                yield pa.RecordBatch.from_arrays([*columns, list_column(hashes[~found].view(np.int64), rare)], [*others, "n_tokens", "n_frequent", "base", "steps", "rare"])

    kept = texts.select(*others, "text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields if f.name != "text")
    walked = reliable_checkpoint(kept.mapInArrow(run, f"{fields}, n_tokens long, n_frequent long, base double, steps double, rare array<long>"))
    walked = walked.withColumn("row", F.monotonically_increasing_id())
    rare = walked.select("row", F.explode("rare").alias("key")).join(counts.words.where((F.col("n") < COUNTED * tokens) & (F.col("key") != int(END))), "key", "left")
    unseen = max(DISCOUNT * distinct, DISCOUNT) / max(tokens, 1)
    added = rare.groupBy("row").agg(
        F.count("n").alias("n_rare"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_base"),
        F.sum(F.log10(F.when(F.col("n").isNull(), unseen).otherwise((F.col("n") - DISCOUNT) / max(tokens, 1)) * PRIOR / (F.coalesce("n", F.lit(0)) + PRIOR))).alias("rare_steps"),
    )
    # Texts with one hash are equal; each gets its share of their common sum.
    shares = walked.groupBy("text_key").agg(F.count(F.lit(1)).alias("texts")).join(gains, "text_key").select("text_key", (F.col("gain") / F.col("texts")).alias("gain"))
    return walked.join(added, "row", "left").join(shares, "text_key", "left").select(
        *[c for c in others if c != "text_key"], "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * base_total).alias("base_score"),
        (F.col("steps") + F.coalesce("rare_steps", F.lit(0.0)) + F.coalesce("gain", F.lit(0.0))).alias("score"),
    )


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model, counts = train(docs.where(~held_out))
    scored = score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), model, counts)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
