"""Token ids in plain binary files, with an index that finds any document in constant time.

Shards hold nothing but ids, as little-endian unsigned integers in document
order (of 16 bits where the vocabulary allows, else 32). The index is a minimal perfect hash: keys fall into buckets, and each
bucket stores one displacement for every few keys such that its ``n`` keys fill
exactly ``n`` slots. A slot holds the key's fingerprint, shard and position, so
a lookup computes one slot, and a key that was never stored is recognised.

Where several documents share an id, the slot holds the first and the bucket
lists the others. Documents without id cannot be looked up; their places are a
table of their own.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benchlens.llm.arrow_text import WordCoder, mix, text_slices
from benchlens.llm.bpe import tokenizer_spec
from benchlens.llm.jaccard_join import runs
from benchlens.session import fresh_dir, reliable_checkpoint
from benchlens.sources.tables import read_table

#: Keys per bucket of the index, and per displacement.
BUCKET_KEYS, GROUP_KEYS = 4096, 4
SLOT = np.dtype([("fingerprint", "<u4"), ("shard", "<u4"), ("start", "<u8"), ("size", "<u4")])
#: A further document of the key in ``slot``.
REPEAT = np.dtype([("slot", "<u4"), ("shard", "<u4"), ("start", "<u8"), ("size", "<u4")])


@lru_cache(maxsize=1)
def library_coder(spec: str) -> WordCoder:
    """Codes words with the tokenizers library; it cuts texts at white space, so words can be coded on their own.

    Tasks that share a Python process share the coder and the words it knows.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(words), 2000):
            yield from (e.ids for e in tokenizer.encode_batch_fast(words[start: start + 2000], add_special_tokens=False))

    return WordCoder(encode, remembered=600_000)


def id_type(spec: str) -> str:
    """The numpy type of stored ids."""
    parsed = json.loads(spec)
    highest = max(max(parsed["model"]["vocab"].values()), *(t["id"] for t in parsed["added_tokens"]), 0)
    return "<u2" if highest < 1 << 16 else "<u4"


def write_shards(docs: DataFrame, spec: str, end_id: int, folder: str) -> DataFrame:
    """Write the ids of every text, each followed by ``end_id``, in ascending ``doc_id`` order.

    Returns ``(doc_id, file, start, size)``, counted in ids. A task that is run
    again writes a new file; files that no row names are leftovers.
    """
    shared, kind = docs.sparkSession.sparkContext.broadcast(spec), id_type(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        coder = library_coder(shared.value)
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        name, written = f"shard-{uuid.uuid4().hex}.ids", 0
        with system.open_output_stream(f"{path}/{name}") as file:
            for batch in chain([first], batches):
                for row, data, offsets in text_slices(batch.column("text")):
                    ids, cuts = coder.ids(data, offsets)
                    ids = np.insert(ids, cuts[1:], end_id).astype(kind)
                    cuts = cuts + np.arange(len(cuts))
                    file.write(ids.tobytes())
                    own = batch.column("doc_id").slice(row, len(cuts) - 1)
                    yield pa.RecordBatch.from_arrays([own, pa.array([name] * len(own)), pa.array(cuts[:-1] + written), pa.array(np.diff(cuts))], ["doc_id", "file", "start", "size"])
                    written += len(ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(run, "doc_id long, file string, start long, size long")


def hashed(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    return mix(keys.astype(np.int64).view(np.uint64) + np.asarray(seed).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def displace(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Displacements of a bucket's groups, and the slot that each key gets; keys are distinct."""
    n = len(keys)
    groups = -(-n // GROUP_KEYS)
    group = hashed(keys, 1) % np.uint64(groups)
    order = np.argsort(group, kind="stable")
    sizes = np.bincount(group.astype(np.int64), minlength=groups)
    starts = np.cumsum(sizes) - sizes
    seeds, slots, free = np.zeros(groups, dtype=np.uint32), np.zeros(n, dtype=np.int64), np.ones(n, dtype=bool)
    for g in np.argsort(-sizes, kind="stable").tolist():
        own = order[starts[g]: starts[g] + sizes[g]]
        seed = 2
        while len(own):
            tried = (hashed(keys[own][None, :], np.arange(seed, seed + 64)[:, None]) % np.uint64(n)).astype(np.int64)
            fits = free[tried].all(axis=1)
            if len(own) > 1:
                fits &= (np.diff(np.sort(tried, axis=1), axis=1) > 0).all(axis=1)
            if fits.any():
                at = int(fits.argmax())
                seeds[g], slots[own], free[tried[at]] = seed + at, tried[at], False
                break
            seed += 64
    return seeds, slots


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (hashed(keys, 0) >> np.uint64(32)).astype(np.uint32)


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets))


def build_index(located: DataFrame, buckets: int) -> DataFrame:
    """``(bucket, seeds, slots, repeats)`` over rows ``(doc_id, shard, start, size)`` without null ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, "bucket"):
            order = np.lexsort([rows.column(name).to_numpy() for name in ("start", "shard", "doc_id")])
            keys, first, which = np.unique(rows.column("doc_id").to_numpy()[order], return_index=True, return_inverse=True)
            seeds, place = displace(keys)
            slots = np.zeros(len(keys), dtype=SLOT)
            slots["fingerprint"][place] = fingerprints(keys)
            others = np.delete(np.arange(len(order)), first)
            others = others[np.argsort(place[which[others]], kind="stable")]
            repeats = np.zeros(len(others), dtype=REPEAT)
            repeats["slot"] = place[which[others]]
            for name in ("shard", "start", "size"):
                values = rows.column(name).to_numpy()[order]
                slots[name][place], repeats[name] = values[first], values[others]
            yield pa.RecordBatch.from_arrays(
                [pa.array([rows.column("bucket")[0].as_py()], pa.int64()), pa.array([seeds.tobytes()], pa.binary()), pa.array([slots.tobytes()], pa.binary()), pa.array([repeats.tobytes()], pa.binary())],
                ["bucket", "seeds", "slots", "repeats"],
            )

    keyed = located.select(bucket_of("doc_id", buckets).alias("bucket"), "doc_id", "shard", "start", "size")
    return keyed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "bucket long, seeds binary, slots binary, repeats binary")


def look_up(keys: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """``(doc_id, shard, start, size)`` of every document whose id is among the keys.

    Keys that repeat are looked up once; null keys find nothing.
    """

    def meet(asked: pa.Table, bucket: pa.Table) -> pa.Table:
        keys = np.unique(asked.column("doc_id").to_numpy())
        if not len(bucket):
            keys = keys[:0]
        seeds = np.frombuffer(bucket.column("seeds")[0].as_py(), dtype=np.uint32) if len(keys) else np.zeros(1, dtype=np.uint32)
        slots = np.frombuffer(bucket.column("slots")[0].as_py(), dtype=SLOT) if len(keys) else np.zeros(1, dtype=SLOT)
        repeats = np.frombuffer(bucket.column("repeats")[0].as_py(), dtype=REPEAT) if len(keys) else np.zeros(0, dtype=REPEAT)
        place = (hashed(keys, seeds[hashed(keys, 1) % np.uint64(len(seeds))]) % np.uint64(len(slots))).astype(np.int64)
        known = slots["fingerprint"][place] == fingerprints(keys)
        keys, place = keys[known], place[known]
        start, end = (np.searchsorted(repeats["slot"], place, side=side) for side in ("left", "right"))
        more = np.repeat(end - np.cumsum(end - start), end - start) + np.arange((end - start).sum())
        places = {c: np.concatenate([slots[c][place], repeats[c][more]]).astype(np.int64) for c in ("shard", "start", "size")}
        return pa.table({"doc_id": np.concatenate([keys, np.repeat(keys, end - start)]), **places})

    asked = keys.where("doc_id is not null").select(bucket_of("doc_id", buckets).alias("bucket"), "doc_id")
    return asked.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(meet, "doc_id long, shard long, start long, size long")


def read_payloads(places: DataFrame, folder: str, kind: str) -> DataFrame:
    """``places`` (with ``file``, ``start``, ``size``) plus ``ids``: the ids as little-endian 32-bit integers."""
    names, width = places.columns, np.dtype(kind).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in (whole.slice(row, 1000) for whole in batches for row in range(0, whole.num_rows, 1000)):
            found = []
            for own, start, size in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "size"))):
                if own != name:
                    name, file = own, system.open_input_file(f"{path}/{own}")
                found.append(np.frombuffer(file.read_at(size * width, start * width), dtype=kind).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], [*names, "ids"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in places.schema.fields)
    return places.repartitionByRange("file", "start").sortWithinPartitions("file", "start").mapInArrow(run, f"{fields}, ids binary")


def store_tokens(docs: DataFrame, spec: str, end_id: int, folder: str) -> tuple[DataFrame, DataFrame, int, DataFrame]:
    """Write shards to ``folder``; return their list, the index, its number of buckets, and the places of documents without id.

    ``docs`` has ``doc_id`` and ``text``. Every row is stored, also where ids
    repeat or are null; null and empty texts are stored as ``end_id`` alone. The
    list has ``shard``, ``file`` and ``before``, the number of ids in all earlier
    shards. Places have the columns that ``look_up`` returns.
    """
    rows = reliable_checkpoint(write_shards(docs, spec, end_id, folder))
    files = rows.groupBy("file").agg(F.min("doc_id").alias("least"), F.sum("size").alias("ids"), F.count(F.lit(1)).alias("n"))
    order = Window.orderBy("least", "file")
    shards = reliable_checkpoint(files.select(
        (F.row_number().over(order) - 1).cast("long").alias("shard"), "file", "n",
        F.coalesce(F.sum("ids").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
    ))
    buckets = max(-(-(shards.agg(F.sum("n")).first()[0] or 0) // BUCKET_KEYS), 1)
    located = rows.join(F.broadcast(shards.select("file", "shard")), "file")
    index = build_index(located.where("doc_id is not null"), buckets)
    return shards.drop("n"), reliable_checkpoint(index), buckets, located.where("doc_id is null").select("doc_id", "shard", "start", "size")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Store the ids of every document, find each again by its id, and return position, size and checksum.

    One row per document, also where ids repeat; documents without id are read from the list of their places.
    """
    docs = read_table(spark, folder, "documents")
    target = fresh_dir(spark, "token-files")
    spec = tokenizer_spec()
    shards, index, buckets, unnamed = store_tokens(docs, spec, 1, target)
    places = reliable_checkpoint(look_up(docs, index, buckets).union(unnamed).join(F.broadcast(shards), "shard"))
    return read_payloads(places, target, id_type(spec)).select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
