"""Credentials in texts, told apart from copied examples by who owns them.

Three strict patterns always count as findings. Long opaque strings are
candidates only: the whole corpus is asked how many repositories and owners
hold each of them. A string that many owners share, or that is spread over many
repositories, is a published example; one that few hold looks like a live
credential and becomes a finding, too.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from benchlens.session import reliable_checkpoint
from benchlens.sources.tables import read_table

#: Finding kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "opaque")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
OPAQUE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
SHORTEST_VALUE = 12
#: Bits per character above which a string of mixed letters and digits looks random.
RANDOM_BITS = 3.5
#: Strings held by at most this many owners, in at most this many repositories, look live.
FEW_OWNERS, FEW_REPOSITORIES = 2, 10

FINDING = "struct<start: int, rank: int, end: int, digest: string>"
FINDINGS = T.ArrayType(T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("rank", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("digest", T.StringType()),
]))


def looks_random(value: str) -> bool:
    """Letters, two digits or more, and characters spread as evenly as in random strings."""
    if sum(map(str.isdigit, value)) < 2 or not any(map(str.isalpha, value)):
        return False
    counts, size = Counter(value).values(), len(value)
    return -sum(n / size * math.log2(n / size) for n in counts) >= RANDOM_BITS


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, kind, end, digest of the value)`` of a text's strict findings and opaque candidates."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    taken = [(a, b) for a, _, b, _ in found]
    for m in OPAQUE.finditer(text):
        if looks_random(m[0]) and not any(a < m.end() and m.start() < b for a, b in taken):
            found.append((m.start(), 3, m.end(), m[0]))
    return [(a, kind, b, hashlib.sha256(value.encode("utf-8", "replace")).hexdigest()) for a, kind, b, value in sorted(found)]


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", repository: str = "doc_id", owner: str = "source", few_owners: int = FEW_OWNERS, few_repositories: int = FEW_REPOSITORIES) -> DataFrame:
    """One row per document: ``doc_id`` and ``findings``, sorted by start and kind.

    A finding has ``start`` and ``end`` (code points, end exclusive), ``rank``
    (its place in ``KINDS``) and ``digest`` of its value. Null and empty texts
    have none. A row without repository counts as a repository of its own, and
    a repository without owner as an owner of its own. Repeated and null ids give
    one result row each; other columns are ignored.
    """
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
        F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("digest", pa.string())]))
        for batch in batches:
            found = [
                [{"start": a, "rank": k, "end": b, "digest": d} for a, k, b, d in find_candidates(value.as_py() or "")]
                for value in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("repository"), batch.column("owner"), pa.array(found, kind)],
                ["doc_id", "repository", "owner", "candidates"],
            )

    schema = T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("repository", T.StringType()),
        T.StructField("owner", T.StringType()), T.StructField("candidates", FINDINGS),
    ])
    scanned = reliable_checkpoint(rows.mapInArrow(run, schema)).withColumn("row", F.monotonically_increasing_id())
    place = F.coalesce(F.concat(F.lit("repository "), "repository"), F.concat(F.lit("row "), "row"))
    held_by = F.coalesce(F.concat(F.lit("owner "), "owner"), place)
    opaque = scanned.select("row", place.alias("repository"), held_by.alias("owner"), F.inline("candidates")).where(F.col("rank") == KINDS.index("opaque"))
    owned = (
        opaque.select("digest", "owner", "repository").distinct()
        .groupBy("digest", "owner").agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("digest").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    )
    live = (
        opaque.join(owned.where((F.col("owners") <= few_owners) & (F.col("repositories") <= few_repositories)), "digest")
        .groupBy("row").agg(F.collect_list(F.struct("start", "rank", "end", "digest")).alias("live"))
    )
    strict = F.filter("candidates", lambda c: c["rank"] < KINDS.index("opaque"))
    return scanned.join(live, "row", "left").select(
        "doc_id", F.array_sort(F.concat(strict, F.coalesce("live", F.array().cast(f"array<{FINDING}>")))).alias("findings")
    )


def listed(findings: Column) -> Column:
    """``kind:start:end`` of each finding, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", F.get(kinds, f["rank"]), f["start"], f["end"])), ",")


def mask_secrets(docs: DataFrame, mask: str = "[secret]", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``mask``; overlapping findings are replaced once.

    ``n_chars`` follows the new text where the column exists. Rows without
    findings stay as they are. The column ``doc_id`` tells rows apart; its
    values are distinct and not null.
    """
    found = scan_secrets(docs, doc_id, repository=doc_id).where(F.size("findings") > 0).withColumnRenamed("doc_id", doc_id)
    spans = F.aggregate(
        "findings", F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda so_far, f: F.struct(
            F.when(f["start"] >= so_far["at"], F.concat(so_far["done"], F.substring("text", so_far["at"] + 1, f["start"] - so_far["at"]), F.lit(mask)))
            .otherwise(so_far["done"]).alias("done"),
            F.greatest(so_far["at"], f["end"]).alias("at"),
        ),
        lambda so_far: F.concat(so_far["done"], F.substring("text", so_far["at"] + 1, F.length("text"))),
    )
    masked = docs.join(found, doc_id, "left").withColumn("text", F.when(F.col("findings").isNull(), F.col("text")).otherwise(spans))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.col("findings").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return masked.select(*docs.columns)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of credential spans in every document."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    strict = F.filter("findings", lambda f: f["rank"] < KINDS.index("opaque"))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"),
    )
