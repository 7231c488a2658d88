"""Ranked lexical search against a plain computation over all documents."""

import math
import random
import re
from collections import Counter

import pytest

from benchlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, n string, terms int, m int"


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranking(docs, items, k):
    counts = [(i, terms(t)) for i, t in docs if i is not None and terms(t)]
    holders = Counter(t for _, c in counts for t in c)
    total = sum(sum(c.values()) for _, c in counts)
    out = set()
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 75 + (25 * sum(c.values()) * len(counts)) // total
            weight = {t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holders[t] + 1))) for t in terms(text)}
            scores.append((-sum(n * weight[t] * ((10**9 * c[t]) // (1000 * c[t] + 12 * m)) for t, n in terms(text).items() if t in c), i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0}
    return out


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    words = ["the", "cat", "Ünder", "漢字", "x1", "don't", "sat-on", "A_b", *(f"w{i}" for i in range(40))]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([1, 5, 30, 200])))) for i in range(150)]
    docs += [(i, "the cat sat on the mat") for i in range(200, 260)]  # equal documents: their scores tie
    docs += [(300, None), (301, ""), (302, " .,-! \n"), (None, "the cat"), (303, "x1 " * 200_000 + "rare"), (304, "y" * 600_000 + " rare")]
    items = [(0, "The CAT sat"), (1, "rare 漢字 w3 w3 w3"), (2, None), (3, "unseen"), (4, ""), (5, " ".join(words))]
    return docs, items


@pytest.mark.parametrize("small", [False, True])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, texts, small):
    if small:  # strata in many parts, searches in several passes
        for name, value in (("PASS_TERMS", 20), ("HELD_DOCUMENTS", 7)):
            monkeypatch.setattr(lexical_search, name, value)
    docs, items = texts
    table = spark.createDataFrame([(*d, "x", 1, 2) for d in docs], DOCS).repartition(4)
    found = lexical_search.search(lexical_search.build_index(table), spark.createDataFrame(items, "item_id long, text string"), k=7)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == ranking(docs, items, 7)


def test_one_task_may_read_several_files_of_the_index(spark, texts):
    docs, items = texts
    index = lexical_search.build_index(spark.createDataFrame([(*d, "x", 1, 2) for d in docs], DOCS))
    files = [index.strata.where(f"id % 3 = {i}").coalesce(1).sortWithinPartitions("m", "id") for i in range(3)]
    together = files[0].union(files[1]).union(files[2]).coalesce(1)
    found = lexical_search.search(index._replace(strata=together), spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert {tuple(r) for r in found.collect()} == ranking(docs, items, 7)


def test_long_terms_of_two_letters_stay_apart(spark):
    """Terms whose letters alternate by the parity of their place's binary digits, which polynomial hashes confuse; made up for the test."""
    one, other = ("".join(letters[i.bit_count() % 2] for i in range(2048)) for letters in ("ab", "ba"))
    docs, items = [(1, one), (2, f"{other} x"), (3, "x y z")], [(0, one), (1, f"{other} y")]
    tables = [spark.createDataFrame(rows, f"{key} long, text string") for key, rows in (("doc_id", docs), ("item_id", items))]
    found = lexical_search.search(lexical_search.build_index(tables[0]), tables[1])
    assert {tuple(r) for r in found.collect()} == ranking(docs, items, 20)


def test_empty_tables(spark, texts):
    docs, items = (spark.createDataFrame(t, f"{name} long, text string") for t, name in zip(texts, ("doc_id", "item_id")))
    assert lexical_search.search(lexical_search.build_index(docs.limit(0)), items).count() == 0
    assert lexical_search.search(lexical_search.build_index(docs), items.limit(0)).count() == 0


def test_benchmark_items_find_documents(spark, data_dir):
    found = lexical_search.documents_of_items(spark, f"{data_dir}/sf0.001")
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").select(key, "text").collect()] for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert {tuple(r) for r in found.collect()} == ranking(docs, items, 20)
