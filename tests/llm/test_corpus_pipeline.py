"""The whole corpus pipeline on small made-up rows."""

import random

import corpus_pipeline

WORDS = "the quick brown fox jumps over a lazy dog while many small birds sing in old green trees near cold rivers".split()


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_repeated_rows_and_null_ids(spark, tmp_path):
    # Made-up texts and credential. Id 4 names a leaked and a clean text.
    secret = f"{prose(5, 60)} password = 'abcdef123456'"
    rows = [(1, prose(1, 80)), (1, prose(1, 80)), (1, prose(1, 80)), (None, prose(1, 80)), (None, prose(2, 80)), (None, prose(2, 80)), (None, prose(3, 80)),
            (4, f"{prose(4, 60)} {prose(9, 30)}"), (4, prose(6, 80)), (None, f"{prose(7, 60)} {prose(9, 30)}"), (None, secret), (8, prose(8, 80))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose(9, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "lang", "source", "n_chars", "token_ids", "n_tokens"]
    masked = len(secret) - len("password = 'abcdef123456") + len("[secret]")
    expected = [(1, len(prose(1, 80))), (None, len(prose(2, 80))), (None, len(prose(3, 80))), (4, len(prose(6, 80))), (None, masked), (8, len(prose(8, 80)))]
    assert sorted(((r["doc_id"], r["n_chars"]) for r in result.collect()), key=str) == sorted(expected, key=str)
