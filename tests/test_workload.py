"""Planning: sweeps to runs to requests."""

import json

import pytest
from pyspark.sql import functions as F

from benchlens.operators import workload as wl
from benchlens.plans.workload import planned_requests

SWEEPS = "sweep_id long, catalog string, models array<string>, nodes array<int>, threads array<int>, trials array<int>, max_tokens array<int>, lengths array<string>, concurrency array<int>, turbo boolean"


def prompts(spark):
    # Made-up catalogue: three prompts per length, one with Unicode and a newline.
    rows = [("cat", c, p, f"{c} prompt {p} ñ\n") for c in ("short", "medium", "long") for p in range(3)]
    return spark.createDataFrame(rows, "catalog string, category string, position int, prompt string")


def test_default_sweep_sizes(spark):
    models = ["a.gguf", "b", "c.GGUF"]
    sweeps = spark.createDataFrame(
        [(1, "cat", models, [1], [46], [1], [1024], ["short", "medium", "long"], None, False),
         (2, "cat", models, [1], [46], [1], [1024], ["short", "medium", "long"], [1, 2, 4, 8], True)],
        SWEEPS,
    )
    runs = wl.sweep_grid(sweeps)
    one = runs.where("sweep_id = 1")
    assert one.count() == 9 and one.where(F.col("run_name").contains("__c")).count() == 0
    assert runs.where("sweep_id = 2").where(F.col("run_name").endswith("__c1")).count() == 9
    assert set(r["model"] for r in runs.collect()) == {"a", "b", "c.GGUF"}
    requests = wl.expand_requests(runs, wl.number_prompts(prompts(spark)), 4)
    assert requests.where("run_name LIKE '%tqFALSE%'").count() == 27
    assert requests.where("run_name LIKE '%tqTRUE%'").count() == 405
    assert requests.select("request_id").distinct().count() == 432


def test_request_body_and_ids(spark):
    sweeps = spark.createDataFrame([(1, "cat", ["m.gguf"], [2], [8], [2], [64], ["medium"], [3], True)], SWEEPS)
    req = wl.expand_requests(wl.sweep_grid(sweeps), wl.number_prompts(prompts(spark)), 4).orderBy("request_id").collect()
    assert len(req) == 2 * 3 * 3
    r = req[0]
    assert r["request_id"] == "m__n2__t8__tr2__mt64__tqTRUE__medium__c3/1/1/1"
    body = json.loads(r["body"])
    assert body == {"messages": [{"role": "user", "content": "medium prompt 0 ñ\n"}], "max_tokens": 64, "stream": True,
                    "temperature": 0.7, "top_p": 0.9, "top_k": 40, "min_p": 0.05}


def test_number_prompts(spark):
    p = prompts(spark)
    ids = [(r["prompt_id"], r["position"]) for r in wl.number_prompts(p, "cat", "long").orderBy("prompt_id").collect()]
    assert ids == [(1, 0), (2, 1), (3, 2)]
    everything = wl.number_prompts(p, "cat", "__all__").orderBy("prompt_id").collect()
    assert [r["prompt_id"] for r in everything] == list(range(1, 10)) and everything[0]["prompt"].startswith("short")
    assert {r["prompt_length"] for r in everything} == {"unknown"}
    with pytest.raises(ValueError):
        wl.number_prompts(p, "cat", "huge")
    ranks = {r["category"]: r["category_idx"] for r in wl.load_prompts(p).collect()}
    assert ranks == {"short": 0, "medium": 1, "long": 2}


def test_unknown_category_is_reported(spark):
    sweeps = spark.createDataFrame([(1, "cat", ["m"], [1], [1], [1], [1], ["huge"], None, False)], SWEEPS)
    bad = wl.runs_missing_category(wl.sweep_grid(sweeps), wl.number_prompts(prompts(spark))).collect()
    assert [r["run_name"] for r in bad] == ["m__n1__t1__tr1__mt1__tqFALSE__huge"]


def test_planning_counts_all_runs_of_unknown_categories(spark, tmp_path):
    sweeps = spark.createDataFrame([(1, "cat", ["m"], [1, 2, 3, 4, 5, 6, 7], [1], [1], [1], ["huge"], None, False)], SWEEPS)
    sweeps.write.parquet(f"{tmp_path}/sweep_specs.parquet")
    prompts(spark).write.parquet(f"{tmp_path}/prompt_sets.parquet")
    with pytest.raises(ValueError, match="^7 runs"):
        planned_requests(spark, str(tmp_path))
