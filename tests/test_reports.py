"""Report figures: slowdown, summaries, node scaling, bar means."""

import math

from benchlens.operators import reports as rp

RESULTS = "run_dir string, line_no int, model string, engine string, concurrency long, n long, prompt_length string, ttft_ms long, predicted_per_second double, predicted_per_token_ms double, peak_memory_mb double"


def results(spark, rows):
    full = [(f"d{i}", i) + r for i, r in enumerate(rows)]
    return spark.createDataFrame(full, RESULTS)


def slowdown_rows():
    def r(model, c, tps):
        return (model, "vanilla", c, 1, "short", 1, tps, 1.0, None)

    rows = [r("Llama-a", 1, v) for v in (10.0, 20.0, 30.0, 100.0)] + [r("Llama-a", 2, 5.0), r("Llama-a", 2, 20.0)]
    rows += [r("other-b", 2, 5.0), r("Qwen3-c", 1, 10.0), r("Qwen3-c", 2, 0.0), r("Qwen3-c", 2, 5.0)]
    rows += [r("granite-d", 1, 0.0), r("granite-d", 2, 0.0), r("granite-d", 2, 5.0)]
    return rows


def test_slowdown_worked_case(spark):
    labelled = rp.label_models(results(spark, slowdown_rows()))
    base = {(r["model_clean"]): r["baseline_tps"] for r in rp.baseline_throughput(labelled).collect()}
    assert base == {"LLama3.1": 25.0, "DeepseekV3.2": 10.0, "Granite4.1": 0.0}
    means = rp.concurrency_slowdown(rp.request_slowdown(labelled, rp.baseline_throughput(labelled)))
    got = {r["model_clean"]: r["avg_slowdown"] for r in means.collect()}
    assert got["LLama3.1"] == 3.125 and got["other-b"] is None
    assert got["DeepseekV3.2"] == math.inf and got["Granite4.1"] == 0.0
    matrix = {r["model_clean"]: r["c2"] for r in rp.slowdown_matrix(means, "vanilla").collect()}
    assert matrix["LLama3.1"] == 3.125 and rp.slowdown_matrix(means, "turboquant").count() == 0


def test_median_is_exact(spark):
    rows = [("Llama-a", "vanilla", 1, 1, "short", 1, v, 1.0, None) for v in (1.0, 2.0, 3.0, 10.0)]
    labelled = rp.label_models(results(spark, rows))
    assert rp.baseline_throughput(labelled).collect()[0]["baseline_tps"] == 2.5
    approx = rp.approx_baseline_throughput(labelled).collect()[0]["baseline_tps"]
    assert approx in (2.0, 3.0)


def test_labels(spark):
    rows = [(m, "turboquant", 1, 1, p, 1, 1.0, 1.0, None) for m, p in
            [("Meta-Llama-3.1", "short"), ("DeepSeek-Llama", "long"), ("Qwen3-8B", "medium"), ("GRANITE-x", "long"), ("other", "unknown")]]
    dims = rp.label_dimensions(rp.label_models(results(spark, rows))).orderBy("line_no").collect()
    assert [d["model_clean"] for d in dims] == ["LLama3.1", "LLama3.1", "DeepseekV3.2", "Granite4.1", "other"]
    assert [d["group"] for d in dims] == ["LLama3.1 - Short", "LLama3.1 - Long", "DeepseekV3.2 - Medium", "Granite4.1 - Long", None]
    assert {d["engine_clean"] for d in dims} == {"Turboquant"}


def test_node_scaling_mean_of_means(spark):
    rows = [("Llama-a", "vanilla", 1, 1, "long", 100, 1.0, 1.0, None)] * 3 + [("DeepSeek-Llama-b", "vanilla", 1, 1, "long", 201, 1.0, 1.0, None)]
    rows += [("other", "vanilla", 1, 2, "long", 50, 1.0, 1.0, None)]
    matrix = {r["n"]: r.asDict() for r in rp.ttft_matrix(rp.ttft_by_nodes(results(spark, rows))).collect()}
    assert matrix[1]["llama3_1_vanilla"] == 150.0 and matrix[1]["llama3_1_turboquant"] is None
    assert set(matrix) == {1, 2} and all(v is None for k, v in matrix[2].items() if k != "n")


def test_bar_means(spark):
    rows = [("Lumen-Llama-8B-Instruct-Q4_K_M", "vanilla", 1, 1, "short", 1, 1.0, 1.0, p) for p in (100.0, 100.0, 100.0, 200.0, None)]
    mem = rp.memory_by_length(results(spark, rows)).collect()
    assert [(m["prompt_length"], m["length_rank"], m["mean_peak_memory_mb"]) for m in mem] == [("short", 1, 125.0)]
    lat_rows = [("Llama-a", "vanilla", 1, 1, "short", 100, 1.0, 2.0, None), ("Llama-a", "vanilla", 1, 2, "short", 300, 1.0, 4.0, None),
                ("other", "vanilla", 1, 1, "short", 5, 1.0, 1.0, None), ("Llama-a", "vanilla", 1, 1, "unknown", 5, 1.0, 1.0, None)]
    lat = rp.latency_by_group(rp.label_dimensions(rp.label_models(results(spark, lat_rows)))).collect()
    assert [(r["group"], r["group_rank"], r["engine_rank"], r["mean_ttft_ms"], r["mean_tpot_ms"]) for r in lat] == [
        ("LLama3.1 - Short", 1, 1, 200.0, 3.0)
    ]


def test_summary(spark):
    rows = [("run", 1, 1, "m", "vanilla", "short", None, float(v)) for v in (100, 200, 400)] + [("run2", 1, 1, "m", "vanilla", "short", None, 50.0)]
    df = spark.createDataFrame(rows, "run_name string, prompt_id int, concurrency int, model string, engine string, prompt_length string, peak_memory_mb double, ttft_ms double")
    for m in rp.SUMMARY_METRICS[1:]:
        df = df.withColumn(m, df["ttft_ms"] * 0)
    got = {r["run_name"]: (r["ttft_ms_mean"], r["ttft_ms_std"]) for r in rp.summarize(df).collect()}
    assert got == {"run": (233.33, 152.75), "run2": (50.0, 0.0)}


def test_order_by_domain(spark):
    rows = [("m", "vanilla", 1, 1, p, 1, 1.0, 1.0, None) for p in ("long", "Short", "short", "medium")]
    out = rp.order_by_domain(results(spark, rows), "prompt_length", ["short", "medium", "long"]).collect()
    assert [(r["prompt_length"], r["rank"]) for r in out] == [("short", 1), ("medium", 2), ("long", 3)]
