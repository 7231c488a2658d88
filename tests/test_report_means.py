"""Report means worked out by hand from a few result rows."""

from benchlens.operators import reports as rp

# Made-up results of single requests: model, engine, length, nodes, concurrency, ttft, time per token, tokens/s, memory.
ROWS = [
    ("My-Llama-8B", "vanilla", "long", 1, 1, 100, 10.0, 8.0, 500.0),
    ("My-Llama-8B", "vanilla", "long", 1, 1, 300, 30.0, 12.0, 700.0),
    ("My-Llama-8B", "vanilla", "long", 1, 2, 200, 20.0, 5.0, 600.0),
    ("My-Llama-8B", "vanilla", "long", 1, 2, 200, 20.0, 2.5, 600.0),
    ("Qwen3-x", "turboquant", "short", 2, 1, 40, 4.0, 9.0, None),
]
SCHEMA = """model string, engine string, prompt_length string, n int, concurrency int, ttft_ms long,
            predicted_per_token_ms double, predicted_per_second double, peak_memory_mb double"""


def test_slowdown_is_the_mean_of_ratios_to_the_median(spark):
    labelled = rp.label_models(spark.createDataFrame(ROWS, SCHEMA))
    base = rp.baseline_throughput(labelled)
    assert {(r["model_clean"], r["engine"]): r["baseline_tps"] for r in base.collect()} == {
        ("LLama3.1", "vanilla"): 10.0, ("DeepseekV3.2", "turboquant"): 9.0,
    }


def test_latency_means(spark):
    rows = rp.latency_by_group(rp.label_dimensions(rp.label_models(spark.createDataFrame(ROWS, SCHEMA)))).collect()
    assert {(r["group"], r["engine"]): (r["mean_ttft_ms"], r["mean_tpot_ms"]) for r in rows} == {
        ("LLama3.1 - Long", "vanilla"): (200.0, 20.0), ("DeepseekV3.2 - Short", "turboquant"): (40.0, 4.0),
    }


def test_memory_means_use_one_node_and_concurrency_one(spark):
    rows = rp.memory_by_length(spark.createDataFrame(ROWS, SCHEMA), "My-Llama-8B").collect()
    assert [(r["prompt_length"], r["engine"], r["mean_peak_memory_mb"]) for r in rows] == [("long", "vanilla", 600.0)]
