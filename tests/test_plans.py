"""Plan properties: no Python evaluation in batch jobs, pushed-down filters, pruned columns."""

import pytest

from benchlens.plans import combining, measurement, reporting, workload

JOBS = [
    measurement.request_metrics, measurement.node_usage, measurement.measured_rows, measurement.summarize,
    reporting.concurrency_slowdown, reporting.latency_report, reporting.node_scaling_report, reporting.memory_report,
    combining.combine_runs_standard, workload.expand_requests, workload.request_counts,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan


def test_scans_are_pruned(spark, sf001):
    plan = plan_text(reporting.memory_report(spark, sf001))
    assert "ReadSchema: struct<run_dir:string,line_no:int,line:string>" in plan
    plan = plan_text(measurement.decode_memory_samples(spark, sf001).select("run_name"))
    assert "ReadSchema: struct<run_name:string,status_text:string>" in plan
