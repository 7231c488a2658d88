"""Jobs that leave files beside the rows they return."""

from benchlens.operators import telemetry
from benchlens.plans import combining, measurement, reporting, workload
from benchlens.sinks import writers


def test_quarantine_holds_all_raw_rows_of_faulty_requests(spark, sf001, tmp_path):
    found = {r["request_id"] for r in measurement.malformed_requests(spark, sf001, str(tmp_path / "q")).collect()}
    stream = spark.read.parquet(f"{sf001}/token_stream.parquet")
    rows = spark.read.parquet(str(tmp_path / "q" / "rows"))
    assert found and {r["request_id"] for r in rows.select("request_id").distinct().collect()} == found
    assert rows.count() == stream.where(stream.request_id.isin(list(found))).count()


def test_unfinished_runs_are_listed(spark, sf001, tmp_path):
    runs = workload.run_completeness(spark, sf001, str(tmp_path / "c")).collect()
    listed = [r["run_name"] for r in spark.read.parquet(str(tmp_path / "c" / "resubmit")).collect()]
    assert sorted(listed) == sorted(r["run_name"] for r in runs if not r["complete"])


def test_slowdown_report_writes_matrices_and_bound(spark, sf001, tmp_path):
    means = reporting.concurrency_report(spark, sf001, str(tmp_path / "s")).collect()
    engines = {p.name for p in (tmp_path / "s").iterdir()}
    assert engines == {"slowdown", "matrix_vanilla", "matrix_turboquant", "max_slowdown"}
    bound = spark.read.parquet(str(tmp_path / "s" / "max_slowdown")).first()[0]
    assert bound == max(r["avg_slowdown"] for r in means if r["avg_slowdown"] == r["avg_slowdown"])


def test_combine_job_counts_rows_and_lists_skipped_folders(spark, sf001, tmp_path):
    paths = combining.run_combine_job(spark, sf001, str(tmp_path / "j"))
    assert paths["rows_written"] == combining.combine_runs_standard(spark, sf001).count()
    skipped = spark.read.parquet(paths["skipped"])
    assert sorted(map(tuple, skipped.collect())) == sorted(map(tuple, combining.audit_runs(spark, sf001).where("NOT allow_suffix").drop("allow_suffix").collect()))


def test_memory_snapshots_are_decoded_once(spark, sf001, tmp_path, monkeypatch):
    decoded, decode = [], telemetry.decode_memory_samples
    monkeypatch.setattr(telemetry, "decode_memory_samples", lambda status: decoded.append(decode(status)) or decoded[-1])
    paths = measurement.run_measure_job(spark, sf001, str(tmp_path / "m"))
    assert len(decoded) == 1
    assert writers.read_memory_folders(spark, paths["memory"]).count() == decoded[0].count() > 0
