"""Writers round-trip through their readers."""

import os
import tempfile

import pytest

from benchlens.operators import combine as cb
from benchlens.plans import measurement
from benchlens.sinks import writers as wr
from benchlens.sources.tables import Tables


def fresh(name):
    return tempfile.mkdtemp(prefix=f"sink-{name}-") + "/out"


def rows(df):
    return sorted(map(repr, df.collect()))


def test_folders_of_small_runs_are_written_by_several_tasks(spark):
    """A folder costs more time than its few rows, and one large run is shared out as well. Made-up series."""
    series = spark.range(4000).selectExpr("if(id < 2000, 'large', concat('run', id % 50)) AS run_name", "id AS timestamp_ms", "id AS vmrss_kb")
    path = fresh("memory")
    wr.write_memory_samples(series, path)
    files = [f.rsplit("/", 2)[1:] for f in wr.read_memory_folders(spark, path).inputFiles()]
    assert len({name.split("-")[1] for _, name in files}) > 4
    assert len([name for run, name in files if run == "run_name=large"]) > 2
    assert rows(wr.read_memory_folders(spark, path)) == rows(series)


def test_results_round_trip(spark, sf001):
    measured = measurement.measure(Tables(spark, sf001), measurement.workload_plans(spark, sf001))
    measured = measured.drop("request_id")
    path = fresh("results")
    wr.write_results(measured, path)
    back = wr.read_results_folders(spark, path)
    assert rows(back.select(*measured.columns)) == rows(measured)


def test_folders_of_odd_names_hold_one_whole_file(spark):
    """Any name comes back, and a small run costs one file. Made-up series and names."""
    names = ["plain", "a/b=c d", "100% {x}", "Ünder__n2", "+", None, ""]
    series = spark.createDataFrame([(name, i, None if i else 5) for name in names for i in range(3)], "run_name string, timestamp_ms long, vmrss_kb long").repartition(4)
    path = fresh("names")
    wr.write_memory_samples(series, path)
    assert all(len(files) == len([f for f in files if f.startswith("part-")]) for _, folders, files in os.walk(path) if not folders)
    assert rows(wr.read_memory_folders(spark, path)) == rows(series.replace("", None, "run_name"))
    with pytest.raises(FileExistsError):
        wr.write_memory_samples(series, path)
    wr.write_memory_samples(series.limit(0), fresh("none"))


def test_memory_round_trip(spark, sf001):
    from benchlens.operators import telemetry as tm

    series = tm.decode_memory_samples(Tables(spark, sf001).memory_status)
    path = fresh("memory")
    wr.write_memory_samples(series, path)
    assert rows(wr.read_memory_folders(spark, path)) == rows(series)


def test_combined_file_is_ordered_and_counted(spark, sf001):
    t = Tables(spark, sf001)
    comb = cb.combine_runs(t.run_listing, t.result_files, True, True)
    path = fresh("combined")
    n = wr.write_combined(comb, path)
    back = spark.read.options(**wr.CSV_DIALECT).csv(path)
    assert n == comb.rows.count() == back.count()
    assert back.columns == comb.columns


def test_combined_file_keeps_cells_and_order(spark):
    rows = spark.createDataFrame(
        [("m__n2", 1, {"a": " padded ", "b": "2"}), ("m__n10", 2, {"a": "y", "b": "1"}), ("m__n10", 1, {"a": "x", "b": ""})],
        "run_dir string, line_no int, values map<string,string>",
    ).repartition(3)
    path = fresh("cells")
    assert wr.write_combined(cb.Combined(rows=rows, columns=["a", "b"]), path) == 3
    assert [r["value"] for r in spark.read.text(path).collect()] == ["a,b", 'x,""', "y,1", " padded ,2"]


def test_combined_empty_fails_without_writing(spark):
    empty = spark.createDataFrame([], "run_dir string, line_no int, values map<string,string>")
    path = fresh("empty")
    with pytest.raises(ValueError):
        wr.write_combined(cb.Combined(rows=empty, columns=["a"]), path)
    assert not os.path.exists(path)
