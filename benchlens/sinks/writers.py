"""Per-run CSV and JSON folders, and the single combined CSV file.

Per-run outputs have the layout of partitioned tables: one ``run_name=<name>``
folder per run, written in parallel. Spark formats the rows, and tasks put the lines
of each run straight into its file: campaigns have many runs with few rows each, and
a file that goes through Spark's own writer costs more than all of its rows. Request-level outputs are dealt to the tasks by ranges
of ``run_name``: a run holding a large share of all rows is split over several tasks
(several files in its folder), and small runs spread over all tasks, as a folder
costs more time than its few rows. Readers of these layouts are included so every
write can be checked by reading it back.
"""

from __future__ import annotations

import csv
import io
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from benchlens.operators.combine import Combined, combined_table
from benchlens.operators.reports import SUMMARY_METRICS, SUMMARY_META
from benchlens.session import fresh_dir, path_exists, shuffle_partitions

#: Bytes that are copied at once when files are joined.
COPIED_BYTES = 1 << 20

# CSV dialect of every file written: comma, double-quote quoting, doubled quotes.
CSV_DIALECT = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# The 25 per-request result columns, in file order.
RESULT_FILE_COLUMNS = [
    ("trial", T.IntegerType()), ("prompt_id", T.IntegerType()), ("concurrency", T.IntegerType()),
    ("n", T.IntegerType()), ("model", T.StringType()), ("engine", T.StringType()),
    ("prompt_length", T.StringType()), ("ttft_ms", T.LongType()), ("client_decode_ms", T.LongType()),
    ("tokens_predicted", T.LongType()), ("tokens_evaluated", T.LongType()), ("tokens_cached", T.LongType()),
    ("stop_type", T.StringType()), ("truncated", T.BooleanType()), ("prompt_ms", T.DoubleType()),
    ("prompt_per_token_ms", T.DoubleType()), ("prompt_per_second", T.DoubleType()),
    ("predicted_ms", T.DoubleType()), ("predicted_per_token_ms", T.DoubleType()),
    ("predicted_per_second", T.DoubleType()), ("wall_ms", T.LongType()), ("nodes_cpu_pct", T.StringType()),
    ("nodes_net_rx_kb", T.StringType()), ("nodes_net_tx_kb", T.StringType()), ("peak_memory_mb", T.DoubleType()),
]
NOT_MEASURED = "N/A"


def spread_runs(rows: DataFrame, *order: str) -> DataFrame:
    """Deal rows to tasks by run, and a large run to several tasks by ``order``."""
    return rows.repartitionByRange(shuffle_partitions(rows.sparkSession), "run_name", *order)


#: Characters that partition folders spell as ``%`` and two digits, and the folder of rows without a name.
ESCAPED = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
NO_NAME = "__HIVE_DEFAULT_PARTITION__"


def run_folder(name: str | None) -> str:
    """Folder of a run in a table partitioned by ``run_name``."""
    return "run_name=" + (ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", name) if name else NO_NAME)


def write_csv_folders(rows: DataFrame, path: str, *order: str, header: bool = True) -> None:
    """Write the other columns of ``rows`` to a CSV folder per ``run_name``; each file is in the order of ``order``."""
    names = [c for c in rows.columns if c != "run_name"]
    line = F.to_csv(F.struct(*names), {k: v for k, v in CSV_DIALECT.items() if k != "header"})
    ordered = rows.sortWithinPartitions("run_name", *order).select("run_name", line.alias("line"))
    write_run_folders(ordered, path, ",".join(names) + "\n" if header else "")


def write_run_folders(lines: DataFrame, path: str, header: str = "", ending: str = "csv") -> None:
    """Write ``(run_name, line)`` to a folder per run; each task adds a file to the runs it holds, whose lines lie side by side.

    Files appear when they are whole, and a repeated task replaces its own.
    """
    if path_exists(lines.sparkSession, path):
        raise FileExistsError(path)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str | None, str]]:
        for batch in batches:
            runs, start = pc.run_end_encode(batch.column("run_name")), 0
            for run, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                yield run, "".join(batch.column("line").slice(start, end - start).to_pylist())
                start = end

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = fs.FileSystem.from_uri(path)
        name, files = f"part-{TaskContext.get().partitionId():05d}-0.{ending}", 0
        for run, texts in groupby(pieces(batches), key=lambda piece: piece[0]):
            folder = f"{root}/{run_folder(run)}"
            storage.create_dir(folder)
            attempt = f"{folder}/_{uuid.uuid4().hex}"
            with storage.open_output_stream(attempt) as out:
                out.write(header.encode())
                for _, text in texts:
                    out.write(text.encode())
            storage.move(attempt, f"{folder}/{name}")
            files += 1
        yield pa.RecordBatch.from_arrays([pa.array([files])], ["files"])

    named = F.when(F.col("run_name") != "", F.col("run_name")).alias("run_name")
    lines.select(named, F.concat("line", F.lit("\n")).alias("line")).mapInArrow(write, "files long").collect()
    storage, root = fs.FileSystem.from_uri(path)
    storage.create_dir(root)


def result_cells(measured: DataFrame, *others: str) -> DataFrame:
    """The 25 columns as they are spelled on disk: ``True``/``False``, and ``N/A`` for memory not measured."""
    cols = []
    for name, _ in RESULT_FILE_COLUMNS:
        c = F.col(name)
        if name == "truncated":
            c = F.when(c, F.lit("True")).otherwise(F.lit("False"))
        elif name == "peak_memory_mb":
            c = F.when(c.isNull(), F.lit(NOT_MEASURED)).otherwise(c.cast("string"))
        cols.append(c.alias(name))
    return measured.select(*cols, *others)


def write_results(measured: DataFrame, path: str) -> None:
    """One results CSV folder per run."""
    out = spread_runs(result_cells(measured, "run_name"), "trial", "prompt_id", "concurrency")
    write_csv_folders(out, path)


def write_result_parts(measured: DataFrame, path: str) -> None:
    """Add rows to the runs' results folders, in a part for each ``batch_id``; a part written before is replaced."""
    out = spread_runs(result_cells(measured, "run_name", "batch_id"), "batch_id", "trial", "prompt_id")
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_name", "batch_id").options(**CSV_DIALECT).csv(path)


def read_results_folders(spark: SparkSession, path: str) -> DataFrame:
    """Read per-run results folders back into typed rows with ``run_name``."""
    schema = T.StructType(
        [T.StructField(n, T.StringType() if n in ("truncated", "peak_memory_mb") else t) for n, t in RESULT_FILE_COLUMNS]
        + [T.StructField("run_name", T.StringType())]
    )
    raw = spark.read.schema(schema).options(**CSV_DIALECT).option("nullValue", "\u0001").csv(path)
    cols = []
    for name, _ in RESULT_FILE_COLUMNS:
        c = F.col(name)
        if name == "truncated":
            c = F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))
        elif name == "peak_memory_mb":
            c = F.when(c == NOT_MEASURED, F.lit(None).cast("double")).otherwise(c.try_cast("double"))
        cols.append(c.alias(name))
    return raw.select("run_name", *cols)


SUMMARY_COLUMNS = SUMMARY_META + [f"{m}_mean" for m in SUMMARY_METRICS] + [f"{m}_std" for m in SUMMARY_METRICS]


def write_summary(summary: DataFrame, path: str) -> None:
    """One summary CSV folder per run, rows in numeric (prompt_id, concurrency) order.

    Summaries have one row per (run, prompt, concurrency), so a run's rows fit
    one task and are written as one sorted file.
    """
    out = summary.select("run_name", *SUMMARY_COLUMNS).repartition(shuffle_partitions(summary.sparkSession), "run_name")
    write_csv_folders(out, path, "prompt_id", "concurrency")


def read_summary_folders(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read per-run summaries back with the schema of ``like`` (a summary frame)."""
    fields = [like.schema[c] for c in SUMMARY_COLUMNS] + [T.StructField("run_name", T.StringType())]
    raw = spark.read.schema(T.StructType(fields)).options(**CSV_DIALECT).csv(path)
    return raw.select("run_name", *SUMMARY_COLUMNS)


RESPONSE_COLUMNS = ["request_id", "trial", "prompt_id", "concurrency", "prompt", "response"]


def write_responses(responses: DataFrame, path: str) -> None:
    """One JSON Lines folder per run of ``(trial, prompt_id, concurrency, prompt, response)``."""
    out = spread_runs(responses.select("run_name", *RESPONSE_COLUMNS), "request_id")
    lines = out.sortWithinPartitions("run_name").select("run_name", F.to_json(F.struct(*RESPONSE_COLUMNS)).alias("line"))
    write_run_folders(lines, path, ending="json")


def read_response_folders(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("request_id", T.StringType()), T.StructField("trial", T.IntegerType()),
        T.StructField("prompt_id", T.IntegerType()), T.StructField("concurrency", T.IntegerType()),
        T.StructField("prompt", T.StringType()), T.StructField("response", T.StringType()),
        T.StructField("run_name", T.StringType()),
    ])
    return spark.read.schema(schema).json(path).select("run_name", *RESPONSE_COLUMNS)


def write_memory_samples(series: DataFrame, path: str) -> None:
    """One ``timestamp_ms,vmrss_kb`` CSV folder per run."""
    out = spread_runs(series.select("run_name", "timestamp_ms", "vmrss_kb"), "timestamp_ms")
    write_csv_folders(out, path)


def read_memory_folders(spark: SparkSession, path: str) -> DataFrame:
    schema = "timestamp_ms bigint, vmrss_kb bigint, run_name string"
    return spark.read.schema(schema).options(**CSV_DIALECT).csv(path).select("run_name", "timestamp_ms", "vmrss_kb")


def write_combined(combined: Combined, path: str) -> int:
    """Write the combined table as one CSV file in run-name byte order; return its row count.

    Raises ``ValueError`` and writes nothing to ``path`` when there are no rows.
    Rows are sorted and formatted by many tasks, each with a range of run names; one
    last task joins their finished files.
    """
    spark = combined.rows.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(path)
    seen, parts = Observation("combined"), fresh_dir(spark, "combined-parts")
    ordered = combined_table(combined).repartitionByRange("run_dir", "line_no").sortWithinPartitions("run_dir", "line_no")
    cells = ordered.observe(seen, F.count(F.lit(1)).alias("rows")).drop("run_dir", "line_no")
    cells.write.options(**CSV_DIALECT | {"header": "false"}).csv(parts)
    if not seen.get["rows"]:
        raise ValueError("no combined rows to write")
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(combined.columns)
    join_files(spark, header.getvalue(), parts, path)
    return int(seen.get["rows"])


def join_files(spark: SparkSession, header: str, parts: str, path: str) -> None:
    """Join the part files of the folder ``parts`` to the only file of the folder ``path``."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            storage, source = fs.FileSystem.from_uri(parts)
            join_parts(storage, header, source, fs.FileSystem.from_uri(path)[1], "part-00000.csv")
            yield batch

    spark.range(0, 1, 1, 1).mapInArrow(join, "id long").collect()


def join_parts(storage: fs.FileSystem, header: str, source: str, folder: str, name: str) -> None:
    """Copy finished part files, in their order and below ``header``, to one file, which appears when it is whole."""
    files = [f for f in storage.get_file_info(fs.FileSelector(source)) if f.base_name.startswith("part-")]
    storage.create_dir(folder)
    attempt = f"{folder}/_{uuid.uuid4().hex}"
    with storage.open_output_stream(attempt) as out:
        out.write(header.encode())
        for file in sorted(files, key=lambda f: int(f.base_name.split("-")[1])):
            with storage.open_input_stream(file.path) as piece:
                while chunk := piece.read(COPIED_BYTES):
                    out.write(chunk)
    storage.move(attempt, f"{folder}/{name}")


def write_results_root(measured: DataFrame, path: str) -> None:
    """One ``<run>/results.csv`` for each run under ``path``, as the combine job reads them.

    Many tasks format the rows of a run; one task for each run joins their files.
    """
    spark, parts = measured.sparkSession, fresh_dir(measured.sparkSession, "result-parts")
    cells = spread_runs(result_cells(measured, "run_name"), "trial", "prompt_id", "concurrency")
    write_csv_folders(cells, parts, header=False)
    header = ",".join(name for name, _ in RESULT_FILE_COLUMNS) + "\n"

    def folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            storage, source = fs.FileSystem.from_uri(parts)
            names = [f.base_name for f in storage.get_file_info(fs.FileSelector(source)) if f.base_name.startswith("run_name=")]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["folder"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            storage, source = fs.FileSystem.from_uri(parts)
            for folder in batch.column("folder").to_pylist():
                run = unquote(folder.partition("=")[2])
                join_parts(storage, header, f"{source}/{folder}", f"{fs.FileSystem.from_uri(path)[1]}/{run}", "results.csv")
            yield batch

    spark.range(0, 1, 1, 1).mapInArrow(folders, "folder string").repartition(shuffle_partitions(spark), "folder").mapInArrow(join, "folder string").collect()
