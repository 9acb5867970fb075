"""Helpers for comparing Spark results with DuckDB or with plain Python."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varvelake import settings
from varvelake.sources.feeds import FEED_SCHEMAS, feed_path

NAN, INF = math.nan, math.inf

# Spark configuration that triggers the large-table code paths with only a few hundred rows.
LARGE_SCALE_CONF = {
    settings.MIN_SLICE_ROWS: "10",
    settings.MAX_BROADCAST_BYTES: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow, avoiding the Python workers a list-backed one starts on each read."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for feed in FEED_SCHEMAS:
            connection.read_parquet(feed_path(data_dir, feed)).create(feed)
        return connection.sql(query).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_key(row: Sequence[object]) -> tuple:
    """Return a sort key with non-float values first, so rounding differences do not change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    unsorted_expected = (
        to_tuples(expected) if isinstance(expected, DataFrame) else expected
    )
    expected_rows = sorted(unsorted_expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB query result, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema} != {expected.schema}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert_rows_equal(actual, to_tuples(expected))
    return actual.num_rows


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def data_files(directory: str | Path) -> dict[str, int]:
    """Map each data file under a directory to its modification time, for detecting rewrites."""
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in Path(directory).rglob("part-*")
    }


def _get_stage_metrics(spark: SparkSession, metric: str) -> dict[int, int]:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    jvm = spark._jvm
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .take(100)
    )
    recent_stages = jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
    return {stage.stageId(): getattr(stage, metric)() for stage in recent_stages}


def measure_task_metric(
    spark: SparkSession, metric: str, action: Callable[[], object]
) -> int:
    """Run ``action`` and sum a task metric, such as ``inputRecords``, over the stages it triggers."""
    last_stage_id = max(_get_stage_metrics(spark, metric), default=-1)
    action()
    return sum(
        value
        for stage_id, value in _get_stage_metrics(spark, metric).items()
        if stage_id > last_stage_id
    )


def measure_peak_task_usage(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run ``action`` and return the maximum per-task execution memory (bytes) and shuffle records read."""
    last_stage_id = max(_get_stage_metrics(spark, "numCompleteTasks"), default=-1)
    action()
    store = spark.sparkContext._jsc.sc().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    task_metrics = [
        task.taskMetrics().get()
        for stage_id, task_count in _get_stage_metrics(
            spark, "numCompleteTasks"
        ).items()
        if stage_id > last_stage_id and task_count
        for task in as_java(store.taskList(stage_id, 0, task_count))
    ]
    return (
        max(task.peakExecutionMemory() for task in task_metrics),
        max(task.shuffleReadMetrics().recordsRead() for task in task_metrics),
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
