"""Helpers for building small tables and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# These statistics depend on floating-point evaluation order, so they get a tolerance. All others must match exactly.
_APPROXIMATE_COLUMNS = {"mean_value", "std_dev", "p25", "p50", "p75"}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return sort_records(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_records(records: Iterable[tuple]) -> list[tuple]:
    return sorted(
        records, key=lambda record: [(value is None, value) for value in record]
    )


def to_arrow_table(records: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, records: Iterable[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(records, schema), schema)


def write_parquet(path: Path, records: Iterable[dict], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(records, schema), path)
    return str(path)


def run_sql(query: str, data_dir: Path) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sorted_tables = (
        sort_records(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_tables):
        for column, left, right in zip(actual.column_names, actual_row, expected_row):
            if (
                column in _APPROXIMATE_COLUMNS
                and left is not None
                and right is not None
            ):
                assert math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9), (
                    column,
                    actual_row,
                    expected_row,
                )
            else:
                assert left == right, (column, actual_row, expected_row)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stage_infos = filter(None, map(tracker.getStageInfo, stage_ids))
    stages.extend(
        store.lastStageAttempt(stage.stageId)
        for stage in stage_infos
        if stage.numCompletedTasks
    )
