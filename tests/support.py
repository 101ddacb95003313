"""Helpers that compare Spark results with expected rows or DuckDB query results."""

import io
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postpulse.operators.skew import HOT_ROWS_SETTING
from postpulse.schemas import TABLE_SCHEMAS
from postpulse.sources.tables import table_path

# Force large-data code paths on small tables: disable broadcast joins and treat most keys as hot.
LARGE_DATA_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1, HOT_ROWS_SETTING: 5}

_SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string"}


def collect_rows(result: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    columns = [column.to_pylist() for column in result.toArrow().columns]
    return [
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in zip(*columns)
    ]


def assert_rows_equal(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(rows, key=_sort_key) for rows in (collect_rows(result), expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_approx_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_quartiles_close(q1: float, q3: float, values: Iterable[float]) -> None:
    """Assert that quartiles ``q1`` and ``q3`` occur in ``values`` with at most 1% rank error."""
    sorted_values = sorted(values)
    for estimate, percentile in ((q1, 25), (q3, 75)):
        min_rank = max(len(sorted_values) * (percentile - 1) // 100, 1)
        max_rank = -(-len(sorted_values) * (percentile + 1) // 100)
        assert (
            estimate in sorted_values[min_rank - 1 : max_rank]
        ), f"{estimate} isn't near {percentile}%"
    assert q1 <= q3


def expected_quartiles(values: Iterable[float]) -> tuple[float, float]:
    """Return the values at ranks ceil(n/4) and ceil(3n/4)."""
    sorted_values = sorted(map(float, values))
    return tuple(
        sorted_values[math.ceil(len(sorted_values) * quantile) - 1]
        for quantile in (0.25, 0.75)
    )


def max_partition_size(result: DataFrame) -> int:
    """Return the row count of the largest output partition."""
    return max(Counter(collect_rows(result.select(spark_partition_id()))).values())


def plan_of(result: DataFrame) -> str:
    """Return the formatted physical plan, including operator details."""
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain("formatted")
    return buffer.getvalue()


@contextmanager
def recorded_writes() -> Iterator[list[DataFrame]]:
    """Record DataFrames written as Parquet in the block. The yielded list is populated on exit."""
    written_dfs = []
    original_write = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as mock_write:
        yield written_dfs
    written_dfs.extend(call.args[0]._df for call in mock_write.call_args_list)


def filter_by_input_folder(folder: str, dfs: Iterable[DataFrame]) -> list[DataFrame]:
    """Return the DataFrames that have an input file in ``folder``."""
    return [df for df in dfs if any(f"/{folder}/" in file for file in df.inputFiles())]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of ``query`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        duckdb_types = [str(dtype).lower() for dtype in expected.types]
        expected_dtypes = [
            (n, _SPARK_TYPE_NAMES.get(t, t))
            for n, t in zip(expected.columns, duckdb_types)
        ]
        assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
        assert_rows_equal(result, expected.fetchall())


def append_parquet_file(
    data_dir: Path | str, table_name: str, rows: Iterable[Sequence]
) -> None:
    """Atomically append ``rows`` to ``table_name`` as a single Parquet file."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    target_path = table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
    temp_path = table_dir / ".landing"
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    temp_path.rename(target_path)


def read_text_lines(folder: Path) -> list[list[str]]:
    """Return the lines of each part file in ``folder``, ordered by file name."""
    return [file.read_text().splitlines() for file in sorted(folder.glob("part-*"))]


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Override the Spark session configuration for the duration of the block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run ``check`` for the ``name`` of each selected test that uses the requesting fixture.

    Checks run concurrently because a job on a small table uses only one core.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    names = [
        case["name"] for case in cases if case.get(request.fixturename) == request.param
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in names}


def _sort_key(row: Sequence) -> list:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return [
        non_floats,
        [float(f"{value:.9e}") for value in row if isinstance(value, float)],
    ]


def _approx_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
