"""Write results as pipe-delimited text with a header or as Parquet, overwriting previous output."""

import inspect
import uuid
from collections.abc import Callable
from functools import update_wrapper
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from postpulse.storage import (
    count_glob_matches,
    is_file,
    resolve_output_folder,
    scratch_scope,
)

# Quotes are doubled, and whitespace and line endings are preserved, so any string round-trips.
_CSV_OPTIONS = {
    "header": True,
    "sep": "|",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files aren't splittable on read, so cap their size.
_ROWS_PER_FILE = 2_000_000


def write_delimited(rows: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write ``rows`` as delimited files, each with a header; empty input gives a header-only file.

    Null is an empty field and an empty string is ``""``. Sort order is preserved across files in
    name order. ``single_file`` writes everything in one task, so it suits small results only.
    """
    _require_replaceable(rows.sparkSession, path, "csv")
    if single_file:
        rows = rows.coalesce(1)
    max_records = 0 if single_file else _ROWS_PER_FILE
    rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=max_records).mode(
        "overwrite"
    ).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_delimited``. Fails if a header doesn't match ``schema``."""
    has_strings = any(isinstance(field.dataType, StringType) for field in schema)
    # Spark reads an empty field as nullValue. The default, "", would also nullify empty strings.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=has_strings, nullValue=null_sentinel
    )
    return reader.csv(path, schema, enforceSchema=False)


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a Parquet table and return a DataFrame that reads it."""
    _require_replaceable(rows.sparkSession, path, "parquet")
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish(
    rows: DataFrame, name: str, output_dir: str | None, *, single_file: bool = False
) -> DataFrame:
    """Write ``rows`` as the delimited dataset ``output_dir/name`` and read it back."""
    path = f"{resolve_output_folder(rows.sparkSession, output_dir)}/{name}"
    write_delimited(rows, path, single_file=single_file)
    return read_delimited(rows.sparkSession, path, rows.schema)


def published(report: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap ``report(spark, data_dir, **settings)`` in a job that publishes it under its own name.

    The job also takes ``output_dir`` and ``single_file``, and cleans up its scratch tables.
    """

    def job(
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        *,
        single_file: bool = False,
        **settings: Any,
    ) -> DataFrame:
        with scratch_scope(spark):
            df = report(spark, data_dir, **settings)
            return publish(df, report.__name__, output_dir, single_file=single_file)

    *common_params, _ = inspect.signature(job).parameters.values()
    _, _, *report_params = inspect.signature(report).parameters.values()
    job.__signature__ = inspect.signature(job).replace(
        parameters=[*common_params, *report_params]
    )
    return update_wrapper(job, report)


def _require_replaceable(spark: SparkSession, path: str, extension: str) -> None:
    """Raise ``FileExistsError`` if ``path`` holds anything but previous output in this format."""
    entry_count = count_glob_matches(spark, f"{path}/*")
    if is_file(spark, path) or (
        entry_count
        and entry_count
        != count_glob_matches(spark, f"{path}/{{part-*.{extension},_*,.*.crc}}")
    ):
        raise FileExistsError(f"{path} holds something other than earlier output")
