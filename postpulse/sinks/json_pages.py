"""Export a table as a paginated JSON resource, in the layout that ``PageFiles`` reads."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    expr,
    format_string,
    lit,
    sort_array,
    struct,
    to_json,
)

from postpulse.operators.ordering import with_row_numbers
from postpulse.schemas import PAGE_SIZE
from postpulse.session import create_local_df
from postpulse.sources.page_files import FILE_NUMBER, LAYOUT

_MIN_PAGES_PER_FILE = 100
_MAX_PAGES_PER_FILE = 20_000


def write_pages(
    records: DataFrame,
    output_dir: str,
    resource: str,
    *,
    key: str = "id",
    page_size: int = PAGE_SIZE,
    pages_per_file: int | None = None,
) -> int:
    """Write ``records`` as a new resource, sorted by ``key``, and return the record count.

    Each task writes one file, sized by default so that every core gets a task. An empty table
    still produces a first page with a total of 0. The layout metadata is written last, so a
    partial export can't be read.
    """
    spark = records.sparkSession
    path = f"{output_dir}/{resource}"
    numbered = with_row_numbers(records, [key])
    total = numbered.count()
    if pages_per_file is None:
        pages_per_core = math.ceil(
            total / page_size / spark.sparkContext.defaultParallelism
        )
        pages_per_file = min(
            max(pages_per_core, _MIN_PAGES_PER_FILE), _MAX_PAGES_PER_FILE
        )

    if total:
        pages = _paginate_records(
            numbered, records.columns, total, page_size, pages_per_file
        )
    else:
        pages = create_local_df(spark, [(0, "")], f"{FILE_NUMBER} int, records string")
    body = format_string('{"%s":[%s],"total":%d}', lit(resource), "records", lit(total))
    pages.select(FILE_NUMBER, body).write.partitionBy(FILE_NUMBER).text(
        path, compression="none"
    )

    layout = create_local_df(
        spark, [(page_size, pages_per_file)], "page_size int, pages_per_file int"
    )
    layout.write.json(f"{path}/{LAYOUT}", compression="none")
    return total


def _paginate_records(
    numbered: DataFrame,
    fields: list[str],
    total: int,
    page_size: int,
    pages_per_file: int,
) -> DataFrame:
    """Serialize each page's ``records`` to JSON, with one partition per file, sorted by page."""
    records_per_file = page_size * pages_per_file
    sorted_records = sort_array(collect_list(struct("row_number", "json")))
    return (
        numbered.select(
            expr(f"(row_number - 1) div {records_per_file}")
            .cast("int")
            .alias(FILE_NUMBER),
            expr(f"(row_number - 1) div {page_size}").alias("page"),
            "row_number",
            to_json(struct(*fields), {"ignoreNullFields": "false"}).alias("json"),
        )
        .repartitionById(math.ceil(total / records_per_file), FILE_NUMBER)
        .groupBy(FILE_NUMBER, "page")
        .agg(array_join(sorted_records["json"], ",").alias("records"))
        .sortWithinPartitions(FILE_NUMBER, "page")
    )
