"""Write and read resource archives as paginated JSON files in the service's response format."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.schemas import PAGE_SIZE, SERVICE_FIELD_NAMES
from postpulse.session import create_local_df
from postpulse.sinks.json_pages import write_pages
from postpulse.sources.client import PageClient
from postpulse.sources.page_files import PageFiles
from postpulse.sources.paged_scan import scan_resource
from postpulse.sources.tables import flatten, read_table
from postpulse.storage import qualify_path, resolve_output_folder

_ID_COLUMNS = {"users": "user_id", "posts": "post_id"}


def write_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    resource: str = "users",
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Write users or posts as JSON pages ordered by id, and return the record count."""
    records = read_table(spark, data_dir, f"raw_{resource}").withColumnsRenamed(
        SERVICE_FIELD_NAMES
    )
    total = write_pages(
        records, resolve_output_folder(spark, output_dir), resource, page_size=page_size
    )
    return create_local_df(spark, [(resource, total)], "resource string, total bigint")


def read_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    resource: str = "users",
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Read and flatten archived pages, retrying transient errors; fail if any record is missing."""
    client = PageClient(PageFiles(qualify_path(spark, data_dir)), page_size=page_size)
    records = flatten(scan_resource(spark, client, resource))
    offset_column, *fields = records.columns
    return records.select(*fields, offset_column).withColumnRenamed(
        "id", _ID_COLUMNS[resource]
    )
