"""Read and flatten the typed Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postpulse.schemas import (
    POST_COLUMNS,
    SERVICE_FIELD_NAMES,
    TABLE_SCHEMAS,
    USER_COLUMNS,
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its predefined schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def rename_service_fields(records: DataFrame) -> DataFrame:
    """Rename the service's fields to their table column names."""
    return records.withColumnsRenamed(
        {field: name for name, field in SERVICE_FIELD_NAMES.items()}
    )


def flatten(records: DataFrame) -> DataFrame:
    """Expand top-level structs into columns and rename service fields to table column names."""
    columns = [
        f"{field.name}.*" if isinstance(field.dataType, StructType) else field.name
        for field in records.schema
    ]
    return rename_service_fields(records.select(columns))


def flatten_users(records: DataFrame) -> DataFrame:
    """Flatten nested user records to the users table schema."""
    return flatten(records).withColumnRenamed("id", "user_id").select(*USER_COLUMNS)


def flatten_posts(records: DataFrame) -> DataFrame:
    """Flatten nested post records to the posts table schema."""
    return flatten(records).withColumnRenamed("id", "post_id").select(*POST_COLUMNS)


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per account, with ``user_id``, names, ``city`` and ``state``."""
    return flatten_users(read_table(spark, data_dir, "raw_users"))


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read users, including their ``gender`` and ``status``."""
    return flatten(read_table(spark, data_dir, "raw_users")).withColumnRenamed(
        "id", "user_id"
    )


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids and counters of posts as ingested, without deduplicating."""
    return flatten_posts(read_table(spark, data_dir, "raw_posts"))


def read_users_and_posts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the flattened users and posts, in the argument order that plans expect."""
    return read_users(spark, data_dir), read_posts(spark, data_dir)


def read_post_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``post_id``, ``title``, ``body`` and ``user_id`` for posts whose text was fetched."""
    return read_table(spark, data_dir, "post_texts").withColumnRenamed("id", "post_id")


def read_post_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten individually refetched posts."""
    return flatten(read_table(spark, data_dir, "post_refetches"))


def read_user_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten individually refetched accounts."""
    return flatten(read_table(spark, data_dir, "user_refetches"))
