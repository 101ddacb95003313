"""Shared helpers for document DataFrames, which have ``doc_id``, ``text`` and any other columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postpulse.llm.arrays import split_batches
from postpulse.operators.joins import filter_by_ids
from postpulse.shipping import ship_package
from postpulse.sources.tables import table_path
from postpulse.storage import materialize

# Arrays derived from a slice of text can use up to 50 times its size in memory.
SLICE_BYTES = 2**21

_BATCH_OVERHEAD_BYTES = 2**11

type Batches = Iterable[pa.RecordBatch]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by ``doc_id``, for operators that need a unique document key.

    Rows with a null id are dropped, since they can't be referenced. Among rows that share an id,
    the one whose text sorts last is kept.
    """
    docs = docs.where(col("doc_id").isNotNull())
    duplicate_ids = docs.groupBy("doc_id").count().where(col("count") > 1)
    if not duplicate_ids.count():
        return docs
    duplicate_ids = materialize(duplicate_ids)
    sort_key = struct("row.text", to_json("row"))
    deduplicated = (
        filter_by_ids(_pack_rows(docs), duplicate_ids, "doc_id")
        .groupBy("doc_id")
        .agg(max_by("row", sort_key).alias("row"))
    )
    return select_documents(docs, duplicate_ids, keep=False).union(
        materialize(deduplicated).select("row.*")
    )


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` (empty if null), deduplicated by id."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    )


def select_documents(
    docs: DataFrame, ids: DataFrame, *, keep: bool = True
) -> DataFrame:
    """Semi-join ``docs`` with ``ids`` on ``doc_id``, or anti-join if ``keep`` is false."""
    return filter_by_ids(_pack_rows(docs), ids, "doc_id", keep=keep).select("row.*")


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    output_schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield batches as one array per column."""
    ship_package(df.sparkSession)
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for arrays in func(batches):
            buffer.append(pa.record_batch(list(arrays), arrow_schema))
            buffered_bytes += buffer[-1].get_total_buffer_size() + _BATCH_OVERHEAD_BYTES
            if buffered_bytes >= SLICE_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)
        # Python workers are reused, and memory retained by Arrow's pool is unavailable to NumPy.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def iter_rows(batches: Batches, widest_column: str) -> Iterator[dict]:
    """Yield rows as dicts, converting one slice at a time to limit memory use."""
    for batch in split_batches(batches, widest_column, SLICE_BYTES):
        yield from batch.to_pylist()


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], output_schema: str
) -> DataFrame:
    """Replace ``text`` with the ``output_schema`` columns that ``func`` computes for each row.

    ``func`` receives complete texts in batches of a few megabytes. Nulls become empty strings, and
    invalid UTF-8 bytes become the replacement character.
    """
    passthrough_schema = df.drop("text").schema

    def derive_columns(batches: Batches) -> Iterator[list]:
        for batch in split_batches(batches, "text", SLICE_BYTES):
            yield [*batch.drop_columns("text").columns, *func(batch["text"])]

    normalized = df.withColumn("text", make_valid_utf8(text_or_empty()))
    return map_batches(
        normalized,
        derive_columns,
        StructType([*passthrough_schema, *StructType.fromDDL(output_schema)]),
    )


def text_udf_column(
    spark: SparkSession, func: Callable[[pa.Array], Sequence], output_schema: str
) -> Column:
    """Return the columns ``map_texts`` would derive as a struct. Only ``text`` leaves the JVM."""
    ship_package(spark)
    schema = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def derive(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": chunk}) for chunk in texts)
        for batch in split_batches(batches, "text", SLICE_BYTES):
            yield pa.record_batch(
                list(func(batch["text"])), arrow_schema
            ).to_struct_array()
            pa.default_memory_pool().release_unused()

    return derive(make_valid_utf8(text_or_empty()))


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct to avoid name collisions with temporary columns."""
    return docs.select("doc_id", struct("*").alias("row"))
