"""Parse landed page responses into validated records and quarantine invalid ones.

A page's body is ``{"<resource>": [records], "total": n}``. There are three rejection reasons:

``bad_page``
    The body isn't a well-formed JSON object with an array under the resource's name.
``missing_key``
    The element isn't an object, or a required field is absent or null.
``wrong_type``
    A field's JSON type doesn't match the schema, or its value is out of range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    lit,
    posexplode_outer,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import LongType, StructType

from postpulse.functions import strict_json
from postpulse.operators.ranking import latest_per_mostly_unique_key
from postpulse.schemas import PAGE_KEY, RECORD_SCHEMAS
from postpulse.sources.retry import OK

ORIGIN_COLUMNS = ("response_id", "record_no", *PAGE_KEY)


class InvalidRecordError(ValueError):
    """Raised when a page or record fails schema validation during a strict read."""


def filter_successful_responses(responses: DataFrame, resource: str) -> DataFrame:
    """Return the responses for ``resource`` with HTTP status 200."""
    return responses.filter((col("resource") == resource) & (col("http_status") == OK))


def describe_responses(responses: DataFrame) -> DataFrame:
    """Replace each body with its ``record_count`` and ``declared_total``, without a shuffle.

    Both are null unless the response is successful and its body is a valid page.
    """
    # Only array sizes are needed. JSON has no binary values, so this cast copies no elements.
    members = strict_json.get(col("document"), "", "map<string, array<binary>>")
    return (
        _parse_bodies(responses)
        .withColumn("record_count", array_size(members[col("resource")]))
        .select(
            "response_id", *PAGE_KEY, "http_status", "record_count", _declared_total()
        )
    )


def validate_records(
    responses: DataFrame, resource: str, schema: StructType
) -> DataFrame:
    """Validate every element of the successful ``responses`` for ``resource`` against ``schema``.

    Returns one row per element, with a 1-based ``record_no``, and one row with ``record_no`` 0 per
    malformed or empty page. Valid elements have a typed ``record``. Rejected ones have a
    ``reason``, the offending ``field`` and their ``content``. Every row includes its page's
    ``record_count`` and ``declared_total``, so completeness can be checked without reparsing.
    """
    document = col("document")
    index = col("index")
    element = col("element")
    path = f'["{resource}"]'
    array_type = f"array<{strict_json.to_variant_schema(schema)}>"
    elements = (
        _parse_bodies(responses)
        .withColumn("array", strict_json.get(document, path, array_type))
        .withColumn("record_count", array_size("array"))
        .select("*", _declared_total())
        .select("*", posexplode_outer("array").alias("index", "element"))
    )
    typed_df, record, missing, mistyped = _cast_variant_fields(
        elements, element, schema
    )

    def build_error(reason: str, condition: Column, field: str | None = None) -> Column:
        error = struct(
            lit(reason).alias("reason"), lit(field).cast("string").alias("field")
        )
        return when(condition, error)

    first_error = coalesce(
        build_error("bad_page", col("record_count").isNull()),
        build_error("missing_key", index.isNotNull() & element.isNull()),
        *[
            build_error("missing_key", condition, field)
            for field, condition in missing.items()
        ],
        *[
            build_error("wrong_type", condition, field)
            for field, condition in mistyped.items()
        ],
    )
    # The explode blocks predicate pushdown. A filter pushed into the casts above would
    # re-evaluate them once per check.
    checked = typed_df.withColumn("fault", explode(array(first_error)))
    raw_element = strict_json.get(document, concat(lit(f"{path}["), index, lit("]")))
    content = when(index.isNull(), col("body")).otherwise(to_json(raw_element))
    return checked.select(
        "response_id",
        coalesce(index + 1, lit(0)).alias("record_no"),
        *PAGE_KEY,
        "declared_total",
        "record_count",
        when(col("fault").isNull() & element.isNotNull(), record).alias("record"),
        "fault.*",
        when(col("fault").isNotNull(), content).alias("content"),
    )


def validate_latest_responses(
    responses: DataFrame, resource: str, schema: StructType | None = None
) -> DataFrame:
    """Validate each page's latest successful response, defaulting to the users or posts schema."""
    latest = latest_per_mostly_unique_key(
        filter_successful_responses(responses, resource), PAGE_KEY, ["response_id"]
    )
    return validate_records(latest, resource, schema or RECORD_SCHEMAS[resource])


def get_valid_records(checked: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid records from ``validate_records``, with ``extra_columns`` first."""
    return checked.filter(col("record").isNotNull()).select(*extra_columns, "record.*")


def get_rejected_records(checked: DataFrame) -> DataFrame:
    """Return the origin, reason and content of each record rejected by ``validate_records``."""
    rejects = checked.filter(col("reason").isNotNull())
    return rejects.select(*ORIGIN_COLUMNS, "reason", "field", "content")


def one_per_page(checked: DataFrame) -> DataFrame:
    """Return one row per validated response, with ``record_count`` and ``declared_total``."""
    first_rows = checked.filter(col("record_no") <= 1)
    return first_rows.select("response_id", *PAGE_KEY, "record_count", "declared_total")


def require_valid(checked: DataFrame) -> None:
    """Raise ``InvalidRecordError`` if any page or record was rejected."""
    reject = get_rejected_records(checked).drop("content").first()
    if reject:
        origin = ", ".join(f"{column}={reject[column]}" for column in ORIGIN_COLUMNS)
        field_detail = f" in field {reject.field}" if reject.field else ""
        raise InvalidRecordError(f"{reject.reason}{field_detail} ({origin})")


def _parse_bodies(responses: DataFrame) -> DataFrame:
    """Parse the body of each successful response into a ``document`` column."""
    # JSON allows duplicate keys, keeping the last value; by default Spark would reject the page.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = when(col("http_status") == OK, col("body"))
    return responses.withColumn("document", strict_json.parse_document(body))


def _declared_total() -> Column:
    total = strict_json.as_type(strict_json.get(col("document"), ".total"), LongType())
    return when(col("record_count").isNotNull(), total).alias("declared_total")


def _cast_variant_fields(
    df: DataFrame, parent: Column, schema: StructType, prefix: str = ""
) -> tuple[DataFrame, Column, dict[str, Column], dict[str, Column]]:
    """Cast each variant field of ``parent`` once, into its own column.

    Returns the DataFrame with the added columns, the typed struct, and two dicts keyed by field
    path: the conditions for a missing field and for a type mismatch.
    """
    column_names = {name: f"_{prefix}{name}".replace(".", "/") for name in schema.names}
    df = df.withColumns(
        {
            column_names[f.name]: strict_json.as_type(parent[f.name], f.dataType)
            for f in schema
        }
    )
    values, missing, mistyped = [], {}, {}
    for field in schema:
        path = prefix + field.name
        value = col(column_names[field.name])
        is_present = strict_json.is_present(parent[field.name])
        mistyped[path] = value.isNull() & is_present
        if not field.nullable:
            missing[path] = value.isNull() & parent.isNotNull() & ~is_present
        if isinstance(field.dataType, StructType):
            df, nested, nested_missing, nested_mistyped = _cast_variant_fields(
                df, value, field.dataType, f"{path}."
            )
            value = when(value.isNotNull(), nested)
            missing |= nested_missing
            mistyped |= nested_mistyped
        values.append(value.alias(field.name))
    return df, struct(values), missing, mistyped
