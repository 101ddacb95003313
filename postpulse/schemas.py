"""Explicit schemas for everything the library reads. Schema inference is never used."""

from pyspark.sql.types import IntegerType, LongType, StringType, StructType

PAGE_SIZE = 30
LISTING_KEY = ("listing_id", "resource")
PAGE_KEY = (*LISTING_KEY, "page_offset")

_ADDRESS = StructType().add("city", StringType()).add("state", StringType())
_REACTIONS = StructType().add("likes", IntegerType()).add("dislikes", IntegerType())

# Record schemas for the service's JSON pages. Non-nullable fields are required.
USER_RECORD = (
    StructType()
    .add("id", LongType(), nullable=False)
    .add("firstName", StringType())
    .add("lastName", StringType())
    .add("address", _ADDRESS)
)
ACCOUNT_RECORD = (
    StructType(list(USER_RECORD))
    .add("gender", StringType())
    .add("status", StringType())
)
POST_RECORD = (
    StructType()
    .add("id", LongType(), nullable=False)
    .add("userId", LongType(), nullable=False)
    .add("views", IntegerType())
    .add("reactions", _REACTIONS)
)
USER_ID_RECORD = StructType().add("id", LongType(), nullable=False)
POST_TEXT_RECORD = (
    StructType()
    .add("id", LongType())
    .add("title", StringType())
    .add("body", StringType())
    .add("userId", LongType())
)
RECORD_SCHEMAS = {"users": USER_RECORD, "posts": POST_RECORD}

# Maps column names to the service's field names, where they differ.
SERVICE_FIELD_NAMES = {
    "first_name": "firstName",
    "last_name": "lastName",
    "user_id": "userId",
}

_ACCOUNT_DDL = (
    f"first_name string, last_name string, address {_ADDRESS.simpleString()}, "
    "gender string, status string"
)
_COUNTERS_DDL = f"views int, reactions {_REACTIONS.simpleString()}"
_TIMESTAMPS_DDL = "fetched_at timestamp, landed_at timestamp"

# Schemas of the Parquet tables in a data directory, keyed by table name.
TABLE_SCHEMAS = {
    "raw_users": f"id bigint, {_ACCOUNT_DDL}",
    "raw_posts": f"id bigint, user_id bigint, {_COUNTERS_DDL}",
    "post_texts": "id bigint, title string, body string, user_id bigint",
    "page_responses": (
        "response_id bigint, listing_id bigint, resource string, page_offset bigint, "
        "http_status int, fetched_at timestamp, body string"
    ),
    "post_refetches": f"refetch_id bigint, post_id bigint, user_id bigint, {_COUNTERS_DDL}, {_TIMESTAMPS_DDL}",
    "user_refetches": f"refetch_id bigint, user_id bigint, {_ACCOUNT_DDL}, {_TIMESTAMPS_DDL}",
    "user_filters": "filter_id bigint, field_name string, field_value string",
}

# The flattened users and posts tables.
USER_SCHEMA = (
    "user_id bigint, first_name string, last_name string, city string, state string"
)
POST_SCHEMA = "post_id bigint, user_id bigint, views int, likes int, dislikes int"
USER_COLUMNS = ("user_id", "first_name", "last_name", "city", "state")
COUNTER_COLUMNS = ("views", "likes", "dislikes")
POST_COLUMNS = ("post_id", "user_id", *COUNTER_COLUMNS)
MERGED_COLUMNS = (*USER_COLUMNS, "post_id", *COUNTER_COLUMNS)

# Sort key that orders the readings of a post or account from oldest to newest.
READING_ORDER = ("fetched_at", "refetch_id")
