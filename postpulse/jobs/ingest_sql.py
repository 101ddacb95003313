"""Reference queries for the ``ingest`` jobs with default arguments."""


def _extract_integer(json_expr: str, path: str, sql_type: str) -> str:
    return f"""CASE WHEN json_type({json_expr}, '$.{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string({json_expr}, '$.{path}') AS {sql_type}) END"""


def _json_type(path: str) -> str:
    return f"coalesce(json_type(element, '$.{path}'), 'NULL')"


def _is_null_or_integer(path: str, sql_type: str) -> str:
    return f"({_json_type(path)} = 'NULL' OR {_extract_integer('element', path, sql_type)} IS NOT NULL)"


PAGES = f"""
successes AS (
    SELECT *, CASE WHEN json_type(document, '$.' || resource) = 'ARRAY'
        THEN json_extract(json_extract(document, '$.' || resource), '$[*]') END AS found
    FROM (
        SELECT DISTINCT response_id, listing_id, resource, page_offset,
            CASE WHEN json_valid(body) THEN body END AS document
        FROM page_responses WHERE http_status = 200
    )
),
answers AS (
    SELECT *, len(found) AS record_count,
        CASE WHEN found IS NOT NULL THEN {_extract_integer("document", "total", "BIGINT")} END AS total
    FROM successes
    QUALIFY response_id = max(response_id) OVER (PARTITION BY listing_id, resource, page_offset)
),
elements AS (
    SELECT response_id, generate_subscripts(found, 1)::INTEGER AS record_no, listing_id, resource,
        page_offset, unnest(found) AS element
    FROM successes
),
verdicts AS (
    SELECT * EXCLUDE (element),
        {_extract_integer("element", "id", "BIGINT")} AS id,
        {_extract_integer("element", "userId", "BIGINT")} AS author,
        {_extract_integer("element", "views", "INTEGER")} AS views,
        {_extract_integer("element", "reactions.likes", "INTEGER")} AS likes,
        {_extract_integer("element", "reactions.dislikes", "INTEGER")} AS dislikes,
        element ->> '$.firstName' AS first_name,
        element ->> '$.lastName' AS last_name,
        element ->> '$.address.city' AS city,
        element ->> '$.address.state' AS state,
        CASE
            WHEN {_json_type("id")} = 'NULL' OR resource = 'posts' AND {_json_type("userId")} = 'NULL'
                THEN 'missing_key'
            WHEN resource = 'users' AND {_is_null_or_integer("id", "BIGINT")}
                AND {_json_type("address")} IN ('OBJECT', 'NULL')
                AND {_json_type("firstName")} IN ('VARCHAR', 'NULL')
                AND {_json_type("lastName")} IN ('VARCHAR', 'NULL')
                AND {_json_type("address.city")} IN ('VARCHAR', 'NULL')
                AND {_json_type("address.state")} IN ('VARCHAR', 'NULL')
                THEN NULL
            WHEN resource = 'posts' AND {_is_null_or_integer("id", "BIGINT")} AND {_is_null_or_integer("userId", "BIGINT")}
                AND {_json_type("reactions")} IN ('OBJECT', 'NULL')
                AND {_is_null_or_integer("views", "INTEGER")}
                AND {_is_null_or_integer("reactions.likes", "INTEGER")}
                AND {_is_null_or_integer("reactions.dislikes", "INTEGER")}
                THEN NULL
            ELSE 'wrong_type'
        END AS reason
    FROM elements WHERE resource IN ('users', 'posts')
),
records AS (FROM verdicts SEMI JOIN answers USING (response_id)),
listings AS (
    SELECT listing_id, resource, max(total) AS declared_total, count(record_count) AS usable_pages,
        coalesce(sum(record_count), 0)::BIGINT AS landed_records
    FROM (SELECT DISTINCT listing_id, resource FROM page_responses)
    LEFT JOIN answers USING (listing_id, resource)
    GROUP BY ALL
)"""

INGEST_USERS = f"""
WITH {PAGES}
SELECT id AS user_id, first_name, last_name, city, state
FROM records WHERE resource = 'users' AND reason IS NULL
"""

INGEST_POSTS = f"""
WITH {PAGES}
SELECT id AS post_id, author AS user_id, views, likes, dislikes
FROM records WHERE resource = 'posts' AND reason IS NULL
"""

LOAD_TABLES = f"""
WITH {PAGES},
well_typed AS (
    SELECT response_id, record_no FROM elements
    WHERE {_json_type("gender")} IN ('VARCHAR', 'NULL') AND {_json_type("status")} IN ('VARCHAR', 'NULL')
)
SELECT 'raw_users' AS table_name, count(DISTINCT id) AS row_count
FROM records SEMI JOIN well_typed USING (response_id, record_no)
WHERE resource = 'users' AND reason IS NULL
UNION ALL SELECT 'raw_posts', count(*) FROM records WHERE resource = 'posts' AND reason IS NULL
"""

JSON_SCHEMA_SCAN = f"""
WITH {PAGES}
SELECT response_id, record_no, listing_id, resource, page_offset, id, first_name, last_name,
    city, state
FROM records WHERE resource = 'users' AND reason IS NULL
"""

REJECTED_RECORDS = f"""
WITH {PAGES}
SELECT response_id, record_no, listing_id, resource, page_offset, reason
FROM records WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, 0, listing_id, resource, page_offset, 'bad_page'
FROM answers WHERE found IS NULL AND resource IN ('users', 'posts')
"""

LISTING_COMPLETENESS = f"""
WITH {PAGES}
SELECT *, coalesce(landed_records = declared_total, false) AS is_complete FROM listings
"""

MISSING_PAGES = f"""
WITH {PAGES},
planned AS (
    SELECT listing_id, resource, unnest(range(0, greatest(declared_total, 1), 30)) AS page_offset
    FROM listings
),
requested AS (SELECT DISTINCT listing_id, resource, page_offset, true AS asked FROM page_responses)
SELECT listing_id, resource, page_offset,
    CASE WHEN asked IS NULL THEN 'not_requested' WHEN response_id IS NULL THEN 'failed'
        ELSE 'bad_body' END AS reason
FROM planned
LEFT JOIN requested USING (listing_id, resource, page_offset)
LEFT JOIN answers USING (listing_id, resource, page_offset)
WHERE found IS NULL
"""

PAGE_OVERLAPS = f"""
WITH {PAGES}
SELECT listing_id, resource, id, count(*) AS copies, min(page_offset) AS first_offset,
    max(page_offset) AS last_offset
FROM records WHERE reason IS NULL GROUP BY ALL HAVING copies > 1
"""

PAGE_RETRY_OUTCOMES = """
WITH numbered AS (
    SELECT *, coalesce(http_status = 429 OR http_status BETWEEN 500 AND 599, false) AS transient,
        (row_number() OVER (page ORDER BY response_id))::INTEGER AS attempts,
        count(*) OVER page AS responses
    FROM (SELECT DISTINCT * EXCLUDE (body, fetched_at) FROM page_responses)
    WINDOW page AS (PARTITION BY listing_id, resource, page_offset)
)
SELECT listing_id, resource, page_offset, attempts, http_status AS last_status,
    CASE WHEN http_status = 200 THEN 'ok' WHEN NOT transient THEN 'fatal'
        WHEN attempts = 5 THEN 'exhausted' ELSE 'pending' END AS outcome,
    [0, 1, 3, 7, 15][attempts] AS wait_seconds
FROM numbered
WHERE NOT transient OR attempts = least(responses, 5)
QUALIFY attempts = min(attempts) OVER (PARTITION BY listing_id, resource, page_offset)
"""
