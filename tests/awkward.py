"""Small input tables full of edge cases: nulls, ties, duplicates, boundary values and hot keys.

All names, texts and malformed pages are synthetic test data.
"""

import json
import random
from datetime import UTC, datetime, timedelta

INT_MAX = 2**31 - 1
LONG_MAX = 2**63 - 1
START = datetime(2025, 3, 3, tzinfo=UTC)

TEXTS = [
    None,
    "",
    " ",
    "Ada",
    "ada",
    " Ada ",
    "a|b",
    '"q"',
    "\\",
    "x\ny",
    "x\r\ny",
    "\t",
    "😀",
]
CITIES = [None, "", "Oslo", "Oslo", "Oslo", "oslo", "Zürich", "Zürich", "ｚ", "😀"]
USER_IDS = [-LONG_MAX - 1, -65, -1, 0, *range(1, 70), LONG_MAX]
UNKNOWN_AUTHORS = [-2, 500, 501, 502]
POST_IDS = [-7, 0, 7, *range(100, 400), LONG_MAX - 1, LONG_MAX]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_counter():
        edge_values = [None, None, 0, 0, -1, 5000, INT_MAX]
        return rng.choice(edge_values) if rng.random() < 0.2 else rng.randint(1, 12)

    def random_counters():
        reactions = {"likes": random_counter(), "dislikes": random_counter()}
        return random_counter(), maybe_null(reactions)

    def random_author_id():
        return 7 if rng.random() < 0.33 else rng.choice(USER_IDS[:50] + UNKNOWN_AUTHORS)

    def random_post_id():
        return LONG_MAX if rng.random() < 0.2 else rng.choice(POST_IDS)

    def random_account():
        address = {
            "city": rng.choice(CITIES),
            "state": rng.choice([None, "North", "South"]),
        }
        gender = rng.choice([None, "female", "female", "Female", "male"])
        status = rng.choice([None, "active", "active", "dormant"])
        return rng.choice(TEXTS), rng.choice(TEXTS), maybe_null(address), gender, status

    def random_timestamps():
        day = START + timedelta(days=rng.choice([0, 1, 6, 7, 20]))
        fetched_at = day + timedelta(minutes=30 * rng.randint(-2, 3))
        return fetched_at, fetched_at + timedelta(days=rng.choice([0, 0, 9, 25]))

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 20
        rng.shuffle(rows)
        return rows

    def random_refetched_post_id():
        return rng.choice([random_post_id(), random_post_id(), rng.randint(900, 910)])

    def random_refetched_user_id():
        return rng.choice([7, 500, 501, 600, *USER_IDS[::3]])

    def random_text_row():
        return (
            maybe_null(random_post_id()),
            *rng.choices(TEXTS, k=2),
            maybe_null(random_author_id()),
        )

    def random_user_record():
        fields = ("firstName", "lastName", "address", "gender", "status")
        return {"id": rng.choice(USER_IDS), **dict(zip(fields, random_account()))}

    def random_post_record():
        return dict(
            zip(
                ("id", "userId", "views", "reactions"),
                (random_post_id(), random_author_id(), *random_counters()),
            )
        )

    record_factories = {
        "users": random_user_record,
        "posts": random_post_record,
        "comments": dict,
    }
    return {
        "raw_users": [(user_id, *random_account()) for user_id in USER_IDS],
        "raw_posts": with_duplicates(
            [
                (random_post_id(), random_author_id(), *random_counters())
                for _ in range(400)
            ]
        ),
        "post_texts": with_duplicates(
            [(None,) * 4] + [random_text_row() for _ in range(80)]
        ),
        "page_responses": with_duplicates(_responses(rng, record_factories)),
        "post_refetches": with_duplicates(
            [
                (
                    n,
                    random_refetched_post_id(),
                    random_author_id(),
                    *random_counters(),
                    *random_timestamps(),
                )
                for n in range(-5, 300)
            ]
        ),
        "user_refetches": with_duplicates(
            [
                (n, random_refetched_user_id(), *random_account(), *random_timestamps())
                for n in range(80)
            ]
        ),
        "user_filters": _FILTERS,
    }


_FILTERS = [
    (1, "gender", "female"),
    (2, "gender", "female"),
    (2, "gender", "female"),
    (2, "status", "active"),
    (3, "gender", "female"),
    (3, "gender", "male"),
    (4, "address.city", ""),
    (5, "address.city", None),
    (6, "badge", "gold"),
    (6, "gender", "male"),
    (7, "address.city", "Oslo"),
    (7, "address.state", "North"),
    (8, "first_name", "Ada"),
    (9, "last_name", "nobody"),
    (10, "gender", "female"),
    (11, "Gender", "female"),
    (12, "city", "Oslo"),
    (13, "gender", "male"),
    (13, "status", None),
]


def _responses(rng: random.Random, record_factories: dict) -> list[tuple]:
    def maybe_corrupt(record):
        if not record or rng.random() < 0.8:
            return record
        key = rng.choice(list(record))
        bad_value = rng.choice([None, "7", 7, 1.0, 2**63, True, [], {}])
        other_fields = {name: value for name, value in record.items() if name != key}
        return rng.choice(
            [
                bad_value,
                record | {key: bad_value},
                other_fields | {key.upper(): record[key]},
            ]
        )

    def random_body(resource):
        records = [
            maybe_corrupt(record_factories[resource]())
            for _ in range(rng.choice([0, 5, 30]))
        ]
        page = {
            resource: records,
            "total": rng.choice([30, 30, 200, 0, -1, "900", 900.0, None]),
        }
        text = json.dumps(
            page, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        malformed_bodies = [
            None,
            "",
            "<html>",
            text[:-9],
            text + "}",
            f"[{text}]",
            '{"total": 999}',
        ]
        return rng.choice(malformed_bodies) if rng.random() < 0.25 else text

    statuses = [200, 200, 200, 200, 429, 500, 503, 599, 600, 404, None]
    pages = [
        (listing_id, resource, offset)
        for listing_id in range(4)
        for resource in record_factories
        for offset in rng.sample([0, 30, 45, 60, 90, 300], listing_id + 2)
        for _ in range(rng.choice([1, 1, 2, 7]))
    ]
    rows = [
        (*page, rng.choice(statuses), START, random_body(page[1])) for page in pages
    ]
    rows += [
        (8, "posts", 0, status, START, random_body("posts"))
        for status in [503] * 5 + [200]
    ]
    rows += [(9, "users", 0, 200, START, '{"users": [], "total": 0}')]
    return [(response_id, *row) for response_id, row in enumerate(rows)]
