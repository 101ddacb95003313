"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from postpulse.session import create_local_df

SYLLABLES = "ka lo mi ren tus ba de fi gon hal ny or pe qui sta vu".split()

# Names that operators use for output or intermediate columns, plus one that needs quoting.
CONFLICTING_NAMES = (
    *(
        "score",
        "kept",
        "size",
        "count",
        "row",
        "label",
        "start",
        "data",
        "seed",
        "bucket",
    ),
    *(
        "component_id",
        "copies",
        "epoch",
        "id_block",
        "_salt",
        "held_out",
        "section",
        "a.b",
    ),
)


def random_text(
    rng: random.Random, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    """Generate a text of ``num_words`` words built from random syllables."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


LONG_TEXT = random_text(random.Random(0), 60_000)

# Nulls, blanks, ties, a duplicate row, an id with two texts, boundary ids and very long texts.
EDGE_CASE_ROWS = [
    (
        -(2**63),
        "Grüße 😀 from\tthe\x0bfirst\r\nid, and enough other words to fill a window",
    ),
    (2**63 - 1, "grüße 😀 from the first id, and enough other words to fill a window"),
    (None, "a text that nothing can refer to"),
    (-10, None),
    (-11, ""),
    (-12, " \n\t"),
    (-13, "42 !?"),
    (-14, "said twice"),
    (-14, "said twice"),
    (-15, "one version"),
    (-15, "said twice"),
    (-16, LONG_TEXT),
    (-17, f"{LONG_TEXT} and a tail"),
    (-18, "x" * 70_000),
    (-19, "no\u00a0break\x00\x1f\x85\u2003 É"),
]


def texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each non-null id to its lexicographically greatest text, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    """Split ``text`` into tokens on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add conflicting columns that operators must tolerate, using a non-comparable map type."""
    return df.select(
        "*", *[create_map(lit(1), lit(2)).alias(n) for n in CONFLICTING_NAMES]
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_columns: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text``, any ``extra_columns`` and conflicting columns."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_columns]))
    return with_conflicting_columns(create_local_df(spark, rows, schema).coalesce(3))
