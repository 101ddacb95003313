"""An incrementally maintained top-k of posts by likes, based on each post's latest reading."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from postpulse.plans.reports import most_liked_posts
from postpulse.schemas import POST_SCHEMA
from postpulse.sinks.table_store import Table, Transaction
from postpulse.streaming.current import POSTS, merge_readings

TOP_POSTS = Table("top_posts", f"{POST_SCHEMA}, fetched_at timestamp")


def update_top_posts(
    transaction: Transaction, readings: DataFrame, k: int = 10
) -> None:
    """Upsert readings and replace the list of the ``k`` most liked posts.

    If ``k`` is unchanged and no top post loses likes, only the current top posts and the changed
    posts need to be ranked.
    """
    changes = merge_readings(transaction, readings, POSTS)
    top_posts = transaction.read(TOP_POSTS)
    like_decreases = changes.filter(struct("likes") < struct("previous.likes"))
    top_post_decreases = like_decreases.join(top_posts, "post_id", "left_semi")
    if transaction.progress.get("k") == k and top_post_decreases.isEmpty():
        unchanged = top_posts.join(changes, "post_id", "left_anti")
        candidates = unchanged.unionByName(changes.select(TOP_POSTS.columns))
    else:
        candidates = transaction.read(POSTS).select(TOP_POSTS.columns)
    transaction.replace(TOP_POSTS, most_liked_posts(candidates, k))
    transaction.progress["k"] = k
