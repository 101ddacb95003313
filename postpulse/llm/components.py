"""Compute the connected components of a document graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from postpulse.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` to its ``component_id``, the smallest id in its component.

    ``edges`` has two id columns. Each iteration applies pointer jumping: a node's edge to its
    parent (its smallest neighbour) moves to its grandparent, and other edges move to their
    endpoints' parents. Path lengths halve until every component is a star. Both sides of each join
    are materialized, so Spark can split the skewed partition when one star has most of the edges.
    """
    graph = _build_graph(edges, *map(col, edges.columns))
    while graph.filter("unsettled").count():
        parents = _get_parents(graph)
        is_parent_edge = col("low") == col("high_parent")
        graph = _build_graph(
            graph.select("high", "low")
            .dropna()
            .join(parents.toDF("high", "high_parent"), "high")
            .join(parents.toDF("low", "low_parent"), "low", "left"),
            when(is_parent_edge, col("high")).otherwise(col("high_parent")),
            coalesce("low_parent", "low"),
        )
    return _get_parents(graph).toDF("doc_id", "component_id")


def _build_graph(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Materialize the distinct edges, plus one summary row per node with a null ``low``.

    The same shuffle computes each ``parent`` and flags unconverged nodes as ``unsettled``: those
    with multiple smaller neighbours, or with both a smaller and a larger one.
    """
    high = greatest(src, dst)
    low = least(src, dst)
    null_id = lit(None).cast("bigint")
    entries = [
        struct(*map(Column.alias, values, ("high", "low", "smaller")))
        for values in (
            (high, low, null_id),
            (high, null_id, low),
            (low, null_id, null_id),
        )
    ]
    has_multiple_smaller = F.min("smaller") != F.max("smaller")
    is_intermediate = count("smaller").between(1, count("*") - 1)
    return materialize(
        edges.filter(src != dst)
        .select(inline(array(entries)))
        .groupBy("high", "low")
        .agg(
            F.min("smaller").alias("parent"),
            (has_multiple_smaller | is_intermediate).alias("unsettled"),
        )
    )


def _get_parents(graph: DataFrame) -> DataFrame:
    return graph.filter(col("parent").isNotNull()).select("high", "parent")
