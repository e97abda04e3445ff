"""Distributed connected components for graphs that do not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest id in its component, as ``component_id``.

    ``links`` is a two-column undirected edge list and may contain duplicates. Edges with a null id
    are ignored. The output omits isolated nodes and the smallest node of each component.

    Edges point from a node to a smaller parent. Each iteration redirects the edge to a node's
    minimum parent to its grandparent and reattaches its other edges to that minimum parent, until
    every component is a star. Path lengths halve in each iteration and the edge count never grows.
    To handle skew, high-degree nodes only go through partial aggregates and joins Spark can split.
    """
    endpoints = links.columns
    edges = links.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    edges = stored(edges.filter("node != parent").distinct())
    while True:
        min_parents = stored(edges.groupBy("node").agg(F.min("parent").alias("lowest")))
        is_min_parent = F.col("parent") == F.col("lowest")
        endpoints = (
            F.when(is_min_parent, F.col("node")).otherwise(F.col("lowest")),
            F.coalesce("grandparent", "parent"),
        )
        updated_edges = stored(
            edges.join(min_parents, "node")
            .join(min_parents.toDF("parent", "grandparent"), "parent", "left")
            .groupBy(
                F.greatest(*endpoints).alias("node"),
                F.least(*endpoints).alias("parent"),
            )
            .agg(
                F.bool_or(~is_min_parent | F.col("grandparent").isNotNull()).alias(
                    "moved"
                )
            )
        )
        edges = updated_edges.filter("node != parent").drop("moved")
        if updated_edges.filter("moved").isEmpty():
            return edges.toDF("node", "component_id")


def with_components(df: DataFrame, id_column: str, components: DataFrame) -> DataFrame:
    """Add ``component_id`` and a ``kept`` flag marking the smallest id in each component.

    Rows with a null id get a null ``component_id`` and are marked as kept.
    """
    return (
        df.join(components.toDF(id_column, "component_id"), id_column, "left")
        .withColumn("component_id", F.coalesce("component_id", id_column))
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col(id_column)))
    )
