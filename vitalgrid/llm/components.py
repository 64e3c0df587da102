"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each round maps every node to the minimum-hash node among itself and its neighbours, then relabels the edges to match.
Reseeding the hash each round eliminates a constant fraction of the nodes regardless of topology, so even a long chain
converges in a logarithmic number of rounds. Each round is materialised to shared storage, and joins salt hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from vitalgrid.operators.joins import lookup_join
from vitalgrid.sources.scratch import materialize


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root from ``mapping``, leaving unmapped nodes unchanged."""
    targets = mapping.select(F.col("node").alias(column), F.col("root").alias("target"))
    return (
        lookup_join(df, targets, [column], "left")
        .withColumn(column, coalesce("target", column))
        .drop("target")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component ``root`` of each ``node`` in the edge list (``a``, ``b``), ignoring self-loops."""
    edges = materialize(edges.select("a", "b").where(F.col("a") != F.col("b")))
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        a, b = (
            struct(
                xxhash64(lit(len(mappings)), col).alias("draw"),
                F.col(col).alias("node"),
            )
            for col in "ab"
        )
        endpoints = edges.select(
            explode(array("a", "b")).alias("node"), least(a, b).alias("least")
        )
        mapping = materialize(
            endpoints.groupBy("node").agg(
                min_by("least.node", "least.draw").alias("root")
            )
        )
        mappings.append(mapping)
        contracted = _remap_nodes(
            _remap_nodes(edges, "a", mapping), "b", mapping
        ).where(F.col("a") != F.col("b"))
        edges = materialize(
            contracted.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )

    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    for mapping in reversed(mappings):
        roots = materialize(_remap_nodes(mapping, "root", roots))
    return roots.select("node", "root")
