"""Distributed connected components.

Each task contracts its partition of the edges into stars. Between passes, a large-star and a
small-star step (Kiveris et al., 2014) merge stars across partitions, so the number of passes
grows with the logarithm of a component's size rather than with its diameter.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopeline.llm.blocks import map_partitions
from scopeline.operators.joins import lookup_join
from scopeline.scratch import materialize
from scopeline.session import rows_per_task


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    edge_arrays = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays).ravel(), return_inverse=True)
    edges = edges.reshape(-1, 2)
    parents = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
    is_leaf = parents != np.arange(len(nodes))
    yield [nodes[is_leaf], nodes[parents[is_leaf]]]


def _are_disjoint_stars(edges: DataFrame) -> bool:
    endpoints = edges.select("high", F.lit(True).alias("leaf")).union(
        edges.select("low", F.lit(False))
    )
    return (
        endpoints.groupBy("high")
        .agg((F.max("leaf") & (F.count("*") > 1)).alias("joint"))
        .filter("joint")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including itself."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, _min_neighbours(edges), ["high"])
        .select(source, "least")
        .toDF("high", "low")
        .distinct()
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node id reachable from it.

    ``input_edges`` has two id columns and no self-loops. It is read twice, so it should be materialized.
    """
    n_partitions = max(
        1, math.ceil(input_edges.count() / rows_per_task(input_edges.sparkSession))
    )
    edges = input_edges.toDF("high", "low")
    while True:
        stars = materialize(
            map_partitions(
                edges.repartition(n_partitions),
                _contract_partition,
                "high long, low long",
            )
        )
        if _are_disjoint_stars(stars):
            return stars.union(stars.select("low", "low").distinct()).toDF(
                "node", "component"
            )
        edges = _small_star(materialize(_large_star(stars)))
