"""Connected components by randomized contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the minimum-hash node among itself and its neighbors, then merges
nodes with the same target. The graph shrinks by a constant factor on average, so a chain of length
n takes about log n iterations and the total cost is a small multiple of the first. Unlike label
propagation, no step collects all the neighbors of a high-degree node in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from patronage.operators.skew import skew_join
from patronage.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked by edges ``a``, ``b`` with a representative as its ``component``."""
    with scratch_scope() as keep:
        return keep(_contract(edges))


def _contract(edges: DataFrame) -> DataFrame:
    mappings = []
    edges, num_edges = _deduplicate_edges(edges)
    if not num_edges:
        return edges.select(col("a").alias("node"), col("b").alias("component"))
    while num_edges:
        # Use each seed twice: the first iteration gives a hub the minimum hash among its
        # neighbors, and the second merges those neighbors into it.
        mapping_df = materialize(_least_neighbours(edges, seed=len(mappings) // 2))
        mappings.append(mapping_df)
        remapped_a_df = _remap_nodes(edges, "a", mapping_df, spread_by="b")
        remapped_df = _remap_nodes(
            remapped_a_df, "b", mapping_df, spread_by="a", like=edges
        )
        edges, num_edges = _deduplicate_edges(
            remapped_df.selectExpr("new_a AS a", "new_b AS b")
        )

    labels_df = mappings.pop()
    while mappings:
        resolved_df = _remap_nodes(
            mappings.pop(), "target", labels_df, spread_by="node"
        )
        labels_df = resolved_df.selectExpr("node", "new_target AS target")
    return labels_df.withColumnRenamed("target", "component")


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the distinct undirected edges, excluding self-loops."""
    undirected_df = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    deduped_df, metrics = materialize_with_metrics(
        undirected_df.where("a != b").distinct(), edges=count("*")
    )
    return deduped_df, metrics["edges"]


def _least_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``target``: the minimum-hash node among itself and its neighbors."""
    min_endpoint = least(
        *(
            struct(
                xxhash64(endpoint, lit(seed)).alias("hash"),
                col(endpoint).alias("target"),
            )
            for endpoint in "ab"
        )
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
        )
        .groupBy("node")
        .agg(F.min("offer")["target"].alias("target"))
    )


def _remap_nodes(
    rows: DataFrame,
    column: str,
    mapping_df: DataFrame,
    spread_by: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``new_<column>`` with each node's mapped target, defaulting to the node itself."""
    output_col = f"new_{column}"
    targets_df = mapping_df.toDF(column, output_col)
    joined_df = skew_join(
        rows, targets_df, column, "left", spread_by=spread_by, like=like
    )
    return joined_df.withColumn(output_col, coalesce(output_col, column))
