"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from purser.sources.scratch import materialize, materialize_steps


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given ID pairs, return each ``member`` connected to a smaller ID, with the smallest such ID as ``component``.

    Adjacency lists are never collected: minima are aggregated map-side, and joins run on materialized
    tables, so adaptive query execution can split the skewed partitions of high-degree nodes.
    """

    def run_until_converged() -> DataFrame:
        endpoints = [
            greatest(*pairs_df.columns).alias("member"),
            least(*pairs_df.columns).alias("component"),
        ]
        edges_df = materialize(
            pairs_df.select(*endpoints).filter("member != component").distinct()
        )
        while not _is_star_forest(edges_df):
            # Large-star: connect each node's larger neighbours to its smallest neighbour.
            min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed(
                "member", "component"
            )
            new_component = coalesce("smallest", "component").alias("component")
            edges_df = materialize(
                edges_df.join(min_neighbours_df, "component", "left").select(
                    "member", new_component
                )
            )
            # Small-star: connect each node and its smaller neighbours to the smallest of them.
            new_member = when(
                col("component") == col("smallest"), col("member")
            ).otherwise(col("component"))
            joined_df = edges_df.join(_find_min_neighbours(edges_df), "member")
            edges_df = materialize(
                joined_df.select(
                    new_member.alias("member"), col("smallest").alias("component")
                ).distinct()
            )
        return edges_df

    return materialize_steps(pairs_df.sparkSession, run_until_converged)


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return materialize(
        edges_df.groupBy("member").agg(F.min("component").alias("smallest"))
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every ``member`` has exactly one edge, counting both incoming and outgoing edges."""
    endpoints_df = edges_df.select(
        posexplode(array("member", "component")).alias("side", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return not degrees_df.filter("side = 0 AND degree > 1").count()
