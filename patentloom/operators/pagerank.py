"""Weighted PageRank with a proven error bound on every score.

Isolated (dangling) nodes redistribute their score uniformly, as teleportation does, so they only rescale the solution of

    mass = 1 + damping * (sum of neighbour contributions)

The graph is undirected, so this system has real eigenvalues and Chebyshev extrapolation applies (Golub and Varga, 1961).
That takes less than half as many iterations as plain power iteration.
"""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.operators.network import Network, PartitionedEdges
from patentloom.storage.scratch import Snapshot

DAMPING = 0.85


def _extrapolation_factors(damping: float) -> Iterator[float]:
    yield 1.0
    factor = 2.0
    while True:
        factor = 1 / (1 - damping**2 * factor / 4)
        yield factor


def _iterate(edges: PartitionedEdges, state: DataFrame, damping: float) -> DataFrame:
    """Run one power iteration on ``node, ties, home, mass, earlier`` and add the updated mass as ``stepped``."""
    contributions = state.filter("ties > 0").selectExpr(
        "node", "home", "mass / ties AS amount"
    )
    updated_mass = 1 + damping * F.coalesce(F.sum("amount"), F.lit(0.0))
    return (
        state.unionByName(edges.send(contributions), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in ("ties", "home", "mass", "earlier")),
            updated_mass.alias("stepped"),
        )
    )


def _error_bound(damping: float, min_mass_per_degree: float) -> Column:
    """Return an expression whose maximum over all nodes bounds the relative error of every node.

    Residuals within e * (1 + (1 - damping) * c * degree) imply errors within e * (true mass + c * degree), and
    c * degree is at most the current mass if c is the minimum ratio of mass to weighted degree.
    """
    return (
        2
        * F.abs(F.col("stepped") - F.col("mass"))
        / (1 + (1 - damping) * min_mass_per_degree * F.col("ties"))
    )


def page_rank(
    network: Network, damping: float = DAMPING, tolerance: float = 0.009
) -> DataFrame:
    """Return ``member, score``. Scores sum to 1, and each is within the relative ``tolerance`` of the fixed point."""
    if not 0 <= damping < 1:
        raise ValueError(f"The damping must be at least 0 and below 1, not {damping}.")
    totals = network.totals
    if not totals["tied"]:
        return network.nodes.select(
            "member", F.lit(1 / max(totals["members"], 1)).alias("score")
        )

    # Initialize with the exact total mass, distributed by weighted degree. Every iteration preserves that total.
    propagated_mass = totals["tied"] * damping / (1 - damping)
    mass_per_degree = propagated_mass / totals["ties"]
    min_mass_per_degree = mass_per_degree + 1 / totals["most_ties"]

    with closing(PartitionedEdges(network)) as edges:
        state, previous = (
            edges.nodes.withColumns(
                {"mass": 1 + mass_per_degree * F.col("ties"), "earlier": F.lit(0.0)}
            ),
            None,
        )
        for factor in _extrapolation_factors(damping):
            extrapolated_mass = F.col("earlier") + factor * (
                F.col("stepped") - F.col("earlier")
            )
            current = Snapshot(
                _iterate(edges, state, damping),
                error=F.max(_error_bound(damping, min_mass_per_degree)),
                least_per_tie=F.min(F.try_divide(extrapolated_mass, F.col("ties"))),
            )
            if previous:
                previous.release()
            if current.figures["error"] <= tolerance / (1 + tolerance):
                break
            state = current.rows.withColumns(
                {"mass": extrapolated_mass, "earlier": F.col("mass")}
            )
            previous, min_mass_per_degree = current, max(
                current.figures["least_per_tie"], 0.0
            )

    score = F.col("stepped") / (totals["members"] + propagated_mass)
    return (
        current.rows.select("node", score.alias("score"))
        .join(network.nodes, "node")
        .select("member", "score")
    )
