"""Compute player PageRank over the graph of completed passes.

Plain power iteration needs over a hundred shuffles of the whole graph. However, passes stay within
a team and transfers mostly within a league, so the graph partitions into blocks with few edges
between them (Kamvar et al., 2003). Each iteration solves every block locally in one task, and Spark
then propagates only the cross-block flow. Later iterations re-solve only the blocks whose inflow
has changed, and a graph with no cross-block edges needs just one iteration.
"""

import math
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    greatest,
    lit,
    pmod,
    posexplode,
    try_divide,
    xxhash64,
)

from tallyhouse.iteration import IterationCheckpointer, ConvergenceMonitor
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.sequences import with_running_totals
from tallyhouse.workspace import materialize, persisted

DAMPING = 0.85

# Target block size, measured as players plus their outgoing edges.
BLOCK_SIZE = 500_000

# Extrapolation is fast but may not converge, so later iterations use plain updates, which always do.
_EXTRAPOLATED_SWEEPS = 60
_PATIENCE = 5


def compute_pass_centrality(
    links: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-9,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute each player's passes made and received and ``centrality`` from ``play.pass_links``.

    Centrality has a mean of 1 and a relative error of about ``tolerance``. Dangling nodes (players
    who never pass) distribute their score uniformly. That only scales the solution, so the
    iterations solve ``score = 1 + damping * incoming flow`` and then normalize by the mean score.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    links = materialize(links, "pass-links")
    players, inner, cross_edges = _partition_graph(links, block_size, damping)
    if not cross_edges.isEmpty():
        # The leagues are connected. Packing several into each block reduces cross-block flow.
        bucket = pmod("league", lit(math.ceil(2 * links.count() / block_size)))
        players, inner, cross_edges = _partition_graph(
            links.withColumn("league", bucket), block_size, damping
        )
        players = _iterate_inflow_to_convergence(players, inner, cross_edges, tolerance)
    scored = materialize(_settled(players, inner, tolerance), "scores")
    mean_score = scored.agg(avg("score")).first()[0]
    return scored.select(
        col("player").alias("event_player_id"),
        "passes_made",
        "passes_received",
        (col("score") / lit(mean_score)).alias("centrality"),
    )


def _partition_graph(
    links: DataFrame, block_size: int, damping: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the players with their blocks, the intra-block edges and the cross-block edges."""
    players = materialize(_assign_player_blocks(links, block_size), "players")
    edges = materialize(_build_weighted_edges(links, players, damping), "pass-shares")
    return players, edges.where(~col("crosses")), edges.where("crosses")


def _assign_player_blocks(links: DataFrame, block_size: int) -> DataFrame:
    """Assign each league's linked players to blocks in squad order, with an ``inflow`` of 1."""
    endpoints = links.select(
        "*", posexplode(array("sender", "receiver")).alias("end", "player")
    )
    sender_flag = 1 - col("end")
    players = endpoints.groupBy("player").agg(
        F.sum(col("passes") * sender_flag).alias("passes_made"),
        F.sum(col("passes") * col("end")).alias("passes_received"),
        (1 + F.sum(sender_flag)).alias("size"),
        F.min("league").alias("league"),
        F.min("squad").alias("squad"),
    )
    with_load = with_running_totals(
        players, ["league"], ["squad", "player"], {"load": col("size")}
    )
    return with_load.select(
        xxhash64("league", ceil(col("load") / block_size)).alias("block"),
        "player",
        "passes_made",
        "passes_received",
        lit(1.0).alias("inflow"),
    )


def _build_weighted_edges(
    links: DataFrame, players: DataFrame, damping: float
) -> DataFrame:
    """Build edges weighted by ``share``, the fraction of the sender's score each propagates."""
    senders = players.select(col("player").alias("sender"), "block", "passes_made")
    receivers = players.select(
        col("player").alias("receiver"), col("block").alias("target")
    )
    return (
        links.join(senders, "sender")
        .join(receivers, "receiver")
        .select(
            "block",
            "sender",
            "receiver",
            (damping * col("passes") / col("passes_made")).alias("share"),
            (col("block") != col("target")).alias("crosses"),
        )
    )


def _iterate_inflow_to_convergence(
    players: DataFrame, inner: DataFrame, cross_edges: DataFrame, tolerance: float
) -> DataFrame:
    """Iterate until each player's ``inflow`` equals 1 plus the flow from other blocks.

    Each estimate is extrapolated from the previous two (Anderson, 1965), which saves the most
    iterations when one player connects all blocks. Plain iterations must reduce the total residual;
    if they stall, the tolerance is unattainable and ``ArithmeticError`` is raised.
    """
    received = col("received")
    residual = col("received") - col("inflow")
    residual_delta = residual - col("last_gap")
    state = players.withColumns({"last_received": lit(0.0), "last_gap": lit(0.0)})
    state = _settled(state, inner, tolerance)
    checkpointer = IterationCheckpointer("inflow")
    monitor = ConvergenceMonitor("Pass centrality", _PATIENCE)
    for iteration in count():
        with persisted(state):
            state = checkpointer.advance(_with_received_inflow(state, cross_edges))
        max_residual, total_residual, anderson_coeff = state.agg(
            F.max(_relative_residual(received)),
            F.sum(F.abs(residual)),
            try_divide(
                F.sum(residual * residual_delta), F.sum(residual_delta * residual_delta)
            ),
        ).first()
        if max_residual <= tolerance:
            return state.withColumn("inflow", received).select(*players.columns)
        if iteration >= _EXTRAPOLATED_SWEEPS:
            monitor.record(total_residual)
        mixing_weight = (
            (anderson_coeff or 0.0) if 0 < iteration < _EXTRAPOLATED_SWEEPS else 0.0
        )
        estimate = received - mixing_weight * (received - col("last_received"))
        state = state.withColumns(
            {"last_received": received, "last_gap": residual, "guess": estimate}
        )
        state = _resettled(state.drop("received"), inner, tolerance)


def _with_received_inflow(players: DataFrame, cross_edges: DataFrame) -> DataFrame:
    inflows = (
        cross_edges.join(
            players.select(col("player").alias("sender"), "score"), "sender"
        )
        .groupBy(col("receiver").alias("player"))
        .agg((1 + F.sum(col("share") * col("score"))).alias("received"))
    )
    return players.join(inflows, "player", "left").fillna({"received": 1.0})


def _relative_residual(target: Column) -> Column:
    return F.abs(target - col("inflow")) / greatest(target, lit(1.0))


def _resettled(players: DataFrame, inner: DataFrame, tolerance: float) -> DataFrame:
    """Re-solve the blocks whose ``guess`` differs from their inflow, shuffling only their edges."""
    stale_blocks = (
        players.where(_relative_residual(col("guess")) > tolerance / 10)
        .select("block")
        .distinct()
    )
    stale_blocks = broadcast_if_small(stale_blocks)
    updated = players.join(stale_blocks, "block", "left_semi").withColumn(
        "inflow", col("guess")
    )
    rescored = _settled(
        updated, inner.join(stale_blocks, "block", "left_semi"), tolerance
    )
    return rescored.unionByName(players.join(stale_blocks, "block", "left_anti")).drop(
        "guess"
    )


def _settled(players: DataFrame, inner: DataFrame, tolerance: float) -> DataFrame:
    """Add ``score`` by solving each block over its intra-block edges, given the current inflow."""

    def solve_block(block: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
        get_indices = pd.Index(block["player"]).get_indexer
        sender_idx = get_indices(edges["sender"])
        receiver_idx = get_indices(edges["receiver"])
        weights = edges["share"].to_numpy()
        inflow = block["inflow"].to_numpy()
        score, delta = inflow.copy(), inflow
        while np.abs(delta).max() > tolerance / 100:
            delta = np.bincount(receiver_idx, weights * delta[sender_idx], len(block))
            score += delta
        return block.assign(score=score)

    scored = players.withColumn("score", col("inflow"))
    blocks = players.groupBy("block").cogroup(inner.groupBy("block"))
    return blocks.applyInPandas(solve_block, scored.schema)
