"""Plan byte transfers for shard rebalancing as a minimum-cost flow problem."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class Transfer(NamedTuple):
    """A transfer of ``size`` bytes from source shard ``giver`` to target shard ``taker``."""

    giver: int
    taker: int
    size: int


def allocate_quotas(total_bytes: int, capacities: Sequence[float]) -> list[int]:
    """Return quotas proportional to ``capacities`` that sum to exactly ``total_bytes``."""
    if not any(capacities) or min(capacities) < 0:
        raise ValueError("Some shard needs capacity, and no capacity can be negative.")
    cumulative = [0, *accumulate(map(Fraction, capacities))]
    return np.diff(
        [total_bytes * bound // cumulative[-1] for bound in cumulative]
    ).tolist()


def plan_transfers(
    sizes: Sequence[int], capacities: Sequence[float], costs: np.ndarray | None = None
) -> list[Transfer]:
    """Return the lowest-cost transfers that rebalance shards from ``sizes`` to their quotas.

    Shards with no entry in ``sizes`` are new, and those with no entry in ``capacities`` are
    drained. Only surplus bytes are transferred, which minimizes data movement. The optional
    ``costs[source, target]`` gives an integer cost per byte for each route, to keep traffic within
    a rack or region. Planning time is at worst cubic in the number of shards and is independent
    of data volume.
    """
    surplus = np.zeros(max(len(sizes), len(capacities)), np.int64)
    surplus[: len(sizes)] = sizes
    surplus[: len(capacities)] -= allocate_quotas(sum(sizes), capacities)
    sources = np.flatnonzero(surplus > 0)
    targets = np.flatnonzero(surplus < 0)
    route_costs = (
        np.ones((len(sources), len(targets)))
        if costs is None
        else costs[np.ix_(sources, targets)]
    )
    flow = _min_cost_flow(
        surplus[sources], -surplus[targets], route_costs.astype(float)
    )
    routes = zip(*np.nonzero(flow))
    return [
        Transfer(int(sources[s]), int(targets[t]), int(flow[s, t])) for s, t in routes
    ]


def _min_cost_flow(
    supply: np.ndarray, demand: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Solve minimum-cost flow by successive shortest paths, which may cancel earlier flow."""
    flow = np.zeros(costs.shape, np.int64)
    while supply.any():
        sources, targets = _cheapest_path(supply, demand, costs, flow)
        forward_edges = (sources, targets)
        reverse_edges = (sources[:-1], targets[1:])
        bottleneck = min(demand[targets[0]], supply[sources[-1]], *flow[reverse_edges])
        flow[forward_edges] += bottleneck
        flow[reverse_edges] -= bottleneck
        demand[targets[0]] -= bottleneck
        supply[sources[-1]] -= bottleneck
    return flow


def _cheapest_path(
    supply: np.ndarray, demand: np.ndarray, costs: np.ndarray, flow: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Bellman-Ford on the residual graph and return the shortest path in reverse order."""
    source_dist = np.where(supply > 0, 0, np.inf)
    target_dist = np.full(len(demand), np.inf)
    source_prev = np.full(len(supply), -1)
    target_prev = np.full(len(demand), -1)
    reverse_costs = np.where(flow > 0, -costs, np.inf).T

    def relax(
        from_dist: np.ndarray,
        weights: np.ndarray,
        to_dist: np.ndarray,
        prev: np.ndarray,
    ) -> bool:
        candidates = from_dist[:, None] + weights
        best = candidates.min(axis=0)
        improved = best < to_dist
        to_dist[improved], prev[improved] = best[improved], candidates[
            :, improved
        ].argmin(axis=0)
        return improved.any()

    while relax(source_dist, costs, target_dist, target_prev):
        relax(target_dist, reverse_costs, source_dist, source_prev)

    targets = [np.where(demand > 0, target_dist, np.inf).argmin()]
    while (predecessor := source_prev[target_prev[targets[-1]]]) >= 0:
        targets.append(predecessor)
    return target_prev[targets], np.array(targets)
