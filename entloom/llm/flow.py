"""Minimum-cost flow solver that fills source quotas from word pools that may be shared between sources."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Mapping, Sequence
from typing import NamedTuple

SourcePattern = tuple[int, ...]


class _AugmentingEdge(NamedTuple):
    """An edge that assigns a pool's words to ``taker``: reassigned from ``giver``, or new if ``giver`` is None."""

    pattern: SourcePattern
    giver: int | None
    taker: int


def allocate_quotas(
    pools: Mapping[SourcePattern, int], quotas: Sequence[int], max_epochs: int
) -> dict[tuple[SourcePattern, int], int]:
    """Return the number of words each source takes from each pool, minimising repetition.

    ``pools`` maps each pattern to the number of words that belong to exactly those sources. Each source may
    read a pool up to ``max_epochs`` times, and the n-th pass over a pool, counted across all sources, costs
    n per word. Quotas are filled as far as these limits allow.

    Only edges into the pools have a cost, so an augmenting path costs the same as its first edge. The
    successive shortest path algorithm therefore exhausts all first passes, then all second passes, and so on.
    """
    graph = _ResidualGraph(pools, quotas, max_epochs)
    active_pools = sorted(
        (pattern for pattern, num_words in pools.items() if num_words),
        key=lambda key: (len(key), key),
    )
    while active_pools:
        active_pools = [
            pattern for pattern in active_pools if graph.place_one_reading(pattern)
        ]
    return dict(+graph.flow)


class _ResidualGraph:
    """The current flow and the residual edges along which it can be augmented."""

    def __init__(
        self, pools: Mapping[SourcePattern, int], quotas: Sequence[int], max_epochs: int
    ):
        self.pools = pools
        self.unmet = list(quotas)
        self.max_epochs = max_epochs
        self.flow: Counter[tuple[SourcePattern, int]] = Counter()
        # movable[giver][taker] lists patterns whose words may be reassignable. Stale entries are removed lazily.
        self.movable: dict[int, dict[int, list[SourcePattern]]] = defaultdict(
            lambda: defaultdict(list)
        )
        self.dead_ends: set[int] = set()

    def place_one_reading(self, pattern: SourcePattern) -> bool:
        """Allocate one more pass over a pool to unmet quotas. Return whether all of its words were allocated."""
        remaining_words = self.pools[pattern]
        while remaining_words and (path := self._shortest_path(pattern)):
            bottleneck = min(
                remaining_words, self.unmet[path[-1].taker], *map(self._room, path)
            )
            for edge in path:
                self._move(edge, bottleneck)
            self.unmet[path[-1].taker] -= bottleneck
            remaining_words -= bottleneck
        return not remaining_words

    def _room(self, edge: _AugmentingEdge) -> int:
        residual_capacity = (
            self.max_epochs * self.pools[edge.pattern]
            - self.flow[edge.pattern, edge.taker]
        )
        return (
            residual_capacity
            if edge.giver is None
            else min(residual_capacity, self.flow[edge.pattern, edge.giver])
        )

    def _move(self, edge: _AugmentingEdge, amount: int) -> None:
        self.flow[edge.pattern, edge.taker] += amount
        for neighbour in edge.pattern:
            self.movable[edge.taker][neighbour].append(edge.pattern)
        if edge.giver is not None:
            self.flow[edge.pattern, edge.giver] -= amount
            for neighbour in edge.pattern:
                self.movable[neighbour][edge.giver].append(edge.pattern)

    def _shortest_path(self, pattern: SourcePattern) -> list[_AugmentingEdge]:
        start_edges = (
            _AugmentingEdge(pattern, None, source)
            for source in pattern
            if source not in self.dead_ends
        )
        paths = {edge.taker: [edge] for edge in start_edges if self._room(edge)}
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            if self.unmet[source]:
                return paths[source]
            for neighbour, patterns in self.movable[source].items():
                while patterns and neighbour not in paths:
                    if self._room(
                        edge := _AugmentingEdge(patterns[-1], source, neighbour)
                    ):
                        paths[neighbour] = [*paths[source], edge]
                        queue.append(neighbour)
                    else:
                        patterns.pop()
        self.dead_ends.update(paths)
        return []
