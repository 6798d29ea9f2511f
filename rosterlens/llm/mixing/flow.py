"""Allocate source quotas and fill them from shared document pools using min-cost flow."""

from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Iterator, Mapping
from fractions import Fraction
from itertools import pairwise

Source = Hashable
Pattern = tuple[Source, ...]
Arc = tuple[Pattern, Source]

STEPS_PER_EPOCH = 8


def allocate_capped_shares(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other sources."""
    shares = dict.fromkeys(weights, 0.0)
    positive_weights = {
        source: Fraction(weight) for source, weight in weights.items() if weight > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        share = min(
            remaining * positive_weights[source] / remaining_weight,
            Fraction(caps[source]),
        )
        shares[source] = float(share)
        remaining = remaining - share
        remaining_weight = remaining_weight - positive_weights[source]
    return shares


def solve_min_cost_flow(
    capacities: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Return the min-cost maximum flow from each pattern to each of its sources.

    A pattern identifies the documents that belong to exactly that set of sources. It supplies up
    to ``max_epochs`` times its capacity, in steps of increasing unit cost. All other arcs have zero
    cost, so the shortest augmenting paths start at the cheapest step that can still reach an unmet
    quota. This minimises any convex repetition cost defined on these steps.
    """
    network = _FlowNetwork(quotas)
    supplied = dict.fromkeys(capacities, 0)
    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        for pattern in list(supplied):
            while (
                available := capacities[pattern] * step // STEPS_PER_EPOCH
                - supplied[pattern]
            ):
                if not (sent := network.send(pattern, available)):
                    del supplied[pattern]
                    break
                supplied[pattern] += sent
    return {
        pattern: {
            source: amount
            for source in pattern
            if (amount := network.flow[pattern, source])
        }
        for pattern in capacities
    }


class _FlowNetwork:
    """The current flow and the state cached between augmenting path searches.

    A source may appear in most patterns, so rescanning all its suppliers on every search would be
    too slow. Each search resumes at the supplier where the previous one stopped and skips sources
    visited by a failed search, since later flow cannot create an augmenting path from them.
    """

    def __init__(self, quotas: Mapping[Source, int]):
        self.flow: Counter[Arc] = Counter()
        self._missing = Counter(quotas)
        self._suppliers: dict[Source, deque[Pattern]] = defaultdict(deque)
        self._dead_ends: set[Source] = set()

    def send(self, start: Pattern, available: int) -> int:
        """Send up to ``available`` units to an unmet quota, rerouting existing flow if needed."""
        if not (path := self._shortest_path(start)):
            return 0
        _, receiver = path[-1]
        reverse_arcs = [
            (pattern, prev_source) for (_, prev_source), (pattern, _) in pairwise(path)
        ]
        amount = min(
            available,
            self._missing[receiver],
            *(self.flow[arc] for arc in reverse_arcs),
        )
        for pattern, source in path:
            if not self.flow[pattern, source]:
                self._suppliers[source].append(pattern)
            self.flow[pattern, source] += amount
        for arc in reverse_arcs:
            self.flow[arc] -= amount
        self._missing[receiver] -= amount
        return amount

    def _shortest_path(self, start: Pattern) -> list[Arc]:
        """Return the forward arcs of the shortest augmenting path, or ``[]`` if there is none."""
        visited, queue = set(), deque([([], [start])])
        while queue:
            path, patterns = queue.popleft()
            for pattern in patterns:
                for source in pattern:
                    if self._missing[source] > 0:
                        return [*path, (pattern, source)]
                    if source not in visited and source not in self._dead_ends:
                        visited.add(source)
                        queue.append(
                            ([*path, (pattern, source)], self._supplying(source))
                        )
        self._dead_ends |= visited
        return []

    def _supplying(self, source: Source) -> Iterator[Pattern]:
        """Yield the patterns with flow to ``source``.

        A pattern is rotated to the back of the queue only when the next one is requested.
        """
        queue = self._suppliers[source]
        for _ in range(len(queue)):
            if self.flow[queue[0], source]:
                yield queue[0]
                queue.rotate(-1)
            else:
                queue.popleft()
