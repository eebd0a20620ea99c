"""Breadth-first frontier loop of include resolution.

Each round expands the last frontier by one step (a join), de-duplicates it and removes rows
already reached (an anti join). Reached rows are kept as the list of per-round frontiers, each
reliably checkpointed, so nothing is rewritten and a lost executor costs at most the current round.
The loop fails instead of truncating if rows are left after ``max_rounds``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ..session import cut


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def expand(start: DataFrame, step: Callable[[DataFrame, int], DataFrame], keys: list[str],
           max_rounds: int, what: str) -> DataFrame:
    """Rows reachable from ``start`` by repeated ``step(frontier, round)``, each key once.

    A row's non-key columns come from the round that first reached it.
    """
    parts = [cut(start.dropDuplicates(keys))]
    for rounds in range(1, max_rounds + 2):
        seen = _union([p.select(*keys) for p in parts])
        frontier = cut(step(parts[-1], rounds).dropDuplicates(keys).join(seen, keys, "left_anti"))
        if frontier.isEmpty():
            return _union(parts)
        parts.append(frontier)
    raise RuntimeError(f"{what} did not finish within {max_rounds} rounds")
