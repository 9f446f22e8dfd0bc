"""Running steps level by level: steps of one level are independent and are
submitted to Spark together from a small thread pool, so their jobs share the
cluster; a level starts only after every step of the previous one committed.
Spark's scheduler accepts jobs from several threads of one application."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor


def run_levels(
    levels: Sequence[Sequence[str]],
    step: Callable[[str], object],
    after: Callable[[str], None] | None = None,
    max_parallel: int = 8,
) -> dict[str, object]:
    results: dict[str, object] = {}
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        for level in levels:
            futures = {name: pool.submit(step, name) for name in level}
            for name in level:
                results[name] = futures[name].result()
            for name in level:
                if after is not None:
                    after(name)
    return results
