"""Bounded iteration: apply a step to unfinished rows until all are done, with a round cap.

Each round keeps finished rows aside and steps the rest; the loop stops when no row is left
unfinished. Round results are checkpointed to cut lineage. Passing the cap raises, because a row
that never finishes would otherwise loop forever.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame


class RoundCapExceeded(RuntimeError):
    """Rows were still unfinished when the round cap was reached."""


def iterate_until(rows: DataFrame, done: Callable[[], Column],
                  step: Callable[[DataFrame], DataFrame], max_rounds: int) -> DataFrame:
    """Step unfinished rows until ``done()`` holds for all; return all rows once finished."""
    finished = rows.filter(done())
    pending = rows.filter(~done()).checkpoint()
    rounds = 0
    while not pending.isEmpty():
        if rounds >= max_rounds:
            raise RoundCapExceeded(f"rows still unfinished after {max_rounds} rounds")
        stepped = step(pending).checkpoint()
        finished = finished.unionByName(stepped.filter(done()))
        pending = stepped.filter(~done())
        rounds += 1
    return finished
