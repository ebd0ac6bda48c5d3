"""Fixed-count iteration with checkpointing to tolerate executor loss."""

from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame

from cartlake.sources.scratch import materialize

_STEPS_PER_CHECKPOINT = 5


def iterate(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, iterations: int
) -> DataFrame:
    """Apply `step` to `state` for `iterations` steps, with a reliable checkpoint every few steps.

    The steps between two checkpoints form one query, so a table that all of them join is shuffled
    only once. `step` must reference the state only once, or the query plan doubles each iteration.
    """
    for batch in batched(range(iterations), _STEPS_PER_CHECKPOINT):
        for _ in batch:
            state = step(state)
        state = materialize(state)
    return state
