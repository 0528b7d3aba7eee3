"""DataFrame operators shared by the layer builds and checks."""

from tierhouse.operators.compare import same_multiset, surplus
from tierhouse.operators.joins import left_lookup, not_in, rows_not_in, small_side
from tierhouse.operators.latest import latest_per_key
from tierhouse.operators.positions import assign_positions
from tierhouse.operators.versions import close_versions, current_versions, next_start

__all__ = [
    "assign_positions", "close_versions", "current_versions", "latest_per_key", "left_lookup",
    "next_start", "not_in", "rows_not_in", "same_multiset", "small_side", "surplus",
]
