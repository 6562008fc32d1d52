"""SQL fragments for window specifications."""

from collections.abc import Sequence

CUMULATIVE_FRAME = "rows between unbounded preceding and current row"
PRECEDING_ROWS_FRAME = "rows between unbounded preceding and 1 preceding"
UNBOUNDED_FRAME = "rows between unbounded preceding and unbounded following"


def window_clause(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    partition_clause = (
        f"partition by {', '.join(partition_by)} " if partition_by else ""
    )
    return f"{partition_clause}order by {', '.join(order_by)}"
