"""DataFrame → DataFrame operators shared by the report's jobs."""

from gridlens.operators.aggregates import group_sum
from gridlens.operators.filters import keep_not_in, since
from gridlens.operators.joins import fallback_value, left_join, membership_flag
from gridlens.operators.windows import global_rank, keep_repeated, latest_per_key

__all__ = [
    "fallback_value",
    "global_rank",
    "group_sum",
    "keep_not_in",
    "keep_repeated",
    "latest_per_key",
    "left_join",
    "membership_flag",
    "since",
]
