"""Windowed trend analytics for observations of tagged groups, on Spark tables and streams."""

from trendlens.functions.windows import Windows
from trendlens.operators.averages import moving_average, window_changes
from trendlens.operators.messages import GROUP_AGE, flatten, group_memberships
from trendlens.operators.payloads import validate_payloads
from trendlens.operators.ranking import leaderboard, top_movers
from trendlens.operators.totals import AGE, Measure
from trendlens.settings import Settings
from trendlens.streaming.windows import closed_averages, closed_changes
from trendlens.tracker import Tracker

__all__ = [
    "AGE",
    "GROUP_AGE",
    "Measure",
    "Settings",
    "Tracker",
    "Windows",
    "closed_averages",
    "closed_changes",
    "flatten",
    "group_memberships",
    "leaderboard",
    "moving_average",
    "top_movers",
    "validate_payloads",
    "window_changes",
]
