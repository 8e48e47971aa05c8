"""Reusable table operators: ``DataFrame -> DataFrame`` building blocks.

They chain with ``df.transform`` and never collect, cache or change session
settings.  Per-vehicle sequence operators split each group into time slices
so that one very busy vehicle or day never lands whole in a single task.
"""

from pingworks.operators.aggregates import (
    collect_ordered,
    distinct_members,
    earliest_per_key,
    flag_rate,
    flatten_groups,
    global_max,
    histogram,
    top_with_ties,
)
from pingworks.operators.filters import (
    at_stops,
    for_vehicle,
    in_hours,
    lines_containing,
    on_day,
    on_weekdays,
    within_box,
    within_horizon,
)
from pingworks.operators.joins import (
    attach_group_count,
    keep_listed,
    later_pairs,
    values_table,
)
from pingworks.operators.sequences import (
    collapse_runs,
    fill_forward,
    number_rows,
    with_previous,
)

__all__ = [
    "collect_ordered",
    "distinct_members",
    "earliest_per_key",
    "flag_rate",
    "flatten_groups",
    "global_max",
    "histogram",
    "top_with_ties",
    "at_stops",
    "for_vehicle",
    "in_hours",
    "lines_containing",
    "on_day",
    "on_weekdays",
    "within_box",
    "within_horizon",
    "attach_group_count",
    "keep_listed",
    "later_pairs",
    "values_table",
    "collapse_runs",
    "fill_forward",
    "number_rows",
    "with_previous",
]
