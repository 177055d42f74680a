"""Column expressions shared by the operators; all built-in Spark SQL."""

from clickpath.functions.actions import (
    action_type,
    click_category,
    has_click,
    has_list,
    has_search,
    split_ids,
)

__all__ = [
    "action_type",
    "click_category",
    "has_click",
    "has_list",
    "has_search",
    "split_ids",
]
