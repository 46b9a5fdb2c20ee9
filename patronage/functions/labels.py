"""Labels for reports."""

from collections.abc import Mapping
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, concat, lit, when

from patronage.columns import STATE

# Placeholder for an unknown state in reports and saved filters.
UNKNOWN_STATE = "nan"

Label = TypeVar("Label", str, int)


def state_label() -> Column:
    """Return the state, replacing nulls with ``UNKNOWN_STATE`` so filters can select them."""
    return coalesce(col(STATE), lit(UNKNOWN_STATE))


def first_matching_label(
    rules: Mapping[Label, Column], default: Label | None = None
) -> Column:
    """Return the label of the first matching rule, or ``default`` if none match."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def all_matching_labels(rules: Mapping[Label, Column]) -> Column:
    """Return an array of the labels of all matching rules.

    Array concatenation supports codegen, whereas filtering an array with a lambda does not.
    """
    empty_array = array()
    matches = [
        when(condition, array(lit(label))).otherwise(empty_array)
        for label, condition in rules.items()
    ]
    return concat(empty_array, *matches)
