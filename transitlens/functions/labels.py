"""Display labels and orderings used by the dashboard queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Train route codes whose display name differs from the code.
ROUTE_LABELS = {"Brn": "Brown", "P": "Purple"}

# Train route codes the feed may carry (the accepted-values data check).
TRAIN_ROUTE_CODES = ["Red", "Blue", "Brn", "G", "Org", "P", "Pink", "Y"]


def route_label(route: Column | str, labels: dict[str, str] | None = None) -> Column:
    """Display label of a route code; codes without an entry keep their text."""
    route = F.col(route) if isinstance(route, str) else route
    labels = ROUTE_LABELS if labels is None else labels
    if not labels:
        return route
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, route), route)


def mode_label(mode: Column | str) -> Column:
    """Title-case display label of a mode ('bus' gives 'Bus')."""
    return F.initcap(F.col(mode) if isinstance(mode, str) else mode)


def numeric_label_key(label: Column | str) -> Column:
    """Sort key that puts all-digit labels first, by numeric value.

    The key is the number of digits without leading zeros, then those digits,
    so labels of any length keep their order. It is NULL for other labels; sort
    it ascending with NULLs last, then by the label.
    """
    label = F.col(label) if isinstance(label, str) else label
    value = F.regexp_replace(label, "^0+", "")
    return F.when(label.rlike(r"^[0-9]+\z"), F.struct(F.length(value).alias("digits"), value.alias("value")))
