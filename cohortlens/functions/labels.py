"""Display labels of recommendation methods, as the chart page shows them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Methods the chart page knows, by lower-case method name, with their display labels,
# in the order the page draws them.
DISPLAY_LABELS = {"cf": "CF", "fixed": "Fixed", "kb": "KB"}
DISPLAY_ORDER = ["CF", "Fixed", "KB"]


def display_label(method: Column) -> Column:
    """'CF', 'Fixed' or 'KB' for any casing of cf, fixed, kb; other methods unchanged."""
    lowered = F.lower(method)
    expr = None
    for key, label in DISPLAY_LABELS.items():
        expr = (F.when if expr is None else expr.when)(lowered == key, F.lit(label))
    return expr.otherwise(method)
