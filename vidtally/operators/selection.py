"""The dashboard's channel selection."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL = "All"


def channel_selection(name: Column, selected: Iterable[str] | None) -> Column:
    """Predicate for a list of channel names matched exactly.

    ``All`` anywhere in the list selects every non-NULL name; an empty list
    selects nothing; NULL names are never selected."""
    selected = list(selected) if selected is not None else [ALL]
    if ALL in selected:
        return name.isNotNull()
    if not selected:
        return F.lit(False)
    return name.isin(selected)
