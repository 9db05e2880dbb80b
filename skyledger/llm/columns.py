"""Keep a table's own columns apart from those that an operator adds for a while."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keeping_columns(documents: DataFrame, used: list[str], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(documents)`` with the columns of ``documents``, where ``change`` works on the columns ``used``.

    While it runs, all others have names that no operator uses, so that a
    column called ``score`` or ``items`` comes through untouched.
    """
    aside = {name: f"own column {place}" for place, name in enumerate(documents.columns) if name not in used}
    changed = change(documents.withColumnsRenamed(aside))
    return changed.select(*(F.col(f"`{aside.get(name, name)}`").alias(name) for name in documents.columns))
