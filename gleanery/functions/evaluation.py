"""Prevent Spark from evaluating expensive expressions more than once."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(expression: Column) -> Column:
    """Wrap an expression in an optimizer barrier, for a column that is later filtered or exploded.

    Predicate pushdown inlines a column's expression into the filter, and Spark also infers such a
    filter before an explode. A parse or a text search would then be evaluated multiple times.
    Generator output is never inlined, and this generator emits exactly one row per input row.
    """
    return F.explode(F.array(expression))
