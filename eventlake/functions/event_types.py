"""Normalisation of free-text event types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three event types, in ordinal order: the text '0', '1' or '2' stands for the type at
# that position.
CANONICAL_TYPES = ["Error", "Trace", "Performance"]


def normalize_event_type(type_col: Column) -> Column:
    """'Error', 'Trace' or 'Performance' for that word in any letter case or its ordinal text.

    Anything else, including values with surrounding white space, gives null.
    """
    lowered = F.lower(type_col)
    expr = None
    for ordinal, name in enumerate(CANONICAL_TYPES):
        cond = (lowered == F.lit(name.lower())) | (type_col == F.lit(str(ordinal)))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
