"""Helpers to avoid evaluating expensive expressions more than once per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def expand_struct_once(struct: Column) -> Column:
    """Expand a struct into columns, evaluating it once regardless of downstream use.

    Predicate pushdown inlines a projection's expressions into the filter, so text would be parsed
    again for every reference. Filters on a generator's output are not pushed below it.
    """
    return F.inline(F.array(struct))
