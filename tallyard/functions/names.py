"""Helpers for quoting user-supplied column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, so that dots are not parsed as struct access."""
    return F.col("`" + name.replace("`", "``") + "`")


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return quoted references to all columns of ``df``, in order."""
    return [quoted_column(name) for name in df.columns]
