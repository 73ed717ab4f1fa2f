"""The common schema for validated lines: a status, plus either typed fields or the raw line."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.evaluation import expand_struct_once

STATUS_OK = "ok"


def with_validation_status(
    lines: DataFrame,
    typed_fields: Mapping[str, Column],
    error_conditions: Mapping[str, Column],
) -> DataFrame:
    """Return ``status``, the ``typed_fields`` and ``bad_line`` for each ``line``.

    ``status`` is the name of the first match in ``error_conditions``, or ``ok``. Fields are
    populated only for valid rows, and ``bad_line`` only for invalid rows.
    """
    status = F.coalesce(
        *(F.when(condition, name) for name, condition in error_conditions.items()),
        F.lit(STATUS_OK),
    )
    is_valid = F.col("status") == STATUS_OK
    result = F.struct(
        "status",
        *(F.when(is_valid, value).alias(name) for name, value in typed_fields.items()),
        F.when(~is_valid, F.col("line")).alias("bad_line"),
    )
    return lines.withColumn("status", status).select(expand_struct_once(result))
