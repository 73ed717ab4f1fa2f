"""Readers for CSV review exports.

The files are parsed line by line because exports are often concatenated: a header may appear
anywhere, and a file may not start with one.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.evaluation import expand_struct_once
from tallyard.functions.parsing import get_field, whole_number
from tallyard.sources.text import read_lines
from tallyard.sources.verdicts import with_validation_status

HEADER_PREFIX = "Id,ProductId,UserId"

# Output column names and types, in the order the fields appear in an export.
REVIEW_SCHEMA = {
    "review_id": "bigint",
    "product_id": "string",
    "user_id": "string",
    "profile_name": "string",
    "helpfulness_numerator": "int",
    "helpfulness_denominator": "int",
    "score": "int",
    "review_time": "bigint",
    "summary": "string",
    "review_text": "string",
}

CSV_OPTIONS = {"quote": '"', "escape": '"'}

# A field is either quoted or ends at the next comma. Only lines with exactly ten fields reach the
# CSV parser, which would fail the whole job on a line with a very large number of fields.
CSV_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
CSV_RECORD_PATTERN = (
    rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{{len(REVIEW_SCHEMA) - 1}}}\z"
)


def read_review_keys(spark: SparkSession, path: str) -> DataFrame:
    """Read ``user_id`` and ``product_id`` from each non-header line, with null for missing values.

    Both precede any field that may be quoted, so the rest of the line is never parsed.
    """
    fields = F.split(F.substring_index("line", ",", 3), ",")
    keys = F.struct(
        get_field(fields, 2).alias("user_id"), get_field(fields, 1).alias("product_id")
    )
    is_header = F.col("user_id").eqNullSafe("UserId") & F.col("product_id").eqNullSafe(
        "ProductId"
    )
    return read_lines(spark, path).select(expand_struct_once(keys)).filter(~is_header)


def check_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Parse and validate all ten fields, assigning each line the first ``status`` that applies.

    ``bad_shape``: not exactly ten fields. ``bad_number``: a numeric field is unparseable or
    overflows its type. ``no_key``: missing product or user ID. Otherwise ``ok``. Empty lines and
    headers are skipped, empty fields are null, and nothing is trimmed.
    """
    line = F.col("line")
    string_schema = ", ".join(f"{name} string" for name in REVIEW_SCHEMA)
    parsed = F.from_csv(F.when(F.col("well_shaped"), line), string_schema, CSV_OPTIONS)
    records = (
        read_lines(spark, path)
        .filter((line != "") & ~line.startswith(HEADER_PREFIX))
        .withColumn("well_shaped", line.rlike(CSV_RECORD_PATTERN))
        .select(line, "well_shaped", expand_struct_once(parsed))
    )
    raw_fields = {name: F.nullif(F.col(name), F.lit("")) for name in REVIEW_SCHEMA}
    numeric_fields = {
        name: whole_number(raw_fields[name], data_type)
        for name, data_type in REVIEW_SCHEMA.items()
        if data_type != "string"
    }
    cast_failures = [
        raw_fields[name].isNotNull() & value.isNull()
        for name, value in numeric_fields.items()
    ]
    error_conditions = {
        "bad_shape": ~F.col("well_shaped"),
        "bad_number": reduce(or_, cast_failures),
        "no_key": raw_fields["product_id"].isNull() | raw_fields["user_id"].isNull(),
    }
    return with_validation_status(
        records, raw_fields | numeric_fields, error_conditions
    )
