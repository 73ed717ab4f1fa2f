"""Readers for unquoted TSV files of station readings (the register) and the station list.

By default, files are read in the standard layout regardless of their headers. With ``by_header``,
column names come from each file's first line, provided it contains the required columns. Header
lines are skipped wherever they appear, because files are often concatenated.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.parsing import (
    DECIMAL_PATTERN,
    clock_time,
    get_field,
    typed,
    whole_number,
)
from tallyard.operators.skew import join_lookup
from tallyard.sources.text import read_first_lines, read_lines, read_lines_with_files
from tallyard.sources.verdicts import with_validation_status
from tallyard.workspace import materialize

# The standard columns and their types, in file order. Slot values stay strings because
# unparseable values are meaningful downstream.
REGISTER_SCHEMA = {
    "station": "bigint",
    "used_slots": "string",
    "free_slots": "string",
    "timestamp": "timestamp_ntz",
}
STATION_SCHEMA = {
    "id": "bigint",
    "name": "string",
    "longitude": "double",
    "latitude": "double",
    "district": "string",
}

# Source field names mapped to table column names, where they differ.
COLUMN_RENAMES = {"timestamp": "ts", "id": "station_id", "name": "station_name"}

Fields = dict[str, Column]


def read_register(spark: SparkSession, path: str, by_header: bool = False) -> DataFrame:
    """Parse one reading per line. Missing or unparseable values are null; extras are ignored."""
    records, fields = _read_records(spark, path, REGISTER_SCHEMA, by_header)
    typed_fields = _cast_fields(fields, REGISTER_SCHEMA)
    return records.select(*(value.alias(name) for name, value in typed_fields.items()))


def check_register(
    spark: SparkSession, path: str, by_header: bool = False
) -> DataFrame:
    """Parse and validate the readings, assigning each line the first ``status`` that applies.

    ``bad_shape``: the field count differs from the header's. ``bad_station``: the station is not a
    64-bit integer. ``bad_time``: missing or invalid timestamp. Otherwise ``ok``.
    """
    records, fields = _read_records(spark, path, REGISTER_SCHEMA, by_header)
    typed_fields = _cast_fields(fields, REGISTER_SCHEMA)
    error_conditions = {
        "bad_shape": F.size("fields") != F.col("width"),
        "bad_station": typed_fields["station"].isNull(),
        "bad_time": typed_fields["ts"].isNull(),
    }
    return with_validation_status(records, typed_fields, error_conditions)


def read_station_list(
    spark: SparkSession, path: str, by_header: bool = False
) -> DataFrame:
    """Read ``station_id`` and ``station_name``, keeping any other columns as raw strings."""
    records, fields = _read_records(
        spark, path, STATION_SCHEMA, by_header, required=("id", "name")
    )
    return records.select(
        whole_number(fields.pop("id")).alias("station_id"),
        fields.pop("name").alias("station_name"),
        *(value.alias(name) for name, value in fields.items()),
    )


def check_station_list(
    spark: SparkSession, path: str, by_header: bool = False
) -> DataFrame:
    """Parse and validate the station list, assigning each line the first ``status`` that applies.

    ``bad_shape``: the field count differs from the header's. ``bad_station``: the ID is not a
    64-bit integer. ``bad_number``: a coordinate is present but not a decimal. Otherwise ``ok``.
    """
    records, fields = _read_records(spark, path, STATION_SCHEMA, by_header)
    typed_fields = _cast_fields(fields, STATION_SCHEMA)

    def is_unparseable(name: str) -> Column:
        return fields[name].isNotNull() & typed_fields[name].isNull()

    error_conditions = {
        "bad_shape": F.size("fields") != F.col("width"),
        "bad_station": typed_fields["station_id"].isNull(),
        "bad_number": is_unparseable("longitude") | is_unparseable("latitude"),
    }
    return with_validation_status(records, typed_fields, error_conditions)


def infer_register_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every value, per ``file_name`` and register column.

    Unlike a reader's schema inference, this evaluates each file separately in a single pass, so it
    shows which files would widen a column's type.
    """
    records, fields = _split_records(lines, REGISTER_SCHEMA)
    fields_df = records.select(
        "file_name", *(fields[name].alias(name) for name in REGISTER_SCHEMA)
    )
    value = F.col("value")
    type_mismatches = {
        "int": whole_number(value, "int").isNull(),
        "bigint": whole_number(value, "bigint").isNull(),
        "double": ~value.rlike(DECIMAL_PATTERN),
        "timestamp": clock_time(value).isNull(),
    }
    candidate_types = [
        F.when(~F.bool_or(F.when(value.isNotNull(), is_mismatch)), type_name)
        for type_name, is_mismatch in type_mismatches.items()
    ]
    return (
        fields_df.unpivot("file_name", list(REGISTER_SCHEMA), "column_name", "value")
        .groupBy("file_name", "column_name")
        .agg(
            F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
            F.count(value).alias("n_values"),
            F.count_if(value.isNull()).alias("n_missing"),
        )
    )


def _read_records(
    spark: SparkSession,
    path: str,
    default_columns: Collection[str],
    by_header: bool,
    required: Collection[str] = (),
) -> tuple[DataFrame, Fields]:
    """Return the records with their expected field count (``width``), and their fields by name."""
    if not by_header:
        records, fields = _split_records(read_lines(spark, path), default_columns)
        return records.withColumn("width", F.lit(len(default_columns))), fields

    header_names = F.split("header", "\t")
    default_header = "\t".join(default_columns)
    missing_columns = F.array_except(
        F.lit(list(required or default_columns)), F.split("line", "\t")
    )
    header = (
        F.when(F.size(missing_columns) == 0, F.col("line"))
        .otherwise(default_header)
        .alias("header")
    )
    headers = materialize(read_first_lines(spark, path).select("file", header))
    positions = (
        headers.select(F.posexplode(header_names))
        .groupBy("col")
        .agg(F.min("pos").alias("pos"))
    )
    columns = [
        row["col"] for row in positions.orderBy("pos", "col").collect()
    ] or default_columns

    lines = join_lookup(read_lines_with_files(spark, path), headers, ["file"])
    records = lines.filter(~F.col("line").isin("", default_header, F.col("header")))
    fields = {
        name: F.nullif(
            F.get("fields", F.array_position(header_names, name).cast("int") - 1),
            F.lit(""),
        )
        for name in columns
    }
    return (
        records.withColumns(
            {"fields": F.split("line", "\t"), "width": F.size(header_names)}
        ),
        fields,
    )


def _split_records(
    lines: DataFrame, header: Collection[str]
) -> tuple[DataFrame, Fields]:
    """Split non-empty, non-header lines on tabs and return the records and their fields by name."""
    records = lines.filter(~F.col("line").isin("", "\t".join(header)))
    fields = {
        name: get_field(F.col("fields"), index) for index, name in enumerate(header)
    }
    return records.withColumn("fields", F.split("line", "\t")), fields


def _cast_fields(fields: Fields, schema: Mapping[str, str]) -> Fields:
    return {
        COLUMN_RENAMES.get(name, name): typed(fields[name], data_type)
        for name, data_type in schema.items()
    }
