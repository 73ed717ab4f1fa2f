"""Helpers for building small test DataFrames and files."""

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TINY_THRESHOLDS = {
    "spark.tallyard.hot_key_rows": "25",
    "spark.tallyard.broadcast_rows": "5",
    "spark.tallyard.tile_rows": "6",
    "spark.tallyard.pairs_per_task": "1",
    "spark.tallyard.pairs_per_row": "1",
    "spark.tallyard.cell_points": "2",
}

READINGS_SCHEMA = (
    "station bigint, used_slots string, free_slots string, ts timestamp_ntz"
)


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table from tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Read the lines of a text or CSV output directory in part file order."""
    files = sorted(Path(output_dir).glob("part-*"))
    return [
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    ]
