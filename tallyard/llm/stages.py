"""Run pipeline stages with checkpoints, so an interrupted run loses only the unfinished stage.

Each stage writes a Parquet table to a new path, then a manifest, ``<number>_<stage>.json``,
recording its input and output. A table without a manifest is never read.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyard.filesystem import Location
from tallyard.jobs.running import log, logged
from tallyard.sources.tables import table_path
from tallyard.workspace import ManagedTempDir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Run the stages on ``documents``, skipping those that have a manifest in ``output_dir``.

    Returns the last stage's table. Raises ``ValueError`` if a manifest's input path or size does
    not match. Other changes, such as to labels or parameters, are not detected and require a new
    output directory.
    """
    source = Location(spark, table_path(data_dir, "documents"))
    for number, (name, stage) in enumerate(stages, 1):
        manifest_file = Location(spark, output_dir) / f"{number}_{name}.json"
        input_metadata = {"path": source.qualified(), "n_bytes": source.size()}
        if not manifest_file.exists():
            with logged(name):
                df = stage(spark, spark.read.parquet(source.path), data_dir)
                _save_stage_output(
                    df,
                    ManagedTempDir(spark, output_dir, f"{number}_{name}"),
                    input_metadata,
                    manifest_file,
                )
        manifest = json.loads(manifest_file.read_text())
        if manifest["input"] != input_metadata:
            raise ValueError(
                f"{manifest_file.path} was made from another input: {manifest['input']}"
            )
        log.info("%s gave %d rows in %s", name, manifest["n_rows"], manifest["table"])
        source = Location(spark, manifest["table"])
    return spark.read.parquet(source.path)


def _save_stage_output(
    df: DataFrame, table_dir: Location, input_metadata: dict, manifest_file: Location
) -> None:
    df.write.parquet(table_dir.path)
    n_rows = df.sparkSession.read.parquet(table_dir.path).count()
    manifest = {
        "input": input_metadata,
        "table": table_dir.qualified(),
        "n_rows": n_rows,
    }
    temp_file = table_dir / "_record.json"
    temp_file.create_text(json.dumps(manifest, indent=2))
    temp_file.publish_as(manifest_file)
