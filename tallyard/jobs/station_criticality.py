"""Report the weekdays and hours in which docking stations are often full, as sorted CSV."""

import argparse
import json
import os
from dataclasses import MISSING, dataclass, fields
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tallyard.analytics.criticality import DEFAULT_LIMIT_PERCENT, criticality_report
from tallyard.filesystem import Location
from tallyard.jobs.running import logged
from tallyard.sinks.folders import write_csv
from tallyard.sources.station_files import read_register, read_station_list
from tallyard.workspace import materialize

SHIPPED_CONFIG = "*_cfg.json"


@dataclass(frozen=True)
class Config:
    """Job configuration, with one field per JSON key. ``criticality_limit`` is a percentage."""

    input_register: str
    input_stations: str
    output_results: str
    criticality_limit: float = DEFAULT_LIMIT_PERCENT
    display_amount: int = 200
    skip_unreadable: bool = False
    columns_by_header: bool = False

    def __post_init__(self) -> None:
        if not isinstance(self.criticality_limit, int | float):
            raise ValueError(
                f"criticality_limit must be a number: {self.criticality_limit!r}"
            )
        if not isinstance(self.display_amount, int) or self.display_amount < 0:
            raise ValueError(
                f"display_amount must be a number of rows: {self.display_amount!r}"
            )
        for flag in ("skip_unreadable", "columns_by_header"):
            if not isinstance(getattr(self, flag), bool):
                raise ValueError(
                    f"{flag} must be true or false: {getattr(self, flag)!r}"
                )

    @classmethod
    def from_json(cls, text: str) -> "Config":
        raw_config = json.loads(text)
        missing = [
            f.name
            for f in fields(cls)
            if f.default is MISSING and f.name not in raw_config
        ]
        if missing:
            raise ValueError(f"the configuration lacks {', '.join(missing)}")
        return cls(
            **{f.name: raw_config[f.name] for f in fields(cls) if f.name in raw_config}
        )


def add_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--config",
        help=f"the JSON configuration (default: the {SHIPPED_CONFIG} sent with --files)",
    )


def load_config(spark: SparkSession, path: str | None) -> Config:
    """Load the configuration from ``path``, defaulting to the file shipped with ``--files``."""
    if path is not None:
        return Config.from_json(Location(spark, path).read_text())
    # In cluster mode, files shipped with --files are placed in the working directory.
    for directory in (SparkFiles.getRootDirectory(), os.curdir):
        config_file = min(Path(directory).glob(SHIPPED_CONFIG), default=None)
        if config_file:
            return Config.from_json(config_file.read_text(encoding="utf-8"))
    raise ValueError(f"give a configuration, or ship a {SHIPPED_CONFIG} with --files")


@logged("station criticality")
def run(spark: SparkSession, config: Config | str | None = None) -> DataFrame:
    """Write the report, overwriting any previous output, then show its first rows and return it."""
    if not isinstance(config, Config):
        config = load_config(spark, config)
    readings = read_register(spark, config.input_register, config.columns_by_header)
    stations = read_station_list(spark, config.input_stations, config.columns_by_header)
    report = materialize(
        criticality_report(
            readings, stations, config.criticality_limit, config.skip_unreadable
        )
    )
    write_csv(report, config.output_results)
    report.show(config.display_amount)
    return report
