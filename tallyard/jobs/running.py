"""Shared job utilities: progress logging and SparkSession setup for the CLI."""

import logging
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyard.session import start_session

log = logging.getLogger("tallyard")


@contextmanager
def logged(job_name: str) -> Iterator[None]:
    """Log a job's start and its completion or failure. Also works as a decorator."""
    log.info("%s started", job_name)
    start_time = time.monotonic()
    try:
        yield
    except Exception:
        log.error("%s failed after %.1f s", job_name, time.monotonic() - start_time)
        raise
    log.info("%s finished in %.1f s", job_name, time.monotonic() - start_time)


@contextmanager
def command_session(
    app_name: str, master: str | None, options: Mapping[str, str]
) -> Iterator[SparkSession]:
    """Enable job logging and yield the active session, or a new one that is stopped on exit."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        yield active_session
    else:
        with start_session(app_name, master, options) as spark:
            yield spark


def show_ranking(ranked: DataFrame, n_rows: int) -> None:
    ranked.orderBy("rank").show(n_rows, truncate=False)
