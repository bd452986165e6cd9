"""SparkSession creation and configuration helpers."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Maximum number of rows from one key or group that a single task should process.
ROWS_PER_TASK = "spark.scopeline.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Number of active ``session_defaults`` blocks using each default, by session and config key.
_DEFAULT_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_DEFAULTS_LOCK = Lock()


def build_session(
    app_name: str = "scopeline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    These settings do not affect results, so any existing session also works.
    """
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key or group is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to config keys that are not set on the session.

    Blocks may overlap across threads. Each default is reference-counted and unset when the last block using it exits.
    """
    with _DEFAULTS_LOCK:
        acquired = [
            key
            for key in defaults
            if _DEFAULT_REF_COUNTS[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in acquired:
            if not _DEFAULT_REF_COUNTS[spark, key]:
                spark.conf.set(key, defaults[key])
            _DEFAULT_REF_COUNTS[spark, key] += 1
    try:
        yield
    finally:
        with _DEFAULTS_LOCK:
            for key in acquired:
                _DEFAULT_REF_COUNTS[spark, key] -= 1
                if not _DEFAULT_REF_COUNTS[spark, key]:
                    del _DEFAULT_REF_COUNTS[spark, key]
                    spark.conf.unset(key)


def run_concurrently[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so that small jobs do not leave the cluster idle.

    Waits for all jobs to finish, then raises the first failure in input order, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
