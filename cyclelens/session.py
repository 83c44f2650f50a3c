"""SparkSession defaults and helpers for running independent actions concurrently."""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance and cleanup; results do not depend on them.
DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
_HUGE_METHOD_LIMIT = 8000


def build_session(
    app_name: str = "cyclelens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def configure_codegen_limit(spark: SparkSession) -> None:
    """Limit whole-stage codegen to methods small enough to JIT-compile, unless the user already set a limit.

    Tables with about 80 columns generate larger methods, which run four to ten times slower when interpreted.
    """
    config_key = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, str(_HUGE_METHOD_LIMIT))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the configured shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so they share the cluster, and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
