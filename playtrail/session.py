"""SparkSession helpers. The CLI builds its own session; library functions accept any session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Recording the call site of each column doubles the calls from Python to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every batch of a job generates the same classes, but they exceed the default codegen cache
    # size. Disabling artifact isolation gives all sessions one class loader, so streaming queries
    # also reuse the cached classes.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "playtrail", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition counts are left to the cluster."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
