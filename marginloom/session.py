"""Spark session creation and configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from marginloom.policy import Policy
from marginloom.sources.files import Files

# Session config keys that select the business parameters when no policy is passed explicitly.
POLICY_FILE = "spark.marginloom.policy"
FISCAL_YEAR = "spark.marginloom.year"

# The settings below are for performance tuning and housekeeping. They do not affect results.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh compiles several hundred codegen fragments and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULT_CONF = {
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # One concurrent writer per year partition avoids sorting fact tables before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Size estimates from compressed files are far too low for string-heavy tables, so broadcast
    # only tiny tables at planning time. AQE decides the rest from runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "256k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def open_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set at submit time."""
    builder = SparkSession.builder.appName("marginloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_CONF, **(settings or {})}).getOrCreate()
    for key, value in _filter_unset_conf(spark, _DEFAULT_CONF).items():
        spark.conf.set(key, value)
    return spark


def get_policy(spark: SparkSession) -> Policy:
    """Load the policy specified in the session config, falling back to the default policy."""
    policy_path, year = (
        spark.conf.get(key, None) for key in (POLICY_FILE, FISCAL_YEAR)
    )
    policy = (
        Policy.from_toml(Files(spark).read_text(policy_path))
        if policy_path
        else Policy()
    )
    return policy.for_year(int(year)) if year else policy


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply only the settings that are not already set on the session."""
    return overriding(spark, _filter_unset_conf(spark, settings))


def _filter_unset_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
