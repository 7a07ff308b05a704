"""Build Spark sessions with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions (hub nodes, compilation artists, common words) even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Iterative jobs run the same few plans many times, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("tunerank").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def derived_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with SQL config overrides that shares the cluster and cache. ``spark`` is not modified."""
    session = spark.newSession()
    # A builder can set configs on a running session, such as the checkpoint directory, that ``conf.set`` rejects.
    defaults = session.conf.getAll
    sql_conf = session._jsparkSession.sessionState().conf()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if defaults.get(key) != value:
            sql_conf.setConfString(key, str(value))
    return session
