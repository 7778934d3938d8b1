"""SparkSession factory with the recommended configuration for these jobs.

Results are the same in any session: no job leaves a setting changed or depends on the time zone or ANSI mode.
"""

from pyspark.sql import SparkSession

SETTINGS = {
    # Joins on high-frequency campaign names and IDs rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A merge or refresh generates more classes than the default codegen cache holds, forcing recompilation every run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "touchloom", overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and catalog settings come from the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
