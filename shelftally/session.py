"""Create Spark sessions and run jobs concurrently within them."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution sizes output files and handles any skew left after pre-aggregation and salting.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One load generates more classes than the default cache size of 100, so streams would recompile every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Only the DataSource V2 Parquet reader supports aggregate pushdown.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the default configuration and any overrides in ``conf``."""
    return (
        SparkSession.builder.appName("shelftally")
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )


def create_count_pushdown_session(spark: SparkSession) -> SparkSession:
    """Clone the session with pushdown enabled so counts come from Parquet footers. The original is unchanged."""
    # An existing session may have settings, such as its checkpoint directory, that can't be copied with ``conf.set``.
    return SparkSession(
        spark.sparkContext,
        spark._jsparkSession.cloneSession(),
        _AGGREGATE_PUSHDOWN_CONF,
    )


def with_session_conf(df: DataFrame, conf: Mapping[str, str]) -> DataFrame:
    """Rebind ``df`` to a clone of its session with ``conf`` applied. The original session is unchanged."""
    spark = df.sparkSession
    view_name = f"shelftally_{uuid4().hex}"
    df.createTempView(view_name)
    try:
        return SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession(), dict(conf)
        ).table(view_name)
    finally:
        spark.catalog.dropTempView(view_name)


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent tasks in threads so their Spark jobs share the cluster. Waits for all, even if one raises."""
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        targets = {
            name: inheritable_thread_target(spark)(task) for name, task in tasks.items()
        }
        futures = {
            name: pool.submit(copy_context().run, target)
            for name, target in targets.items()
        }
    return {name: future.result() for name, future in futures.items()}
