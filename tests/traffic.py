"""Helpers to measure shuffle volume and generate enough synthetic ratings to make it measurable."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from corater.plans.scratch import materialize

N_RATINGS = 60_000


def grouped_ratings(spark: SparkSession) -> DataFrame:
    """Materialize unordered ratings where each group of 20 users draws from its own 12 items."""
    users_df = spark.range(0, N_RATINGS, 1, 4).selectExpr(
        "id", "pmod(hash(id), 10000L) AS user_id"
    )
    item_expr = "user_id div 20 * 12 + pmod(hash(id, 1), 12) AS item_id"
    return materialize(
        users_df.selectExpr("user_id", item_expr, "pmod(hash(id, 2), 5) + 1D AS rating")
    )


def measure_shuffle_bytes(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> int:
    """Return the shuffle bytes written while building and fully evaluating a DataFrame."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    build_df().write.format("noop").mode("append").save()
    return get_total_shuffle_bytes() - bytes_before
