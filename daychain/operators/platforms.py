"""Platform and hardware statistics from the warehouse table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daychain.schemas import PLATFORM_COLUMNS


def platform_counts(wide_df: DataFrame) -> DataFrame:
    """Count rows per platform; invalid reports appear with all platform fields set to ``0``."""
    return wide_df.groupBy(*PLATFORM_COLUMNS).agg(F.expr("count(*) AS cnt"))


def trial_rows(wide_df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by id, independent of the table's physical layout."""
    return wide_df.orderBy("id").limit(limit)


def hardware_profile(wide_df: DataFrame) -> DataFrame:
    """Compute the mean CPU count and exact memory percentiles per OS and architecture.

    Values of 0 or less are treated as unknown. Percentiles are computed from a histogram of memory
    sizes, which avoids sorting each group's reports.
    """
    histogram = (
        wide_df.filter("valid")
        .select("id", "os", "arch", "cpus", "memory_in_mb")
        .distinct()
        .groupBy(
            "os", "arch", F.expr("IF(memory_in_mb > 0, memory_in_mb, NULL) AS memory")
        )
        .agg(
            F.expr("count(*) AS reports"),
            F.expr("count_if(memory_in_mb > 0) AS known"),
            F.expr("count_if(cpus > 0) AS known_cpus"),
            F.expr("sum(greatest(cpus, 0)) AS cpus"),
        )
    )
    return (
        histogram.selectExpr(
            "*",
            "sum(known) OVER (PARTITION BY os, arch ORDER BY memory) AS up_to_here",
            "sum(known) OVER (PARTITION BY os, arch) AS in_all",
        )
        .groupBy("os", "arch")
        .agg(
            F.expr("sum(reports) AS reports"),
            F.expr("try_divide(sum(cpus), sum(known_cpus)) AS mean_cpus"),
            F.expr("sum(known) AS known_memory"),
            F.expr(
                "min(IF(2 * up_to_here >= in_all, memory, NULL)) AS median_memory_mb"
            ),
            F.expr(
                "min(IF(10 * up_to_here >= 9 * in_all, memory, NULL)) AS p90_memory_mb"
            ),
        )
    )
