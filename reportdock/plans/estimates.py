"""Approximate metrics from sketches, which summarize any number of rows in bounded space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportdock.operators.bloom import build_filter, probe_filter
from reportdock.operators.joins import distinct_keys, join_lookup
from reportdock.schemas import UNKNOWN_COMPANY_ID, REPORT_KEY
from reportdock.settings import DEFAULT_SETTINGS, Settings
from reportdock.workspace import Workspace

_DISTINCT_COUNT_EXPRS = {
    "reports": "versionid",
    "companies": f"nullif(snowflake_companyid, {UNKNOWN_COMPANY_ID})",
    "analysts": "nullif(analyst, '')",
}
# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_REGISTER_BITS = 14

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2000

# With this many counters, the error in a company's count is under 0.1% of its country's rows.
_TRACKED_COMPANIES = 3000
# A 0.75% threshold therefore includes every company with a 1% share, and at most 153 can qualify.
_LEAST_SHARE, _TOP_COMPANIES = 0.0075, 160


def approx_coverage_counts(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    increment: DataFrame | None = None,
) -> DataFrame:
    """Estimate distinct report, company and analyst counts per country, by month and overall.

    By default, rebuilds the monthly sketches in `coverage_sketches` from the full table. If a later
    load is passed as `increment`, only its records are read and merged into the stored sketches.
    """
    workspace = Workspace(spark, source, settings)
    sketch_aggs = [
        F.hll_sketch_agg(F.expr(expr), _REGISTER_BITS).alias(name)
        for name, expr in _DISTINCT_COUNT_EXPRS.items()
    ]
    monthly = (
        (workspace.read("broker_research") if increment is None else increment)
        .filter("date_published IS NOT NULL")
        .groupBy("country", F.trunc("date_published", "month").alias("month"))
        .agg(*sketch_aggs)
    )
    union_aggs = [F.hll_union_agg(name).alias(name) for name in _DISTINCT_COUNT_EXPRS]
    if increment is not None:
        existing = workspace.published("coverage_sketches")
        monthly = (
            monthly.unionByName(existing).groupBy("country", "month").agg(*union_aggs)
        )
    stored = workspace.publish("coverage_sketches", monthly)

    group_cols = ["country", "period"]
    periods = stored.selectExpr(
        "*", "stack(2, date_format(month, 'yyyy-MM'), 'all') AS period"
    )
    # Union each sketch with itself: estimates depend on input order unless the sketch was merged.
    estimates = [
        F.hll_sketch_estimate(F.hll_union(name, name)).alias(name)
        for name in _DISTINCT_COUNT_EXPRS
    ]
    return periods.groupBy(*group_cols).agg(*union_aggs).select(*group_cols, *estimates)


def approx_archive_lag(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate percentiles of the publication-to-archive lag in hours, per country and year."""
    workspace = Workspace(spark, source, settings)
    dated_reports = workspace.read("broker_research").filter(
        "date_published IS NOT NULL"
    )
    objects = workspace.read("archive_objects").withColumnRenamed(
        "object_key", "path_to_s3"
    )
    lag_hours = F.expr(
        "(unix_micros(last_modified) - unix_date(date_published) * 86400000000) / 3.6e9"
    )
    quantiles = F.percentile_approx(lag_hours, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        join_lookup(dated_reports, objects, ["path_to_s3"], "inner")
        .groupBy("country", F.year("date_published").alias("year"))
        .agg(F.count("*").alias("reports"), quantiles.alias("q"))
        .selectExpr(
            "* EXCEPT (q)",
            "q[0] AS p50_hours",
            "q[1] AS p90_hours",
            "q[2] AS p99_hours",
        )
    )


def approx_known_filter(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Identify staged reports that are definitely new, using a Bloom filter of the loaded keys.

    The filter is saved to `known_filter` so later runs can probe it without reading the report table.
    """
    workspace = Workspace(spark, source, settings)
    bloom_filter = workspace.publish(
        "known_filter", build_filter(workspace.read("broker_research"), REPORT_KEY)
    )
    staged_keys = distinct_keys(workspace.read("research_staging"), REPORT_KEY)
    return probe_filter(staged_keys, bloom_filter, REPORT_KEY, "maybe_loaded")


def approx_top_companies(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find heavy hitters: companies with about 1% or more of their country's company research."""
    workspace = Workspace(spark, source, settings)
    top_k_expr = f"approx_top_k(snowflake_companyid, {_TOP_COMPANIES}, {_TRACKED_COMPANIES}) AS top"
    return (
        workspace.read("broker_research")
        .filter(f"snowflake_companyid <> {UNKNOWN_COMPANY_ID}")
        .groupBy("country")
        .agg(F.count("*").alias("country_rows"), F.expr(top_k_expr))
        .selectExpr(
            "country", "inline(top) AS (snowflake_companyid, reports)", "country_rows"
        )
        .filter(f"reports >= {_LEAST_SHARE} * country_rows")
    )
