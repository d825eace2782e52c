"""Coverage metrics for loaded research by country, broker, company and run."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportdock.functions.dates import utc_day
from reportdock.functions.lists import searched_countries
from reportdock.operators.joins import flag_key_exists, in_range_of, join_lookup
from reportdock.operators.universe import is_active, get_listed_companies
from reportdock.schemas import COMPANY_KEY, LISTING_KEY, REPORT_KEY
from reportdock.settings import DEFAULT_SETTINGS, Settings
from reportdock.sources.folders import materialize
from reportdock.workspace import Workspace

_SILENT_DAYS = 28


def country_summary_report(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count loaded rows per country and write the counts to `country_summary` as an HTML list."""
    workspace = Workspace(spark, source, settings)
    counts = materialize(
        workspace.read("broker_research")
        .groupBy("country")
        .agg(F.count("*").alias("reports"))
    )
    summary = counts.withColumn(
        "total", counts.agg(F.sum("reports")).scalar()
    ).selectExpr(
        "*",
        # Integer division gives exact half-up rounding regardless of table size.
        "CAST((20000 * reports + total) DIV (2 * total) * 0.01 AS decimal(5,2)) AS share_pct",
        "format_string('<li>%s: %s (%s%%)</li>', country, reports, share_pct) AS list_item",
    )
    html_page = summary.selectExpr(
        "format_string('<html><body><p>Reports loaded: %s</p><ul>%s</ul></body></html>',"
        " coalesce(max(total), 0),"
        " coalesce(listagg(list_item) WITHIN GROUP (ORDER BY country), ''))"
    )
    workspace.output("country_summary").publish_text(
        "summary.html", html_page.first()[0]
    )
    return summary


def broker_completeness(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the share of staged reports loaded and a running missing count per broker and month."""
    workspace = Workspace(spark, source, settings)
    staged = workspace.read("research_staging").selectExpr(
        "contributor", "trunc(date_published, 'month') AS month", *REPORT_KEY
    )
    cumulative_window = Window.partitionBy("contributor").orderBy("month")
    return (
        flag_key_exists(
            staged.dropna().distinct(),
            workspace.read("broker_research"),
            REPORT_KEY,
            "known",
        )
        .groupBy("contributor", "month")
        .agg(F.count("*").alias("expected"), F.count_if("known").alias("loaded"))
        .withColumn("loaded_share", F.expr("loaded / expected"))
        .withColumn(
            "missing_to_date", F.expr("sum(expected - loaded)").over(cumulative_window)
        )
    )


def silent_brokers(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find gaps of four weeks or more in each broker's loaded reports.

    `staged_reports` distinguishes a feed outage from a broker that published nothing, and `is_open`
    flags a gap that extends to the latest date in the table.
    """
    workspace = Workspace(spark, source, settings)
    days = workspace.read("broker_research").selectExpr(
        "contributor", "date_published AS day"
    )
    days = materialize(days.filter("day IS NOT NULL").distinct())
    next_report_day = F.lead("day").over(
        Window.partitionBy("contributor").orderBy("day")
    )
    gap_key = ["contributor", "gap_from"]
    gaps = (
        days.dropna()
        .withColumns(
            {"following": next_report_day, "last_day": days.agg(F.max("day")).scalar()}
        )
        .selectExpr(
            "contributor",
            "day + 1 AS gap_from",
            "coalesce(following - 1, last_day) AS gap_to",
            "datediff(gap_to, day) AS gap_days",
            "following IS NULL AS is_open",
        )
        .filter(f"gap_days >= {_SILENT_DAYS}")
    )
    # Bin the range join by month so that each staged row matches at most two gaps.
    months_expr = "sequence(trunc(gap_from, 'month'), gap_to, INTERVAL 1 MONTH)"
    gap_months = gaps.selectExpr(*gap_key, "gap_to", f"explode({months_expr}) AS month")
    staged = workspace.read("research_staging").withColumn(
        "month", F.trunc("date_published", "month")
    )
    staged_counts = (
        join_lookup(staged, gap_months, ["contributor", "month"], "inner")
        .filter("date_published BETWEEN gap_from AND gap_to")
        .groupBy(*gap_key)
        .agg(F.countDistinct(*REPORT_KEY).alias("staged_reports"))
    )
    return gaps.join(staged_counts, gap_key, "left").fillna(0)


def universe_coverage(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the last 12 months of research per active company, including those with none."""
    workspace = Workspace(spark, source, settings)
    companies = workspace.read("companyinfo").filter(is_active())
    active = get_listed_companies(workspace.read("company_mapping"), companies).drop(
        "links"
    )
    published = F.col("date_published")
    as_of = F.lit(settings.as_of)
    research = workspace.read("broker_research").filter(
        (published > F.add_months(as_of, -12)) & (published <= as_of)
    )
    report_count = F.countDistinct("versionid").alias("reports")
    report_stats = research.groupBy(*COMPANY_KEY).agg(
        report_count, F.max(published).alias("last_date")
    )
    broker_stats = (
        research.filter("contributor IS NOT NULL")
        .groupBy(*COMPANY_KEY, "contributor")
        .agg(report_count)
        .groupBy(*COMPANY_KEY)
        .agg(
            F.count("*").alias("brokers"),
            F.expr("min(struct(-reports, contributor)).contributor AS top_contributor"),
        )
    )
    return (
        active.join(report_stats, COMPANY_KEY, "left")
        .join(broker_stats, COMPANY_KEY, "left")
        .select(*COMPANY_KEY, "reports", "brokers", "last_date", "top_contributor")
        .fillna(0)
    )


def run_window_coverage(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the staged reports in each run's search window, per configured country.

    `loaded` counts those present in the report table, and `searched` flags whether the run
    captured any page for the country. Counts are aggregated by country and day, then joined to runs.
    """
    workspace = Workspace(spark, source, settings)
    lookback_days = settings.search_days - 1
    runs = workspace.read("scrape_runs").withColumn("day", utc_day("started_at"))
    searches = runs.select(
        "run_id",
        "day",
        F.explode(searched_countries(F.col("country_list"))).alias("country"),
    )
    search_bounds = runs.selectExpr(
        f"stack(2, day - {lookback_days}, day) AS date_published"
    )
    staged = workspace.read("research_staging").filter(
        in_range_of(search_bounds, "date_published")
    )
    run_days_expr = (
        f"explode(sequence(date_published, date_published + {lookback_days})) AS day"
    )
    counts = (
        flag_key_exists(staged, workspace.read("broker_research"), REPORT_KEY, "known")
        .selectExpr(*REPORT_KEY, "known", run_days_expr)
        .distinct()
        .groupBy("country", "day")
        .agg(F.count("*").alias("expected"), F.count_if("known").alias("loaded"))
    )
    coverage = join_lookup(searches, counts, ["country", "day"]).drop("day").fillna(0)
    return flag_key_exists(
        coverage, workspace.read("listing_pages"), LISTING_KEY, "searched"
    )
