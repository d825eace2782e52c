"""Jobs that report on the backlog: rows that are staged but not yet loaded."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportdock.functions.lists import broker_entries
from reportdock.operators.backlog import (
    BACKLOG_ENTRY_COLUMNS,
    null_safe_semi_join,
    get_unloaded_rows,
    preview_queue,
    fetch_full_rows,
)
from reportdock.operators.documents import with_outcome
from reportdock.operators.joins import absent_from, join_lookup
from reportdock.operators.ordering import add_running_totals
from reportdock.operators.records import deduplicate_records
from reportdock.plans import steps
from reportdock.schemas import RECORD_SCHEMA, REPORT_KEY
from reportdock.settings import DEFAULT_SETTINGS, Settings
from reportdock.sources.folders import materialize
from reportdock.workspace import Workspace

# Rows are replicated in blocks of this size, so no single array has to hold all copies of a row.
_REPEAT_BLOCK = 65_536
# Sentinel id shared by all brokers that no run excludes.
_OTHER_BROKERS = -1


def missing_backlog(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the staged rows that belong to the universe but are not loaded.

    Reproduces the fan-out of a plain join: a row appears once per pair of mapping and company rows
    that links it to its country. The backfill itself processes each report once.
    """
    backlog = steps.get_backlog(Workspace(spark, source, settings))
    blocks = backlog.selectExpr(
        "*", f"explode(sequence(1, links, {_REPEAT_BLOCK})) AS first"
    )
    replicate_expr = (
        f"explode(sequence(first, least(links, first + {_REPEAT_BLOCK - 1})))"
    )
    return blocks.selectExpr("*", replicate_expr).select(*RECORD_SCHEMA)


def not_yet_loaded(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the staged rows whose country and version id are not in the report table."""
    workspace = Workspace(spark, source, settings)
    return absent_from(
        workspace.read("research_staging"),
        workspace.read("broker_research"),
        REPORT_KEY,
    )


def backlog_top_n(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Preview the reports that the next backfill would attempt first, without loading anything."""
    workspace = Workspace(spark, source, settings)
    return preview_queue(
        steps.get_retryable_backlog(workspace), settings.preview_reports
    )


def date_window(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the staged rows published within the search window ending on `as_of`."""
    start_date = settings.as_of - timedelta(days=settings.search_days - 1)
    staging = Workspace(spark, source, settings).read("research_staging")
    return staging.filter(F.col("date_published").between(start_date, settings.as_of))


def backlog_aging(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate missing reports by country and age band; `ready` counts those with a PDF."""
    workspace = Workspace(spark, source, settings)
    reports = _get_dates_and_pages(workspace)
    pdfs = workspace.read("downloaded_files").filter(
        F.col("file_name").endswith(".pdf")
    )
    age = F.datediff(F.lit(settings.as_of), "date_published")
    age_band = (
        F.when(age <= 7, "week").when(age <= 30, "month").when(age <= 365, "year")
    )
    return (
        with_outcome(reports, pdfs)
        .groupBy("country", age_band.otherwise("older").alias("age_band"))
        .agg(
            F.expr("count(*) AS reports"),
            F.expr("sum(coalesce(pages, 0)) AS total_pages"),
            F.expr("count_if(has_pdf) AS ready"),
            F.expr("min(date_published) AS oldest_date"),
        )
    )


def _get_dates_and_pages(workspace: Workspace) -> DataFrame:
    """Return the key, date and page count of each missing report after deduplication.

    Text columns matter only when rows on a report's latest date differ in page count, so only those
    rows are compared in full. Their keys are materialized so the planner sees their small size.
    """
    dated_key = [*REPORT_KEY, "date_published"]
    columns = [*dated_key, "pages"]
    entries = materialize(
        steps.get_backlog(workspace).select(*BACKLOG_ENTRY_COLUMNS, "pages")
    )
    # Without the text columns, deduplication keeps the row with the most pages on the latest date.
    min_pages = F.expr(
        "min(struct(-unix_date(date_published), pages)).pages AS fewest_pages"
    )
    latest = materialize(
        deduplicate_records(entries.select(*columns), REPORT_KEY, min_pages)
    )
    pages_match = F.expr("pages <=> fewest_pages")

    conflicting_keys = materialize(latest.filter(~pages_match).select(*dated_key))
    candidates = materialize(
        null_safe_semi_join(entries.drop("pages"), conflicting_keys, dated_key)
    )
    rows = fetch_full_rows(
        candidates, workspace.read("research_staging"), workspace.settings
    )
    # Materialize first so that no task sorts for both the join and the deduplication at once.
    resolved = deduplicate_records(materialize(rows.drop("path_to_s3")))
    return latest.filter(pages_match).select(*columns).union(resolved.select(*columns))


def backlog_size_by_run(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the backlog size for each run, given its start date and excluded brokers.

    Runs are never joined to staged rows. Rows are pre-aggregated by broker and day; a run's backlog
    is the total since its start date minus the totals of its excluded brokers. This is computed
    once per distinct start date and exclusion list, then joined back to all runs. Brokers are
    joined on numeric ids, and all brokers that no run excludes share one id.
    """
    workspace = Workspace(spark, source, settings)
    staging = workspace.read("research_staging")
    loaded = workspace.read("broker_research")
    excluded = F.array_distinct(broker_entries(F.col("missing_broker"))).alias(
        "excluded"
    )
    rules = F.struct(F.col("start_date").alias("day"), excluded).alias("rules")
    all_runs = workspace.read("scrape_runs").select("run_id", rules)
    runs = (
        all_runs.groupBy("rules")
        .agg(F.min("run_id").alias("run_id"))
        .select("*", "rules.*")
    )
    runs = materialize(runs)
    broker_ids = _assign_broker_ids(runs)
    staging_with_ids = join_lookup(staging, broker_ids, ["contributor"]).fillna(
        _OTHER_BROKERS, ["broker"]
    )
    # Materialize first so that no task holds the join's sort buffers and aggregation state at once.
    backlog = materialize(
        get_unloaded_rows(
            staging_with_ids, loaded, steps.read_company_universe(workspace), settings
        )
        .filter("date_published IS NOT NULL")
        .select("broker", F.col("date_published").alias("day"))
    )
    daily_counts = materialize(
        backlog.groupBy("broker", "day").agg(F.count("*").alias("open"))
    )
    calendar = materialize(_reverse_cumulative_totals(daily_counts, runs))
    runs = join_lookup(runs, calendar.select("day", "open_since", "day_no"), ["day"])
    exclusions = runs.filter("open_since > 0").withColumn(
        "contributor", F.explode("excluded")
    )
    exclusions = join_lookup(exclusions, broker_ids, ["contributor"], "inner")

    backlog_days = calendar.filter("brokers > 0")
    broker_days = daily_counts.join(backlog_days.filter("excludable"), "day")
    backlog_sizes = (
        runs.join(_count_excluded_rows(exclusions, daily_counts), "run_id", "left")
        .join(_count_excluded_leading_days(exclusions, broker_days), "run_id", "left")
        .fillna(0, ["open_since", "excluded_rows", "excluded_days"])
        .selectExpr(
            "rules",
            "open_since - excluded_rows AS backlog_rows",
            "day_no - excluded_days AS day_no",
        )
    )
    oldest_dates = backlog_days.selectExpr("day_no", "day AS oldest_date")
    stats_by_rules = join_lookup(backlog_sizes, oldest_dates, ["day_no"]).drop("day_no")
    return join_lookup(all_runs, stats_by_rules, ["rules"]).drop("rules")


def _assign_broker_ids(runs: DataFrame) -> DataFrame:
    """Assign a surrogate key, `broker`, to each `contributor` excluded by at least one run."""
    contributors = runs.select(F.explode("excluded").alias("contributor")).distinct()
    # The ids are nondeterministic, so materialize them to keep them consistent across uses.
    return materialize(
        contributors.withColumn("broker", F.monotonically_increasing_id())
    )


def _reverse_cumulative_totals(daily_counts: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the backlog rows and backlog days on or after each backlog day and run start date.

    The day count, `day_no`, ranks days with backlog rows newest first, so on a start date it
    identifies the earliest backlog day visible to the run. A day is `excludable` if each of its
    brokers is excluded by at least one run.
    """
    start_dates = runs.select("day").dropna()
    daily_totals = (
        daily_counts.unionByName(start_dates, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            F.expr("coalesce(sum(open), 0) AS total"),
            F.expr("count(broker) AS brokers"),
            F.expr(f"bool_and(broker <> {_OTHER_BROKERS}) AS excludable"),
        )
    )
    amounts = {"open_since": F.col("total"), "day_no": F.expr("int(brokers > 0)")}
    return add_running_totals(daily_totals, [], [F.desc("day")], amounts)


def _count_excluded_rows(exclusions: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Count each run's backlog rows from excluded brokers, on or after its start date."""
    keys = ["broker", "day"]
    # A broker has at most two rows per day here, so the date range bounds each window partition.
    newest_first = Window.partitionBy("broker").orderBy(F.desc("day"))
    totals_since_start = (
        daily_counts.unionByName(
            exclusions.select(*keys).distinct(), allowMissingColumns=True
        )
        .withColumn("from_day", F.sum("open").over(newest_first))
        .filter("open IS NULL")
    )
    joined = join_lookup(exclusions, totals_since_start, keys)
    return joined.groupBy("run_id").agg(F.sum("from_day").alias("excluded_rows"))


def _count_excluded_leading_days(
    exclusions: DataFrame, broker_days: DataFrame
) -> DataFrame:
    """Count each run's consecutive leading backlog days that contain only its excluded brokers."""
    max_exclusions = exclusions.agg(F.max(F.size("excluded"))).scalar()
    candidate_days = broker_days.filter(F.col("brokers") <= max_exclusions).selectExpr(
        "broker", "day_no AS quiet_no", "brokers"
    )
    excluded_days = (
        join_lookup(exclusions, candidate_days, ["broker"], "inner")
        .filter("quiet_no <= day_no AND brokers <= size(excluded)")
        .groupBy("run_id", F.expr("day_no - quiet_no AS distance"), "brokers")
        .count()
        .filter("count = brokers")
    )
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy("distance"))
    leading_days = excluded_days.withColumn("rank", rank).filter("distance = rank - 1")
    return leading_days.groupBy("run_id").agg(F.count("*").alias("excluded_days"))
