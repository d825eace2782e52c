"""Find staged reports that are not yet loaded and allocate download quota to them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportdock.operators.joins import absent_from, distinct_keys, join_lookup
from reportdock.operators.ordering import (
    first_rows,
    add_row_numbers,
    add_running_totals,
)
from reportdock.operators.records import deduplicate_records
from reportdock.schemas import COMPANY_KEY, UNKNOWN_COMPANY_ID, REPORT_KEY
from reportdock.settings import Settings

# The backlog treats a report as loaded if its version id and company match, regardless of country.
BACKLOG_KEY = ["versionid", "snowflake_companyid"]
# Apart from the broker, only these columns determine whether a staged row is in the backlog.
BACKLOG_ENTRY_COLUMNS = [*BACKLOG_KEY, "country", "date_published"]

# Block size for the range join between queue positions and each run's position range.
_BLOCK = 128


def get_unloaded_rows(
    staging: DataFrame, loaded: DataFrame, universe: DataFrame, settings: Settings
) -> DataFrame:
    """Return staged rows in the universe that are not loaded, for any date and non-null broker.

    `links` is the number of ways the row is linked to the universe.
    """
    candidates = staging.filter("contributor IS NOT NULL").filter(
        ~F.col("versionid").isin(*settings.backfill_excluded_versions)
    )
    unloaded = absent_from(candidates, loaded, BACKLOG_KEY, few_repeats=True)
    links = F.expr(f"IF(snowflake_companyid = {UNKNOWN_COMPANY_ID}, 1, links)")
    return (
        join_lookup(unloaded, universe, COMPANY_KEY)
        .withColumn("links", links)
        .filter("links > 0")
    )


def get_backlog_rows(
    staging: DataFrame, loaded: DataFrame, universe: DataFrame, settings: Settings
) -> DataFrame:
    """Return the rows from `get_unloaded_rows` that pass the backfill date and broker filters."""
    return get_unloaded_rows(
        staging.filter(_is_backfill_eligible(settings)), loaded, universe, settings
    )


def fetch_full_rows(
    entries: DataFrame, staging: DataFrame, settings: Settings
) -> DataFrame:
    """Fetch the full backlog rows, without `links`, for materialized backlog entries.

    This lets a job compute the backlog from `BACKLOG_ENTRY_COLUMNS` alone and shuffle the text
    columns only for the rows it needs.
    """
    return null_safe_semi_join(
        staging.filter(_is_backfill_eligible(settings)), entries, BACKLOG_ENTRY_COLUMNS
    )


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose join key occurs in `right`, treating nulls as equal.

    A row with no company belongs in the backlog even if its country is null.
    """
    right_keys = distinct_keys(right, keys)
    return left.join(
        right_keys, [left[key].eqNullSafe(right_keys[key]) for key in keys], "left_semi"
    )


def queue_order() -> list[Column]:
    """Return the sort order for processing the backlog, newest first."""
    return [F.desc("date_published"), F.desc("versionid"), F.asc("country")]


def backlog_queue(backlog: DataFrame) -> DataFrame:
    """Return one row per missing report, with its queue position in `place`."""
    return add_row_numbers(
        deduplicate_records(backlog.drop("links")), [], queue_order(), "place"
    )


def get_queue_head(backlog: DataFrame, quota: int) -> DataFrame:
    """Return one row for each of the first `quota` missing reports."""
    return first_rows(deduplicate_records(backlog.drop("links")), queue_order(), quota)


def within_quota_cutoff(backlog: DataFrame, quota: int) -> Column:
    """Return a predicate for rows published on or after the oldest day that `quota` covers.

    Reports are queued by their latest date, so older rows cannot affect `get_queue_head`.
    Scans `backlog` once and collects one count per day to the driver.
    """
    # Collect days as integers because Python dates cannot go beyond the year 9999.
    reports = backlog.groupBy(*REPORT_KEY).agg(
        F.expr("unix_date(max(date_published)) AS day")
    )
    for day, count in sorted(reports.groupBy("day").count().collect(), reverse=True):
        if count >= quota:
            return F.col("date_published") >= F.date_from_unix_date(F.lit(day))
        quota -= count
    return F.lit(True)


def preview_queue(backlog: DataFrame, limit: int) -> DataFrame:
    """Return the same rows as `get_queue_head`, sorted, for a `limit` small enough to display.

    Reports are ranked by key and date alone; full rows are deduplicated only for the top reports.
    """
    latest_dates = backlog.groupBy(*REPORT_KEY).agg(
        F.max("date_published").alias("date_published")
    )
    top_reports = (
        latest_dates.orderBy(*queue_order()).limit(limit).select("versionid").collect()
    )
    candidates = backlog.filter(
        F.col("versionid").isin([row.versionid for row in top_reports])
    )
    return (
        deduplicate_records(candidates.drop("links"))
        .orderBy(*queue_order())
        .limit(limit)
    )


def daily_quota(jitter: int) -> Column:
    """Return a run's `download_count` offset by up to `jitter`, deterministic across restarts."""
    return F.expr(
        f"coalesce(download_count + pmod(xxhash64(run_id), {2 * jitter + 1}) - {jitter}, 0)"
    )


def compute_unused_quota(
    runs: DataFrame, loaded_by_run: DataFrame, jitter: int = 0
) -> DataFrame:
    """Compute each finished run's unused quota (`remainder`) from its `reports` count."""
    remainder = F.greatest(daily_quota(jitter) - F.zeroifnull("reports"), F.lit(0))
    finished_runs = runs.filter("finished_at IS NOT NULL").join(
        loaded_by_run, "run_id", "left"
    )
    return finished_runs.select("run_id", "started_at", remainder.alias("remainder"))


def allocate_queue_to_runs(queue: DataFrame, unused_quotas: DataFrame) -> DataFrame:
    """Allocate reports in queue order to runs in start order, up to each run's unused quota.

    Adds `run_id` and `slot`. Running totals give each run a range of queue positions. The ranges
    are split into blocks, so an equi-join can match positions to runs and a large quota is spread
    over many tasks.
    """
    eligible_runs = unused_quotas.filter("remainder > 0")
    ranges = add_running_totals(
        eligible_runs, [], ["started_at", "run_id"], {"last": F.col("remainder")}
    )
    blocks = (
        ranges.withColumn("before", F.expr("last - remainder"))
        .withColumn("last", F.least("last", queue.agg(F.count("*")).scalar()))
        .filter("before < last")
        .withColumn(
            "block",
            F.expr(f"explode(sequence(before DIV {_BLOCK}, last DIV {_BLOCK}))"),
        )
    )
    return (
        queue.withColumn("block", F.expr(f"place DIV {_BLOCK}"))
        .join(blocks, "block")
        .filter("place > before AND place <= last")
        .selectExpr(*queue.columns, "run_id", "CAST(place - before AS int) AS slot")
    )


def _is_backfill_eligible(settings: Settings) -> Column:
    """Return the backfill predicate on date and broker. A null in either excludes the row."""
    excluded_brokers = settings.backfill_excluded_brokers or ("",)
    is_recent = F.col("date_published") >= settings.backfill_from
    return is_recent & ~F.col("contributor").isin(*excluded_brokers)
