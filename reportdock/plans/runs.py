"""Settings parsing, search plans, email alerts and overlap detection for daily scrape runs."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportdock.functions.dates import micros_between, utc_day
from reportdock.functions.lists import (
    bracketed_items,
    broker_entries,
    country_entries,
    extract_portal_code,
    searched_countries,
)
from reportdock.operators.grid import parse_rows
from reportdock.operators.intervals import find_overlapping_pairs
from reportdock.operators.joins import join_lookup
from reportdock.plans import steps
from reportdock.schemas import REPORT_KEY
from reportdock.settings import DEFAULT_SETTINGS, Settings
from reportdock.sources.folders import materialize
from reportdock.sources.objects import put_objects
from reportdock.workspace import Workspace

# Recipients' email filters match on these subjects.
COMPLETED_SUBJECT = "[COMPLETED] Daily Broker Research Alert"
ERROR_SUBJECT = "[ERROR] Daily Broker Research Alert"

_COMPLETED_BODY = (
    "<html><body><p>Run %s has finished with %s new reports.</p>"
    "<p>It took %s minutes and %s seconds.</p></body></html>"
)
_ERROR_BODY = (
    "<html><body><p>Run %s failed before it could finish; its pages show %s new reports.</p>"
    "<p>Check its log for the error, then start resume_stopped_runs.</p></body></html>"
)
_MICROS_PER_MINUTE = 60_000_000
_FORM_DATE_FORMAT = "MM/dd/yyyy"
_IDS_PER_BUCKET = 65_536


def run_settings_parse(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Explode each run's countries, excluded brokers and email recipients into one row per item."""
    list_columns = {
        "country_list": searched_countries(F.col("country_list")),
        "missing_broker": broker_entries(F.col("missing_broker")),
        "main_email": bracketed_items("main_email"),
        "cc_email": bracketed_items("cc_email"),
    }
    return (
        Workspace(spark, source, settings)
        .read("scrape_runs")
        .withColumns(list_columns)
        .unpivot("run_id", list(list_columns), "setting", "items")
        .selectExpr("run_id", "setting", "posexplode(items) AS (item_no, item)")
    )


def run_search_plan(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write each run's crawler searches to `search_plan` as JSON Lines.

    A run has one search per country, in list order, with the portal's country code and the date
    range to cover. `from_text` and `to_text` hold that range formatted for the search form.
    """
    workspace = Workspace(spark, source, settings)
    countries = F.posexplode(searched_countries(F.col("country_list"))).alias(
        "place", "country"
    )
    end_date = utc_day("started_at")
    start_date = F.date_sub(end_date, settings.search_days - 1)
    searches = (
        workspace.read("scrape_runs")
        .select("*", countries)
        .select(
            "run_id",
            (F.col("place") + 1).alias("search_no"),
            "country",
            extract_portal_code(F.col("country_list"), F.col("country")).alias(
                "portal_code"
            ),
            start_date.alias("date_from"),
            end_date.alias("date_to"),
            F.date_format(start_date, _FORM_DATE_FORMAT).alias("from_text"),
            F.date_format(end_date, _FORM_DATE_FORMAT).alias("to_text"),
        )
    )
    workspace.output("search_plan").publish(searches.write.format("json"))
    return searches


def run_alert_messages(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build each run's completion or error email and write it to `outbox` with its recipients.

    Each message is a separate JSON file for a mail relay to pick up. A run's error and completion
    messages are each written only once, so the relay must send every version of the outbox.
    """
    workspace = Workspace(spark, source, settings)
    is_finished = F.col("finished_at").isNotNull()
    elapsed_micros = micros_between("started_at", "finished_at")
    remainder_micros = F.pmod(elapsed_micros, F.lit(_MICROS_PER_MINUTE))
    completed_body = F.format_string(
        _COMPLETED_BODY, "run_id", "reports", "minutes", "seconds"
    )
    error_body = F.format_string(_ERROR_BODY, "run_id", "reports")
    messages = materialize(
        workspace.read("scrape_runs")
        .join(steps.count_reports_by_run(workspace), "run_id", "left")
        .fillna(0, "reports")
        .withColumn(
            "minutes",
            ((elapsed_micros - remainder_micros) / _MICROS_PER_MINUTE).cast("bigint"),
        )
        .withColumn("seconds", F.bround(remainder_micros / 1_000_000).cast("int"))
        .select(
            "run_id",
            F.when(is_finished, _build_completed_subject())
            .otherwise(_build_error_subject())
            .alias("subject"),
            "reports",
            "minutes",
            "seconds",
            F.when(is_finished, completed_body).otherwise(error_body).alias("body"),
            F.array_remove(bracketed_items("main_email"), "").alias("to"),
            F.array_remove(bracketed_items("cc_email"), "").alias("cc"),
        )
    )
    outbox = workspace.output("outbox")
    ledger = workspace.ledger(
        "run_mails", {"run_id": "bigint", "finished": "boolean"}, outbox
    )
    unsent = ledger.pending(
        messages.withColumn("finished", F.col("minutes").isNotNull())
    )
    if not unsent.isEmpty():
        file_name_expr = "format_string('run-%s-%s.json', run_id, IF(finished, 'completed', 'error'))"
        content = F.to_json(F.struct("run_id", "to", "cc", "subject", "body"))
        emails = unsent.select(
            F.expr(f"{file_name_expr} AS object_key"), content.alias("content")
        )
        outbox.publish_files(partial(put_objects, emails), ledger.claim(unsent))
    return messages.drop("to", "cc")


def subject_tags(runs: DataFrame) -> str:
    """Build a combined email subject suffix for the runs: each country and its saved searches."""
    run_countries = runs.withColumn(
        "country", F.explode(searched_countries(F.col("country_list")))
    )
    list_count = F.countDistinct("broker_list")
    list_label = F.when(
        list_count > 1, F.format_string("%s lists", list_count)
    ).otherwise(F.max("broker_list"))
    countries = run_countries.groupBy("country").agg(list_label.alias("broker_list"))
    return "".join(
        sorted(
            tag
            for (tag,) in countries.select(
                _build_subject_suffix(F.col("country"))
            ).collect()
        )
    )


def _build_completed_subject() -> Column:
    backfill_suffix = F.when(
        F.col("download_count") > F.col("reports"),
        _build_subject_suffix(F.lit("missing")),
    )
    country_suffixes = F.transform(
        searched_countries(F.col("country_list")), _build_subject_suffix
    )
    return F.concat_ws("", F.lit(COMPLETED_SUBJECT), country_suffixes, backfill_suffix)


def _build_error_subject() -> Column:
    last_entry = F.try_element_at(country_entries(F.col("country_list")), F.lit(-1))
    return F.concat_ws("", F.lit(ERROR_SUBJECT), _build_subject_suffix(last_entry))


def _build_subject_suffix(name: Column) -> Column:
    return F.concat(
        F.lit(": "), name, F.expr("' (' || coalesce(broker_list, 'None') || ')'")
    )


def overlapping_runs(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find pairs of overlapping runs of the same saved search and count their shared reports.

    A stopped run is considered active until its last page capture.
    """
    workspace = Workspace(spark, source, settings)
    pages = workspace.read("listing_pages")
    last_captures = pages.groupBy("run_id").agg(
        F.max("captured_at").alias("last_page_at")
    )
    intervals = (
        workspace.read("scrape_runs")
        .filter("broker_list IS NOT NULL")
        .join(last_captures, "run_id", "left")
        .selectExpr(
            "broker_list AS scope",
            "run_id AS id",
            "started_at AS start",
            "greatest(started_at, coalesce(finished_at, last_page_at)) AS end",
        )
    )
    run_pairs = materialize(
        find_overlapping_pairs(intervals).selectExpr(
            "least(id, other_id) AS run_a",
            "greatest(id, other_id) AS run_b",
            "overlap_from",
            "overlap_to",
        )
    )
    shared_counts = _count_shared_reports(run_pairs.select("run_a", "run_b"), pages)
    return run_pairs.join(shared_counts, ["run_a", "run_b"], "left").fillna(0)


def _count_shared_reports(run_pairs: DataFrame, pages: DataFrame) -> DataFrame:
    """Count the reports captured by both runs in each pair.

    Reports captured by only one run are filtered out first. The rest are bucketed into arrays by
    run and ID range and then intersected, so each pair joins one row per bucket, not per report.
    """
    run_ids = materialize(
        run_pairs.selectExpr("stack(2, run_a, run_b) AS run_id").distinct()
    )
    rows = parse_rows(pages.join(run_ids, "run_id", "left_semi"))
    run_reports = materialize(rows.select("run_id", *REPORT_KEY).dropna().distinct())
    shared_keys = run_reports.groupBy(*REPORT_KEY).count().filter("count > 1")
    bucket_key = ["country", "id_range"]
    buckets = (
        join_lookup(run_reports, shared_keys, REPORT_KEY, "left_semi")
        .groupBy("run_id", "country", F.expr(f"versionid DIV {_IDS_PER_BUCKET}"))
        .agg(F.collect_list("versionid"))
    )
    run_a_buckets = join_lookup(
        run_pairs, buckets.toDF("run_a", *bucket_key, "first"), ["run_a"], "inner"
    )
    joined = join_lookup(
        run_a_buckets,
        buckets.toDF("run_b", *bucket_key, "second"),
        ["run_b", *bucket_key],
        "inner",
    )
    shared_count = F.sum(F.size(F.array_intersect("first", "second")))
    return joined.groupBy("run_a", "run_b").agg(shared_count.alias("shared_reports"))
