"""Streaming jobs that monitor page captures and downloads.

Each job reduces a micro-batch to compact fact rows, appends them to a log, and recomputes the
results for the affected groups. The results are therefore independent of arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportdock.functions.dates import micros_between, time_bucket, truncate_to_utc_hour
from reportdock.operators.documents import select_report_files
from reportdock.operators.grid import parse_captures, parse_rows
from reportdock.operators.joins import absent_from, flag_key_exists, join_lookup
from reportdock.operators.ordering import add_row_numbers
from reportdock.operators.screening import flag_before_stop
from reportdock.plans import steps
from reportdock.schemas import LISTING_KEY, REPORT_KEY
from reportdock.settings import (
    MAX_ATTEMPTS,
    DEFAULT_SETTINGS,
    SECONDS_PER_ATTEMPT,
    Settings,
)
from reportdock.sources.folders import materialize
from reportdock.streaming.runner import (
    append_and_read_groups,
    process_available_batches,
)
from reportdock.workspace import Workspace

_DOWNLOAD_TIMEOUT_SECONDS = MAX_ATTEMPTS * SECONDS_PER_ATTEMPT
# A run's quota varies from day to day by at most this many reports.
_QUOTA_TOLERANCE = 5

_HOURLY_KEY_SCHEMA = {"hour_start": "timestamp", "country": "string"}
_PAGE_COUNTS_SCHEMA = {
    "captures": "bigint",
    "misfiltered_pages": "bigint",
    "grid_rows": "bigint",
}
_HOURLY_FACTS_SCHEMA = (
    _HOURLY_KEY_SCHEMA | {"versionid": "bigint"} | _PAGE_COUNTS_SCHEMA
)
_HOURLY_COUNTS_SCHEMA = _HOURLY_KEY_SCHEMA | _PAGE_COUNTS_SCHEMA | {"reports": "bigint"}

_LISTING_KEY_SCHEMA = {"run_id": "bigint", "country": "string"}
_ROW_SCHEMA = {"page_id": "bigint", "pos": "int", "versionid": "bigint"}
_LISTING_FACTS_SCHEMA = (
    _LISTING_KEY_SCHEMA
    | _ROW_SCHEMA
    | {"page_no": "int", "opens_page": "boolean", "known": "boolean"}
)
_PROGRESS_SCHEMA = _LISTING_KEY_SCHEMA | {
    "captures": "bigint",
    "stop_page_no": "int",
    "stop_versionid": "bigint",
    "new_reports": "bigint",
}

_MATCH_FACTS_SCHEMA = _ROW_SCHEMA | {
    "run_id": "bigint",
    "file_id": "bigint",
    "moment": "timestamp",
}
_MATCHES_SCHEMA = _ROW_SCHEMA | {"file_id": "bigint", "wait_ms": "bigint"}

_DOWNLOAD_FACTS_SCHEMA = {
    "run_id": "bigint",
    "file_name": "string",
    "arrived_at": "timestamp",
}
_QUOTA_USAGE_SCHEMA = {
    "run_id": "bigint",
    "downloads": "bigint",
    "allowed": "bigint",
    "exceeded_at": "timestamp",
}


def stream_country_counts(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain `hourly_counts`: pages, misfiltered pages, rows and reports by hour and country."""
    workspace = Workspace(spark, source, settings)
    fact_log = workspace.table("hourly_facts", _HOURLY_FACTS_SCHEMA)
    counts = workspace.table(
        "hourly_counts", _HOURLY_COUNTS_SCHEMA, list(_HOURLY_KEY_SCHEMA)
    )

    def process_batch(pages: DataFrame, label: str) -> None:
        facts = (
            parse_captures(pages)
            .groupBy(
                truncate_to_utc_hour("captured_at").alias("hour_start"),
                "country",
                "versionid",
            )
            .agg(
                F.expr("count_if(opens_page) AS captures"),
                F.expr("count_if(opens_page AND misfiltered) AS misfiltered_pages"),
                F.expr("count(pos) AS grid_rows"),
            )
        )
        hourly_groups = append_and_read_groups(
            fact_log, facts, label, list(_HOURLY_KEY_SCHEMA)
        ).groupBy(*_HOURLY_KEY_SCHEMA)
        totals = [F.sum(name).alias(name) for name in _PAGE_COUNTS_SCHEMA]
        counts.upsert(
            hourly_groups.agg(*totals, F.countDistinct("versionid").alias("reports")),
            label,
        )

    process_available_batches(
        workspace,
        "country_counts",
        workspace.stream("listing_pages"),
        process_batch,
        [fact_log, counts],
    )
    return counts.read().select(*_HOURLY_COUNTS_SCHEMA)


def stream_listing_progress(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain `listing_progress`: each listing's stop row and the count of new reports before it.

    The stop row is the first already loaded report; once it is found, the remaining pages need not
    be captured. A report's loaded status is fixed when its page arrives, so loading the new reports
    later does not move the stop row.
    """
    workspace = Workspace(spark, source, settings)
    fact_log = workspace.table("listing_facts", _LISTING_FACTS_SCHEMA)
    progress = workspace.table("listing_progress", _PROGRESS_SCHEMA, LISTING_KEY)

    def process_batch(pages: DataFrame, label: str) -> None:
        # Keep the eligible rows, plus one row per page so that pages can be counted.
        listing_rows = materialize(
            steps.parse_and_validate_pages(workspace, pages)
            .filter("rejection IS NULL OR opens_page")
            .withColumn("versionid", F.expr("IF(rejection IS NULL, versionid, NULL)"))
            .select(*(name for name in _LISTING_FACTS_SCHEMA if name != "known"))
        )
        facts = flag_key_exists(
            listing_rows,
            steps.read_pruned_reports(workspace, listing_rows),
            REPORT_KEY,
            "known",
        )
        facts = append_and_read_groups(fact_log, facts, label, LISTING_KEY)
        updates = (
            flag_before_stop(facts, facts.filter("known"))
            .groupBy(*LISTING_KEY, "stop")
            .agg(
                F.expr("count_if(opens_page) AS captures"),
                F.expr(
                    "count(DISTINCT IF(before_stop, versionid, NULL)) AS new_reports"
                ),
            )
            .selectExpr(
                "*", "stop.page_no AS stop_page_no", "stop.versionid AS stop_versionid"
            )
        )
        progress.upsert(updates.drop("stop"), label)

    process_available_batches(
        workspace,
        "listing_progress",
        workspace.stream("listing_pages"),
        process_batch,
        [fact_log, progress],
    )
    return progress.read().select(*_PROGRESS_SCHEMA)


def stream_document_match(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain `document_matches`: listing rows joined to their run's downloads within two minutes.

    An unmatched row has a null `file_id` until a late-arriving match replaces it.
    """
    workspace = Workspace(spark, source, settings)
    fact_log = workspace.table("match_facts", _MATCH_FACTS_SCHEMA)
    matches = workspace.table("document_matches", _MATCHES_SCHEMA, ["page_id", "pos"])
    requests = parse_rows(workspace.stream("listing_pages")).filter("complete")
    downloads = select_report_files(workspace.stream("downloaded_files")).filter(
        "run_id IS NOT NULL"
    )
    events = requests.selectExpr(
        "run_id", *_ROW_SCHEMA, "captured_at AS moment"
    ).unionByName(
        downloads.selectExpr("run_id", "versionid", "file_id", "arrived_at AS moment"),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        facts = append_and_read_groups(
            fact_log, batch_df, label, ["run_id", "versionid"]
        )
        matches.upsert(_match_downloads_within_timeout(facts), label)

    process_available_batches(
        workspace, "document_match", events, process_batch, [fact_log, matches]
    )
    return matches.read().select(*_MATCHES_SCHEMA)


def _match_downloads_within_timeout(facts: DataFrame) -> DataFrame:
    """Range-join requests to downloads; a match must be in the same or next two-minute bucket."""
    join_keys = ["run_id", "versionid", "period"]
    facts = facts.withColumn("period", time_bucket("moment", _DOWNLOAD_TIMEOUT_SECONDS))
    requests = facts.filter("file_id IS NULL").drop("file_id")
    downloads = facts.filter("file_id IS NOT NULL").selectExpr(
        *join_keys[:2],
        "stack(2, period, period - 1) AS period",
        "file_id",
        "moment AS arrived_at",
    )
    matched = materialize(
        requests.join(downloads, join_keys)
        .withColumn("wait", micros_between("moment", "arrived_at"))
        .filter(F.col("wait").between(0, _DOWNLOAD_TIMEOUT_SECONDS * 1_000_000))
        .selectExpr(*_ROW_SCHEMA, "file_id", "wait DIV 1000 AS wait_ms")
    )
    timed_out = absent_from(requests.select(*_ROW_SCHEMA), matched, ["page_id", "pos"])
    return matched.unionByName(timed_out, allowMissingColumns=True)


def stream_quota_overrun(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain `quota_use`: each run's download count and the time it exceeded its quota.

    One row per run is written to `quota_alerts`, in the batch where it first exceeds the quota.
    """
    workspace = Workspace(spark, source, settings)
    fact_log = workspace.table("download_facts", _DOWNLOAD_FACTS_SCHEMA)
    usage = workspace.table("quota_use", _QUOTA_USAGE_SCHEMA, ["run_id"])
    alerts = workspace.table("quota_alerts", _QUOTA_USAGE_SCHEMA)

    def deduplicate_files(files: DataFrame) -> DataFrame:
        return files.groupBy("run_id", "file_name").agg(
            F.min("arrived_at").alias("arrived_at")
        )

    def process_batch(files: DataFrame, label: str) -> None:
        allowed_expr = f"greatest(download_count, 0L) + {_QUOTA_TOLERANCE} AS allowed"
        quotas = workspace.read("scrape_runs").selectExpr("run_id", allowed_expr)
        downloads = deduplicate_files(
            append_and_read_groups(
                fact_log, deduplicate_files(files), label, ["run_id"]
            )
        )
        ranked = add_row_numbers(
            downloads, ["run_id"], ["arrived_at", "file_name"], "download_no"
        )
        updates = (
            join_lookup(ranked, quotas, ["run_id"], "inner")
            .groupBy("run_id", "allowed")
            .agg(
                F.expr("count(*) AS downloads"),
                F.expr(
                    "min(IF(download_no > allowed, arrived_at, NULL)) AS exceeded_at"
                ),
            )
        )
        over_quota = usage.written_by(usage.upsert(updates, label)).filter(
            "exceeded_at IS NOT NULL"
        )
        alerts.upsert(
            over_quota.join(alerts.read(), "run_id", "left_anti").select(
                *_QUOTA_USAGE_SCHEMA
            ),
            label,
        )

    files = (
        workspace.stream("downloaded_files")
        .select(*_DOWNLOAD_FACTS_SCHEMA)
        .filter("run_id IS NOT NULL")
    )
    process_available_batches(
        workspace, "quota_overrun", files, process_batch, [fact_log, usage, alerts]
    )
    return usage.read().select(*_QUOTA_USAGE_SCHEMA)
