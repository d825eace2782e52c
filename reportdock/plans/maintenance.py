"""Validation, repair and compaction jobs for the report table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportdock.functions.names import archive_path
from reportdock.operators.grid import parse_rows, filter_valid_rows
from reportdock.operators.joins import (
    absent_from,
    distinct_keys,
    flag_key_exists,
    join_lookup,
    present_in,
)
from reportdock.operators.ordering import last_per_key
from reportdock.operators.records import deduplicate_records
from reportdock.plans import steps
from reportdock.plans.batches import batch_file_load
from reportdock.schemas import (
    CAPTURE_ORDER,
    COMPANY_KEY,
    LINEAGE_SCHEMA,
    UNKNOWN_COMPANY_ID,
    RECORD_SCHEMA,
    REPORT_KEY,
)
from reportdock.settings import DEFAULT_SETTINGS, Settings
from reportdock.sources.folders import materialize
from reportdock.tasks import run_concurrently
from reportdock.workspace import Workspace

_STORED_COLUMNS = [*RECORD_SCHEMA, *LINEAGE_SCHEMA]

COUNTRY_TOTALS_SQL = """
    SELECT country, count(*) AS report_rows, count(DISTINCT versionid) AS reports,
           count(listed) AS listed_rows, sum(coalesce(pages, 0)) AS total_pages,
           max(date_published) AS latest_date
    FROM broker_research
    LEFT JOIN (
        SELECT DISTINCT listingcountry AS country, snowflake_companyid, true AS listed
        FROM company_mapping JOIN companyinfo USING (companyid)
    ) USING (country, snowflake_companyid)
    GROUP BY country
"""


def upsert_staging(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert all staging rows into the report table, failing if the schemas are incompatible.

    Returns the full table, with `origin` set to 'kept', 'updated' or 'inserted'.
    """
    workspace = Workspace(spark, source, settings)
    # Validate the source's own schema; an explicit read schema would fill missing columns with null.
    workspace.reports.check_fit(workspace.as_declared("research_staging"))
    batch = workspace.read("research_staging").withColumn("path_to_s3", archive_path())
    batch = flag_key_exists(
        batch, workspace.read("broker_research"), REPORT_KEY, "known"
    )
    batch = batch.selectExpr(
        *RECORD_SCHEMA, "IF(known, 'updated', 'inserted') AS origin"
    )
    commit = workspace.reports.upsert(batch)
    origin_expr = f"IF(edition = {commit.number}, origin, 'kept') AS origin"
    return workspace.reports.read().selectExpr(*RECORD_SCHEMA, origin_expr)


def staging_target_diff(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare staging with the report table by key and list the columns that differ."""
    workspace = Workspace(spark, source, settings)
    compare_cols = [
        name for name in RECORD_SCHEMA if name not in (*REPORT_KEY, "path_to_s3")
    ]

    def read_for_diff(table: str, alias: str) -> DataFrame:
        deduplicated = deduplicate_records(workspace.read(table).drop("path_to_s3"))
        return deduplicated.select(*REPORT_KEY, F.struct(*compare_cols).alias(alias))

    diff_exprs = ", ".join(
        f"IF(staged.{name} <=> loaded.{name}, NULL, '{name}')" for name in compare_cols
    )
    return (
        read_for_diff("research_staging", "staged")
        .join(read_for_diff("broker_research", "loaded"), REPORT_KEY, "full")
        .filter("NOT staged <=> loaded")
        .selectExpr(
            *REPORT_KEY,
            "CASE WHEN loaded IS NULL THEN 'only_staged' WHEN staged IS NULL THEN 'only_loaded'"
            " ELSE 'differs' END AS status",
            f"IF(status = 'differs', concat_ws(',', {diff_exprs}), NULL) AS changed_columns",
        )
    )


def target_validation(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate the report table against the data quality rules that loads should enforce.

    Writes invalid rows to `rule_violations` and totals to `rule_counts`. Returns the number of
    invalid rows per key and rule.
    """
    workspace = Workspace(spark, source, settings)
    reports = workspace.read("broker_research")
    duplicate_keys, outside_universe = run_concurrently(
        spark,
        lambda: _find_duplicate_keys(reports),
        lambda: _find_companies_outside_universe(workspace, reports),
    )
    rules = {
        "repeated_key": F.expr("copies > 1"),
        "no_contributor": F.expr("coalesce(contributor, '') = ''"),
        "excluded_contributor": F.col("contributor") == settings.excluded_contributor,
        "no_date": F.expr("date_published IS NULL"),
        "bad_pages": F.expr("coalesce(pages, 0) < 1"),
        "outside_universe": F.expr("snowflake_companyid IS NULL OR NOT in_universe"),
        "wrong_path": F.coalesce(F.col("path_to_s3") != archive_path(), F.lit(True)),
    }
    failed_rules = F.concat_ws(
        ",", *(F.when(condition, rule) for rule, condition in rules.items())
    )
    violations = workspace.publish(
        "rule_violations",
        join_lookup(
            join_lookup(reports, duplicate_keys, REPORT_KEY),
            outside_universe,
            COMPANY_KEY,
        )
        .filter(failed_rules != "")
        .select(*RECORD_SCHEMA, F.split(failed_rules, ",").alias("rules")),
    )
    by_rule = violations.select(*REPORT_KEY, F.explode("rules").alias("rule"))
    violation_count = F.count("*").alias("bad_rows")
    workspace.publish("rule_counts", by_rule.groupBy("rule").agg(violation_count))
    return by_rule.groupBy(*REPORT_KEY, "rule").agg(violation_count)


def target_compaction(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate the report table by key and rewrite it, compacting all accumulated changes.

    Distinct dropped rows are first written to `dropped_repeats` with their duplicate counts.
    Returns the compacted table, with each key's original row count in `copies`.
    """
    workspace = Workspace(spark, source, settings)
    rows = workspace.reports.read().select(*_STORED_COLUMNS)
    duplicate_keys = _find_duplicate_keys(rows)
    duplicate_rows = materialize(
        join_lookup(rows, duplicate_keys, REPORT_KEY, "left_semi")
    )
    deduplicated = deduplicate_records(duplicate_rows)
    dropped = (
        duplicate_rows.selectExpr(*RECORD_SCHEMA, "1 AS copies")
        .union(deduplicated.selectExpr(*RECORD_SCHEMA, "-1 AS copies"))
        .groupBy(*RECORD_SCHEMA)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    workspace.publish("dropped_repeats", dropped)
    workspace.reports.replace(
        join_lookup(rows, duplicate_keys, REPORT_KEY, "left_anti").unionByName(
            deduplicated
        )
    )
    compacted = workspace.read("broker_research").join(
        duplicate_keys, REPORT_KEY, "left"
    )
    return compacted.selectExpr(*RECORD_SCHEMA, "coalesce(copies, 1) AS copies")


def _find_duplicate_keys(reports: DataFrame) -> DataFrame:
    """Return duplicate keys with their `copies`. A small result joins without shuffling full rows."""
    key_counts = reports.groupBy(*REPORT_KEY).agg(F.count("*").alias("copies"))
    return materialize(key_counts.filter("copies > 1"))


def _find_companies_outside_universe(
    workspace: Workspace, reports: DataFrame
) -> DataFrame:
    """Return the companies in `reports` that are not listed in the report's country."""
    company_keys = distinct_keys(reports, COMPANY_KEY).filter(
        F.col("snowflake_companyid") != UNKNOWN_COMPANY_ID
    )
    unmatched = company_keys.join(
        steps.read_company_universe(workspace), COMPANY_KEY, "left_anti"
    )
    return materialize(unmatched.withColumn("in_universe", F.lit(False)))


def loaded_date_repair(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Update each loaded report's publication date from its latest capture with a parseable date.

    A report listed as 'Yesterday' is loaded with the capture date; a later capture has the actual
    date. Returns the old and new dates for each changed row.
    """
    workspace = Workspace(spark, source, settings)
    dated_rows = filter_valid_rows(parse_rows(workspace.read("listing_pages"))).filter(
        "listed_date IS NOT NULL"
    )
    dated_rows = dated_rows.selectExpr(
        *REPORT_KEY, *CAPTURE_ORDER, "listed_date AS new_date"
    )
    latest_dates = last_per_key(dated_rows, REPORT_KEY, CAPTURE_ORDER).drop(
        *CAPTURE_ORDER
    )
    latest_dates = materialize(latest_dates)
    rows = materialize(
        join_lookup(
            steps.read_pruned_reports(workspace, latest_dates),
            latest_dates,
            REPORT_KEY,
            "inner",
        )
    )
    mismatched = rows.filter("NOT date_published <=> new_date")
    # An upsert replaces all rows for a key, so rewrite that key's already correct rows too.
    repaired = present_in(rows, mismatched, REPORT_KEY).withColumn(
        "date_published", F.col("new_date")
    )
    workspace.reports.upsert(repaired.select(*_STORED_COLUMNS))
    return mismatched.selectExpr(*REPORT_KEY, "date_published AS old_date", "new_date")


def out_of_universe_purge(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Delete loaded reports whose company is not listed in the report's country.

    The rows are first written to `purged_reports`. Archive objects orphaned by the purge are then
    listed in `objects_to_remove` but are not deleted by this job. Returns the deleted rows.
    """
    workspace = Workspace(spark, source, settings)
    reports = workspace.reports.read()
    outside_universe = _find_companies_outside_universe(workspace, reports)
    purged = workspace.publish(
        "purged_reports",
        join_lookup(reports, outside_universe, COMPANY_KEY, "left_semi"),
    )
    remaining = join_lookup(reports, outside_universe, COMPANY_KEY, "left_anti")
    # A key may have both purged and remaining rows; the latter are written back.
    workspace.reports.upsert(
        present_in(remaining, purged, REPORT_KEY).select(*_STORED_COLUMNS), clear=purged
    )

    path_key = ["path_to_s3"]
    objects = workspace.read("archive_objects").selectExpr("object_key AS path_to_s3")
    still_referenced = present_in(remaining, purged, path_key)
    orphaned = absent_from(
        present_in(objects, purged, path_key), still_referenced, path_key
    )
    objects_to_remove = workspace.publish(
        "objects_to_remove", orphaned.toDF("object_key")
    )
    deleted = purged.select(*REPORT_KEY, "snowflake_companyid", *path_key)
    return flag_key_exists(
        deleted, objects_to_remove.toDF(*path_key), path_key, "frees_object"
    )


def stored_tables_sql(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the batch file load and the purge, and return country totals before and after each.

    The same SQL query runs at each `stage`: 'given', 'loaded' and 'purged'. Each result reads a
    snapshot of the tables from when the query was issued and is unaffected by later writes.
    """
    workspace = Workspace(spark, source, settings)

    def query_totals(stage: str) -> DataFrame:
        return workspace.sql(COUNTRY_TOTALS_SQL).select(
            F.lit(stage).alias("stage"), "*"
        )

    totals = query_totals("given")
    for stage, job in [("loaded", batch_file_load), ("purged", out_of_universe_purge)]:
        job(spark, source, replace(settings, workspace=workspace.folder))
        totals = totals.union(query_totals(stage))
    return totals
