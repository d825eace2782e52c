"""Jobs for the company universe, the portal id mapping and company tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportdock.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from reportdock.operators.joins import (
    distinct_keys,
    flag_key_exists,
    join_lookup,
    present_in,
)
from reportdock.operators.universe import get_active_universe
from reportdock.plans import steps
from reportdock.schemas import COMPANY_KEY, UNKNOWN_COMPANY_ID
from reportdock.settings import DEFAULT_SETTINGS, Settings
from reportdock.sources.csv_files import csv_writer
from reportdock.sources.folders import materialize
from reportdock.tasks import run_concurrently
from reportdock.workspace import Workspace

_PORTAL_ID = "snowflake_companyid"


def company_list_export(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the active companies: id pairs to `universe_ids`, tickers to `country_lists`."""
    workspace = Workspace(spark, source, settings)
    active = get_active_universe(
        workspace.read("company_mapping"), workspace.read("companyinfo")
    )
    ids = active.select(_PORTAL_ID, "companyid")
    # URL-encode partition values so directory names are ASCII and writable in any JVM locale.
    country_lists = (
        active.drop("companyid").dropna().withColumn("list", F.url_encode("country"))
    )
    list_writer = csv_writer(country_lists.hint("rebalance", "list")).partitionBy(
        "list"
    )
    run_concurrently(
        spark,
        lambda: workspace.output("universe_ids").publish(csv_writer(ids)),
        lambda: workspace.output("country_lists").publish(list_writer),
    )
    return active


def company_info(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every company with its Bloomberg code, ISIN and listing country."""
    companies = Workspace(spark, source, settings).read("companyinfo")
    return companies.selectExpr(
        "companyid", "bbgcode", "isincode", "listingcountry AS country"
    )


def company_file_clean(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write company identifiers for the countries of interest to `company_file` as CSV."""
    country_filter = F.col("country").isin(*settings.countries_of_interest)
    identifiers = company_info(spark, source, settings).filter(country_filter)
    Workspace(spark, source, settings).output("company_file").publish(
        csv_writer(identifiers)
    )
    return identifiers


def universe_lookup(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Look up each staged (company, country) pair in the universe and return its match status."""
    workspace = Workspace(spark, source, settings)
    staged = workspace.read("research_staging").filter(f"{_PORTAL_ID} IS NOT NULL")
    report_counts = staged.groupBy(*COMPANY_KEY).agg(F.count("*").alias("reports"))
    mapped_ids = (
        flag_key_exists(
            workspace.read("company_mapping"),
            workspace.read("companyinfo"),
            ["companyid"],
            "known",
        )
        .groupBy(_PORTAL_ID)
        .agg(F.bool_or("known").alias("known"))
    )
    status_expr = (
        f"CASE WHEN {_PORTAL_ID} = {UNKNOWN_COMPANY_ID} THEN 'no_company' WHEN in_universe THEN 'listed'"
        " WHEN known THEN 'other_country' WHEN NOT known THEN 'no_info' ELSE 'unmapped' END"
    )
    in_universe = F.col("links").isNotNull() | (F.col(_PORTAL_ID) == UNKNOWN_COMPANY_ID)
    with_universe = report_counts.join(
        steps.read_company_universe(workspace), COMPANY_KEY, "left"
    )
    with_mapping = with_universe.join(mapped_ids, _PORTAL_ID, "left")
    return with_mapping.withColumn("in_universe", in_universe).selectExpr(
        *COMPANY_KEY, "reports", f"{status_expr} AS status", "in_universe AS accepted"
    )


def mapping_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find portal ids without exactly one mapping row and country, and count their staged rows."""
    workspace = Workspace(spark, source, settings)
    mapping = workspace.read("company_mapping").filter(f"{_PORTAL_ID} IS NOT NULL")
    company_countries = distinct_keys(
        workspace.read("companyinfo"), ["companyid", "listingcountry"]
    )
    pair_counts = mapping.groupBy(_PORTAL_ID, "companyid").count()
    mapping_stats = (
        flag_key_exists(pair_counts, company_countries, ["companyid"], "known")
        .groupBy(_PORTAL_ID)
        .agg(
            F.expr("sum(count) AS mapping_rows"),
            F.expr("count(companyid) AS companies"),
            F.expr("count_if(companyid IS NOT NULL AND NOT known) AS dangling"),
        )
    )
    country_counts = (
        join_lookup(pair_counts, company_countries, ["companyid"])
        .groupBy(_PORTAL_ID)
        .agg(F.countDistinct("listingcountry").alias("countries"))
    )
    invalid = mapping_stats.join(country_counts, _PORTAL_ID).filter(
        "mapping_rows <> 1 OR countries <> 1"
    )
    staged_counts = workspace.read("research_staging").groupBy(_PORTAL_ID).count()
    return invalid.join(
        staged_counts.toDF(_PORTAL_ID, "staged_rows"), _PORTAL_ID, "left"
    ).fillna(0)


def company_identity_groups(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group portal ids that resolve to the same company through mappings and shared ISINs.

    `group_id` is the group's minimum portal id, and `group_reports` counts its distinct reports.
    """
    workspace = Workspace(spark, source, settings)
    mapping = workspace.read("company_mapping").filter(f"{_PORTAL_ID} IS NOT NULL")
    securities = workspace.read("companyinfo").filter("isincode <> ''")
    # Nodes are internal company ids; portal ids and ISINs only define the edges.
    edges = build_edges_by_shared_value(mapping, "companyid", _PORTAL_ID).union(
        build_edges_by_shared_value(securities, "companyid", "isincode")
    )
    portal_nodes = mapping.groupBy(_PORTAL_ID).agg(F.min("companyid").alias("node"))
    members = join_lookup(
        portal_nodes, connected_components(edges), ["node"]
    ).selectExpr(_PORTAL_ID, "coalesce(component, node) AS component")
    groups = members.groupBy("component").agg(
        F.min(_PORTAL_ID).alias("least"), F.count("*").alias("size")
    )
    group_assignments = materialize(
        join_lookup(members, groups, ["component"]).selectExpr(
            _PORTAL_ID,
            f"coalesce(least, {_PORTAL_ID}) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )
    report_counts = (
        join_lookup(
            workspace.read("broker_research"), group_assignments, [_PORTAL_ID], "inner"
        )
        .groupBy("group_id")
        .agg(F.countDistinct("versionid").alias("group_reports"))
    )
    return join_lookup(group_assignments, report_counts, ["group_id"]).fillna(0)


def delete_tracked_companies(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Delete companies with a loaded report from the tracking table and return the remaining rows."""
    workspace = Workspace(spark, source, settings)
    to_delete = present_in(
        workspace.read("company_track"), workspace.read("broker_research"), [_PORTAL_ID]
    )
    workspace.tracking.delete(to_delete)
    return workspace.read("company_track")
