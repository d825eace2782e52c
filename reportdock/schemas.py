"""Schemas of the tables that the jobs read and write."""

Schema = dict[str, str]

# One research report. In the staging table `path_to_s3` holds the portal's document link instead.
RECORD_SCHEMA: Schema = {
    "contributor": "string",
    "analyst": "string",
    "date_published": "date",
    "snowflake_companyid": "bigint",
    "country": "string",
    "headline": "string",
    "report_type": "string",
    "pages": "int",
    "versionid": "bigint",
    "path_to_s3": "string",
}

# Lineage of a stored report row: load type, run, and source page or batch file.
LINEAGE_SCHEMA: Schema = {
    "origin": "string",
    "run_id": "bigint",
    "source_id": "bigint",
    "source_at": "timestamp",
}

# Archive columns in addition to the object metadata. `source_id` is the download or bundle ID.
DOCUMENT_SCHEMA: Schema = {
    "source_id": "bigint",
    "sha256": "string",
    "content": "binary",
}

TABLE_SCHEMAS: dict[str, Schema] = {
    "listing_pages": {
        "page_id": "bigint",
        "run_id": "bigint",
        "country": "string",
        "page_no": "int",
        "captured_at": "timestamp",
        "html": "string",
    },
    "scrape_runs": {
        "run_id": "bigint",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        "broker_list": "string",
        "country_list": "string",
        "download_count": "int",
        "start_date": "date",
        "missing_broker": "string",
        "main_email": "string",
        "cc_email": "string",
    },
    "broker_research": RECORD_SCHEMA,
    "research_staging": RECORD_SCHEMA,
    "companyinfo": {
        "companyid": "bigint",
        "bbgcode": "string",
        "isincode": "string",
        "listingcountry": "string",
        "price_active": "boolean",
        "companytype": "string",
        "ciqticker": "string",
    },
    "company_mapping": {"snowflake_companyid": "bigint", "companyid": "bigint"},
    "company_track": {
        "snowflake_companyid": "bigint",
        "company_name": "string",
        "country": "string",
        "added_at": "timestamp",
    },
    "downloaded_files": {
        "file_id": "bigint",
        "run_id": "bigint",
        "file_name": "string",
        "arrived_at": "timestamp",
        "content": "binary",
    },
    "zip_bundles": {
        "bundle_id": "bigint",
        "country": "string",
        "snowflake_companyid": "bigint",
        "downloaded_at": "timestamp",
        "content": "binary",
    },
    "batch_files": {
        "batch_id": "bigint",
        "run_id": "bigint",
        "written_at": "timestamp",
        "content": "binary",
    },
    "archive_objects": {
        "object_key": "string",
        "size_bytes": "bigint",
        "last_modified": "timestamp",
    },
}

# Identifies a report by its country and the portal's document ID.
REPORT_KEY = ["country", "versionid"]
# Identifies a listing: the pages that one run captured for one country.
LISTING_KEY = ["run_id", "country"]
# Identifies a portal company within a country.
COMPANY_KEY = ["country", "snowflake_companyid"]

# Sort keys for listing rows: portal display order and capture order.
LISTING_ORDER = ["page_no", "page_id", "pos"]
CAPTURE_ORDER = ["captured_at", "page_id", "pos"]

# Sentinel company ID for reports that are not about a specific company.
UNKNOWN_COMPANY_ID = -1


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
