"""User-configurable job settings."""

import json
from dataclasses import dataclass, field, fields
from datetime import date

# The crawler's maximum download attempts per document, and its wait time per attempt.
MAX_ATTEMPTS = 4
SECONDS_PER_ATTEMPT = 30


@dataclass(frozen=True)
class Settings:
    """Storage locations and business rules shared by all jobs."""

    # Directory for stored tables, outputs and streaming checkpoints. If unset, each call is a dry
    # run in a new directory under `spark.checkpoint.dir`.
    workspace: str | None = None
    # Spark reader options for tables that are not stored as Parquet in the source directory,
    # e.g. {"companyinfo": {"format": "csv", "path": "...", "header": "true"}}.
    readers: dict[str, dict[str, str]] = field(default_factory=dict)
    # Directories of raw files to read instead of `listing_pages`, `downloaded_files`,
    # `batch_files` or `zip_bundles`, e.g. {"downloaded_files": "/data/downloads"}.
    folders: dict[str, str] = field(default_factory=dict)
    # If set, each archived document is also written to this location as a separate object.
    object_store: str | None = None
    # The encoding of exported records: "UTF-16" or "UTF-8".
    csv_encoding: str = "UTF-16"
    # Recipients of the daily load's completion or error notification.
    notify: tuple[str, ...] = ()

    portal_url: str = "https://portal.example"
    # Search window in days, up to and including the run date.
    search_days: int = 3
    # This broker's reports are never loaded from listings.
    excluded_contributor: str = "Citigroup Inc"

    # The backfill excludes reports before this date, from these brokers or with these document IDs.
    backfill_from: date = date(2022, 1, 1)
    backfill_excluded_brokers: tuple[str, ...] = ("Hesdorek Markets",)
    backfill_excluded_versions: tuple[int, ...] = (897914408, 1054671450, 1054663014)
    # Number of upcoming reports that `backlog_top_n` shows.
    preview_reports: int = 50
    # Maximum jitter, in reports, added to or subtracted from each run's quota.
    quota_jitter: int = 0

    # Reference date for ages and lookback windows. It is fixed for reproducibility;
    # the CLI uses the current UTC date instead.
    as_of: date = date(2024, 3, 6)
    countries_of_interest: tuple[str, ...] = (
        "South Korea",
        "Veldrany",
        "Ile d'Orvane",
        "São Torvão",
    )

    # Models are trained on reports published before these cutoff dates and evaluated on the rest.
    train_before: date = date(2023, 9, 1)
    forecast_from: date = date(2024, 1, 22)

    # Maximum files per micro-batch; unlimited if unset. With `poll_seconds`, streams keep running;
    # otherwise they stop after processing all available files.
    files_per_batch: int | None = None
    poll_seconds: int | None = None

    @classmethod
    def from_json(cls, text: str, **defaults) -> "Settings":
        """Parse settings from a JSON object, overriding `defaults`. Dates use `yyyy-MM-dd`."""
        field_types = {setting.name: setting.type for setting in fields(cls)}
        values = json.loads(text)
        for name, value in values.items():
            if field_types.get(name) is date:
                values[name] = date.fromisoformat(value)
            elif field_types.get(name) == tuple[str, ...]:
                if not isinstance(value, list):
                    raise TypeError(f"{name} must be a list, not {value!r}")
                values[name] = tuple(value)
        return cls(**defaults | values)


DEFAULT_SETTINGS = Settings()
