"""Tests comparing sketch-based estimates with exact results."""

import math
import random
from datetime import date
from pathlib import Path

import pytest

from reportdock.operators.bloom import build_filter, probe_filter
from reportdock.plans import estimates
from tests.samples import record
from tests.tables import assert_same_rows, to_multiset, query, run, values, write_source


@pytest.fixture(scope="module")
def source(data_root):
    return str(data_root / "sf0.1")


def test_coverage_counts_are_within_five_percent(spark, source):
    exact_counts = query(
        source,
        """SELECT country, period, count(DISTINCT versionid),
                  count(DISTINCT nullif(snowflake_companyid, -1)),
                  count(DISTINCT nullif(analyst, ''))
           FROM (SELECT *, unnest([strftime(date_published, '%Y-%m'), 'all']) AS period
                 FROM broker_research WHERE date_published IS NOT NULL)
           GROUP BY ALL""",
    )
    approx_counts = values(estimates.approx_coverage_counts(spark, source))
    for approx_row, exact_row in zip(
        approx_counts, sorted(to_multiset(exact_counts)), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_coverage_excludes_deleted_reports(workspace):
    work = workspace(broker_research=[*map(record, range(100))])
    run(estimates.approx_coverage_counts, work)
    work.reports.delete(work.read("broker_research").filter("versionid >= 20"))
    assert values(run(estimates.approx_coverage_counts, work), "reports") == [20, 20]


def test_coverage_ignores_duplicates_and_order_and_merges_incremental_loads(
    spark, workspace, tmp_path
):
    rows = [
        record(n, date_published=date(2024, 1 + n % 2, 1), analyst=None)
        for n in range(20_000)
    ]
    work = workspace(broker_research=rows[:12_000])
    run(estimates.approx_coverage_counts, work)
    incremental_source = write_source(tmp_path / "later", broker_research=rows[8_000:])
    incremental_df = spark.read.parquet(f"{incremental_source}/broker_research.parquet")
    merged_df = run(estimates.approx_coverage_counts, work, increment=incremental_df)
    for name, source_rows in {"plain": rows, "repeated": rows[::-1] + rows}.items():
        full_source = write_source(tmp_path / name, broker_research=source_rows)
        assert_same_rows(
            estimates.approx_coverage_counts(spark, full_source), merged_df
        )
    assert set(values(merged_df, "analysts")) == {0}


def test_lag_quantile_rank_error_is_within_half_percent(spark, source):
    exact_lags = query(
        source,
        """SELECT country, year(date_published) AS year,
                  list_sort(list((epoch_us(last_modified) - epoch_us(date_published)) / 3.6e9)) lags
           FROM broker_research JOIN archive_objects ON object_key = path_to_s3
           WHERE date_published IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    approx_lags = values(estimates.approx_archive_lag(spark, source))
    for (country, year, n, *quantiles), exact_row in zip(
        approx_lags, exact_lags.to_pylist(), strict=True
    ):
        assert (country, year, n) == (
            exact_row["country"],
            exact_row["year"],
            len(exact_row["lags"]),
        )
        for q, lag_hours in zip([0.5, 0.9, 0.99], quantiles, strict=True):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n), n)
            assert (
                exact_row["lags"][min_rank - 1]
                <= lag_hours
                <= exact_row["lags"][max_rank - 1]
            )


def test_top_companies_are_found_when_cardinality_exceeds_sketch_capacity(workspace):
    report_counts = {1: 12_000, 2: 400, 3: 199}
    company_ids = [
        company_id for company_id, count in report_counts.items() for _ in range(count)
    ]
    company_ids += [*range(10, 10 + 40_000 - len(company_ids)), *[-1, None] * 900]
    random.Random(8).shuffle(company_ids)
    work = workspace(
        broker_research=[record(1, snowflake_companyid=c) for c in company_ids]
    )
    top_companies_df = run(estimates.approx_top_companies, work)
    assert set(values(top_companies_df, "country_rows")) == {40_000}
    approx_counts = dict(values(top_companies_df, "snowflake_companyid", "reports"))
    assert approx_counts == pytest.approx({1: 12_000, 2: 400}, abs=40)


def test_bloom_filter_has_no_false_negatives_and_low_false_positive_rate(spark, source):
    loaded_keys = to_multiset(
        query(source, "SELECT country, versionid FROM broker_research")
    )
    staged_keys = to_multiset(
        query(source, "SELECT DISTINCT country, versionid FROM research_staging")
    )
    probe_results = values(estimates.approx_known_filter(spark, source))
    assert [row[:2] for row in probe_results] == sorted(staged_keys)
    assert all(is_hit for *key, is_hit in probe_results if tuple(key) in loaded_keys)
    new_key_results = [
        is_hit for *key, is_hit in probe_results if tuple(key) not in loaded_keys
    ]
    assert sum(new_key_results) <= 0.005 * len(new_key_results)


def test_persisted_bloom_filter_uses_under_three_bytes_per_key(spark, tmp_path):
    build_filter(spark.range(500_000), ["id"]).write.parquet(str(tmp_path / "filter"))
    assert (
        sum(file.stat().st_size for file in Path(tmp_path, "filter").iterdir())
        < 3 * 500_000
    )
    filter_df = spark.read.parquet(str(tmp_path / "filter"))
    hit_count = (
        probe_filter(spark.range(400_000, 600_000), filter_df, ["id"], "hit")
        .filter("hit")
        .count()
    )
    assert 100_000 <= hit_count < 100_500
