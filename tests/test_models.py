"""Tests for model accuracy on holdout data and for label leakage."""

import json
from datetime import date, timedelta
from pathlib import Path

import pandas as pd
import pytest

from reportdock.operators.classifier import most_likely_label, log_likelihoods
from reportdock.plans import models
from reportdock.settings import DEFAULT_SETTINGS
from tests.samples import make_download, make_pdf_downloads, record, staged
from tests.tables import assert_same_rows, query, read_source, run, values, write_source


def read_metrics(work, model_name):
    (metrics_file,) = Path(work.folder).glob(f"models/{model_name}/*/metrics.json")
    return json.loads(metrics_file.read_text())


def test_report_type_model_is_accurate_without_label_leakage(
    spark, workspace, data_root, tmp_path
):
    reports = query(
        data_root / "sf0.01", "SELECT DISTINCT ON (versionid) * FROM broker_research"
    )
    reports = reports.to_pylist()
    work = workspace(broker_research=reports)
    predictions_df = run(models.report_type_model, work)
    labeled_pd = predictions_df.dropna().toPandas()
    accuracy = (labeled_pd.actual_type == labeled_pd.predicted_type).mean()
    assert accuracy >= 0.8
    assert read_metrics(work, "report_type") == {"accuracy": pytest.approx(accuracy)}

    holdout_ids = set(labeled_pd.versionid)
    relabeled_reports = [
        r | {"report_type": "Other"} if r["versionid"] in holdout_ids else r
        for r in reports
    ]
    rerun_df = models.report_type_model(
        spark, write_source(tmp_path / "b", broker_research=relabeled_reports)
    )
    assert_same_rows(rerun_df.drop("actual_type"), predictions_df.drop("actual_type"))

    tokens_df = work.read("broker_research").withColumn(
        "tokens", models.report_type_tokens()
    )
    scores_df = log_likelihoods(
        tokens_df, models.load_model(work, "report_type"), ["versionid"]
    )
    saved_model_predictions = set(
        values(scores_df.groupBy("versionid").agg(most_likely_label()))
    )
    assert saved_model_predictions >= set(
        values(predictions_df, "versionid", "predicted_type")
    )


def test_download_failure_model_meets_auc_threshold_without_label_leakage(
    spark, workspace, data_root, tmp_path
):
    staging_rows = read_source(data_root / "sf0.01", "research_staging")
    files = read_source(data_root / "sf0.01", "downloaded_files")
    work = workspace(research_staging=staging_rows, downloaded_files=files)
    risks_df = run(models.download_failure_model, work)
    assert risks_df.where("(risk BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()
    labeled_pd = risks_df.dropna().toPandas()
    failure_count = labeled_pd.failed.sum()
    mann_whitney_u = (
        labeled_pd.risk.rank()[labeled_pd.failed].sum()
        - failure_count * (failure_count + 1) / 2
    )
    auc = mann_whitney_u / failure_count / (len(labeled_pd) - failure_count)
    assert auc >= 0.75
    assert read_metrics(work, "download_failure") == {
        "area_under_roc": pytest.approx(auc)
    }

    holdout_ids = set(map(str, values(risks_df, "versionid")))
    files = [
        file for file in files if file["file_name"].split(".")[0] not in holdout_ids
    ]
    masked_source = write_source(
        tmp_path / "b", research_staging=staging_rows[::-1], downloaded_files=files
    )
    assert_same_rows(
        models.download_failure_model(spark, masked_source).drop("failed"),
        risks_df.drop("failed"),
    )


@pytest.mark.parametrize(
    "earlier, answer, risk", [([], None, 0.5), ([1], "Update", 0.0)]
)
def test_models_handle_empty_or_single_class_training_set(
    workspace, earlier, answer, risk
):
    null_fields = dict.fromkeys(
        ["headline", "pages", "contributor", "date_published", "path_to_s3"]
    )
    rows = [staged(n, date_published=date(2023, 1, 1)) for n in earlier] + [
        staged(2, **null_fields)
    ]
    work = workspace(
        broker_research=rows,
        research_staging=rows,
        downloaded_files=make_pdf_downloads(1),
    )
    assert values(run(models.report_type_model, work), "predicted_type") == [answer]
    assert values(run(models.download_failure_model, work)) == [(2, None, risk)]


def test_models_learn_rare_report_type_and_broker(workspace):
    rare_fields = {
        "report_type": "Initiation",
        "headline": "Initiating coverage",
        "contributor": "Tiny",
    }
    training_fields = {"date_published": date(2023, 1, 1)}
    rows = [
        staged(n, **training_fields, **(rare_fields if n < 20 else {}))
        for n in range(10_000)
    ]
    rows += [staged(20_000, **rare_fields), staged(20_001)]
    files = [
        make_download(n, f"{n}.html" if n < 20 else f"{n}.pdf") for n in range(10_000)
    ]
    staging_rows = [row | {"report_type": "Update"} for row in rows]
    work = workspace(
        broker_research=rows, research_staging=staging_rows, downloaded_files=files
    )
    predictions = values(
        run(models.report_type_model, work), "versionid", "predicted_type"
    )
    assert predictions == [(20_000, "Initiation"), (20_001, "Update")]
    risks = dict(values(run(models.download_failure_model, work), "versionid", "risk"))
    assert risks[20_000] > 0.5 > risks[20_001]


def test_forecast_uses_history_older_than_three_years(workspace):
    start_date = DEFAULT_SETTINGS.forecast_from
    rows = [
        record(n, date_published=start_date - timedelta(weeks=200 + n % 40))
        for n in range(120)
    ]
    forecast_df = run(models.daily_volume_forecast, workspace(broker_research=rows))
    assert sum(values(forecast_df, "forecast")) == pytest.approx(4 * 3)


@pytest.mark.parametrize("scale, most", [("sf0.01", 1.0), ("sf0.1", 0.5)])
def test_forecast_beats_trailing_mean_baseline(spark, data_root, scale, most):
    baselines = query(
        data_root / scale,
        """SELECT country, count(DISTINCT (date_published, versionid)) / 28 AS baseline
           FROM broker_research
           WHERE DATE '2024-01-22' - date_published BETWEEN 1 AND 28 GROUP BY ALL""",
    )
    forecast_pd = models.daily_volume_forecast(spark, str(data_root / scale)).toPandas()
    joined_pd = pd.merge(forecast_pd, baselines.to_pandas(), how="left").fillna(
        {"baseline": 0}
    )
    assert len(joined_pd) == 28 * 16 and (joined_pd.forecast >= 0).all()
    total_abs_errors = (
        joined_pd[["forecast", "baseline"]].sub(joined_pd.actual, axis=0).abs().sum()
    )
    assert total_abs_errors.forecast <= most * total_abs_errors.baseline


def test_forecast_reproduces_weekly_seasonality_and_ignores_future_data(workspace):
    start_date = DEFAULT_SETTINGS.forecast_from
    rows = [
        record(n, date_published=start_date - timedelta(weeks=1 + n % 40))
        for n in range(120)
    ]
    rows += [record(n, date_published=start_date + timedelta(1)) for n in range(50)]
    rows += [record(1, country="New", date_published=start_date)]
    forecast_df = run(models.daily_volume_forecast, workspace(broker_research=rows))
    assert values(forecast_df, "forecast_day", "actual", "forecast") == [
        (start_date + timedelta(n), 50 * (n == 1), pytest.approx(3 * (n % 7 == 0)))
        for n in range(28)
    ]
