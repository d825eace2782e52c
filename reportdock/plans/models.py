"""Models trained on earlier reports and evaluated on later ones (time-based split)."""

import json

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportdock.functions.links import extract_query_param
from reportdock.functions.text import all_matches, ascii_lower
from reportdock.operators.classifier import (
    most_likely_label,
    log_likelihoods,
    size_bucket,
    feature_token,
    train,
)
from reportdock.operators.documents import summarize_downloads
from reportdock.operators.forecast import forecast_volumes
from reportdock.operators.records import deduplicate_records
from reportdock.schemas import UNKNOWN_COMPANY_ID, REPORT_KEY
from reportdock.settings import DEFAULT_SETTINGS, Settings
from reportdock.sources.folders import materialize, write_text
from reportdock.workspace import Workspace

_FORECAST_DAYS = 28


def report_type_tokens() -> Column:
    """Build report type features: headline words, page count bucket, broker and no-company flag."""
    words = all_matches(
        ascii_lower(F.expr("coalesce(headline, '')")), r"([\p{L}\p{N}]+)"
    )
    metadata_tokens = F.array(
        feature_token("pages", size_bucket(F.col("pages"))),
        feature_token("contributor", F.col("contributor")),
        feature_token(
            "no_company", F.col("snowflake_companyid").eqNullSafe(UNKNOWN_COMPANY_ID)
        ),
    )
    # Words in a phrase are highly correlated, so count metadata tokens twice to balance them.
    return F.concat(F.array_distinct(words), metadata_tokens, metadata_tokens)


def report_type_model(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train a classifier on earlier reports and predict the type of later and unlabeled ones.

    The model and its accuracy on the later reports are saved to `models/report_type`.
    """
    workspace = Workspace(spark, source, settings)
    reports = deduplicate_records(workspace.read("broker_research").drop("path_to_s3"))
    train_df, test_df = _train_test_split(
        workspace, reports, REPORT_KEY, report_type_tokens(), F.col("report_type")
    )
    test_df = test_df.withColumnRenamed("answer", "actual_type")
    output_columns = [*REPORT_KEY, "actual_type"]
    if train_df.isEmpty():
        return test_df.selectExpr(*output_columns, "string(NULL) AS predicted_type")

    model = materialize(train(train_df))
    scores = log_likelihoods(test_df, model, output_columns).groupBy(*output_columns)
    predictions = materialize(scores.agg(most_likely_label().alias("predicted_type")))
    accuracy = predictions.selectExpr("avg(int(actual_type = predicted_type))").first()[
        0
    ]
    _save_model(workspace, "report_type", model, {"accuracy": accuracy})
    return predictions


def download_failure_tokens() -> Column:
    """Build download failure features: broker, report type, page count bucket and link format."""
    return F.array(
        feature_token("contributor", F.col("contributor")),
        feature_token("report_type", F.col("report_type")),
        feature_token("pages", size_bucket(F.col("pages"))),
        feature_token("format", extract_query_param("path_to_s3", "formatType")),
    )


def download_failure_model(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on earlier downloads and predict the `risk` that a staged report yields no PDF.

    The model and its ROC AUC on later reports are saved to `models/download_failure`.
    """
    workspace = Workspace(spark, source, settings)
    reports = deduplicate_records(workspace.read("research_staging"), ["versionid"])
    reports = reports.join(
        summarize_downloads(workspace.read("downloaded_files")), "versionid", "left"
    )
    failure_label = F.expr("string(NOT has_pdf)")
    train_df, test_df = _train_test_split(
        workspace, reports, ["versionid"], download_failure_tokens(), failure_label
    )
    test_df = test_df.withColumn("failed", F.col("answer").cast("boolean"))
    if train_df.isEmpty():
        return test_df.select("versionid", "failed", F.lit(0.5).alias("risk"))

    model = materialize(train(train_df))
    scores = log_likelihoods(test_df, model, ["versionid", "failed"]).groupBy(
        "versionid", "failed"
    )
    risk_expr = (
        "round(sum(IF(answer = 'true', exp(score), 0)) / sum(exp(score)), 6) AS risk"
    )
    predictions = materialize(scores.agg(F.expr(risk_expr)))
    labeled = predictions.dropna().selectExpr(
        "double(failed) AS label", "risk AS rawPrediction"
    )
    auc = (
        None
        if labeled.isEmpty()
        else BinaryClassificationEvaluator(numBins=0).evaluate(labeled)
    )
    _save_model(workspace, "download_failure", model, {"area_under_roc": auc})
    return predictions


def daily_volume_forecast(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a four-week forecast of daily report counts per country, with the actual counts."""
    workspace = Workspace(spark, source, settings)
    volumes = materialize(
        workspace.read("broker_research")
        .filter("date_published IS NOT NULL")
        .groupBy("country", F.col("date_published").alias("day"))
        .agg(F.countDistinct("versionid").alias("volume"))
    )
    return (
        forecast_volumes(volumes, settings.forecast_from, _FORECAST_DAYS)
        .join(volumes, ["country", "day"], "left")
        .selectExpr(
            "country",
            "day AS forecast_day",
            "coalesce(volume, 0) AS actual",
            "forecast",
        )
    )


def load_model(workspace: Workspace, name: str) -> DataFrame:
    """Load the latest 'report_type' or 'download_failure' model for use with `log_likelihoods`."""
    folder = workspace.output(f"models/{name}").latest().path
    return workspace.spark.read.parquet(f"{folder}/model")


def _train_test_split(
    workspace: Workspace,
    reports: DataFrame,
    key: list[str],
    tokens: Column,
    answer: Column,
) -> tuple[DataFrame, DataFrame]:
    """Split reports into a training set (labeled, published before the cutoff) and the rest."""
    before_cutoff = (
        F.col("date_published") < workspace.settings.train_before
    ).eqNullSafe(True)
    columns = {
        "tokens": tokens,
        "answer": answer,
        "trains": before_cutoff & answer.isNotNull(),
    }
    dataset = materialize(reports.withColumns(columns).select(*key, *columns))
    return dataset.filter("trains"), dataset.filter("NOT trains")


def _save_model(
    workspace: Workspace, name: str, model: DataFrame, metrics: dict
) -> None:
    def write_artifacts(folder: str) -> None:
        model.write.parquet(f"{folder}/model")
        write_text(workspace.spark, f"{folder}/metrics.json", json.dumps(metrics))

    workspace.output(f"models/{name}").publish_files(write_artifacts)
