"""Queries that run each operator with production settings on the full tables of a source folder.

The folder contains `documents`, `labels`, `benchmark` and `pages`, each as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportdock.llm.decontamination import find_contamination
from reportdock.llm.fertility import apply_quality_rules, measure_fertility
from reportdock.llm.license_templates import MENTIONS, NOTICES
from reportdock.llm.licenses import scan_licenses
from reportdock.llm.main_text import extract_main_text
from reportdock.llm.mixing import round_robin_weights, plan_mix
from reportdock.llm.neighbours import score_by_neighbours, train_neighbour_model
from reportdock.llm.ppm import score_texts, train_language_model
from reportdock.llm.simhash import find_near_duplicate_groups
from reportdock.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from reportdock.llm.warc import read_archives, write_archives
from reportdock.sources.folders import create_scratch_folder

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
# Hold out one of five folds. The classifiers and the language model use different folds.
_FOLDS = 5
_CLASSIFIER_FOLD = 0
_LANGUAGE_MODEL_FOLD = 1


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the source folder."""
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def fertility_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text statistics, tokeniser fertility and quality filter result."""
    results = apply_quality_rules(
        measure_fertility(read_table(spark, source, "documents"))
    )
    statistics_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    fertility_cols = ["script", "chars_per_token", "fallback_share", "token_entropy"]
    return results.select(
        "doc_id",
        *statistics_cols,
        "base_failed",
        "kept",
        "rejected_by",
        *fertility_cols,
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PPM and unigram log10 probabilities, fitted on the training folds."""
    docs = read_table(spark, source, "documents")
    held_out = _is_held_out(_LANGUAGE_MODEL_FOLD)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def license_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's licence labels, best match score and licence mention positions."""
    scanned = scan_licenses(read_table(spark, source, "documents"), MENTIONS + NOTICES)
    mentions = F.filter("licenses", lambda match: match["template"] < len(MENTIONS))

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["start"]).alias("first_word"),
        F.array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training folds."""
    scored = score_toxicity(
        read_table(spark, source, "documents"), build_toxicity_model(spark, source)
    )
    return scored.select(
        *_prediction_columns(TOXICITY_THRESHOLD), "toxic_log_p", "ordinary_log_p"
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the matched item and its position."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).drop("key")


def warc_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages to WARC files in the shared folder and read back each record's metadata."""
    files = write_archives(
        read_table(spark, source, "pages"), create_scratch_folder(spark)
    )
    return read_archives(files).select(
        F.col("headers")["page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("headers")["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, source, "documents"))
    hex_fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", hex_fingerprint, "component_id")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality by a nearest-neighbour vote of labelled training documents."""
    docs = read_table(spark, source, "documents")
    model = train_neighbour_model(docs, _read_training_labels(spark, source, "quality"))
    return score_by_neighbours(docs, model).select(
        *_prediction_columns(QUALITY_THRESHOLD)
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the word count each document adds to the standard mix, and its source's target."""
    plan = plan_standard_mix(read_table(spark, source, "documents"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def page_main_texts(spark: SparkSession, source: str) -> DataFrame:
    """The article of every page as plain text."""
    extracted = extract_main_text(read_table(spark, source, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def build_toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Train the toxicity model on the source's labelled documents, excluding the held-out fold."""
    docs = read_table(spark, source, "documents")
    return train_toxicity(docs, _read_training_labels(spark, source, "toxic"))


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5x the word count, with cyclic source weights 3, 1, 2 and up to 2 epochs."""
    return plan_mix(docs, round_robin_weights([3, 1, 2]), volume=1.5, max_epochs=2)


def _read_training_labels(
    spark: SparkSession, source: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, source, "labels").filter(~_is_held_out(_CLASSIFIER_FOLD))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [
        "doc_id",
        _is_held_out(_CLASSIFIER_FOLD).alias("held_out"),
        "score",
        predicted,
    ]


def _is_held_out(fold: int) -> Column:
    """Check whether a document hashes to `fold`. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % _FOLDS).eqNullSafe(fold)
