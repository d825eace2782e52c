"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the session, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. All stages but the last preserve their input columns,
and all accept nulls in any column, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportdock.llm.decontamination import drop_contaminated, find_contamination
from reportdock.llm.fertility import apply_quality_rules, measure_fertility
from reportdock.llm.mixing import apply_mix_plan
from reportdock.llm.queries import (
    TOXICITY_THRESHOLD,
    read_table,
    plan_standard_mix,
    build_toxicity_model,
)
from reportdock.llm.rows import filter_by_operator
from reportdock.llm.simhash import drop_near_duplicates
from reportdock.llm.toxicity import score_toxicity
from reportdock.sources.folders import create_scratch_folder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on `sf_dir`. Null text is treated as empty."""
    model = build_toxicity_model(spark, sf_dir)
    return filter_by_operator(
        docs, lambda df: score_toxicity(df, model), F.col("score") < TOXICITY_THRESHOLD
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or outside their language's fertility range."""
    return filter_by_operator(
        docs, lambda df: apply_quality_rules(measure_fertility(df)), F.col("kept")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the row with the lowest id in each group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the standard mix, numbering the copies with `copy_no`."""
    return apply_mix_plan(docs, plan_standard_mix(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, writing each output to shared storage for the next stage.

    A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_dir = create_scratch_folder(spark)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.mode("append").parquet(output_dir)
        docs = spark.read.parquet(output_dir)
    return docs
