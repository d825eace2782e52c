"""Size-limited sampling of labelled documents for classifier training."""

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportdock.llm.rows import sanitise_text
from reportdock.sources.folders import materialize


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, rows_per_label: int, bytes_per_label: int
) -> DataFrame:
    """Return a reproducible random sample with `example` (a numeric id), `label` and full `text`.

    `labels` has `doc_id` and `label` columns. Labels other than 0 and 1, ids with conflicting
    labels, and ids without a document are ignored. Texts are deduplicated within each label. Each
    label is capped at `rows_per_label` examples and `bytes_per_label` bytes of text, which bounds
    the size of anything collected or broadcast from the sample.
    """
    valid_labels = materialize(
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            F.expr("int(min(label)) AS label"),
            F.expr("min(label) = max(label) AS agreed"),
        )
        .filter("agreed")
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    label_filters = [F.col("label") == label for label in (0, 1)]
    negatives, positives = (
        valid_labels.filter(label_filter)
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows_per_label)
        for label_filter in label_filters
    )
    sample = materialize(
        docs.select("doc_id", sanitise_text().alias("text"))
        .join(F.broadcast(negatives.union(positives)), "doc_id")
        .select(F.xxhash64("text", "label").alias("example"), "label", "text")
        .withColumn("size", F.octet_length("text"))
        .filter(F.col("size") <= bytes_per_label)
        .distinct()
    )

    def is_within_limits(label_filter: Column) -> Column:
        sizes = (
            sample.filter(label_filter)
            .select("example", "size")
            .orderBy("example")
            .take(rows_per_label)
        )
        n_examples = bisect_right(
            list(accumulate(size for _, size in sizes)), bytes_per_label
        )
        return (
            label_filter & (F.col("example") <= sizes[n_examples - 1].example)
            if n_examples
            else F.lit(False)
        )

    return sample.filter(
        is_within_limits(label_filters[0]) | is_within_limits(label_filters[1])
    ).drop("size")
