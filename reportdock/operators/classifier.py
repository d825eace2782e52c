"""A naive Bayes classifier over token arrays, stored and applied as DataFrames.

Training is count-based. All tokens and labels (`answer`) are kept, however rare, and the model is
never collected to the driver, so neither the vocabulary nor the number of labels is limited. Each
label's token frequencies are smoothed towards the global distribution, which prevents rare tokens
from favouring rare labels.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportdock.operators.joins import join_lookup, present_in
from reportdock.sources.folders import materialize

# Token pseudo-count added to each label, spread according to the global token distribution.
_SMOOTHING = 300.0
# Appended to every example, so its counts are the label counts (the class priors).
_BIAS_TOKEN = ""


def train(examples: DataFrame) -> DataFrame:
    """Train a model to predict `answer` from the array column `tokens`.

    The model has one row per co-occurring `token` and `answer`. `gain` is the token's contribution
    to the label's log-likelihood, on top of the label's baseline per-token `cost`.
    """
    counts = materialize(_explode_tokens(examples).groupBy("token", "answer").count())
    is_feature = F.col("token") != _BIAS_TOKEN
    total_tokens = counts.filter(is_feature).agg(F.sum("count")).first()[0] or 1
    token_shares = counts.groupBy("token").agg(
        (F.sum("count") / total_tokens).alias("share")
    )
    token_count = F.sum(F.when(is_feature, F.col("count")).otherwise(0))
    label_costs = counts.groupBy("answer").agg(
        (-F.log1p(token_count / _SMOOTHING)).alias("cost")
    )
    token_gain = F.log1p(F.col("count") / (_SMOOTHING * F.col("share")))
    gain = F.when(is_feature, token_gain).otherwise(F.log("count"))
    joined = join_lookup(
        join_lookup(counts, token_shares, ["token"]), label_costs, ["answer"]
    )
    return joined.select("token", "answer", gain.alias("gain"), "cost")


def log_likelihoods(
    df: DataFrame, model: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Compute the `score` of every `answer` for each row, identified by `id_cols`.

    Out-of-vocabulary tokens are ignored. Scores are rounded to hide floating-point differences
    caused by summation order.
    """
    tokens = _explode_tokens(df.select(F.struct(*id_cols).alias("row"), "tokens"))
    known_tokens = present_in(tokens, model, ["token"])
    token_counts = known_tokens.groupBy("row").agg((F.count("*") - 1).alias("length"))
    matched = join_lookup(tokens, model, ["token"], "inner")
    gains = matched.groupBy("row", "answer", "cost").agg(F.sum("gain").alias("gain"))
    score = F.round(F.col("gain") + F.col("length") * F.col("cost"), 8)
    return gains.join(token_counts, "row").select(
        "row.*", "answer", score.alias("score")
    )


def most_likely_label() -> Column:
    """Aggregate a row's `log_likelihoods` to its top label, breaking ties by the greatest label."""
    return F.max(F.struct("score", "answer"))["answer"]


def feature_token(name: str, value: Column) -> Column:
    """Encode a feature as a `name=value` token, treating null as a distinct value."""
    return F.concat_ws("=", F.lit(name), value.cast("string"))


def size_bucket(size: Column) -> Column:
    """Bucket sizes on a log scale with a base of about 1.4; null unless the size is positive."""
    return F.floor(F.log2(size) * 2)


def _explode_tokens(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "token", F.explode(F.array_append("tokens", _BIAS_TOKEN))
    ).drop("tokens")
