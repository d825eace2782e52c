"""Builders for small test corpora. All texts, insults and labels are synthetic."""

import random
import re
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = (
    "an ber co di el for gan he in jo ka lin mo ne or pa ri sa te un ver wi".split()
)
_STOPWORDS = "the of and to a in is that it for was on with as by".split()
_RNG = random.Random(0)
_WORDS = _STOPWORDS + [
    "".join(_RNG.choices(_SYLLABLES, k=2 + n % 2)) for n in range(3000)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / (rank + 5) for rank in range(len(_WORDS))))

INSULTS = ["dolt", "nitwit", "oaf", "twerp"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE École école İ K ß 𝒳 😀 a b c\x1cd e\x85f nul\x00byte",
    "委员会周二发布了年度报告。",
    "line\nline\n \n \nline \nline\r\n# * $ % & | < >",
    "ha " * 40,
    "x" * 20_000,
]

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}


def prose(seed: int, length: int = 120) -> str:
    return " ".join(
        random.Random(seed).choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=length)
    )


def abusive(seed: int, length: int = 120, insults: list[str] = INSULTS) -> str:
    words = prose(seed, length).split()
    rng = random.Random(-seed)
    for position in rng.sample(range(length), max(2, length // 30)):
        words[position] = rng.choice(insults)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def get_cv_fold(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 5


def table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def make_document_rows(texts: list[str | None], **overrides) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text} | overrides
        for doc_id, text in enumerate(texts)
    ]


def make_documents_df(
    spark: SparkSession, texts: list[str | None], **overrides
) -> DataFrame:
    return make_df(spark, "documents", make_document_rows(texts, **overrides))


def labels(spark: SparkSession, values: list[int | None]) -> DataFrame:
    ids = pa.array(range(len(values)), "int64")
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "label": pa.array(values, "int32")})
    )


def write_corpus(
    folder: Path, extra_columns: tuple[str, ...] = (), **tables: list[dict]
) -> str:
    for name in SCHEMAS:
        arrow_table = table(name, tables.get(name, []))
        for column in extra_columns:
            if column not in arrow_table.column_names:
                arrow_table = arrow_table.append_column(
                    column, pa.array(["extra"] * len(arrow_table), pa.string())
                )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def collect_sorted_rows(df: DataFrame, *order_by: str) -> list[dict]:
    sort_keys = order_by or df.columns[:1]
    return df.toArrow().sort_by([(key, "ascending") for key in sort_keys]).to_pylist()


def column(df: DataFrame, name: str) -> list:
    """Collect one column's values, sorted by the DataFrame's first column."""
    return [row[name] for row in collect_sorted_rows(df)]


def compute_holdout_recalls(
    predictions: DataFrame, source: Path, label_col: str
) -> list[float]:
    """Return the recall for class 0 and class 1 on the held-out documents."""
    true_labels = pq.read_table(source / "labels.parquet").to_pandas()
    holdout = (
        predictions.where("held_out")
        .toArrow()
        .to_pandas()
        .merge(true_labels, on="doc_id")
    )
    return (
        (holdout["predicted"] == holdout[label_col])
        .groupby(holdout[label_col])
        .mean()
        .tolist()
    )
