"""Tests for column functions, using standard library parsers as a reference where available."""

import random
from datetime import UTC, date, datetime
from itertools import product
from urllib.parse import parse_qs

from pyspark.sql import functions as F

from reportdock.functions import dates, links, lists, names, text


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = spark.createDataFrame(list(enumerate(inputs)), f"n int, value {data_type}")
    results = dict(df.select("n", column_fn(F.col("value"))).collect())
    return {value: results[n] for n, value in enumerate(inputs)}


def assert_function_results(spark, column_fn, expected, data_type="string"):
    assert evaluate(spark, column_fn, list(expected), data_type) == expected


def test_ids_and_counts_are_ascii_digits_of_bounded_length(spark):
    invalid_cases = dict.fromkeys(
        ["", "-1", "+1", "1.0", " 1", "1\n", "12a", "²", "٣", None]
    )
    count_cases = {"007": 7, "0": 0, "9" * 9: 10**9 - 1, "1" * 10: None}
    assert_function_results(spark, text.parse_count, count_cases | invalid_cases)
    assert_function_results(
        spark, text.parse_id, {"9" * 18: 10**18 - 1, "1" * 19: None} | invalid_cases
    )


def test_parse_integer_returns_null_on_overflow_or_malformed_input(spark):
    expected = {"12.0": 12, "-1.0": -1, "0" * 30 + "5": 5, "-2147483648": -(2**31)}
    invalid_cases = dict.fromkeys(
        ["2147483648", "12.00", "12.", "1e3", "+1", " 1", "-", ".0"]
    )
    assert_function_results(
        spark, lambda col: text.parse_integer(col, "int"), expected | invalid_cases
    )


def test_listed_date_matches_strptime(spark):
    def parse_with_strptime(value):
        try:
            return datetime.strptime(value.split("\n")[0], "%b %d, %Y %I:%M %p").date()
        except ValueError:
            return None

    combinations = product(
        ["Feb", "dEC", "Sept", "Foo"],
        [" ", " \t\xa0", "\n"],
        ["5", "05", "29", "30", "0", "005"],
        [", 2024 ", ", 2023  ", ",2024 ", ", 24 ", ", 0000 "],
        [
            "9:3 pm",
            "12:59 AM\n(GMT)",
            "0:10 AM",
            "13:00 PM",
            "9:60 AM",
            "9:30AM",
            "9:30 AM \nx",
        ],
    )
    inputs = ["".join(parts) for parts in combinations] + [
        "",
        "Yesterday 11:10 PM",
        "04:58 AM",
    ]
    assert_function_results(
        spark,
        dates.listed_date,
        {value: parse_with_strptime(value) for value in inputs},
    )


def test_iso_date_parsing_is_strict(spark):
    invalid_cases = dict.fromkeys(
        ["2023-02-29", "2024-2-9", "2024-02-09 ", "2024-02-09T00", "2024"]
    )
    assert_function_results(
        spark, dates.iso_date, {"2024-02-29": date(2024, 2, 29)} | invalid_cases
    )


def test_utc_day_truncates_timestamps_to_utc_date(spark):
    end_of_day = {
        "hour": 23,
        "minute": 59,
        "second": 59,
        "microsecond": 999999,
        "tzinfo": UTC,
    }
    timestamps = [
        datetime(2024, 3, 1, **end_of_day),
        datetime(2024, 3, 2, tzinfo=UTC),
        datetime(1969, 12, 31, **end_of_day),
    ]
    assert_function_results(
        spark, dates.utc_day, {ts: ts.date() for ts in timestamps}, "timestamp"
    )


def test_extract_query_param_matches_parse_qs(spark):
    def get_first_id_param(url):
        return parse_qs(url.partition("#")[0].partition("?")[2]).get("id", [None])[0]

    tokens = [
        "?",
        "&",
        "?id=",
        "&id=",
        "&ID=",
        "&xid=",
        "#",
        "=",
        "7",
        "+",
        " ",
        "|",
        "é",
        "\n",
    ]
    tokens += ["%32", "%C3%A9", "%ZZ", "%", "%2B", "%26", "%FF"]
    rng = random.Random(1)
    urls = {
        "/a" + "".join(rng.choices(tokens, k=rng.randint(0, 9))) for _ in range(4000)
    }
    assert_function_results(
        spark,
        lambda col: links.extract_query_param(col, "id"),
        {url: get_first_id_param(url) for url in urls},
    )


def test_file_versionid_requires_exact_file_name_format(spark):
    invalid_names = [
        "07.pdf",
        "7.PDF",
        "7 (1).pdf",
        "7.pdf.crdownload",
        "7.pdf\n",
        "+7.pdf",
        ".pdf",
        "7",
    ]
    expected = {
        "7.pdf": 7,
        "0.htm": 0,
        f"{2**63 - 1}.xlsx": 2**63 - 1,
        f"{2**63}.pdf": None,
    }
    assert_function_results(
        spark, names.file_versionid, expected | dict.fromkeys(invalid_names)
    )


def test_file_title_removes_only_spaces_and_reserved_characters(spark):
    assert_function_results(
        spark,
        names.file_title,
        {'Q&A: "x" <1/2>\\|?*': "Q&Ax12", "a\xa0b\n😀": "a\xa0b\n😀"},
    )


def test_parses_country_lists(spark):
    expected = {
        "{'A': '1', \"Ile d'O\":\"2\",'A': '3'}": ["A", "Ile d'O"],
        "{'A: b, c}': '\"x\": \"y\"', '': ''}": ["A: b, c}", ""],
    }
    malformed = [
        "",
        "{}",
        "{'A': 1}",
        "['A']",
        "{'A': '1'",
        "{'A': '1' 'B': '2'}",
        None,
    ]
    assert_function_results(
        spark, lists.country_entries, expected | dict.fromkeys(malformed)
    )
    assert_function_results(
        spark,
        lists.searched_countries,
        {"{'Missing': '0', 'missing': '1'}": ["missing"]},
    )


def test_parses_broker_lists(spark):
    expected = {
        "('A', 'D''B','A')": ["A", "D'B", "A"],
        "('a'', ''b)', '''')": ["a', 'b)", "'"],
    }
    empty_cases = {"": [""], "('')": [""]}
    assert_function_results(
        spark,
        lists.broker_entries,
        expected | empty_cases | dict.fromkeys(["A", "('A'", "()", None]),
    )


def test_parses_long_lists_without_truncation(spark):
    brokers = [f"Broker {n}" for n in range(20_000)]
    assert_function_results(
        spark, lists.broker_entries, {repr(tuple(brokers)): brokers}
    )


def test_parses_bracketed_lists(spark):
    expected = {
        "[a, b]": ["a", "b"],
        "[]": [""],
        "[a,b]": ["a,b"],
        "][a,  b, ]]": ["a", " b", ""],
    }
    assert_function_results(spark, lists.bracketed_items, expected | {None: None})
