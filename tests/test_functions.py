import ast
import json
import re
import time
from datetime import date, datetime, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, transform

from cinelake.functions import dates, genre_text, json_text, json_values, text
from tests.support import make_df

JSON_TEXT = st.text('a,:"\\[]{} \u00e9', max_size=4)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | JSON_TEXT,
    lambda values: st.lists(values, max_size=3)
    | st.dictionaries(JSON_TEXT, values, max_size=3),
    max_leaves=6,
)
JSON_OBJECTS = st.lists(
    st.dictionaries(JSON_TEXT, JSON_VALUES, max_size=4), min_size=12
)


def apply(spark, function, values, data_type="string"):
    df = make_df(spark, enumerate(values), f"n int, value {data_type}")
    return (
        df.orderBy("n").select(function(col("value"))).toArrow().column(0).to_pylist()
    )


def assert_function_outputs(spark, function, cases: dict, data_type="string"):
    assert dict(zip(cases, apply(spark, function, cases, data_type))) == cases


@given(
    st.lists(
        st.text("<>a/ \n\t\u00a0\u2003\x1f\U0001f3ac$\\", max_size=12), min_size=100
    )
)
def test_strip_html_matches_reference_regex(spark, texts):
    expected = [re.sub(r"<[^>]+>", "", html).strip() or None for html in texts]
    assert apply(spark, text.strip_html, texts) == expected


def test_strip_html_is_not_quadratic_in_unclosed_brackets(spark):
    html = "<" * 500_000
    start = time.monotonic()
    assert apply(spark, text.strip_html, [f"<p>{html}"]) == [html]
    assert time.monotonic() - start < 30


def test_parses_numeric_strings(spark):
    invalid_cases = dict.fromkeys(
        ["", "7,5", "NaN", "Infinity", "7f", "0x1p3", "\u0663", None]
    )
    assert_function_outputs(
        spark,
        text.to_number,
        {"7.5": 7.5, " -.5 ": -0.5, "1e1": 10.0, "8.": 8.0, **invalid_cases},
    )
    assert_function_outputs(
        spark,
        text.to_integer,
        {"45": 45, "+3 ": 3, "45.7": None, "9" * 20: None, **invalid_cases},
    )


def test_exact_date_accepts_only_valid_iso_dates(spark):
    invalid_inputs = [
        "2023-02-29",
        "2017-3-4",
        "2019",
        "0000-01-01",
        "2020-01-01 ",
        "2020-01-01\n",
        "",
        None,
    ]
    valid_cases = {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)}
    assert_function_outputs(
        spark, dates.exact_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_timestamps_are_parsed_and_formatted_in_utc(spark):
    # This wall-clock time falls in a daylight saving gap in the session time zone.
    timestamp = datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc)
    valid_inputs = [
        "2025-03-09T02:30:00+00:00",
        "2025-03-09T04:30:00.000+02:00",
        "2025-03-09 02:30:00",
    ]
    invalid_inputs = ["2025", "now", "2025-13-09T02:30:00Z", "", None]
    assert_function_outputs(
        spark,
        dates.parse_instant,
        dict.fromkeys(valid_inputs, timestamp) | dict.fromkeys(invalid_inputs),
    )
    format_cases = {
        timestamp: valid_inputs[0],
        timestamp.replace(microsecond=7): "2025-03-09T02:30:00.000007+00:00",
    }
    assert_function_outputs(spark, dates.format_instant, format_cases, "timestamp")
    assert_function_outputs(
        spark, dates.utc_day, {timestamp: date(2025, 3, 9)}, "timestamp"
    )


def test_json_type_distinguishes_missing_null_and_typed_values(spark):
    expected_types = {
        "{}": None,
        '{"A": 1}': None,
        '{"a": null}': "null",
        '{"a": "1"}': "string",
        '{"a": 1e400}': "number",
        '{"a": [{}]}': "array",
        '{"a": {"b": []}}': "object",
        '{"a": 1, "a": false}': "boolean",
        '{"a": 1} {"a": 2}': None,
        '{"a": 1}}': None,
    }
    assert_function_outputs(
        spark,
        lambda doc: json_values.json_type(json_values.parse_record(doc)["a"]),
        expected_types,
    )


@given(JSON_OBJECTS)
def test_record_validation_matches_python_on_truncated_and_spliced_json(spark, objects):
    def is_json_object(candidate: str) -> bool:
        try:
            return isinstance(json.loads(candidate), dict)
        except ValueError:
            return False

    valid_docs = list(map(json.dumps, objects))
    texts = [
        a[:n] + b[n:]
        for a, b in zip(valid_docs, valid_docs[1:])
        for n in range(len(a) + 1)
    ]
    texts += [a[:n] for a in valid_docs for n in range(len(a) + 1)]
    texts += [
        a + suffix
        for a in valid_docs
        for suffix in (" ", ",", "]", "}]", ',"x":1', ',"x"]', ',"')
    ]
    texts += [
        prefix + a for a in valid_docs for prefix in (" ", "[", "0,", '0,"value":')
    ]
    expected = {candidate: is_json_object(candidate) for candidate in texts}
    assert_function_outputs(
        spark, lambda doc: json_values.parse_record(doc).isNotNull(), expected
    )


@given(JSON_OBJECTS, st.sampled_from([None, 1]))
def test_json_members_are_extracted_verbatim_regardless_of_nesting(
    spark, objects, indent
):
    nested_value = json.loads("[" * 40 + '1, {"a,": "]"}' + "]" * 40)
    objects += [{**obj, "deep": nested_value, "after": 1} for obj in objects]

    def extract_keyed_members(doc):
        return transform(
            json_text.items(doc), lambda item: array(json_text.extract_key(item), item)
        )

    texts = [json.dumps(obj, indent=indent) for obj in objects]
    for obj, serialized, actual in zip(
        objects, texts, apply(spark, extract_keyed_members, texts)
    ):
        assert [key for key, _ in actual] == list(obj)
        for key, member in actual:
            assert member in serialized and json.loads(f"{{{member}}}") == {
                key: obj[key]
            }


def test_edit_object_preserves_other_fields(spark):
    other_fields = {
        "n": None,
        "big": 2**70,
        "deep": {"_id": [1, None, {"x": "\u00e9\n\U0001f3ac"}]},
        "": 0.1,
    }

    def edit(doc):
        return json_text.edit_object(doc, {"id": lit(5)}, ["_id"])

    [edited] = apply(
        spark, edit, [json.dumps({"_id": "x", "id": "old", **other_fields})]
    )
    assert json.loads(edited) == {"id": 5, **other_fields}


@pytest.mark.parametrize(
    "written, dashboard, report, training",
    [
        (None, [], [], []),
        ("", [""], [""], []),
        (" Drama ,War", ["Drama", "War"], ["Drama", "War"], ["Drama", "War"]),
        (
            "['Drama', ' War']",
            ["['Drama'", "' War']"],
            ["Drama", "War"],
            ["Drama", " War"],
        ),
        ("[28, 12]", ["[28", "12]"], [], ["28", "12"]),
        ("[Drama]", ["[Drama]"], [], []),
        ("['Drama'", ["['Drama'"], ["['Drama'"], ["['Drama'"]),
    ],
)
def test_dashboard_report_and_training_genre_parsers(
    spark, written, dashboard, report, training
):
    parsers = (
        genre_text.dashboard_genres,
        genre_text.report_genres,
        genre_text.training_genres,
    )
    actual = apply(
        spark, lambda value: array(*[parse(value) for parse in parsers]), [written]
    )
    assert actual == [[dashboard, report, training]]


@given(
    st.lists(
        st.lists(st.text("a,'\"\\[] ", max_size=5) | st.integers(), max_size=4),
        min_size=50,
    )
)
def test_bracketed_list_parses_python_list_literals(spark, lists):
    literals = [repr(items) for items in lists]
    expected = [
        [str(item) for item in ast.literal_eval(literal)] for literal in literals
    ]
    assert apply(spark, genre_text.bracketed_list, literals) == expected
