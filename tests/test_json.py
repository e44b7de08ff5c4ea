"""Tests for JSON that Spark's parser rejects. Edge-case and malformed lines are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fillscope.sources import blocks
from fillscope.sources.archive import DecodedArchive
from fillscope.sources.json_pruning import as_json, prune
from tests.builders import archive_file, block, event, table
from tests.compare import assert_same_rows

DEEP_LIST = "[" * 100_000 + "]" * 100_000
DEEP_OBJECT = '{"px":' * 100_000 + "1" + "}" * 100_000
SHAPE = {"id": None, "items": [{"name": None}]}
SCALARS = st.none() | st.booleans() | st.integers() | st.floats(-1e99, 1e99) | st.text()
VALUES = st.recursive(
    SCALARS, lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner)
)
FRAGMENTS = [
    *'{}[],:"\\ \n0-.e1',
    '"id"',
    '"items"',
    '"id":',
    "null",
    "tru",
    '"\\u00e9"',
    "\x0b",
]
TEMPLATES = ["_", '{"x":_}', '{"x":[_]}', '{"x":{_}}', '{"items":[_]}']


def decode_lines(spark, lines: list[str]) -> DecodedArchive:
    files = [archive_file(str(index), line) for index, line in enumerate(lines)]
    return DecodedArchive(table(spark, "archive_files", files))


@settings(database=None, deadline=None)
@given(VALUES, SCALARS, st.sampled_from([None, 1]))
def test_prune_keeps_only_requested_fields(extra_value, value, indent):
    items = [{"b": extra_value, "name": value}]
    text = json.dumps({"a": extra_value, "id": value, "items": items}, indent=indent)
    assert json.loads(as_json(prune(text, SHAPE))) == {
        "id": value,
        "items": [{"name": value}],
    }


@settings(database=None, deadline=None, max_examples=1_500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=7), st.sampled_from(TEMPLATES))
def test_prune_accepts_same_inputs_as_stdlib_json(fragments, template):
    text = template.replace("_", "".join(fragments))
    try:
        json.loads(text)
    except ValueError:
        with pytest.raises(ValueError):
            prune(text, SHAPE)
    else:
        prune(text, SHAPE)


def test_parses_deeply_nested_json_and_very_long_numbers(spark):
    valid_line = block(event(liquidation={"method": "market"}))
    lines = [
        valid_line.replace(key, f'"unknown": {value}, {key}')
        for key in ('"events"', '"px"', '"method"')
        for value in (DEEP_LIST, DEEP_OBJECT, f'{{"{"k" * 60_000}": {"9" * 9_000}}}')
    ]
    lines.append(valid_line.replace('"px"', f'"cloid": {DEEP_LIST}, "px"'))
    malformed = [
        valid_line.replace('"px"', f'"x": {DEEP_LIST[:-1]}{end}, "px"')
        for end in ("", "}", "]]")
    ]
    archive = decode_lines(spark, lines + malformed)
    assert_same_rows(
        archive.fills().selectExpr("px", "liquidation.method", "length(cloid)"),
        [("100", "market", None)] * 9 + [("100", "market", len(DEEP_LIST))],
    )
    errors_df = archive.report().select("problem").dropna()
    assert_same_rows(errors_df, [("line 1: not a JSON object",)] * 3)


def test_fallback_parser_matches_spark_parser(spark):
    edge_case_fill = {
        "px": 1.5,
        "time": "noon",
        "tid": 2**63,
        "oid": [],
        "crossed": 1,
        "coin": "😀",
    }
    lines = [
        block(event(), ["bob", edge_case_fill], ["cy", {"liquidation": []}]),
        block(),
        '{"y": 1}',
    ]
    lines += [
        f'{{"events": {events}}}' for events in ("null", "{}", "[null]", "[[]]", '"[]"')
    ]
    lines += [
        block(invalid_event)
        for invalid_event in (["a"], ["a", {}, 1], [1, {}], ["a", "{}"], [[], []])
    ]
    native = decode_lines(spark, lines)
    fallback = decode_lines(
        spark, [line.replace("{", '{"x": 1, "x": 2, ', 1) for line in lines]
    )
    assert_same_rows(
        fallback.report().drop("size_bytes"), native.report().drop("size_bytes")
    )
    assert_same_rows(fallback.blocks(), native.blocks())


def test_only_rejected_lines_use_python_fallback(spark, monkeypatch):
    def fake_prune(text: str, shape: dict) -> dict:
        assert text.count('"x"') == 2
        return {}

    monkeypatch.setattr(blocks, "prune", fake_prune)
    native = decode_lines(spark, [block(event()), '{"events": ['])
    assert (
        "ExistingRDD"
        not in native.report()._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        decode_lines(spark, [block(event()), '{"x": 1, "x": 2}']).blocks().count() == 2
    )
