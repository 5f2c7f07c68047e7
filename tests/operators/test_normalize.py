import json

import pytest

from tests.support import collect_sorted_rows, rows_scanned
from tripmill.operators import normalize as module
from tripmill.sources.datasets import create_literal_df


@pytest.fixture
def normalize(spark):
    def normalize_payloads(*payloads):
        documents_df = create_literal_df(
            spark, enumerate(payloads), "id bigint, text string"
        )
        return module.normalize(documents_df, "id", "text", "t")

    return normalize_payloads


def test_child_rows_have_parent_id_and_list_index(normalize):
    document = {"k": {"a": {"b": [{"c": [5, 6]}, None, {"c": [7]}]}}}
    tables = normalize(json.dumps(document))
    parent_df = tables["t__a__b"].selectExpr(
        "_row_id AS _parent_id", "_list_idx AS outer_idx"
    )
    child_df = tables["t__a__b__c"].join(parent_df, "_parent_id")
    assert collect_sorted_rows(child_df, "outer_idx", "_list_idx", "value") == [
        (0, 0, 5),
        (0, 1, 6),
        (2, 0, 7),
    ]
    assert (
        collect_sorted_rows(tables["t__a__b"], "_parent_id")
        == collect_sorted_rows(tables["t"], "_row_id") * 3
    )


def test_conflicting_types_are_preserved_in_variant_columns(normalize):
    document = {
        "a": {"n": 1},
        "b": {"n": 2.5},
        "c": {"n": "1"},
        "d": {"n": False},
        "e": 7,
    }
    root_df = normalize(json.dumps(document))["t"]
    assert collect_sorted_rows(root_df, "_key", "n", "n__v_text", "n__v_boolean") == [
        ("a", 1.0, None, None),
        ("b", 2.5, None, None),
        ("c", None, "1", None),
        ("d", None, None, False),
    ]


def test_colliding_field_names_map_to_distinct_columns(normalize):
    record = {
        "a__b": 1,
        "a": {"b": 2},
        "X": 3,
        "x": 4,
        "_row_id": 5,
        "": 6,
        "odd.`name:": 7,
    }
    tables = normalize(json.dumps({"k": record}))
    assert sorted(tables["t"].first()[len(module.LINK_COLUMNS) :]) == [*range(1, 8)]
    assert collect_sorted_rows(
        tables.columns.filter("column_name = 'a__b'"), "value_count"
    ) == [(2,)]


def test_duplicate_json_keys_keep_last_value(normalize):
    tables = normalize(
        '{"k": {"old": 1}, "k": {"a": [1], "a": "\\ud83d"}}', "[NaN]", "{", None
    )
    assert collect_sorted_rows(tables.columns) == [("t", "a", "text", 1, 1)]


def test_handles_deeply_nested_documents(normalize):
    def nest(inner_json):
        return '{"k":' + '{"a":' * 20_000 + inner_json + "}" * 20_001

    malformed_payloads = [
        nest("[NaN, []]"),
        nest("[1}"),
        nest("1")[:-1],
        nest("1") + "}",
        nest('"'),
    ]
    tables = normalize(nest('[[1, "]\\"{"]]'), *malformed_payloads)
    table_name = "t" + "__a" * 20_000 + "__value"
    assert collect_sorted_rows(tables.columns) == [
        (table_name, "value", dtype, 1, 2) for dtype in ("number", "text")
    ]


def test_handles_documents_with_many_fields(normalize):
    tables = normalize(json.dumps({"k": dict.fromkeys(map(str, range(10_001)), 1)}))
    assert tables.columns.count() == len(tables.rows.first().cells) == 10_001


def test_table_scans_only_its_own_rows(normalize):
    tables = normalize(json.dumps({"k": {"few": [1, 2], "many": [0] * 500}}))
    assert sorted(tables) == ["t", "t__few", "t__many"] and "t__none" not in tables
    assert rows_scanned(tables["t__few"]) == 2
