"""Spec scans and control-table operators over small made-up tables."""

from feedworks.operators import specs as specs_module
from feedworks.operators import control
from feedworks.operators.specs import load_specs, scan_entity_specs, spec_column_map, validate_entity_specs

# Spec files made up for these tests, malformed ones on purpose.
SPECS = [
    ("/c/s/a.json", '{"entity_name": "a", "column_mappings": {"z": "p", "y": "q"}, "primary_keys": ["p"], '
                    '"default_values": {"q": "USD", "p": 1}, "data_types": {"p": "STRING"}, '
                    '"semantic_types": {"q": "Phone"}}'),
    ("/c/s/B.JSON", '{"column_mappings": {"x": "x"}}'),
    ("/c/s/notes.txt", "not a spec"),
    ("/c/s/bad.json", '{"entity_name": "a",}'),
    ("/c/s/empty.json", ""),
    ("/c/s/sub/deep.json", '{"entity_name": "d", "column_mappings": {}}'),
]


def specs(spark):
    return spark.createDataFrame(SPECS, "spec_path string, body string")


def test_scan_keeps_json_files_in_any_case(spark):
    out = {r["spec_path"]: r for r in scan_entity_specs(specs(spark)).collect()}
    assert "/c/s/notes.txt" not in out
    assert out["/c/s/a.json"]["mapping_sources"] == ["z", "y"]
    assert out["/c/s/a.json"]["mapping_targets"] == ["p", "q"]
    assert out["/c/s/B.JSON"]["parsed"] and out["/c/s/B.JSON"]["entity_name"] is None
    assert not out["/c/s/bad.json"]["parsed"] and not out["/c/s/empty.json"]["parsed"]


def test_validate_reports_all_missing_sections(spark):
    out = {r["spec_path"]: r for r in validate_entity_specs(specs(spark)).collect()}
    assert out["/c/s/a.json"]["status"] == "COMPLETE" and out["/c/s/a.json"]["usable"]
    assert out["/c/s/B.JSON"]["missing"] == ["entity_name", "data_types", "default_values", "primary_keys",
                                             "semantic_types"]
    assert out["/c/s/bad.json"]["status"] == "MALFORMED" and out["/c/s/bad.json"]["missing"] is None


def test_column_map(spark):
    rows = {(r["spec_path"], r["position"]): r for r in spec_column_map(specs(spark)).collect()}
    a1, a2 = rows[("/c/s/a.json", 1)], rows[("/c/s/a.json", 2)]
    assert (a1["data_type"], a1["default_value"], a1["is_key"]) == ("string", "1", True)
    assert (a2["semantic_tag"], a2["default_value"], a2["is_key"]) == ("phone", '"USD"', False)


def test_folder_paths_take_only_json_files_directly_inside(spark):
    got = [p for p, _ in load_specs(specs(spark), ["/c/s/"])]
    assert got == ["/c/s/B.JSON", "/c/s/a.json", "/c/s/bad.json", "/c/s/empty.json"]


# Control rows made up for these tests: padded names, versions, inactive and blank rows.
CONTROL = [
    ("s", "e", "csv", "/in/s/", None, "full", None, None, "/c/e.json", None, "daily", True, "v2", 0.9, None),
    ("s", " e ", "csv", "/in/s/", None, "full", None, None, "/c/e10.json", None, "daily", True, "v10", 0.9, None),
    ("s", "e", "csv", "/in/s/", None, "full", None, None, "/c/old.json", None, "daily", False, "v99", 0.9, None),
    ("s", "", "csv", "/in/s/", None, "full", None, None, "/c/", None, "daily", True, "v1", 0.9, None),
    ("S", "e", " CSV ", " /in/S/ ", None, "full", None, None, None, None, "daily", True, "v1", 0.9, None),
    ("t", "f", "api", "http://x", None, "full", None, None, "/c/f.json", None, "daily", None, "v1", 0.9, None),
    ("u", "g", "parquet", "  ", None, "full", None, None, "/c/g.json", None, "daily", True, "vx", 0.9, None),
]


def ctl(spark):
    return spark.createDataFrame(CONTROL, control.CONTROL_SCHEMA)


def test_by_entity_takes_highest_numeric_version(spark):
    out = {(r["source_name"], r["entity_name"]): r["config_version"] for r in control.by_entity(ctl(spark)).collect()}
    assert out == {("s", "e"): "v10", ("S", "e"): "v1", ("u", "g"): "vx"}


def test_first_row_outcomes(spark):
    out = {r["source_name"]: r["outcome"] for r in control.first_row(ctl(spark)).collect()}
    assert out == {"s": "OK", "S": "NO_MAPPING_PATH", "t": "NO_ACTIVE_ROW", "u": "OK"}


def test_key_audit_counts_trimmed_duplicates(spark):
    out = {(r["source_name"], r["entity_name"]): r["row_count"] for r in control.duplicate_control_keys(ctl(spark)).collect()}
    assert out == {("s", "e"): 2}


def test_readers(spark):
    out = [(r["reader"], r["path"], r["outcome"]) for r in control.resolve_readers(ctl(spark)).collect()]
    assert out[4] == ("csv", "/in/S/", "OK")
    assert out[5] == (None, None, "UNSUPPORTED_TYPE")
    assert out[6] == (None, None, "BLANK_PATH")


def test_source_rows_rejects_blank_and_unknown(spark):
    import pytest

    with pytest.raises(ValueError):
        control.source_rows(ctl(spark), "  ")
    with pytest.raises(control.ConfigNotFoundError):
        control.source_rows(ctl(spark), "t")


def test_first_config_raises_without_a_usable_row(spark):
    import pytest

    assert control.first_config(ctl(spark), "s")["entity_name"] == "e"
    with pytest.raises(ValueError):
        control.first_config(ctl(spark), "S")
    with pytest.raises(ValueError):
        control.first_config(ctl(spark), "t")


def test_text_after_a_spec_object_is_malformed(spark):
    body = '{"entity_name": "x", "column_mappings": {"a": "b"}}'
    bodies = [body, body + " \n", body + " junk", body + "}", body + "]", body + body, body + "," + body]
    frame = spark.createDataFrame([(f"{i}.json", b) for i, b in enumerate(bodies)], "spec_path string, body string")
    parsed = {r.spec_path: r.parsed for r in specs_module.scan_entity_specs(frame).collect()}
    assert [parsed[f"{i}.json"] for i in range(len(bodies))] == [True, True, False, False, False, False, False]
