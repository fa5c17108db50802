"""The object-style entry points over made-up control rows and spec files."""

import json

import pytest

from feedworks.api import ConfigLoader, ConfigNotFoundError, Ingestion, Standardizer
from feedworks.operators import control


def test_loader_ingestion_and_standardizer(spark, tmp_path):
    # A landed file, control row and spec made up for this test.
    feed = tmp_path / "feed"
    feed.mkdir()
    (feed / "a.csv").write_text("cust_id,amt,when\n C-1 ,$5,2024-02-03 10:00:00\nc-1,$7,2024-02-04\n",
                                encoding="utf-8")
    rows = [("src", "sales", "csv", str(feed), "bronze_api.src", "full", None, None, None, None, "daily", True, "v1",
             0.9, None)]
    spark.sql("CREATE DATABASE IF NOT EXISTS config_api")
    table = "config_api.control_table"
    control.register_control_rows(spark.createDataFrame(rows, control.CONTROL_SCHEMA), table)
    configs = ConfigLoader(spark, table).load_config("src")
    assert list(configs) == ["sales"]
    with pytest.raises(ConfigNotFoundError):
        ConfigLoader(spark, table).load_config("nope")
    ingestion = Ingestion(spark)
    df = ingestion.read(configs["sales"])
    assert ingestion.write(df, configs["sales"]) == 2
    spec = tmp_path / "sales.json"
    spec.write_text(json.dumps({
        "entity_name": "sales", "column_mappings": {"cust_id": "customer_id", "amt": "amount", "when": "at"},
        "data_types": {"customer_id": "string", "amount": "double", "at": "timestamp"},
        "primary_keys": ["customer_id"], "semantic_types": {"amount": "currency", "at": "date"}}))
    out = Standardizer(spark).transform(spark.table("bronze_api.src"), {
        "mapping_config_path": str(spec), "add_derived_columns": True}).collect()
    assert len(out) == 1
    assert (out[0]["customer_id"], out[0]["amount"], out[0]["record_month"]) == ("c-1", 5.0, 2)
