"""The command line lists every job and runs one over a data folder."""

from feedworks.__main__ import main
from tests.conftest import data_dir


def test_an_environment_has_tables_of_its_own(spark):
    folder = data_dir("sf0.001")
    assert main(["run", "standardize_db_customers", "--data-dir", folder, "--environment", "uat"]) == 0
    assert spark.table("uat_catalog_silver.customers").count() > 0 and not spark.catalog.tableExists("dev_catalog_silver.customers")
