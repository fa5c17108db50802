"""Each job with reference SQL returns exactly the rows that SQL states."""

import pytest

from feedworks.jobs import  loads, standardization
from feedworks.jobs.reference_sql import REFERENCE_SQL, VALUES_SQL
from tests.compare import diff, duck, rows_of_spark, rows_of_sql
from tests.conftest import data_dir


VALUE_JOBS = {
    "standardize_customers": standardization.standardize_customers,
    "standardize_db_customers": standardization.standardize_db_customers,
    "standardize_policies": standardization.standardize_policies,
    "standardize_sales_transactions": standardization.standardize_sales_transactions,
    "standardize_zoned_sales": standardization.standardize_zoned_sales,
    "standardize_db_sales": standardization.standardize_db_sales,
    "gated_sales_load": loads.gated_sales_load,
    "write_silver_by_period": loads.write_silver_by_period,
    "reload_source_replace": loads.reload_source_replace,
}


LINEAGE = ("ingestion_timestamp", "run_id")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(VALUE_JOBS))
def test_job_values_match_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    out = VALUE_JOBS[name](spark, folder)
    assert out.select(*LINEAGE).distinct().count() <= (2 if name == "reload_source_replace" else 1)
    columns = [c for c in out.columns if c not in LINEAGE]
    got = rows_of_spark(out, columns)
    want = rows_of_sql(duck(folder), VALUES_SQL[name], columns)
    assert got == want, diff(got, want)


def test_reference_sql_does_not_depend_on_the_session_zone():
    import datetime as dt

    folder = data_dir("sf0.001")

    def rows(con, sql):
        def norm(v):
            if isinstance(v, dt.datetime) and v.tzinfo:
                return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            return tuple(norm(x) for x in v) if isinstance(v, list) else v
        return sorted((tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()), key=str)

    utc, pacific = duck(folder), duck(folder)
    pacific.sql("SET TimeZone = 'America/Los_Angeles'")
    for name, sql in REFERENCE_SQL.items():
        assert rows(utc, sql) == rows(pacific, sql), name
