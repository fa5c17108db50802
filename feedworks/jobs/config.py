"""The feeds these jobs run against: source names and spec files.

Spec files are rows of the ``entity_specs`` table keyed by ``spec_path``.
"""

# File sources (CSV files landed under /inbox/<source>/) and the database source.
FILE_SOURCE = "fernhill_files"
ZONED_FILE_SOURCE = "quillmark_files"
DB_SOURCE = "larkspur_db"
# A file source that always delivers all its rows, one file per day and entity.
EXTRACT_SOURCE = "tarnholt_full"

# Entity specs of each source.
CUSTOMERS_SPEC = "/config/fernhill_files/customers.json"
POLICIES_SPEC = "/config/fernhill_files/policies.json"
SALES_SPEC = "/config/fernhill_files/sales_transactions.JSON"
ZONED_CUSTOMERS_SPEC = "/config/quillmark_files/customers.json"
ZONED_SALES_SPEC = "/config/quillmark_files/sales.json"
DB_CUSTOMERS_SPEC = "/config/larkspur_db/customers.json"
DB_SALES_SPEC = "/config/larkspur_db/sales_transactions.json"
MAPPING_SPEC = "/config/shared/sales_mapping.json"
