"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a query over the given tables, registered as views under
their table names; it is an independent statement of the job's result that
the tests compare with the Spark job.  The fragments below spell out the
normalizers in plain SQL.  Regular expressions follow RE2, where ``\\s``
lacks the vertical tab, so white space is written out.
"""

WS = r"[ \t\n\x0B\f\r]"


def clean(x: str) -> str:
    return f"regexp_replace(lower(trim({x}, ' ')), '[^a-z0-9_ \\t\\n\\x0B\\f\\r@.\\-]', '', 'g')"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _currency(x: str) -> str:
    t = _strip(f"replace(replace({x}, '$', ''), ',', '')")
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST({t} AS DOUBLE) END")


def _flag(x: str) -> str:
    t = f"lower(trim(CAST({x} AS VARCHAR), ' '))"
    return (f"CASE WHEN {t} IN ('true', 't', 'yes', 'y', '1') THEN true "
            f"WHEN {t} IN ('false', 'f', 'no', 'n', '0') THEN false END")


_TS_GROUPS = ("^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T]([0-9]{1,2}):([0-9]{1,2})"
              "(?::([0-9]{1,2})(?:\\.([0-9]{1,6}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?)?)?$")


def _ts_parts(x: str) -> str:
    """Struct of the timestamp text's parts (empty strings when absent)."""
    return (f"regexp_extract({_strip(x)}, '{_TS_GROUPS}', "
            "['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z'])")


def _wall(p: str) -> str:
    """Naive wall time from parts, NULL when the text or the date is invalid."""
    y = f"CAST(NULLIF({p}.y, '') AS INTEGER)"
    mo = f"COALESCE(CAST(NULLIF({p}.mo, '') AS INTEGER), 1)"
    d = f"COALESCE(CAST(NULLIF({p}.d, '') AS INTEGER), 1)"
    h = f"COALESCE(CAST(NULLIF({p}.h, '') AS INTEGER), 0)"
    mi = f"COALESCE(CAST(NULLIF({p}.mi, '') AS INTEGER), 0)"
    s = f"COALESCE(CAST(NULLIF({p}.s, '') AS INTEGER), 0)"
    us = f"COALESCE(CAST(rpad(NULLIF({p}.f, ''), 6, '0') AS INTEGER), 0)"
    ok = f"({mo} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND 31 AND {h} < 24 AND {mi} < 60 AND {s} < 60)"
    base = f"try(make_timestamp({y}, {mo}, {d}, {h}, {mi}, {s}) + to_microseconds({us}))"
    return (f"CASE WHEN {p}.y <> '' AND {ok} AND day(try(make_date({y}, {mo}, {d}))) = {d} "
            f"THEN {base} END")


def _offset_minutes(p: str) -> str:
    return (f"CASE WHEN {p}.z IN ('', 'Z') THEN 0 ELSE "
            f"(CASE WHEN left({p}.z, 1) = '-' THEN -1 ELSE 1 END) * "
            f"(CAST(substr({p}.z, 2, 2) AS INTEGER) * 60 + CAST(substr({p}.z, 5, 2) AS INTEGER)) END")


def _parse_ts(p: str) -> str:
    """UTC instant (naive) of parsed timestamp parts."""
    return f"({_wall(p)} - to_minutes({_offset_minutes(p)}))"


def _utc_tz(naive: str) -> str:
    return f"timezone('UTC', {naive})"


def _zone_wall_to_utc(w: str, zone: str) -> str:
    """Naive UTC instant of a wall time in ``zone``: the offset in force
    before a change wins in both the spring gap and the autumn overlap."""
    def off(at: str) -> str:
        return f"(timezone('{zone}', timezone('UTC', ({at}))) - ({at}))"
    before = f"({w} - {off(f'{w} - INTERVAL 1 DAY')})"
    after = f"({w} - {off(f'{w} + INTERVAL 1 DAY')})"

    def valid(c: str) -> str:
        return f"(timezone('{zone}', timezone('UTC', {c})) = {w})"
    return f"CASE WHEN {valid(before)} OR NOT {valid(after)} THEN {before} ELSE {after} END"


def _distinct(*cols: tuple[str, str]) -> str:
    parts = " UNION ".join(f"SELECT {c} AS raw FROM {t}" for t, c in cols)
    return f"SELECT DISTINCT raw FROM ({parts}) WHERE raw IS NOT NULL"


CLEAN_TEXT_VALUES_SQL = f"""
SELECT raw, {clean('raw')} AS cleaned
FROM ({_distinct(('vendor_feed', 'cust_name'))})
"""

NORMALIZE_PHONES_SQL = f"""
SELECT raw, regexp_replace(raw, '[^0-9]', '', 'g') AS digits
FROM ({_distinct(('vendor_feed', 'phone'), ('db_extract', 'phone'))})
"""

NORMALIZE_POSTALS_SQL = f"""
SELECT raw, regexp_replace(upper(raw), '{WS}+', '', 'g') AS normalized
FROM ({_distinct(('vendor_feed', 'postal'), ('db_extract', 'postal'))})
"""

PARSE_FLAGS_SQL = f"""
SELECT raw, {_flag('raw')} AS flag
FROM ({_distinct(('vendor_feed', 'is_active'))})
"""

PARSE_CURRENCY_SQL = f"""
SELECT raw, {_currency('raw')} AS amount
FROM ({_distinct(('vendor_feed', 'sales_amt'))})
"""

CAST_DECLARED_TYPES_SQL = f"""
SELECT raw,
       CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(t AS DOUBLE) END AS as_double,
       CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END AS as_int
FROM (SELECT raw, {_strip('raw')} AS t FROM ({_distinct(('vendor_feed', 'sales_amt'))}))
"""

PARSE_TIMESTAMPS_SQL = f"""
SELECT raw, {_utc_tz(_parse_ts('p'))} AS ts
FROM (SELECT raw, {_ts_parts('raw')} AS p
      FROM ({_distinct(('vendor_feed', 'transaction_date'), ('vendor_feed', 'start_date'))}))
"""

CONVERT_TO_UTC_SQL = f"""
SELECT raw,
       {_utc_tz(f"CASE WHEN p.z <> '' THEN {_parse_ts('p')} ELSE {_zone_wall_to_utc(_wall('p'), 'America/New_York')} END")} AS utc
FROM (SELECT raw, {_ts_parts('raw')} AS p
      FROM (SELECT DISTINCT transaction_date AS raw FROM vendor_feed
            WHERE transaction_date IS NOT NULL AND starts_with(feed_file, '/inbox/quillmark_files/')))
"""

FILL_DEFAULTS_SQL = f"""
SELECT raw, {_currency("COALESCE(raw, '0')")} AS sales_amount
FROM (SELECT DISTINCT sales_amt AS raw FROM vendor_feed)
"""

DERIVE_PERIODS_SQL = """
SELECT row_id,
       CAST(year(timezone('UTC', transaction_date)) AS INTEGER) AS record_year,
       CAST(month(timezone('UTC', transaction_date)) AS INTEGER) AS record_month
FROM db_extract
"""

_FEED_COLS = ("feed_file", "line_no", "cust_id", "cust_name", "phone", "postal", "policy_id", "product_id",
              "start_date", "prod_id", "sub_category", "sales_amt", "transaction_date", "is_active")

DEDUP_BY_KEYS_SQL = f"""
SELECT {', '.join(_FEED_COLS)} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY cust_id, policy_id
    ORDER BY {', '.join(f'{c} ASC NULLS LAST' for c in _FEED_COLS if c not in ('cust_id', 'policy_id'))}) AS rn
  FROM vendor_feed) WHERE rn = 1
"""

_DATE_TEXT = "^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?$"


def _date_of_text(x: str) -> str:
    t = _strip(x)
    y = f"CAST(substr({t}, 1, 4) AS INTEGER)"
    mo = f"COALESCE(CAST(NULLIF(regexp_extract({t}, '^[0-9]{{4}}-([0-9]{{1,2}})', 1), '') AS INTEGER), 1)"
    d = f"COALESCE(CAST(NULLIF(regexp_extract({t}, '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1), '') AS INTEGER), 1)"
    return (f"CASE WHEN regexp_matches({t}, '{_DATE_TEXT}', 's') AND {mo} BETWEEN 1 AND 12 "
            f"AND day(try(make_date({y}, {mo}, {d}))) = {d} THEN make_date({y}, {mo}, {d}) END")


STANDARDIZE_WITH_MAPPING_SPEC_SQL = f"""
WITH rows AS (
  SELECT {clean('prod_id')} AS product_id,
         {clean('sub_category')} AS subcategory,
         {_currency("COALESCE(sales_amt, '0')")} AS sales_amount,
         {_date_of_text('transaction_date')} AS date
  FROM vendor_feed)
SELECT product_id, subcategory, sales_amount, date FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, date
    ORDER BY subcategory ASC NULLS LAST, sales_amount ASC NULLS LAST) AS rn FROM rows) WHERE rn = 1
"""

_CONTROL_COLS = ("source_name", "entity_name", "source_type", "source_path", "target_table", "load_type",
                 "watermark_column", "last_processed_value", "mapping_config_path", "transformation_module",
                 "schedule_type", "active_flag", "config_version", "data_quality_threshold", "source_timezone")

CONTROL_ACTIVE_ROWS_SQL = f"""
SELECT {', '.join(_CONTROL_COLS)} FROM control_entries
WHERE source_name = 'fernhill_files' AND active_flag
"""

CONTROL_OVERRIDE_SQL = f"""
SELECT {', '.join(
    "CASE WHEN source_name = 'fernhill_files' THEN '/mnt/landing/fernhill_files/' ELSE source_path END AS source_path"
    if c == 'source_path' else
    "CASE WHEN source_name = 'quillmark_files' AND entity_name = 'customers' "
    "THEN '/config/quillmark_files/customers_v2.json' "
    "WHEN source_name = 'quillmark_files' AND entity_name = 'sales_transactions' "
    "THEN '/config/quillmark_files/sales_v2.json' ELSE mapping_config_path END AS mapping_config_path"
    if c == 'mapping_config_path' else c
    for c in _CONTROL_COLS)}
FROM control_entries
"""

CONTROL_BY_ENTITY_SQL = f"""
SELECT {', '.join(_CONTROL_COLS)} FROM (
  SELECT * REPLACE (trim(entity_name, ' ') AS entity_name),
         row_number() OVER (
           PARTITION BY source_name, trim(entity_name, ' ')
           ORDER BY TRY_CAST(NULLIF(regexp_extract(config_version, '^v([0-9]+)', 1), '') AS HUGEINT) DESC NULLS LAST,
                    {', '.join(f'{c} ASC NULLS LAST' for c in _CONTROL_COLS if c not in ('source_name', 'entity_name'))}
         ) AS rn
  FROM control_entries
  WHERE active_flag AND source_name IS NOT NULL AND trim(entity_name, ' ') <> '')
WHERE rn = 1
"""

CONTROL_FIRST_ROW_SQL = f"""
WITH kept AS ({CONTROL_BY_ENTITY_SQL}),
first AS (SELECT source_name, entity_name, mapping_config_path FROM (
  SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY entity_name) AS rn FROM kept) WHERE rn = 1),
sources AS (SELECT DISTINCT source_name FROM control_entries WHERE source_name IS NOT NULL)
SELECT s.source_name, f.entity_name, f.mapping_config_path,
       CASE WHEN f.entity_name IS NULL THEN 'NO_ACTIVE_ROW'
            WHEN f.mapping_config_path IS NULL OR trim(f.mapping_config_path, ' ') = '' THEN 'NO_MAPPING_PATH'
            ELSE 'OK' END AS outcome
FROM sources s LEFT JOIN first f ON s.source_name = f.source_name
"""

CONTROL_KEY_AUDIT_SQL = """
SELECT source_name, COALESCE(trim(entity_name, ' '), '') AS entity_name, count(*) AS row_count
FROM control_entries WHERE active_flag
GROUP BY ALL HAVING count(*) > 1
"""

RESOLVE_SOURCE_READER_SQL = """
SELECT source_name, entity_name,
       CASE WHEN outcome = 'OK' THEN CASE typ WHEN 'csv' THEN 'csv' WHEN 'parquet' THEN 'parquet' ELSE 'jdbc' END END AS reader,
       CASE WHEN outcome = 'OK' THEN path END AS path,
       outcome
FROM (SELECT source_name, entity_name, typ, path,
             CASE WHEN path IS NULL OR path = '' THEN 'BLANK_PATH'
                  WHEN typ IS NULL OR typ NOT IN ('csv', 'parquet', 'db') THEN 'UNSUPPORTED_TYPE'
                  ELSE 'OK' END AS outcome
      FROM (SELECT source_name, entity_name, lower(trim(source_type, ' ')) AS typ,
                   trim(source_path, ' ') AS path FROM control_entries))
"""

KEY_COLLISION_REPORT_SQL = f"""
SELECT cleaned_key, count(DISTINCT cust_id) AS raw_variants, count(*) AS rows
FROM (SELECT cust_id, {clean('cust_id')} AS cleaned_key FROM vendor_feed
      WHERE starts_with(feed_file, '/inbox/fernhill_files/'))
WHERE cleaned_key IS NOT NULL
GROUP BY cleaned_key HAVING count(DISTINCT cust_id) > 1
"""

REDELIVERED_FILE_REPORT_SQL = """
SELECT feed_file, count(*) AS line_count, sum(copies) AS row_count, max(copies) AS max_copies
FROM (SELECT feed_file, line_no, count(*) AS copies FROM vendor_feed GROUP BY feed_file, line_no)
GROUP BY feed_file HAVING max(copies) > 1
"""

_FEED_VALUE_COLS = _FEED_COLS[2:]

FEED_COLUMN_PROFILE_SQL = f"""
WITH feed AS (SELECT regexp_extract(feed_file, '^/inbox/([^/]+)/', 1) AS source_name,
                     {', '.join(_FEED_VALUE_COLS)} FROM vendor_feed),
long AS ({' UNION ALL '.join(f"SELECT source_name, '{c}' AS column_name, {c} AS value FROM feed" for c in _FEED_VALUE_COLS)})
SELECT source_name, column_name, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS null_count,
       count(*) FILTER (WHERE value IS NOT NULL AND {_strip('value')} = '') AS blank_count,
       count(DISTINCT value) AS distinct_count
FROM long
GROUP BY source_name, column_name
"""

LATEST_RUN_STATUS_SQL = """
SELECT source_name, run_kind, config_file, run_id, status, record_count, started_at, finished_at FROM (
  SELECT *, row_number() OVER (PARTITION BY source_name, run_kind, config_file
                               ORDER BY started_at DESC, run_id DESC) AS rn FROM run_log) WHERE rn = 1
"""

_MARK = _utc_tz(_parse_ts(_ts_parts("mark_value")))

LATE_ARRIVAL_REPORT_SQL = f"""
WITH runs AS (SELECT run_id, {_MARK} AS mark, started_at FROM run_log
              WHERE source_name = 'larkspur_db' AND run_kind = 'ingest' AND status = 'SUCCESS'
                AND mark_value IS NOT NULL)
SELECT r.run_id, r.mark, r.started_at,
       (SELECT count(*) FROM db_extract d WHERE d.updated_at <= r.mark AND d.committed_at > r.started_at) AS missed_rows
FROM runs r
"""

RESUME_POSITION_SQL = f"""
WITH sources AS (
  SELECT source_name, max({_utc_tz(_parse_ts(_ts_parts('last_processed_value')))}) AS control_mark
  FROM control_entries WHERE active_flag AND source_name IS NOT NULL
  GROUP BY source_name HAVING bool_or(load_type = 'incremental')),
runs AS (SELECT source_name, run_id, {_MARK} AS mark, finished_at FROM run_log
         WHERE run_kind = 'ingest' AND status = 'SUCCESS' AND finished_at IS NOT NULL AND mark_value IS NOT NULL),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_name
         ORDER BY finished_at DESC, mark DESC NULLS LAST) AS rn FROM runs) WHERE rn = 1)
SELECT s.source_name, l.run_id, CASE WHEN l.source_name IS NOT NULL THEN l.mark ELSE s.control_mark END AS mark
FROM sources s LEFT JOIN last l ON s.source_name = l.source_name
"""


def _phone(x: str) -> str:
    return f"regexp_replace({x}, '[^0-9]', '', 'g')"


def _postal(x: str) -> str:
    return f"regexp_replace(upper({x}), '{WS}+', '', 'g')"


def _first_per_key(rows: str, keys: str, order: str, cols: str) -> str:
    return (f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY "
            f"{', '.join(f'{c} ASC NULLS LAST' for c in order.split(', '))}) AS rn FROM ({rows})) WHERE rn = 1")


_FILE_ROWS = "FROM vendor_feed WHERE starts_with(feed_file, '/inbox/fernhill_files/')"
_ZONED_ROWS = "FROM vendor_feed WHERE starts_with(feed_file, '/inbox/quillmark_files/')"

CUSTOMER_ROWS_SQL = f"""
SELECT {clean('cust_id')} AS customer_id, {clean('cust_name')} AS customer_name,
       {_phone(clean('phone'))} AS phone_number, {_postal(clean('postal'))} AS postal_code,
       {_flag('is_active')} AS is_active
{_FILE_ROWS}
"""
_CUSTOMER_COLS = "customer_id, customer_name, phone_number, postal_code, is_active"

STANDARDIZE_CUSTOMERS_VALUES_SQL = _first_per_key(
    CUSTOMER_ROWS_SQL, "customer_id", "customer_name, phone_number, postal_code, is_active", _CUSTOMER_COLS)

DB_CUSTOMER_ROWS_SQL = f"""
SELECT {clean('cust_id')} AS customer_id, {clean('cust_name')} AS customer_name,
       {_phone(clean('phone'))} AS phone_number, {_postal(clean('postal'))} AS postal_code,
       {_flag('is_active')} AS is_active, updated_at, row_id
FROM db_extract
"""

STANDARDIZE_DB_CUSTOMERS_VALUES_SQL = _first_per_key(
    DB_CUSTOMER_ROWS_SQL, "customer_id", "customer_name, phone_number, postal_code, is_active", _CUSTOMER_COLS)

UPSERT_DB_CUSTOMERS_SQL = f"""
SELECT {_CUSTOMER_COLS}, updated_at, row_id FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, row_id DESC) AS rn
  FROM ({DB_CUSTOMER_ROWS_SQL})) WHERE rn = 1
"""

STANDARDIZE_POLICIES_VALUES_SQL = _first_per_key(f"""
SELECT {clean('policy_id')} AS policy_id, {clean('cust_id')} AS customer_id, {clean('product_id')} AS product_id,
       CAST({_parse_ts(_ts_parts('start_date'))} AS DATE) AS policy_start_date
{_FILE_ROWS}""", "policy_id", "customer_id, product_id, policy_start_date",
    "policy_id, customer_id, product_id, policy_start_date")

_SALES_COLS = ("product_id, product_category, sales_amount, transaction_date, transaction_id, customer_id, "
               "currency, quantity")


def _sales_rows(where: str, ts: str) -> str:
    return f"""
SELECT {clean('prod_id')} AS product_id, sub_category AS product_category,
       {_currency('sales_amt')} AS sales_amount, {ts} AS transaction_date,
       CAST(NULL AS VARCHAR) AS transaction_id, CAST(NULL AS VARCHAR) AS customer_id,
       'usd' AS currency, 1 AS quantity
{where}"""


SALES_ROWS_SQL = _sales_rows(_FILE_ROWS, _utc_tz(_parse_ts(_ts_parts("transaction_date"))))
STANDARDIZE_SALES_TRANSACTIONS_VALUES_SQL = _first_per_key(
    SALES_ROWS_SQL, "product_id, transaction_date", "product_category, sales_amount", _SALES_COLS)

_ZONED_CASE = (f"CASE WHEN p.z <> '' THEN {_parse_ts('p')} ELSE "
               f"{_zone_wall_to_utc(_wall('p'), 'America/New_York')} END")
_ZONED_TS = f"(SELECT {_utc_tz(_ZONED_CASE)} FROM (SELECT {_ts_parts('transaction_date')} AS p))"
STANDARDIZE_ZONED_SALES_VALUES_SQL = _first_per_key(
    _sales_rows(_ZONED_ROWS, _ZONED_TS), "product_id, transaction_date", "product_category, sales_amount", _SALES_COLS)

STANDARDIZE_DB_SALES_VALUES_SQL = _first_per_key(f"""
SELECT {clean('prod_id')} AS product_id, sub_category AS product_category,
       CAST(sales_amt AS DOUBLE) AS sales_amount, transaction_date,
       CAST(NULL AS VARCHAR) AS transaction_id, CAST(NULL AS VARCHAR) AS customer_id,
       'usd' AS currency, 1 AS quantity
FROM db_extract""", "product_id, transaction_date", "product_category, sales_amount", _SALES_COLS)

BUILD_GOLD_MONTHLY_SALES_SQL = f"""
SELECT CAST(year(timezone('UTC', transaction_date)) AS INTEGER) AS record_year,
       CAST(month(timezone('UTC', transaction_date)) AS INTEGER) AS record_month,
       {clean('product_category')} AS product_category, currency, count(*) AS sales,
       CAST(sum(CAST(sales_amount AS DECIMAL(28, 6))) AS DOUBLE) AS total_amount
FROM ({STANDARDIZE_SALES_TRANSACTIONS_VALUES_SQL} UNION ALL {STANDARDIZE_ZONED_SALES_VALUES_SQL}
      UNION ALL {STANDARDIZE_DB_SALES_VALUES_SQL})
GROUP BY ALL
"""

BUILD_CUSTOMER_HISTORY_SQL = f"""
WITH versions AS (SELECT *, struct_pack(a := customer_name, b := phone_number, c := postal_code, d := is_active) AS state
  FROM ({DB_CUSTOMER_ROWS_SQL})
  QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY row_id DESC) = 1),
starts AS (SELECT * FROM versions
  WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w)
SELECT {_CUSTOMER_COLS}, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       lead(updated_at) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST)
"""

RECOVER_MISSED_DB_ROWS_SQL = f"""
SELECT * FROM db_extract d WHERE EXISTS (
  SELECT 1 FROM run_log WHERE source_name = 'larkspur_db' AND run_kind = 'ingest' AND status = 'SUCCESS'
    AND mark_value IS NOT NULL AND {_MARK} >= d.updated_at AND started_at < d.committed_at)
"""

_DAILY_SALES = " UNION ALL ".join(
    f"SELECT '{source}', CAST(timezone('UTC', transaction_date) AS DATE), 0, 1 FROM ({sql}) WHERE transaction_date IS NOT NULL"
    for source, sql in (("fernhill_files", STANDARDIZE_SALES_TRANSACTIONS_VALUES_SQL),
                        ("quillmark_files", STANDARDIZE_ZONED_SALES_VALUES_SQL)))
ENTITY_FRESHNESS_BY_DAY_SQL = f"""
SELECT source_name, day, sum(landed) AS rows_landed, sum(dated) AS sales_dated FROM (
  SELECT split_part(feed_file, '/', 3) AS source_name, CAST(split_part(feed_file, '/', 4) AS DATE) AS day, 1 AS landed, 0 AS dated
  FROM vendor_feed WHERE split_part(feed_file, '/', 3) IN ('fernhill_files', 'quillmark_files')
  UNION ALL {_DAILY_SALES})
GROUP BY ALL
"""

GATED_SALES_LOAD_VALUES_SQL = _first_per_key(
    f"SELECT * FROM ({SALES_ROWS_SQL}) WHERE sales_amount >= 0",
    "product_id, transaction_date", "product_category, sales_amount", _SALES_COLS)

WRITE_SILVER_BY_PERIOD_VALUES_SQL = f"""
SELECT *, CAST(year(timezone('UTC', transaction_date)) AS INTEGER) AS record_year,
       CAST(month(timezone('UTC', transaction_date)) AS INTEGER) AS record_month
FROM ({STANDARDIZE_SALES_TRANSACTIONS_VALUES_SQL})
"""

RELOAD_SOURCE_REPLACE_VALUES_SQL = f"""
SELECT *, 'fernhill_files' AS source_name FROM ({STANDARDIZE_CUSTOMERS_VALUES_SQL})
UNION ALL
SELECT *, 'larkspur_db' AS source_name FROM ({STANDARDIZE_DB_CUSTOMERS_VALUES_SQL})
"""

STREAM_BRONZE_TO_SILVER_SALES_KEYS_SQL = f"""
SELECT DISTINCT product_id, transaction_date, currency, quantity, 'fernhill_files' AS source_name
FROM ({SALES_ROWS_SQL})
"""

VALIDATE_ROWS_SQL = f"""
SELECT product_id, transaction_date, sales_amount, failed_rules, len(failed_rules) = 0 AS valid FROM (
  SELECT *, list_filter([CASE WHEN NOT COALESCE(sales_amount >= 0, false) THEN 'non_negative_amount' END,
                         CASE WHEN transaction_date IS NULL THEN 'has_transaction_date' END], lambda x: x IS NOT NULL)
            AS failed_rules
  FROM ({SALES_ROWS_SQL}))
"""

QUALITY_GATE_SQL = f"""
WITH t AS (SELECT count(*) AS total, count(*) FILTER (WHERE COALESCE(sales_amount >= 0, false)) AS passed
           FROM ({SALES_ROWS_SQL})),
thr AS (SELECT data_quality_threshold AS threshold FROM ({CONTROL_BY_ENTITY_SQL})
        WHERE source_name = 'fernhill_files' AND entity_name = 'sales_transactions')
SELECT 'sales_transactions' AS entity_name, total, passed,
       CASE WHEN total > 0 THEN passed / total END AS ratio, threshold,
       CASE WHEN total = 0 OR passed / total >= threshold THEN 'PASS' ELSE 'FAIL' END AS verdict
FROM t, thr
"""

DUPLICATE_KEY_REPORT_SQL = f"""
SELECT product_id, transaction_date, count(*) AS rows,
       count(DISTINCT (product_id, product_category, sales_amount, transaction_date, transaction_id, customer_id,
                       currency, quantity)) AS distinct_rows
FROM ({SALES_ROWS_SQL}) GROUP BY product_id, transaction_date HAVING count(*) > 1
"""

DEDUP_CONFLICT_REPORT_SQL = f"""
SELECT customer_id, count(*) AS rows,
       count(DISTINCT (customer_name, phone_number, postal_code, is_active)) AS versions,
       count(DISTINCT customer_name) AS names, count(DISTINCT phone_number) AS phones,
       count(DISTINCT postal_code) AS postals
FROM ({CUSTOMER_ROWS_SQL}) GROUP BY customer_id
HAVING count(DISTINCT (customer_name, phone_number, postal_code, is_active)) > 1
"""

BRONZE_SILVER_RECONCILIATION_SQL = f"""
WITH b AS (SELECT count(*) AS bronze_rows {_FILE_ROWS}),
s AS (SELECT 'customers' AS entity_name, count(*) AS silver_rows FROM ({STANDARDIZE_CUSTOMERS_VALUES_SQL})
      UNION ALL SELECT 'policies', count(*) FROM ({STANDARDIZE_POLICIES_VALUES_SQL})
      UNION ALL SELECT 'sales_transactions', count(*) FROM ({STANDARDIZE_SALES_TRANSACTIONS_VALUES_SQL}))
SELECT entity_name, bronze_rows, silver_rows, bronze_rows - silver_rows AS removed_rows FROM s, b
"""

_PRESENT = "({x} IS NOT NULL AND " + _strip("{x}") + " <> '')"


def _present(x: str) -> str:
    return _PRESENT.replace("{x}", x)


CAST_FAILURE_REPORT_SQL = f"""
WITH r AS (
  SELECT {_present('phone')} AS p1, {_phone(clean('phone'))} IS NULL AS n1,
         {_present('postal')} AS p2, {_postal(clean('postal'))} IS NULL AS n2,
         {_present('is_active')} AS p3, ({_flag('is_active')}) IS NULL AS n3,
         {_present('start_date')} AS p4, {_parse_ts(_ts_parts('start_date'))} IS NULL AS n4,
         {_present('sales_amt')} AS p5, ({_currency('sales_amt')}) IS NULL AS n5,
         {_present('transaction_date')} AS p6, {_parse_ts(_ts_parts('transaction_date'))} IS NULL AS n6
  {_FILE_ROWS})
SELECT 'customers' AS entity_name, 'phone_number' AS column_name, count(*) FILTER (WHERE p1) AS present,
       count(*) FILTER (WHERE p1 AND n1) AS failed FROM r
UNION ALL SELECT 'customers', 'postal_code', count(*) FILTER (WHERE p2), count(*) FILTER (WHERE p2 AND n2) FROM r
UNION ALL SELECT 'customers', 'is_active', count(*) FILTER (WHERE p3), count(*) FILTER (WHERE p3 AND n3) FROM r
UNION ALL SELECT 'policies', 'policy_start_date', count(*) FILTER (WHERE p4), count(*) FILTER (WHERE p4 AND n4) FROM r
UNION ALL SELECT 'sales_transactions', 'sales_amount', count(*) FILTER (WHERE p5), count(*) FILTER (WHERE p5 AND n5) FROM r
UNION ALL SELECT 'sales_transactions', 'transaction_date', count(*) FILTER (WHERE p6), count(*) FILTER (WHERE p6 AND n6) FROM r
"""

_DB_COLS = ("row_id, cust_id, cust_name, phone, postal, policy_id, product_id, start_date, prod_id, sub_category, "
            "sales_amt, transaction_date, is_active, updated_at, committed_at")

DB_ROWS_ABOVE_MARK_SQL = f"""
SELECT {_DB_COLS} FROM db_extract WHERE updated_at > TIMESTAMPTZ '2024-06-30 23:59:59+00'
"""

CATCH_UP_INCREMENTAL_BATCHES_SQL = """
WITH RECURSIVE
top AS (SELECT max(timezone('UTC', updated_at)) AS hi FROM db_extract),
batches(batch_no, mark) AS (
  SELECT 1, TIMESTAMP '2024-06-30 23:59:59'
  UNION ALL
  SELECT b.batch_no + 1,
         COALESCE((SELECT max(timezone('UTC', d.updated_at)) FROM db_extract d
                   WHERE timezone('UTC', d.updated_at) > b.mark
                     AND timezone('UTC', d.updated_at) <= b.mark + INTERVAL 7 DAY), b.mark + INTERVAL 7 DAY)
  FROM batches b, top WHERE b.mark < top.hi)
SELECT d.row_id, CAST(b.batch_no AS INTEGER) AS batch_no, d.updated_at
FROM db_extract d JOIN batches b
  ON timezone('UTC', d.updated_at) > b.mark AND timezone('UTC', d.updated_at) <= b.mark + INTERVAL 7 DAY
"""

CONTROL_REGISTER_SQL = f"SELECT {', '.join(_CONTROL_COLS)} FROM control_entries"

LAYERED_ENVIRONMENT_WRITE_SQL = """
SELECT e.environment, s.source_name, e.catalog || '.bronze.' || s.source_name AS bronze_table
FROM (SELECT DISTINCT source_name FROM control_entries WHERE active_flag AND source_name IS NOT NULL) s,
     (VALUES ('dev', 'dev_catalog'), ('uat', 'uat_catalog'), ('prod', 'prod_catalog')) e(environment, catalog)
"""

_EXPECTED = ("cust_id", "cust_name", "phone", "postal", "policy_id", "product_id", "start_date", "prod_id",
             "sub_category", "sales_amt", "transaction_date", "is_active")
_EXP_LIST = "[" + ", ".join(f"'{c}'" for c in _EXPECTED) + "]"

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH h AS (SELECT file_path, starts_with(line, chr(65279)) AS has_bom,
                  list_transform(string_split(regexp_replace(line, '^' || chr(65279), ''), ','),
                                 lambda n: {_strip('n')}) AS names
           FROM feed_lines WHERE line_no = 1),
l AS (SELECT *, list_transform(names, lambda n: lower(n)) AS low FROM h)
SELECT file_path,
       list_filter({_EXP_LIST}, lambda e: NOT list_contains(low, e)) AS missing,
       list_filter(low, lambda n: NOT list_contains({_EXP_LIST}, n)) AS extra,
       list_filter(low, lambda n: list_contains({_EXP_LIST}, n)) <> list_filter({_EXP_LIST}, lambda e: list_contains(low, e))
         AS reordered,
       len(list_filter(names, lambda n: n <> lower(n))) > 0 AS case_differs,
       has_bom
FROM l
"""

FEED_FRESHNESS_SQL = f"""
WITH r AS (
  SELECT regexp_extract(feed_file, '^/inbox/([^/]+)/', 1) AS source_name,
         TRY_CAST(NULLIF(regexp_extract(feed_file, '^/inbox/[^/]+/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1), '') AS DATE)
           AS landed,
         CASE WHEN starts_with(feed_file, '/inbox/quillmark_files/') THEN {_ZONED_TS.replace('transaction_date', 'r0.transaction_date')}
              ELSE {_utc_tz(_parse_ts(_ts_parts('transaction_date')))} END AS sale_time
  FROM vendor_feed r0)
SELECT source_name, count(*) AS rows, max(landed) AS newest_landing, max(sale_time) AS newest_sale,
       datediff('day', CAST(timezone('UTC', max(sale_time)) AS DATE), max(landed)) AS lag_days
FROM r GROUP BY source_name
"""

APPLY_SEMANTIC_TAGS_SQL = f"""
SELECT feed_file, line_no, cust_name, {_phone('phone')} AS phone, {_postal('postal')} AS postal,
       {_flag('is_active')} AS is_active, {_currency('sales_amt')} AS sales_amt,
       {_utc_tz(_parse_ts(_ts_parts('transaction_date')))} AS transaction_date
FROM vendor_feed
"""

PROJECT_AND_RENAME_SQL = """
SELECT cust_id AS customer_id, cust_name AS customer_name, phone AS phone_number, postal AS postal_code
FROM vendor_feed WHERE starts_with(feed_file, '/inbox/quillmark_files/')
"""

_REQUIRED = ["entity_name", "column_mappings", "data_types", "default_values", "primary_keys", "semantic_types"]
_REQ_LIST = "[" + ", ".join(f"'{r}'" for r in _REQUIRED) + "]"

VALIDATE_ENTITY_SPECS_SQL = f"""
WITH s AS (SELECT spec_path,
                  CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_keys(body) END AS keys
           FROM entity_specs WHERE lower(spec_path) LIKE '%.json')
SELECT spec_path,
       CASE WHEN keys IS NOT NULL THEN list_filter({_REQ_LIST}, lambda r: NOT list_contains(keys, r)) END AS missing,
       CASE WHEN keys IS NULL THEN 'MALFORMED'
            WHEN len(list_filter({_REQ_LIST}, lambda r: NOT list_contains(keys, r))) = 0 THEN 'COMPLETE'
            ELSE 'INCOMPLETE' END AS status,
       COALESCE(list_contains(keys, 'column_mappings') AND list_contains(keys, 'entity_name'), false) AS usable
FROM s
"""

_SPEC_OBJECTS = """
SELECT spec_path, body, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN true ELSE false END AS parsed
FROM entity_specs WHERE lower(spec_path) LIKE '%.json'
"""


def _member(obj: str, key: str) -> str:
    return f"""json_extract({obj}, '$."' || replace({key}, '"', '\\"') || '"')"""


SCAN_ENTITY_SPECS_SQL = f"""
WITH s AS ({_SPEC_OBJECTS}),
m AS (SELECT *, CASE WHEN parsed THEN json_extract(body, '$.column_mappings') END AS cm FROM s)
SELECT spec_path, parsed,
       CASE WHEN parsed THEN json_extract_string(body, '$.entity_name') END AS entity_name,
       CASE WHEN json_type(cm) = 'OBJECT' THEN json_keys(cm) END AS mapping_sources,
       CASE WHEN json_type(cm) = 'OBJECT'
            THEN list_transform(json_keys(cm), lambda k: json_extract_string({_member('cm', 'k')}, '$')) END
         AS mapping_targets,
       CASE WHEN parsed AND json_type(json_extract(body, '$.primary_keys')) = 'ARRAY'
            THEN CAST(json_extract_string(body, '$.primary_keys[*]') AS VARCHAR[]) END AS primary_keys
FROM m
"""

SPEC_COLUMN_MAP_SQL = f"""
WITH s AS ({_SPEC_OBJECTS}),
m AS (SELECT spec_path, body, json_extract(body, '$.column_mappings') AS cm FROM s WHERE parsed),
e AS (SELECT spec_path, body, cm, unnest(json_keys(cm)) AS source_column,
             unnest(range(1, len(json_keys(cm)) + 1)) AS position
      FROM m WHERE json_type(cm) = 'OBJECT'),
t AS (SELECT *, json_extract_string({_member('cm', 'source_column')}, '$') AS target_column FROM e)
SELECT spec_path, json_extract_string(body, '$.entity_name') AS entity_name, CAST(position AS INTEGER) AS position,
       source_column, target_column,
       lower(json_extract_string({_member("json_extract(body, '$.data_types')", 'target_column')}, '$')) AS data_type,
       lower(json_extract_string({_member("json_extract(body, '$.semantic_types')", 'target_column')}, '$'))
         AS semantic_tag,
       CAST({_member("json_extract(body, '$.default_values')", 'target_column')} AS VARCHAR) AS default_value,
       COALESCE(list_contains(CAST(json_extract_string(body, '$.primary_keys[*]') AS VARCHAR[]), target_column), false)
         AS is_key
FROM t
"""

REFERENCE_SQL = {
    "fill_defaults": FILL_DEFAULTS_SQL,
    "standardize_with_mapping_spec": STANDARDIZE_WITH_MAPPING_SPEC_SQL,
    "key_collision_report": KEY_COLLISION_REPORT_SQL,
    "redelivered_file_report": REDELIVERED_FILE_REPORT_SQL,
    "feed_column_profile": FEED_COLUMN_PROFILE_SQL,
    "latest_run_status": LATEST_RUN_STATUS_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "resume_position": RESUME_POSITION_SQL,
    "upsert_db_customers": UPSERT_DB_CUSTOMERS_SQL,
    "stream_db_changes_upsert": UPSERT_DB_CUSTOMERS_SQL,
    "validate_rows": VALIDATE_ROWS_SQL,
    "quality_gate": QUALITY_GATE_SQL,
    "duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
    "dedup_conflict_report": DEDUP_CONFLICT_REPORT_SQL,
    "bronze_silver_reconciliation": BRONZE_SILVER_RECONCILIATION_SQL,
    "cast_failure_report": CAST_FAILURE_REPORT_SQL,
    "feed_freshness": FEED_FRESHNESS_SQL,
    "project_and_rename": PROJECT_AND_RENAME_SQL,
    "build_gold_monthly_sales": BUILD_GOLD_MONTHLY_SALES_SQL,
    "build_customer_history": BUILD_CUSTOMER_HISTORY_SQL,
    "recover_missed_db_rows": RECOVER_MISSED_DB_ROWS_SQL,
    "entity_freshness_by_day": ENTITY_FRESHNESS_BY_DAY_SQL,
}

# SQL stating the columns a job returns apart from its run-specific lineage
# (run id, run time), which no query can know in advance.
def _of(source: str, sql: str) -> str:
    return f"SELECT *, '{source}' AS source_name FROM ({sql})"


VALUES_SQL = {
    "standardize_customers": _of("fernhill_files", STANDARDIZE_CUSTOMERS_VALUES_SQL),
    "standardize_db_customers": _of("larkspur_db", STANDARDIZE_DB_CUSTOMERS_VALUES_SQL),
    "standardize_policies": _of("fernhill_files", STANDARDIZE_POLICIES_VALUES_SQL),
    "standardize_sales_transactions": _of("fernhill_files", STANDARDIZE_SALES_TRANSACTIONS_VALUES_SQL),
    "standardize_zoned_sales": _of("quillmark_files", STANDARDIZE_ZONED_SALES_VALUES_SQL),
    "standardize_db_sales": _of("larkspur_db", STANDARDIZE_DB_SALES_VALUES_SQL),
    "gated_sales_load": _of("fernhill_files", GATED_SALES_LOAD_VALUES_SQL),
    "write_silver_by_period": _of("fernhill_files", WRITE_SILVER_BY_PERIOD_VALUES_SQL),
    "reload_source_replace": RELOAD_SOURCE_REPLACE_VALUES_SQL,
    "stream_bronze_to_silver_sales": STREAM_BRONZE_TO_SILVER_SALES_KEYS_SQL,
}
