"""SQL that states what the jobs on extracts, late rows, new landings and linked customers return."""

from __future__ import annotations

from feedworks.jobs.reference_sql import (
    CUSTOMER_ROWS_SQL, STANDARDIZE_CUSTOMERS_VALUES_SQL, STANDARDIZE_DB_CUSTOMERS_VALUES_SQL, _FILE_ROWS, _SALES_COLS, _ZONED_ROWS,
    _ZONED_TS, _first_per_key, _parse_ts, _phone, _postal, _sales_rows, _ts_parts, _utc_tz, clean,
)

_QUOTED = '"(?:[^"]|"")*(?:"|$)'
_LINE = "regexp_replace(line, '\\r$', '')"


def _extract_rows(name: str) -> str:
    """Day, line number, fields and header names of every data line of an extract."""
    value = (f"""CASE WHEN starts_with(f, '"') THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
                 || regexp_replace(f, '^{_QUOTED}', '') ELSE f END""")
    fields = f"""list_transform(regexp_extract_all(',' || {_LINE}, ',(?:{_QUOTED}[^,]*|[^,]*)'), lambda x: x[2:])"""
    return f"""
SELECT day, line_no, list_transform({fields}, lambda f: nullif({value}, '')) AS fields, names
FROM (SELECT *, CAST(regexp_extract(file_path, '([^/]+)/{name}.csv$', 1) AS DATE) AS day FROM extract_lines
      WHERE ends_with(file_path, '/{name}.csv'))
JOIN (SELECT file_path, list_transform(string_split(replace({_LINE}, chr(65279), ''), ','), lambda n: lower(trim(n))) AS names
      FROM extract_lines WHERE line_no = 1) USING (file_path)
WHERE line_no > 1 AND trim({_LINE}, ' ') <> ''"""


def _field(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


EXTRACT_CUSTOMERS_SQL = f"""
SELECT day, {clean(_field('cust_id'))} AS customer_id, {clean(_field('cust_name'))} AS customer_name,
       {_phone(clean(_field('phone')))} AS phone_number, {_postal(clean(_field('postal')))} AS postal_code
FROM ({_extract_rows('customers')})"""

APPLY_FULL_EXTRACTS_SQL = f"""
WITH days AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT day FROM ({EXTRACT_CUSTOMERS_SQL}))),
listed AS (SELECT n, customer_id, struct_pack(a := customer_name, b := phone_number, c := postal_code) AS state
  FROM ({_first_per_key(EXTRACT_CUSTOMERS_SQL, 'day, customer_id', 'customer_name, phone_number, postal_code', '*')})
  JOIN days USING (day) WHERE customer_id <> ''),
marked AS (SELECT *, lag(n) OVER w IS DISTINCT FROM n - 1 OR lag(state) OVER w IS DISTINCT FROM state AS opens
  FROM listed WINDOW w AS (PARTITION BY customer_id ORDER BY n)),
numbered AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY customer_id ORDER BY n) AS period FROM marked),
periods AS (SELECT customer_id, any_value(state) AS state, min(n) AS first, max(n) AS last FROM numbered GROUP BY customer_id, period)
SELECT p.customer_id, p.state.a AS customer_name, p.state.b AS phone_number, p.state.c AS postal_code, f.day AS valid_from,
       t.day AS valid_to, t.day IS NOT NULL AND l.n IS NULL AS deleted
FROM periods p JOIN days f ON f.n = p.first LEFT JOIN days t ON t.n = p.last + 1
LEFT JOIN listed l ON l.customer_id = p.customer_id AND l.n = p.last + 1
"""

VALIDATE_EXTRACT_POLICIES_SQL = f"""
WITH policies AS (SELECT day AS extract_day, line_no, {clean(_field('policy_id'))} AS policy_id, {clean(_field('cust_id'))} AS customer_id,
    {clean(_field('product_id'))} AS product_id, CAST({_parse_ts(_ts_parts(_field('start_date')))} AS DATE) AS policy_start_date
  FROM ({_extract_rows('policies')})),
judged AS (SELECT *, coalesce(policy_id, '') = '' OR count(*) OVER (PARTITION BY extract_day, policy_id) > 1 AS repeated,
    coalesce(customer_id, '') = '' OR (extract_day, customer_id) NOT IN (
      SELECT (day, customer_id) FROM ({EXTRACT_CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL) AS orphan
  FROM policies)
SELECT * EXCLUDE (repeated, orphan), list_filter([CASE WHEN repeated THEN 'unique_policy' END, CASE WHEN orphan THEN 'known_customer' END],
       lambda x: x IS NOT NULL) AS failed_rules
FROM judged
"""

ORPHAN_POLICY_REPORT_SQL = f"""
SELECT extract_day, line_no, policy_id, customer_id,
       (SELECT max(day) FROM ({EXTRACT_CUSTOMERS_SQL}) c WHERE c.customer_id = v.customer_id AND v.customer_id <> '') AS customer_known_on
FROM ({VALIDATE_EXTRACT_POLICIES_SQL}) v WHERE list_contains(failed_rules, 'known_customer')
"""

LOAD_DB_WITHOUT_GAPS_SQL = """
WITH runs AS (SELECT row_id, updated_at, committed_at, timezone('UTC', greatest(TIMESTAMP '2024-02-01',
    date_trunc('month', timezone('UTC', committed_at)) + INTERVAL 1 MONTH)) AS run_start
  FROM db_extract WHERE updated_at IS NOT NULL AND committed_at < TIMESTAMPTZ '2025-02-01 00:00:00+00'),
marks AS (SELECT run_start, max(max(updated_at)) OVER (ORDER BY run_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM runs GROUP BY run_start)
SELECT runs.*, coalesce(updated_at <= mark, false) AS late FROM runs JOIN marks USING (run_start)
"""

_LANDED = "CAST(regexp_extract(feed_file, '^/inbox/[^/]+/([0-9]{4}-[0-9]{2})-', 1) || '-01' AS DATE) AS run_month"


def _new_sales(source: str, rows: str, ts: str) -> str:
    landed = _sales_rows(rows, ts).replace("1 AS quantity", f"1 AS quantity, {_LANDED}")
    first = _first_per_key(landed, "product_id, transaction_date", "run_month, product_category, sales_amount", f"{_SALES_COLS}, run_month")
    return f"SELECT *, '{source}' AS source_name FROM ({first})"


STANDARDIZE_NEW_LANDINGS_VALUES_SQL = " UNION ALL ".join([
    _new_sales("fernhill_files", _FILE_ROWS, _utc_tz(_parse_ts(_ts_parts("transaction_date")))),
    _new_sales("quillmark_files", _ZONED_ROWS, _ZONED_TS)])

def _last_sales(source: str, rows: str, ts: str) -> str:
    landed = _sales_rows(rows, ts).replace("1 AS quantity", "1 AS quantity, feed_file, line_no")
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ("feed_file", "line_no", "product_category", "sales_amount"))
    return f"""SELECT {_SALES_COLS}, '{source}' AS source_name, TRY_CAST(split_part(feed_file, '/', 4) AS DATE) AS delivered_on
        FROM ({landed}) QUALIFY row_number() OVER (PARTITION BY product_id, transaction_date ORDER BY {order}) = 1"""


FOLLOW_SALE_CORRECTIONS_SQL = " UNION ALL ".join([
    _last_sales("fernhill_files", _FILE_ROWS, _utc_tz(_parse_ts(_ts_parts("transaction_date")))),
    _last_sales("quillmark_files", _ZONED_ROWS, _ZONED_TS)])

_ZONED_CUSTOMERS = _first_per_key(CUSTOMER_ROWS_SQL.replace(_FILE_ROWS, _ZONED_ROWS), "customer_id", "customer_name, phone_number, postal_code", "*")
_IDENTITY = ", ".join(["customer_id", "customer_name", "phone_number", "postal_code"])
LINK_CUSTOMERS_SQL = f"""
WITH RECURSIVE customers AS (SELECT * FROM ({" UNION ALL ".join(
    f"SELECT '{source}' AS source_name, {_IDENTITY} FROM ({sql})" for source, sql in (
        ("fernhill_files", STANDARDIZE_CUSTOMERS_VALUES_SQL), ("quillmark_files", _ZONED_CUSTOMERS),
        ("larkspur_db", STANDARDIZE_DB_CUSTOMERS_VALUES_SQL)))}) WHERE customer_id <> ''),
links AS (SELECT DISTINCT (a.source_name, a.customer_id) AS a, (b.source_name, b.customer_id) AS b FROM customers a JOIN customers b
  ON a.postal_code = b.postal_code AND a.postal_code <> ''
  AND ((a.phone_number = b.phone_number AND a.phone_number <> '') OR (a.customer_name = b.customer_name AND a.customer_name <> ''))),
reach AS (SELECT (source_name, customer_id) AS a, (source_name, customer_id) AS b FROM customers
  UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b)
SELECT a[1] AS source_name, a[2] AS customer_id, min(b)[1] AS master_source, min(b)[2] AS master_id, count(*) AS members
FROM reach GROUP BY a
"""

LOAD_SQL = {
    "apply_full_extracts": APPLY_FULL_EXTRACTS_SQL,
    "validate_extract_policies": VALIDATE_EXTRACT_POLICIES_SQL,
    "orphan_policy_report": ORPHAN_POLICY_REPORT_SQL,
    "follow_sale_corrections": FOLLOW_SALE_CORRECTIONS_SQL,
    "link_customers_across_sources": LINK_CUSTOMERS_SQL,
}
