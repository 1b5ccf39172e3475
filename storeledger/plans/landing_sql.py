"""Reference SQL (DuckDB dialect) for the delivery, capture and run bookkeeping queries.

Each constant is a standalone query over the landing tables registered as
views under their own names.
"""

# Branch slug of a raw branch name.
SLUG_EXPR = """CASE WHEN {col} IS NULL OR {col} = '' OR lower({col}) = 'default' THEN 'default'
    ELSE regexp_replace(lower({col}), '[^\\p{{L}}\\p{{N}}]', '_', 'g') END"""


def _slug(col: str) -> str:
    return SLUG_EXPR.format(col=col)


# One row per delivered document: its non-null branch name, load day and arrival.
_DOCS = f"""docs AS (
    SELECT doc_id, {_slug('max(profile)')} AS filial, max(load_date) AS load_date, max(arrival_ts) AS arrival_ts
    FROM report_pages GROUP BY doc_id)"""

REPORT_PAGE_INVENTORY_SQL = f"""WITH {_DOCS}
SELECT p.doc_id, d.filial, d.load_date, d.arrival_ts, count(DISTINCT p.page_no) AS pages,
       count(DISTINCT CASE WHEN p.text IS NOT NULL AND regexp_replace(p.text, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') <> ''
                      THEN p.page_no END) AS text_pages,
       count(*) - count(DISTINCT p.page_no) AS repeated_rows
FROM report_pages p JOIN docs d USING (doc_id)
GROUP BY p.doc_id, d.filial, d.load_date, d.arrival_ts"""

LATEST_ARRIVAL_PER_DAY_SQL = f"""WITH {_DOCS}
SELECT filial, load_date, doc_id, arrival_ts, deliveries FROM (
  SELECT filial, load_date, doc_id, arrival_ts,
         count(*) OVER (PARTITION BY filial, load_date) AS deliveries,
         row_number() OVER (PARTITION BY filial, load_date ORDER BY arrival_ts DESC, doc_id DESC) AS rn
  FROM docs) WHERE rn = 1"""

DISTINCT_REPORT_PAGES_SQL = """SELECT DISTINCT doc_id, profile, load_date, arrival_ts, page_no, text FROM report_pages"""

LATE_ARRIVALS_SQL = f"""WITH {_DOCS},
sheet_docs AS (
    SELECT doc_id, {_slug('max(profile)')} AS filial, max(load_date) AS load_date, max(arrival_ts) AS arrival_ts
    FROM sheet_rows GROUP BY doc_id),
both_docs AS (SELECT *, 'seller' AS dataset FROM docs UNION ALL SELECT *, 'detail' AS dataset FROM sheet_docs)
SELECT doc_id, dataset, filial, load_date, arrival_ts,
       CAST(date_diff('day', load_date, CAST(arrival_ts AS DATE)) AS INTEGER) AS days_late
FROM both_docs WHERE CAST(arrival_ts AS DATE) > load_date"""

BRANCH_SLUGS_SQL = f"""
SELECT profile, {_slug('profile')} AS filial,
       CASE WHEN {_slug('profile')} = 'default' THEN '' ELSE {_slug('profile')} || '/' END AS prefix
FROM (SELECT profile FROM report_pages UNION SELECT profile FROM sheet_rows UNION SELECT profile FROM captures)"""

BRONZE_OBJECT_KEYS_SQL = f"""
WITH keys AS (
  SELECT doc_id, 'venda_vendedores' AS dataset, {_slug('max(profile)')} AS filial, max(load_date) AS load_date,
         'venda_vendedores' AS stem, '.pdf' AS ext
  FROM report_pages GROUP BY doc_id
  UNION ALL
  SELECT doc_id, 'venda_detalhado', {_slug('max(profile)')}, max(load_date), 'venda_detalhada', '.xlsx'
  FROM sheet_rows GROUP BY doc_id)
SELECT doc_id, dataset, filial, load_date,
       dataset || '/' || CASE WHEN filial = 'default' THEN '' ELSE filial || '/' END || stem || '_'
         || strftime(load_date, '%Y-%m-%d') || ext AS object_key
FROM keys"""

_RESPONSES = """responses AS (
    SELECT DISTINCT ON (capture_id, seq) capture_id, seq, profile, captured_at, content_type, content,
           (coalesce(contains(lower(content_type), 'application/pdf'), false)
            OR hex(content[1:4]) = '25504446') AS is_pdf,
           CASE hex(content[1:4]) WHEN '25504446' THEN 'pdf' WHEN 'D0CF11E0' THEN 'xls'
                WHEN '504B0304' THEN 'xlsx' ELSE 'other' END AS kind
    FROM captures)"""

CLASSIFY_PAYLOADS_SQL = f"""WITH {_RESPONSES}
SELECT capture_id, seq, is_pdf, kind, CAST(octet_length(content) AS INTEGER) AS bytes FROM responses"""

FIRST_PDF_PER_CAPTURE_SQL = f"""WITH {_RESPONSES}
SELECT capture_id,
       min(seq) FILTER (WHERE is_pdf) AS seq,
       count(DISTINCT seq) FILTER (WHERE is_pdf) AS pdfs,
       arg_min(content_type, seq) FILTER (WHERE is_pdf) AS content_type
FROM responses GROUP BY capture_id"""

LAND_SELLER_REPORTS_SQL = f"""WITH {_RESPONSES},
first_pdf AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY seq) AS rn FROM responses WHERE is_pdf) WHERE rn = 1)
SELECT capture_id, {_slug('profile')} AS filial, CAST(captured_at AS DATE) AS load_date, captured_at AS arrival_ts,
       'venda_vendedores/' || CASE WHEN {_slug('profile')} = 'default' THEN '' ELSE {_slug('profile')} || '/' END
         || 'venda_vendedores_' || strftime(CAST(captured_at AS DATE), '%Y-%m-%d') || '.pdf' AS object_key,
       content
FROM first_pdf"""

LAND_DETAIL_WORKBOOKS_SQL = f"""WITH {_RESPONSES},
first_book AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY seq) AS rn FROM responses
    WHERE kind IN ('xls', 'xlsx')) WHERE rn = 1)
SELECT capture_id, {_slug('profile')} AS filial, CAST(captured_at AS DATE) AS load_date, captured_at AS arrival_ts,
       kind AS format,
       'venda_detalhado/' || CASE WHEN {_slug('profile')} = 'default' THEN '' ELSE {_slug('profile')} || '/' END
         || 'venda_detalhada_' || strftime(CAST(captured_at AS DATE), '%Y-%m-%d') || '.xlsx' AS object_key,
       content
FROM first_book"""

DELIVERY_CALENDAR_SQL = f"""WITH {_DOCS},
sheet_docs AS (
    SELECT doc_id, {_slug('max(profile)')} AS filial, max(load_date) AS load_date, max(arrival_ts) AS arrival_ts
    FROM sheet_rows GROUP BY doc_id),
s AS (SELECT filial, load_date, count(*) AS n, max(arrival_ts) AS last FROM docs GROUP BY ALL),
d AS (SELECT filial, load_date, count(*) AS n, max(arrival_ts) AS last FROM sheet_docs GROUP BY ALL)
SELECT coalesce(s.filial, d.filial) AS filial, coalesce(s.load_date, d.load_date) AS load_date,
       coalesce(s.n, 0) AS seller_deliveries, coalesce(d.n, 0) AS detail_deliveries,
       s.last AS last_seller_arrival, d.last AS last_detail_arrival
FROM s FULL OUTER JOIN d ON s.filial = d.filial AND s.load_date = d.load_date"""
