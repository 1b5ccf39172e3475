"""Reference SQL (DuckDB dialect) for the workbook header queries.

Each constant is a standalone query over ``sheet_rows`` registered as a view.
"""

# Header cells of every workbook: position, text (a number as its decimal text)
# and normalised name; a blank header at position i is named unnamed_i.
_HEADERS = """headers AS (
    SELECT doc_id, CAST(pos - 1 AS INTEGER) AS col_no, header,
           CASE WHEN header IS NULL THEN 'unnamed_' || CAST(pos - 1 AS VARCHAR)
                ELSE trim(regexp_replace(lower(trim(header)), '[^a-z0-9]+', '_', 'g'), '_') END AS name
    FROM (
        SELECT doc_id, pos,
               coalesce(cell.text,
                        CASE WHEN cell.num = floor(cell.num) AND abs(cell.num) < 1e15
                             THEN CAST(CAST(cell.num AS BIGINT) AS VARCHAR) ELSE CAST(cell.num AS VARCHAR) END,
                        strftime(cell."at", '%Y-%m-%d %H:%M:%S')) AS header
        FROM (SELECT doc_id, unnest(cells) AS cell, generate_subscripts(cells, 1) AS pos
              FROM (SELECT DISTINCT ON (doc_id) doc_id, cells FROM sheet_rows WHERE row_no = 0)))),
docs AS (
    SELECT doc_id,
           CASE WHEN max(profile) IS NULL OR max(profile) = '' OR lower(max(profile)) = 'default' THEN 'default'
                ELSE regexp_replace(lower(max(profile)), '[^\\p{L}\\p{N}]', '_', 'g') END AS filial,
           max(load_date) AS load_date
    FROM sheet_rows GROUP BY doc_id)"""

NORMALIZE_HEADERS_SQL = f"""WITH {_HEADERS}
SELECT DISTINCT header, name FROM headers WHERE header IS NOT NULL"""

HEADER_COLLISIONS_SQL = f"""WITH {_HEADERS}
SELECT h.doc_id, h.name, d.filial, d.load_date, list(h.header ORDER BY h.col_no) AS headers
FROM headers h JOIN docs d USING (doc_id)
GROUP BY h.doc_id, h.name, d.filial, d.load_date
HAVING h.name = '' OR count(*) >= 2"""

MISSING_DATE_COLUMN_SQL = f"""WITH {_HEADERS},
cols AS (SELECT doc_id, list(name ORDER BY col_no) AS columns FROM headers GROUP BY doc_id)
SELECT d.doc_id, d.filial, d.load_date, coalesce(c.columns, []) AS columns
FROM docs d LEFT JOIN cols c USING (doc_id)
WHERE NOT list_contains(coalesce(c.columns, []), 'data')"""
