"""Reference SQL (DuckDB dialect) stating what the seller Gold queries return.

Each constant is a standalone query over the landing tables registered as
views under their own names (``seller_history``, ``seller_batches``).  The
SQL is written independently of the Spark plans -- it ranks batches with a
window and removes reloaded days with ``NOT EXISTS`` -- so the test suite can
compare the two.
"""

# Canonical day key of data_venda: ISO day of a valid dd/MM/yyyy date, else the
# text itself; null or empty gives null.
SALE_DAY_EXPR = """CASE
    WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
         AND try_strptime({col}, '%d/%m/%Y') IS NOT NULL
      THEN strftime(try_strptime({col}, '%d/%m/%Y'), '%Y-%m-%d')
    WHEN {col} IS NULL OR {col} = '' THEN NULL
    ELSE {col} END"""

SALE_DATE_EXPR = """CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
    THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE) END"""

# Money text to decimal(18,2): drop R$, white space and dots, comma as decimal point.
MONEY_EXPR = """TRY_CAST(replace(regexp_replace({col}, 'R\\$|[\\s\\p{{Z}}]|\\.', '', 'g'), ',', '.') AS DECIMAL(18,2))"""

SELLER_COLS = (
    "vendedor, cliente, tipo_venda, data_venda, numero_venda, valor_total, "
    "comissao_vendedor, comissao_supervisor, filial"
)


def _sale_day(col: str = "data_venda") -> str:
    return SALE_DAY_EXPR.format(col=col)


def _money(col: str) -> str:
    return MONEY_EXPR.format(col=col)


def _sale_date(col: str = "data_venda") -> str:
    return SALE_DATE_EXPR.format(col=col)


def gold_ctes(batch_filter: str = "TRUE") -> str:
    """CTEs ``h`` (history), ``b`` (batches), ``w`` (last batch per day) and ``gold``."""
    return f"""
h AS (SELECT {SELLER_COLS}, {_sale_day()} AS sale_day FROM seller_history),
b AS (SELECT batch_id, loaded_at, batch_time, {SELLER_COLS}, {_sale_day()} AS sale_day
      FROM (SELECT *, max(loaded_at) OVER (PARTITION BY batch_id) AS batch_time FROM seller_batches) WHERE {batch_filter}),
w AS (SELECT filial, sale_day, batch_id FROM (
        SELECT filial, sale_day, batch_id,
               row_number() OVER (PARTITION BY filial, sale_day ORDER BY batch_time DESC, batch_id DESC) AS rn
        FROM (SELECT DISTINCT filial, sale_day, batch_id, batch_time FROM b)) WHERE rn = 1),
gold AS (
    SELECT {SELLER_COLS}, sale_day FROM h
    WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.filial = h.filial AND b.sale_day IS NOT DISTINCT FROM h.sale_day)
    UNION ALL
    SELECT b.vendedor, b.cliente, b.tipo_venda, b.data_venda, b.numero_venda, b.valor_total,
           b.comissao_vendedor, b.comissao_supervisor, b.filial, b.sale_day
    FROM b JOIN w ON b.filial = w.filial AND b.sale_day IS NOT DISTINCT FROM w.sale_day AND b.batch_id = w.batch_id),
typed AS (
    SELECT *, {_sale_date()} AS sale_date, {_money('valor_total')} AS amount,
           {_money('comissao_vendedor')} AS seller_commission,
           {_money('comissao_supervisor')} AS supervisor_commission
    FROM gold)"""


SELLERS_TO_GOLD_SQL = f"WITH {gold_ctes()} SELECT * FROM gold"

_AS_OF_FILTER = "batch_time <= TIMESTAMP '2025-10-01 00:00:00'"
GOLD_AS_OF_SQL = f"WITH {gold_ctes(_AS_OF_FILTER)} SELECT * FROM gold"

_SYNC_TO_FILTER = "batch_time <= TIMESTAMP '2026-01-01 00:00:00'"
GOLD_SYNC_CHANGES_SQL = f"""
WITH versions AS (
    SELECT *, 1 AS n FROM (WITH {gold_ctes(_SYNC_TO_FILTER)} SELECT * FROM gold)
    UNION ALL
    SELECT *, -1 AS n FROM (WITH {gold_ctes(_AS_OF_FILTER)} SELECT * FROM gold))
SELECT * EXCLUDE (n), sum(n)::BIGINT AS change FROM versions GROUP BY ALL HAVING sum(n) <> 0"""

LATEST_BATCH_WINS_SQL = f"""WITH {gold_ctes()}
SELECT b.vendedor, b.cliente, b.tipo_venda, b.data_venda, b.numero_venda, b.valor_total,
       b.comissao_vendedor, b.comissao_supervisor, b.filial, b.sale_day, b.batch_id, b.loaded_at
FROM b JOIN w ON b.filial = w.filial AND b.sale_day IS NOT DISTINCT FROM w.sale_day AND b.batch_id = w.batch_id"""

DROP_RELOADED_DATES_SQL = f"""WITH {gold_ctes()}
SELECT * FROM h
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.filial = h.filial AND b.sale_day IS NOT DISTINCT FROM h.sale_day)"""

BATCH_SALE_DAYS_SQL = f"""WITH {gold_ctes()}
SELECT batch_id, filial, sale_day, count(*) AS rows FROM b GROUP BY ALL"""

CANONICAL_SALE_DAY_SQL = f"""
SELECT data_venda, {_sale_day()} AS sale_day,
       CASE WHEN data_venda IS NULL THEN NULL
            ELSE coalesce({_sale_date()} IS NOT NULL, FALSE) END AS valid
FROM (SELECT data_venda FROM seller_history UNION SELECT data_venda FROM seller_batches)"""

TYPED_SELLER_SALES_SQL = f"WITH {gold_ctes()} SELECT * FROM typed"

INVALID_SALE_VALUES_SQL = f"""WITH {gold_ctes()}
SELECT {SELLER_COLS},
       list_filter([CASE WHEN amount IS NULL THEN 'amount' END,
                    CASE WHEN sale_date IS NULL THEN 'date' END,
                    CASE WHEN seller_commission IS NULL THEN 'seller_commission' END,
                    CASE WHEN supervisor_commission IS NULL THEN 'supervisor_commission' END], lambda x: x IS NOT NULL)
         AS problems
FROM typed
WHERE sale_date IS NULL OR amount IS NULL OR seller_commission IS NULL OR supervisor_commission IS NULL"""

SALES_ON_RUN_DATE_SQL = f"""
SELECT {SELLER_COLS}, batch_id, load_date FROM seller_batches
WHERE {_sale_date()} = load_date"""

MERGE_COUNTS_SQL = f"""WITH {gold_ctes()},
bd AS (SELECT batch_id, filial, sale_day, count(*) AS n, max(batch_time) AS loaded_at FROM b GROUP BY ALL),
hd AS (SELECT filial, sale_day, count(*) AS n FROM h GROUP BY ALL),
prev AS (SELECT bd.*, coalesce(lag(bd.n) OVER (PARTITION BY bd.filial, bd.sale_day ORDER BY bd.loaded_at, bd.batch_id),
                               hd.n, 0) AS removed
         FROM bd LEFT JOIN hd ON bd.filial = hd.filial AND bd.sale_day IS NOT DISTINCT FROM hd.sale_day),
pb AS (SELECT batch_id, filial, max(loaded_at) AS loaded_at, sum(removed) AS removed, sum(n) AS batch_rows,
              list_sort(list(sale_day), 'ASC', 'NULLS LAST') AS days
       FROM prev GROUP BY batch_id, filial),
ht AS (SELECT filial, count(*) AS n FROM h GROUP BY filial)
SELECT pb.batch_id, pb.filial, pb.removed::BIGINT AS removed, pb.batch_rows::BIGINT AS batch_rows, pb.days,
       (coalesce(ht.n, 0) + sum(pb.batch_rows - pb.removed) OVER (
            PARTITION BY pb.filial ORDER BY pb.loaded_at, pb.batch_id ROWS UNBOUNDED PRECEDING))::BIGINT AS total
FROM pb LEFT JOIN ht ON pb.filial = ht.filial"""

INTRADAY_SNAPSHOT_CHANGES_SQL = f"""WITH {gold_ctes()},
bd AS (SELECT filial, sale_day, batch_id, max(batch_time) AS loaded_at, count(*) AS n FROM b GROUP BY ALL),
seq AS (SELECT *, lag(batch_id) OVER (PARTITION BY filial, sale_day ORDER BY loaded_at, batch_id) AS prev_batch_id,
               lag(n) OVER (PARTITION BY filial, sale_day ORDER BY loaded_at, batch_id) AS prev_rows FROM bd),
nums AS (SELECT DISTINCT filial, sale_day, batch_id, numero_venda FROM b)
SELECT s.filial, s.sale_day, s.batch_id, s.prev_batch_id,
  (SELECT count(*) FROM nums c WHERE c.filial = s.filial AND c.sale_day IS NOT DISTINCT FROM s.sale_day
     AND c.batch_id = s.batch_id AND NOT EXISTS (SELECT 1 FROM nums p WHERE p.filial = s.filial
     AND p.sale_day IS NOT DISTINCT FROM s.sale_day AND p.batch_id = s.prev_batch_id AND p.numero_venda = c.numero_venda))
    AS added,
  (SELECT count(*) FROM nums p WHERE p.filial = s.filial AND p.sale_day IS NOT DISTINCT FROM s.sale_day
     AND p.batch_id = s.prev_batch_id AND NOT EXISTS (SELECT 1 FROM nums c WHERE c.filial = s.filial
     AND c.sale_day IS NOT DISTINCT FROM s.sale_day AND c.batch_id = s.batch_id AND c.numero_venda = p.numero_venda))
    AS removed,
  s.n AS rows, s.prev_rows
FROM seq s WHERE s.prev_batch_id IS NOT NULL"""

VANISHED_SALES_SQL = f"""WITH {gold_ctes()},
cand AS (SELECT filial, sale_day, numero_venda FROM h
         UNION SELECT filial, sale_day, numero_venda FROM b),
last_b AS (SELECT filial, sale_day, numero_venda,
                  arg_max(batch_id, {{'t': batch_time, 'i': batch_id}}) AS last_batch_id
           FROM b GROUP BY ALL)
SELECT c.filial, c.sale_day, c.numero_venda, l.last_batch_id
FROM cand c LEFT JOIN last_b l ON c.filial = l.filial AND c.sale_day IS NOT DISTINCT FROM l.sale_day
     AND c.numero_venda = l.numero_venda
WHERE NOT EXISTS (SELECT 1 FROM gold g WHERE g.filial = c.filial AND g.sale_day IS NOT DISTINCT FROM c.sale_day
                  AND g.numero_venda = c.numero_venda)
  AND EXISTS (SELECT 1 FROM gold g WHERE g.filial = c.filial AND g.sale_day IS NOT DISTINCT FROM c.sale_day)"""

GOLD_PREVIEW_SQL = f"""WITH {gold_ctes()}
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY filial ORDER BY sale_day NULLS LAST, numero_venda, vendedor, cliente,
         tipo_venda, data_venda NULLS LAST, valor_total, comissao_vendedor, comissao_supervisor)::INTEGER AS pos
  FROM gold) WHERE pos <= 5"""
