"""Reference SQL (DuckDB dialect) stating what the sales reports return.

Each query builds the typed Gold seller rows with the CTEs of
:mod:`storeledger.plans.gold_sql` and aggregates them directly.
"""

from storeledger.plans.gold_sql import gold_ctes

_G = gold_ctes()

SALES_BY_BRANCH_SELLER_SQL = f"""WITH {_G}
SELECT filial, vendedor, count(*) AS sales, sum(amount) AS amount, sum(seller_commission) AS seller_commission,
       sum(supervisor_commission) AS supervisor_commission
FROM typed GROUP BY filial, vendedor"""

DAILY_BRANCH_SALES_SQL = f"""WITH {_G}
SELECT filial, sale_day, count(*) AS sales, sum(amount) AS amount, sum(seller_commission) AS seller_commission,
       sum(supervisor_commission) AS supervisor_commission, count(DISTINCT cliente) AS customers
FROM typed GROUP BY filial, sale_day"""

SELLER_COMMISSION_STATEMENT_SQL = f"""WITH {_G}
SELECT filial, vendedor, strftime(sale_date, '%Y-%m') AS month, count(*) AS sales, sum(amount) AS amount,
       sum(seller_commission) AS seller_commission, sum(supervisor_commission) AS supervisor_commission
FROM typed WHERE sale_date IS NOT NULL GROUP BY ALL"""

SALE_TYPE_MIX_SQL = f"""WITH {_G},
t AS (SELECT filial, tipo_venda, count(*) AS sales, sum(amount) AS amount FROM typed GROUP BY ALL),
tot AS (SELECT filial, sum(amount) AS total FROM typed GROUP BY filial)
SELECT t.filial, t.tipo_venda, t.sales, t.amount,
       CASE WHEN tot.total IS NULL OR tot.total = 0 THEN NULL ELSE t.amount::DOUBLE / tot.total::DOUBLE END AS share
FROM t JOIN tot USING (filial)"""

TOP_CUSTOMERS_PER_BRANCH_SQL = f"""WITH {_G},
c AS (SELECT filial, cliente, sum(amount) AS amount, count(*) AS sales FROM typed GROUP BY ALL HAVING sum(amount) IS NOT NULL)
SELECT filial, pos, cliente, amount, sales FROM (
  SELECT *, row_number() OVER (PARTITION BY filial ORDER BY amount DESC, cliente ASC)::INTEGER AS pos FROM c)
WHERE pos <= 10"""

_MONTHLY = f"""WITH {_G},
m AS (SELECT filial, strftime(sale_date, '%Y-%m') AS month, vendedor, coalesce(sum(amount), 0) AS amount
      FROM typed WHERE sale_date IS NOT NULL GROUP BY ALL)"""

SELLER_RANKING_MONTHLY_SQL = f"""{_MONTHLY}
SELECT filial, month, vendedor, amount,
       (1 + (SELECT count(*) FROM m o WHERE o.filial = m.filial AND o.month = m.month AND o.amount > m.amount))::INTEGER
         AS rank
FROM m"""

SELLER_SHARE_OF_BRANCH_SQL = f"""{_MONTHLY},
tot AS (SELECT filial, month, sum(amount) AS total FROM m GROUP BY ALL)
SELECT m.filial, m.month, m.vendedor, m.amount,
       CASE WHEN tot.total = 0 THEN NULL ELSE m.amount::DOUBLE / tot.total::DOUBLE END AS share
FROM m JOIN tot USING (filial, month)"""

DUPLICATE_SALE_NUMBERS_SQL = f"""WITH {_G}
SELECT filial, sale_day, numero_venda, count(*) AS copies,
       count(DISTINCT (vendedor, cliente, tipo_venda, data_venda, numero_venda, valor_total, comissao_vendedor,
                       comissao_supervisor, filial)) AS variants
FROM typed GROUP BY filial, sale_day, numero_venda HAVING count(*) >= 2"""

CUSTOMER_PURCHASE_HISTORY_SQL = f"""WITH {_G}
SELECT filial, cliente, min(sale_date) AS first_day, max(sale_date) AS last_day, count(*) AS sales,
       count(DISTINCT sale_date) AS days, sum(amount) AS amount
FROM typed GROUP BY filial, cliente"""

REPEAT_CUSTOMERS_SQL = f"""WITH {_G},
c AS (SELECT filial, cliente, count(DISTINCT sale_date) AS days FROM typed GROUP BY ALL)
SELECT filial, count(*) AS customers, count(*) FILTER (WHERE days >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE days >= 2))::DOUBLE / count(*) AS repeat_share
FROM c GROUP BY filial"""

SALE_NUMBER_GAPS_SQL = f"""WITH {_G},
n AS (SELECT filial, sale_day, TRY_CAST(numero_venda AS BIGINT) AS no FROM typed
      WHERE regexp_full_match(numero_venda, '[0-9]+'))
SELECT filial, sale_day, min(no) AS first_no, max(no) AS last_no, count(DISTINCT no) AS present,
       max(no) - min(no) + 1 - count(DISTINCT no) AS missing
FROM n WHERE no IS NOT NULL GROUP BY filial, sale_day"""

DAILY_SALES_ROLLING_7D_SQL = f"""WITH {_G},
d AS (SELECT filial, sale_date, coalesce(sum(amount), 0) AS amount FROM typed
      WHERE sale_date IS NOT NULL GROUP BY ALL)
SELECT d.filial, d.sale_date, d.amount,
       (SELECT sum(o.amount) FROM d o WHERE o.filial = d.filial
          AND o.sale_date BETWEEN d.sale_date - INTERVAL 6 DAY AND d.sale_date) AS amount_7d
FROM d"""

BRANCH_MONTHLY_GROWTH_SQL = f"""WITH {_G},
m AS (SELECT filial, strftime(sale_date, '%Y-%m') AS month, coalesce(sum(amount), 0) AS amount
      FROM typed WHERE sale_date IS NOT NULL GROUP BY ALL)
SELECT m.filial, m.month, m.amount, p.amount AS prev_amount,
       CASE WHEN p.amount IS NULL OR p.amount = 0 THEN NULL ELSE m.amount::DOUBLE / p.amount::DOUBLE - 1 END AS growth
FROM m LEFT JOIN m p ON p.filial = m.filial
  AND p.month = strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""

SALES_ROLLUP_BRANCH_SELLER_SQL = f"""WITH {_G}
SELECT 'seller' AS level, filial, vendedor, count(*) AS sales, sum(amount) AS amount FROM typed GROUP BY filial, vendedor
UNION ALL
SELECT 'branch', filial, NULL, count(*), sum(amount) FROM typed GROUP BY filial
UNION ALL
SELECT 'all', NULL, NULL, count(*), sum(amount) FROM typed"""
