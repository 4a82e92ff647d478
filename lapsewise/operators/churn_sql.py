"""Plain DuckDB statements of jobs that one short query states, for checking the DataFrame plans.

Each reads views named after the tables and has no step in common with the plans.
"""

from __future__ import annotations

_VALID = """
SELECT DISTINCT * FROM order_lines
WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL"""

ANALYSIS_DATE_SQL = f"SELECT max(order_date)::DATE AS analysis_date FROM ({_VALID})"

ORDER_TOTALS_SQL = f"""
SELECT order_id, customer_id, order_date, count(*) AS lines, sum(sales) AS sales, sum(profit) AS profit
FROM ({_VALID}) GROUP BY ALL"""

REPEATED_LINES_SQL = """
SELECT line_id, count(*) AS copies, count(DISTINCT o) = 1 AS identical,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (SELECT line_id, loaded_at, o FROM order_lines AS o)
GROUP BY line_id HAVING count(*) > 1"""

ORDER_LINE_VIOLATIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_lines)
SELECT 'missing_customer_id' AS kind, line_id::VARCHAR AS subject, NULL::BIGINT AS detail FROM d WHERE customer_id IS NULL
UNION ALL
SELECT 'missing_order_id', line_id::VARCHAR, NULL::BIGINT FROM d WHERE order_id IS NULL
UNION ALL
SELECT 'missing_order_date', line_id::VARCHAR, NULL::BIGINT FROM d WHERE order_date IS NULL
UNION ALL
SELECT 'multiple_names', customer_id, count(DISTINCT customer_name) FROM d
WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT customer_name) > 1"""

STAR_ORDER_LINES_SQL = """
SELECT o.o_orderkey AS order_id, o.o_custkey AS customer_id, c.c_name AS customer_name,
       o.o_orderdate::DATE AS order_date,
       (l.l_extendedprice::DECIMAL(12,2) * (1 - l.l_discount::DECIMAL(3,2)))::DECIMAL(18,4) AS sales,
       ((l.l_extendedprice::DECIMAL(12,2) * (1 - l.l_discount::DECIMAL(3,2)))
         - l.l_quantity::INTEGER * p.p_retailprice::DECIMAL(8,2))::DECIMAL(18,4) AS profit,
       c.c_mktsegment AS segment, r.r_name AS region, n.n_name AS state,
       n.n_name || '-' || (o.o_orderkey % 10)::VARCHAR AS city
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN part p ON l.l_partkey = p.p_partkey
JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey"""

_LINE_COLUMNS = (
    "line_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, region, "
    "state, city, postal_code, product_id, category, sub_category, product_name, quantity, discount, sales, profit"
)

APPLY_ORDER_LINE_CHANGES_SQL = f"""
WITH l AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn
                   FROM (SELECT DISTINCT * FROM order_lines)) WHERE rn = 1
),
c AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY changed_at DESC, change_id DESC) AS rn
                   FROM (SELECT DISTINCT * FROM order_line_changes)) WHERE rn = 1
),
merged AS (
    SELECT {", ".join(f"CASE WHEN c.op IS NOT NULL THEN c.{x} ELSE l.{x} END AS {x}" for x in _LINE_COLUMNS.split(", ") if x != "line_id")},
           coalesce(c.line_id, l.line_id) AS line_id,
           CASE WHEN c.op IS NOT NULL THEN c.changed_at ELSE l.loaded_at END AS loaded_at, c.op AS op
    FROM l FULL OUTER JOIN c ON l.line_id = c.line_id
)
SELECT {_LINE_COLUMNS}, loaded_at FROM merged WHERE op IS NULL OR op <> 'D'"""

# Customers times quarters is small enough for a plain statement, not for a large table.
REVENUE_RETENTION_BRIDGE_SQL = """
WITH v AS (
    SELECT DISTINCT * FROM order_lines WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL
), s AS (
    SELECT customer_id, date_trunc('quarter', order_date)::DATE AS q, coalesce(sum(sales), 0) AS sales FROM v GROUP BY ALL
), quarters AS (
    SELECT unnest(generate_series(min(q), max(q), INTERVAL 3 MONTH))::DATE AS q FROM s
), pairs AS (
    SELECT quarters.q, now.sales AS now, before.sales AS before, f.first_q
    FROM quarters CROSS JOIN (SELECT customer_id, min(q) AS first_q FROM s GROUP BY 1) f
    LEFT JOIN s now ON now.customer_id = f.customer_id AND now.q = quarters.q
    LEFT JOIN s before ON before.customer_id = f.customer_id AND before.q = quarters.q - INTERVAL 3 MONTH
), sums AS (
    SELECT q, coalesce(sum(before), 0) AS opening, coalesce(sum(now) FILTER (first_q = q), 0) AS new,
           coalesce(sum(now) FILTER (before IS NULL AND first_q < q), 0) AS reactivated,
           coalesce(sum(now - before) FILTER (now > before), 0) AS expansion,
           coalesce(sum(before - now) FILTER (now < before), 0) AS contraction,
           coalesce(sum(before) FILTER (now IS NULL), 0) AS lost, coalesce(sum(now), 0) AS closing
    FROM pairs GROUP BY q
)
SELECT q AS quarter_start, opening::DECIMAL(28,4) AS opening_sales, new::DECIMAL(28,4) AS new_sales,
       reactivated::DECIMAL(28,4) AS reactivated_sales, expansion::DECIMAL(28,4) AS expansion_sales,
       contraction::DECIMAL(28,4) AS contraction_sales, lost::DECIMAL(28,4) AS lost_sales, closing::DECIMAL(28,4) AS closing_sales,
       CASE WHEN opening <> 0 THEN round(100 * (opening + expansion - contraction - lost)::DOUBLE / opening::DOUBLE, 2) END::DECIMAL(18,2) AS net_retention_pct
FROM sums
"""
