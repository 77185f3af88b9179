"""Reference SQL of the audits, over the stage tables."""

from tessera.warehouse.audit import CODED
from tessera.warehouse.sql import DIM_MENU_SQL, LOAD_ORDERS_SQL, ORDER_ITEMS_SQL

MENU_PRICE_AUDIT_SQL = f"""
WITH items AS ({ORDER_ITEMS_SQL}), menu AS ({DIM_MENU_SQL})
SELECT i.order_item_id, i.order_id_fk AS order_id, i.menu_id_fk AS menu_id, i.created_dt, i.price, m.price AS menu_price,
       CAST(i.price - m.price AS DECIMAL(11,2)) AS difference
FROM items i LEFT JOIN menu m ON m.menu_id = i.menu_id_fk AND m.eff_start_date <= i.created_dt
  AND (m.eff_end_date > i.created_dt OR m.eff_end_date IS NULL)
WHERE i.price IS DISTINCT FROM m.price"""

ORDER_TOTAL_CHECK_SQL = f"""
WITH items AS ({ORDER_ITEMS_SQL}), orders AS ({LOAD_ORDERS_SQL}),
sums AS (SELECT o.order_id, any_value(o.total_amount) AS total_amount, count(i.order_item_id) AS line_count,
                CAST(coalesce(sum(i.subtotal), 0) AS DECIMAL(38,2)) AS lines_total
         FROM orders o LEFT JOIN items i ON i.order_id_fk = o.order_id GROUP BY o.order_id)
SELECT order_id, total_amount, line_count, lines_total, CAST(total_amount - lines_total AS DECIMAL(38,2)) AS difference
FROM sums WHERE total_amount IS DISTINCT FROM lines_total"""

VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'stg_{table}' AS table_name, '{column}' AS column_name, {column} AS value, count({column}) AS occurrences "
    f"FROM stg_{table} GROUP BY {column}"
    for table, columns in CODED.items()
    for column in columns
)
