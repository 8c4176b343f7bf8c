"""DuckDB SQL queries that define the expected results of the retail plans."""

ORDER_RULE_COUNTS = """
WITH verdicts AS (
    SELECT count(*) AS total, count(order_number) AS valid_order_number,
           count(*) FILTER (regexp_full_match(order_datetime, '[0-9]+')) AS valid_order_time,
           count(*) FILTER (len(ordered_products) > 0) AS has_products
    FROM retail_orders
)
SELECT rule_name, passed_rows, total - passed_rows AS failed_rows
FROM verdicts UNPIVOT (passed_rows FOR rule_name IN (valid_order_number, valid_order_time, has_products))
"""

NEW_YORK_CUSTOMERS = """
SELECT customer_id, state, city, units_purchased, loyalty_segment FROM retail_customers WHERE state = 'NY'
"""

UNITS_BY_STATE_FILTER = """
SELECT NULL::VARCHAR AS state_filter, customer_id, units_purchased FROM retail_customers
UNION ALL
SELECT state, customer_id, units_purchased FROM retail_customers WHERE state = 'CA'
"""
