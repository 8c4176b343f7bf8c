"""DuckDB reference queries for the expected dashboard results."""

PING_COUNTS = """
SELECT user_id, count(*) AS total_records,
       row_number() OVER (ORDER BY count(*) DESC, user_id NULLS FIRST) AS list_position, count(*) > 15 AS alert
FROM events GROUP BY user_id
"""

PING_PERIOD_AVERAGES = """
SELECT user_id, time_bucket(INTERVAL 3 MINUTES, ts, TIMESTAMP '1970-01-01') + INTERVAL 3 MINUTES AS end_time,
       avg(value) AS avg_ping
FROM events WHERE ts IS NOT NULL GROUP BY ALL
"""

PING_SUMMARIES = """
SELECT user_id, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS total_records, avg(value) AS total_avg_ping
FROM events GROUP BY user_id
"""

STATUS_STREAKS = """
WITH placed AS (
    SELECT ts, event_type, row_number() OVER (ORDER BY ts, event_id, event_type NULLS FIRST) AS place
    FROM events WHERE ts IS NOT NULL
),
islands AS (SELECT *, place - row_number() OVER (PARTITION BY event_type ORDER BY place) AS island FROM placed)
SELECT row_number() OVER (ORDER BY min(place)) AS streak_no, event_type,
       min(ts) AS start_time, max(ts) AS end_time, count(*) AS streak_rows
FROM islands GROUP BY event_type, island
"""

NEIGHBOURING_BALANCES = """
SELECT c_custkey, c_mktsegment, c_acctbal,
       lag(c_acctbal) OVER segment AS lag_acctbal, lead(c_acctbal, 3, 0) OVER segment AS lead_acctbal
FROM customer WINDOW segment AS (PARTITION BY c_mktsegment ORDER BY c_acctbal NULLS FIRST, c_custkey)
"""

RUNNING_REVENUE = """
SELECT o_orderkey, o_orderdate, o_totalprice, sum(o_totalprice) OVER (ORDER BY o_orderdate NULLS FIRST) AS running_total
FROM orders
"""

SWAPPED_NAMES = """
SELECT c_custkey, c_name,
       coalesce(CASE c_custkey % 2 WHEN 1 THEN lead(c_name, 3) OVER keys WHEN 0 THEN lag(c_name, 3) OVER keys END,
                c_name) AS exchanged_name
FROM customer WINDOW keys AS (ORDER BY c_custkey)
"""

PARTS_ZIPPED_WITH_CUSTOMERS = """
SELECT *
FROM (SELECT row_number() OVER (ORDER BY p_partkey) AS row_no, p_partkey, p_size FROM part)
JOIN (SELECT row_number() OVER (ORDER BY c_custkey) AS row_no, c_custkey, c_name FROM customer) USING (row_no)
"""
