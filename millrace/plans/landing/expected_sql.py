"""DuckDB reference queries for the expected landing zone results."""

CSV_LINES = r"""
split_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY folder, file_name) AS is_header,
           list_transform(
               CASE WHEN folder = 'flights' THEN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
                    ELSE regexp_extract_all('|' || line, '\|((?:"(?:[^"]|"")*"?)?[^|]*)', 1) END,
               lambda raw: CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END) AS fields
    FROM landing_lines WHERE folder IN ('flights', 'sales_csv')
),
data_lines AS (SELECT * FROM split_lines WHERE NOT is_header AND regexp_matches(line, '\S'))"""


def _integer_field_sql(position: int, sql_type: str) -> str:
    return rf"try_cast(regexp_extract(fields[{position}], '^[+-]?\d+$') AS {sql_type})"


FLIGHTS = f"""{CSV_LINES},
flights AS (
    SELECT file_name, line_no, try_cast(fields[1] AS DATE) AS flight_date, {_integer_field_sql(2, "INT")} AS delay,
           {_integer_field_sql(3, "INT")} AS distance, nullif(fields[4], '') AS origin, nullif(fields[5], '') AS destination
    FROM data_lines WHERE folder = 'flights'
)"""

SALES = f"""{CSV_LINES},
sales AS (
    SELECT file_name, {_integer_field_sql(1, "BIGINT")} AS order_id, nullif(fields[2], '') AS email,
           {_integer_field_sql(3, "BIGINT")} AS transactions_timestamp, {_integer_field_sql(4, "INT")} AS total_item_quantity,
           try_cast(fields[5] AS DOUBLE) AS purchase_revenue_in_usd, {_integer_field_sql(6, "INT")} AS unique_items,
           nullif(fields[7], '') AS items
    FROM data_lines WHERE folder = 'sales_csv'
)"""

FLIGHT_SUMMARY = f"""
WITH {FLIGHTS}
SELECT count(*) AS total_flights, count(*) FILTER (origin = 'LAX' AND destination = 'BOS') AS lax_bos_flights,
       count(*) FILTER (origin = 'BOS' AND destination = 'LAX') AS bos_lax_flights,
       max(delay) AS longest_delay, count(DISTINCT origin) AS distinct_origins
FROM flights
"""

ROUTE_TOTALS = f"""
WITH {FLIGHTS}
SELECT least(origin, destination) AS airport_a, greatest(origin, destination) AS airport_b,
       count(*) AS flight_count, sum(delay)::BIGINT AS total_delay
FROM flights GROUP BY ALL
"""

FLIGHTS_AFTER_SKIPPED_ROWS = f"""
WITH {FLIGHTS}
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS row_no, * EXCLUDE (file_name, line_no)
FROM flights QUALIFY row_no > 10
"""

FLIGHTS_WITHOUT_ROW_RANGE = f"""
WITH {FLIGHTS}
SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_no, * EXCLUDE (file_name, line_no)
FROM flights QUALIFY row_no NOT BETWEEN 11 AND 20
"""

STRICT_LOAD_REPORT = f"""
WITH {CSV_LINES},
judged AS (
    SELECT folder, len(data_lines.fields) != len(header.fields) AS malformed
    FROM data_lines JOIN (SELECT * FROM split_lines WHERE is_header) AS header USING (folder, file_name)
)
SELECT folder, count(malformed) AS data_lines, count(*) FILTER (malformed) AS malformed_lines,
       malformed_lines = 0 AS loaded, CASE WHEN malformed_lines = 0 THEN count(malformed) ELSE 0 END AS rows_loaded
FROM (VALUES ('flights'), ('sales_csv')) AS folders(folder) LEFT JOIN judged USING (folder) GROUP BY folder
"""

CSV_COLUMN_TYPES = rf"""
WITH {CSV_LINES},
cells AS (
    SELECT folder, is_header, file_name = min(file_name) OVER (PARTITION BY folder) AS in_first_file,
           generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS cell
    FROM split_lines
),
types AS (
    SELECT folder, column_no,
           CASE WHEN bool_and(regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS INT) IS NOT NULL) THEN 'int'
                WHEN bool_and(regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL)
                THEN 'bigint'
                WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
                WHEN bool_and(regexp_full_match(cell, '\d\d\d\d-\d\d-\d\d') AND try_cast(cell AS DATE) IS NOT NULL)
                THEN 'date' END AS data_type
    FROM cells WHERE NOT is_header AND cell != '' GROUP BY ALL
)
SELECT folder, column_no, cell AS column_name, coalesce(data_type, 'string') AS data_type
FROM cells LEFT JOIN types USING (folder, column_no) WHERE is_header AND in_first_file
"""

LATE_ROUTE_SHARES = f"""
WITH {FLIGHTS}
SELECT origin, destination, count(*) AS late_flights, max(delay) AS longest_delay,
       count(*) / sum(count(*)) OVER () AS share
FROM flights WHERE delay > 120 AND flight_date IS NOT NULL GROUP BY origin, destination
"""
