"""DuckDB SQL queries that define the expected results of the shop plans."""

from millrace.plans.landing.expected_sql import SALES
from millrace.plans.shop.clicks import EVENT_NAMES
from millrace.plans.shop.orders import PRODUCT_COLUMNS

_EVENT_JSON_SCHEMA = """{
    "user_id": "VARCHAR", "event_timestamp": "BIGINT", "event_name": "VARCHAR", "event_previous_timestamp": "BIGINT",
    "user_first_touch_timestamp": "BIGINT", "device": "VARCHAR", "traffic_source": "VARCHAR",
    "geo": {"city": "VARCHAR", "state": "VARCHAR"},
    "ecommerce": {"purchase_revenue_in_usd": "DOUBLE", "total_item_quantity": "BIGINT", "unique_items": "BIGINT"},
    "items": [{"coupon": "VARCHAR", "item_id": "VARCHAR", "item_name": "VARCHAR", "item_revenue_in_usd": "DOUBLE",
               "price_in_usd": "DOUBLE", "quantity": "BIGINT"}]
}"""

MESSAGES = """
messages AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc
    FROM (SELECT *, try(decode(msg_key)) AS key_text, try(decode(msg_value)) AS text FROM click_messages)
)"""

NEW_EVENTS = f"""{MESSAGES},
new_events AS (
    SELECT * EXCLUDE (doc) REPLACE (CASE WHEN json_type(doc, '$.geo') = 'OBJECT' THEN geo END AS geo,
                                    CASE WHEN json_type(doc, '$.ecommerce') = 'OBJECT' THEN ecommerce END AS ecommerce)
    FROM (SELECT doc, unnest(json_transform(doc, '{_EVENT_JSON_SCHEMA}')) FROM messages)
)"""

PARSED_EVENTS = f"WITH {NEW_EVENTS} SELECT * FROM new_events"

MESSAGE_PATHS = f"""
WITH {MESSAGES}
SELECT msg_partition, msg_offset, key_text, doc ->> '$.device' AS device, doc ->> '$.geo.city' AS city FROM messages
"""

FIRST_PURCHASE_MESSAGE = f"""
WITH {MESSAGES}
SELECT msg_partition, msg_offset, key_text, text AS value_text FROM messages WHERE (doc ->> 'event_name') = 'finalize'
ORDER BY msg_key NULLS FIRST, msg_partition, msg_offset, topic LIMIT 1
"""


def _event_set_operation_sql(operation: str) -> str:
    return f"""
WITH {NEW_EVENTS}
SELECT user_id, event_timestamp, event_name, device, traffic_source, len(items)::INT AS item_count
FROM (SELECT * FROM new_events {operation} SELECT * FROM web_events)
"""


ALL_DISTINCT_EVENTS = _event_set_operation_sql("UNION")
REPLAYED_EVENTS = _event_set_operation_sql("INTERSECT")
UNSEEN_EVENTS = _event_set_operation_sql("EXCEPT")

EVENTS_AFTER_MERGE = f"""
WITH {NEW_EVENTS}
SELECT user_id, event_timestamp, event_name, traffic_source, false AS inserted FROM web_events
UNION ALL
SELECT user_id, event_timestamp, event_name, traffic_source, true
FROM new_events ANTI JOIN web_events USING (user_id, event_timestamp) WHERE traffic_source = 'email'
"""

EVENTS_WITHOUT_KIOSKS = """
SELECT user_id, event_timestamp, event_name, device FROM web_events WHERE device IS DISTINCT FROM 'kiosk'
"""

_EVENT_COUNT_EXPRS = ", ".join(
    f"nullif(count(*) FILTER (event_name = '{name}'), 0) AS {name}"
    for name in EVENT_NAMES
)
USER_EVENT_COUNTS = (
    f"SELECT user_id, {_EVENT_COUNT_EXPRS} FROM web_events GROUP BY user_id"
)

_QUANTITY_EXPRS = ", ".join(
    f"sum(item.quantity) FILTER (item.item_id = '{item_id}')::BIGINT AS {name}"
    for name, item_id in PRODUCT_COLUMNS.items()
)
ORDER_QUANTITIES = f"""
SELECT order_id, email, transaction_timestamp, total_item_quantity, purchase_revenue_in_usd, unique_items,
       {_QUANTITY_EXPRS}
FROM (SELECT *, unnest(items) AS item FROM shop_orders) WHERE item.item_id IN (SELECT item_id FROM item_lookup)
GROUP BY ALL
"""

CLICKPATHS = f"""
SELECT counts.*, quantities.* EXCLUDE (email)
FROM ({USER_EVENT_COUNTS}) AS counts
JOIN shop_users USING (user_id)
JOIN ({ORDER_QUANTITIES}) AS quantities USING (email)
"""

CART_HISTORIES = """
WITH names AS (
    SELECT user_id, list_sort(list_distinct(list(event_name))) AS event_history FROM web_events GROUP BY user_id
),
held AS (SELECT DISTINCT user_id, item.item_id FROM (SELECT user_id, unnest(items) AS item FROM web_events)),
carts AS (SELECT user_id, list(item_id ORDER BY item_id NULLS FIRST) AS ids FROM held GROUP BY user_id)
SELECT names.*, coalesce(ids, []) AS cart_history
FROM names LEFT JOIN carts ON names.user_id IS NOT DISTINCT FROM carts.user_id
"""

NUMBERED_EVENTS = """
SELECT user_id,
       row_number() OVER (PARTITION BY user_id
                          ORDER BY event_timestamp NULLS FIRST, event_name NULLS FIRST) AS event_no,
       event_timestamp, event_name
FROM web_events
"""

# DuckDB's case mapping is one-to-one, so first replace the sharp s, which uppercases to two characters.
LABELLED_EVENTS = """
SELECT user_id, event_timestamp, event_name, upper(replace(geo.city, 'ß', 'ss')) || '!!!' AS loud_city,
       CASE event_name WHEN 'finalize' THEN 'purchase' WHEN 'add_item' THEN 'basket' WHEN 'main' THEN 'home main'
            ELSE 'page ' || event_name END AS event_label
FROM web_events
"""

KING_ITEM_REVENUES = """
SELECT order_id, list_transform(kings, lambda king: king.item_id) AS king_item_ids, item_revenues,
       try_cast(coalesce(list_sum(item_revenues), 0) AS BIGINT) AS total_cents
FROM (
    SELECT *, [try_cast(trunc(king.item_revenue_in_usd * 100) AS BIGINT) FOR king IN kings] AS item_revenues
    FROM (SELECT order_id, list_filter(items, lambda item: ends_with(item.item_id, 'K')) AS kings FROM shop_orders)
) WHERE len(kings) > 0
"""


def _contains_product_sql(product_type: str) -> str:
    return f"""CASE WHEN len(list_filter(items, lambda item: ends_with(item.item_name, '{product_type}'))) > 0 THEN true
                    WHEN len(list_filter(items, lambda item: item.item_name IS NULL)) = 0 THEN false END"""


PRODUCT_FLAGS = f"SELECT order_id, {_contains_product_sql('Mattress')} AS mattress, {_contains_product_sql('Pillow')} AS pillow FROM shop_orders"

LEADING_PRODUCT_COUNTS = """
SELECT item_id, name, count(*) AS appearances
FROM (SELECT unnest(items[1:4]) AS item FROM shop_orders) JOIN item_lookup ON item.item_id = item_id GROUP BY ALL
"""

DATED_ORDERS = "dated AS (SELECT *, make_timestamp(transaction_timestamp)::DATE AS order_date FROM shop_orders)"

UNITS_PER_PRODUCT_AND_DAY = f"""
WITH {DATED_ORDERS},
sold AS (SELECT order_date, unnest(items) AS item FROM dated),
cells AS (
    SELECT unnest((SELECT list(item_id) FROM item_lookup)) AS item_id, order_date
    FROM (SELECT DISTINCT order_date FROM dated WHERE order_date IS NOT NULL)
)
SELECT item_id, cells.order_date, coalesce(sum(item.quantity), 0)::BIGINT AS units
FROM cells LEFT JOIN sold ON item.item_id = item_id AND sold.order_date = cells.order_date GROUP BY ALL
"""

UNIONED_ORDERS = """
SELECT order_id, email, purchase_revenue_in_usd FROM shop_orders
UNION ALL BY NAME
SELECT customer_id, customer_name, order_number AS order_id FROM retail_orders
"""

DATED_PURCHASES = f"""
WITH {DATED_ORDERS}
SELECT order_id::VARCHAR AS id, transaction_timestamp::VARCHAR AS transaction_timestamp,
       purchase_revenue_in_usd AS price,
       order_date AS purchase_date, coalesce(order_date > DATE '2020-01-01', false) AS valid_date
FROM dated
"""

CONSTRAINT_VIOLATIONS = f"""
WITH {DATED_ORDERS},
counts AS (
    SELECT count(*) FILTER ((order_date > DATE '2020-01-01') IS NOT TRUE) AS valid_date,
           count(*) FILTER (order_id IS NULL) AS id_present, count(*) FILTER (email IS NULL) AS email_present
    FROM dated
)
SELECT *, violating_rows = 0 AS added
FROM counts UNPIVOT (violating_rows FOR rule_name IN (valid_date, id_present, email_present))
"""

CORRECTED_ORDERS = """
SELECT order_id, email,
       CASE WHEN starts_with(email, 't') THEN purchase_revenue_in_usd + 1
            ELSE purchase_revenue_in_usd END AS purchase_revenue_in_usd
FROM shop_orders
"""

DAYS_AFTER_RELOAD = f"""
WITH {SALES}, {DATED_ORDERS},
delivered AS (SELECT make_timestamp(transactions_timestamp)::DATE AS order_date, purchase_revenue_in_usd FROM sales)
SELECT order_date, count(*) AS order_rows, sum(purchase_revenue_in_usd) AS revenue, true AS replaced
FROM delivered GROUP BY order_date
UNION ALL
SELECT order_date, count(*), sum(purchase_revenue_in_usd), false
FROM dated ANTI JOIN delivered ON dated.order_date IS NOT DISTINCT FROM delivered.order_date GROUP BY order_date
"""

_USER_COLUMNS = ("user_id", "user_first_touch_timestamp", "email", "updated")

FEED_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS total_rows, count({name}) AS non_null_rows,
               count(*) FILTER ({name} IS NULL) AS null_rows,
               (SELECT count(*) FROM users_dirty WHERE COLUMNS(*) IS NULL) AS all_null_rows
        FROM users_dirty"""
    for name in _USER_COLUMNS
)

FEED_DISTINCT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{subject}' AS subject, (SELECT count(*) FROM (SELECT {select_body})) AS total_count,
               (SELECT count(*) FROM (SELECT DISTINCT {select_body})) AS distinct_count"""
    for subject, select_body in {
        **{
            name: f"{name} FROM users_dirty WHERE {name} IS NOT NULL"
            for name in _USER_COLUMNS
        },
        "id_and_first_touch": "user_id, user_first_touch_timestamp FROM users_dirty WHERE user_id IS NOT NULL",
        "complete_rows": "* FROM users_dirty WHERE COLUMNS(*) IS NOT NULL",
        "all_rows": "* FROM users_dirty",
    }.items()
)

DISTINCT_FEED_ROWS = "SELECT DISTINCT * FROM users_dirty"

_VISITS = """
visits AS (
    SELECT user_id, user_first_touch_timestamp, max(email) AS email, max(updated) AS updated
    FROM users_dirty WHERE user_id IS NOT NULL GROUP BY ALL
)"""

USER_KEY_CHECKS = f"WITH {_VISITS} " + " UNION ALL ".join(
    f"""SELECT '{check_name}' AS check_name, count(*) AS keys_checked, count(*) FILTER (n > 1) AS violating_keys,
               coalesce(max(n), 0) AS max_rows, coalesce(max(n), 0) <= 1 AS passed
        FROM (SELECT count(*) AS n FROM visits WHERE {key} IS NOT NULL GROUP BY {key})"""
    for check_name, key in (
        ("no_duplicate_ids", "user_id"),
        ("at_most_one_id", "email"),
    )
)

CLEAN_USERS = rf"""
WITH {_VISITS}
SELECT *, make_timestamp(user_first_touch_timestamp) AS first_touch,
       strftime(first_touch, '%b %-d, %Y') AS first_touch_date, strftime(first_touch, '%H:%M:%S') AS first_touch_time,
       regexp_extract(email, '@([^\r\n]*)', 1) AS email_domain
FROM visits
"""

USERS_AFTER_MERGE = """
WITH feed AS (
    SELECT user_id, max(user_first_touch_timestamp) AS user_first_touch_timestamp, max(email) AS email,
           max(updated) AS updated
    FROM users_dirty WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, known.user_first_touch_timestamp, coalesce(known.email, feed.email) AS email,
       CASE WHEN known.email IS NULL AND feed.email IS NOT NULL THEN feed.updated ELSE known.updated END AS updated,
       CASE WHEN known.email IS NULL AND feed.email IS NOT NULL THEN 'updated' ELSE 'kept' END AS outcome
FROM shop_users AS known LEFT JOIN feed USING (user_id)
UNION ALL
SELECT *, 'inserted' FROM feed ANTI JOIN shop_users USING (user_id)
"""

EXPORTED_USERS = "SELECT user_id, user_first_touch_timestamp, email FROM shop_users"

USERS_BY_FIRST_TOUCH = """
SELECT user_id, user_first_touch_timestamp, email, make_timestamp(user_first_touch_timestamp)::DATE AS first_touch_date
FROM shop_users
"""

UNIONED_USER_TOTALS = """
SELECT user_id, count(*) AS total_rows, count(email) AS email_rows, max(updated) AS last_updated
FROM (SELECT * FROM shop_users UNION ALL SELECT * FROM users_dirty) GROUP BY user_id
"""

USERS_JOINED_WITH_FEED = """
SELECT coalesce(known.user_id, feed.user_id) AS user_id,
       CASE WHEN known.user_id IS NULL THEN 'feed_only' WHEN feed.user_id IS NULL THEN 'known_only'
            ELSE 'both' END AS side,
       known.email AS known_email, feed.email AS feed_email
FROM shop_users AS known FULL JOIN users_dirty AS feed ON known.user_id = feed.user_id
"""

USERS_WITH_ORDER_FLAG = """
SELECT user_id, email, EXISTS (SELECT 1 FROM shop_orders WHERE shop_orders.email = shop_users.email) AS has_order
FROM shop_users
"""
