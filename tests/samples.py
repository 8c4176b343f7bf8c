"""Builders for the synthetic JSON and CSV records that tests write to landing files."""

import json

from millrace.plans.retail.customers import CUSTOMER_COLUMNS

CUSTOMER_HEADER = ",".join(CUSTOMER_COLUMNS)


def make_reading(mrn, time, heartrate, device_id=1) -> str:
    return json.dumps(
        {"device_id": device_id, "mrn": mrn, "time": time, "heartrate": heartrate}
    )


def customer(**values: str) -> str:
    return ",".join(values.get(column, "") for column in CUSTOMER_COLUMNS)


def order(order_number, customer_name, *prices) -> str:
    products = [
        {"curr": "USD", "id": "p", "price": price, "qty": 2} for price in prices
    ]
    fields = {
        "order_number": order_number,
        "customer_id": "1",
        "customer_name": customer_name,
        "order_datetime": "86399",
    }
    return json.dumps(fields | {"ordered_products": products})
