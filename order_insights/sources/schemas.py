"""Declared schema of the five tables of the ordering and delivery service.

The raw tables arrive nullable in every column. These declarations say what
the service requires of them: keys, required columns, text limits, clock
columns and references. The integrity and ingest jobs check rows against them.
"""

from __future__ import annotations

from pyspark.sql import types as T

DINERS = "diners"
OUTLETS = "outlets"
COURIERS = "couriers"
ORDERS = "food_orders"
DELIVERIES = "food_deliveries"

TABLES = (DINERS, OUTLETS, COURIERS, ORDERS, DELIVERIES)

SCHEMAS: dict[str, T.StructType] = {
    DINERS: T.StructType(
        [
            T.StructField("customer_id", T.LongType()),
            T.StructField("customer_name", T.StringType()),
            T.StructField("reg_date", T.DateType()),
        ]
    ),
    OUTLETS: T.StructType(
        [
            T.StructField("restaurant_id", T.LongType()),
            T.StructField("restaurant_name", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("opening_hours", T.StringType()),
        ]
    ),
    COURIERS: T.StructType(
        [
            T.StructField("rider_id", T.LongType()),
            T.StructField("rider_name", T.StringType()),
            T.StructField("sign_up", T.DateType()),
        ]
    ),
    ORDERS: T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("customer_id", T.LongType()),
            T.StructField("restaurant_id", T.LongType()),
            T.StructField("order_item", T.StringType()),
            T.StructField("order_date", T.DateType()),
            T.StructField("order_time", T.StringType()),
            T.StructField("order_status", T.StringType()),
            T.StructField("total_amount", T.DecimalType(10, 2)),
            T.StructField("loaded_at", T.TimestampType()),
        ]
    ),
    DELIVERIES: T.StructType(
        [
            T.StructField("delivery_id", T.LongType()),
            T.StructField("order_id", T.LongType()),
            T.StructField("delivery_status", T.StringType()),
            T.StructField("delivery_time", T.StringType()),
            T.StructField("rider_id", T.LongType()),
            T.StructField("updated_at", T.TimestampType()),
        ]
    ),
}

# Primary key: the first column of each table.
PRIMARY_KEYS = {t: SCHEMAS[t].fields[0].name for t in TABLES}

# Columns declared NOT NULL (beyond the keys).
REQUIRED_COLUMNS: list[tuple[str, str]] = [
    (DINERS, "customer_name"),
    (OUTLETS, "restaurant_name"),
    (COURIERS, "rider_name"),
    (ORDERS, "order_date"),
    (ORDERS, "order_time"),
    (ORDERS, "total_amount"),
]

# Text limits in Unicode characters, blanks counted.
TEXT_LIMITS: list[tuple[str, str, int]] = [
    (DINERS, "customer_name", 100),
    (OUTLETS, "restaurant_name", 100),
    (OUTLETS, "city", 50),
    (OUTLETS, "opening_hours", 50),
    (COURIERS, "rider_name", 100),
    (ORDERS, "order_item", 255),
    (ORDERS, "order_status", 20),
    (DELIVERIES, "delivery_status", 20),
]

# Text columns that hold a time of day.
CLOCK_COLUMNS: list[tuple[str, str]] = [
    (ORDERS, "order_time"),
    (DELIVERIES, "delivery_time"),
]

# (child table, column, parent table, parent column)
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    (ORDERS, "customer_id", DINERS, "customer_id"),
    (ORDERS, "restaurant_id", OUTLETS, "restaurant_id"),
    (DELIVERIES, "order_id", ORDERS, "order_id"),
    (DELIVERIES, "rider_id", COURIERS, "rider_id"),
]

# Status columns and their declared default.
STATUS_DEFAULTS = {ORDERS: ("order_status", "Pending"), DELIVERIES: ("delivery_status", "Pending")}

# The delivery status that means handed over; compared exactly.
DELIVERED = "Delivered"
