"""Prepared inputs that the products read: the event timeline and device joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banklens.sources.storage import materialize

TIMELINE_COLUMNS = ("user_id", "created_date", "transactions_type", "reason", "event_source")


def build_timeline(users: DataFrame, transactions: DataFrame, notifications: DataFrame) -> DataFrame:
    """One event per sign-up, transaction (any state) and notification row.

    Nothing is filtered or merged: repeated source rows stay repeated and user ids
    missing from ``users`` stay. A sign-up has neither a type nor a reason, a
    transaction carries ``transactions_type`` and a notification ``reason``.
    """
    null_str = F.lit(None).cast("string")
    signups = users.select(
        "user_id",
        "created_date",
        null_str.alias("transactions_type"),
        null_str.alias("reason"),
        F.lit("signup").alias("event_source"),
    )
    payments = transactions.select(
        "user_id",
        "created_date",
        "transactions_type",
        null_str.alias("reason"),
        F.lit("transaction").alias("event_source"),
    )
    messages = notifications.select(
        "user_id",
        "created_date",
        null_str.alias("transactions_type"),
        "reason",
        F.lit("notification").alias("event_source"),
    )
    return signups.unionByName(payments).unionByName(messages)


def device_per_user(devices: DataFrame) -> DataFrame:
    """One row per user id with its device type.

    A user's device rows are identical copies, so a grouped ``max`` keeps the value
    without multiplying users; the partial aggregate collapses copies map-side.
    """
    return devices.groupBy("user_id").agg(F.max("devices_type").alias("devices_type"))


def users_with_devices(users: DataFrame, devices: DataFrame) -> DataFrame:
    """Every users row with its device type (NULL without a device row)."""
    return users.join(device_per_user(devices), "user_id", "left").select(
        *users.columns, "devices_type"
    )


def transactions_with_devices(transactions: DataFrame, devices: DataFrame) -> DataFrame:
    """Every transactions row with its owner's device type (NULL without a device row).

    The device side has one row per user, so no transaction is multiplied. It is written
    first: adaptive execution splits the partition of a user with very many transactions
    only when both sides of the join are plain tables.
    """
    return transactions.join(materialize(device_per_user(devices), "devices"), "user_id", "left").select(
        *transactions.columns, "devices_type"
    )


BUILD_TIMELINE_SQL = """
SELECT user_id, created_date, NULL::VARCHAR AS transactions_type, NULL::VARCHAR AS reason, 'signup' AS event_source FROM users
UNION ALL SELECT user_id, created_date, transactions_type, NULL, 'transaction' FROM transactions
UNION ALL SELECT user_id, created_date, NULL, reason, 'notification' FROM notifications
"""

USERS_WITH_DEVICES_SQL = """
SELECT u.*, d.devices_type
FROM users u LEFT JOIN (SELECT user_id, MAX(devices_type) AS devices_type FROM devices GROUP BY user_id) d
  ON d.user_id = u.user_id
"""

TRANSACTIONS_WITH_DEVICES_SQL = """
SELECT t.*, d.devices_type
FROM transactions t LEFT JOIN (SELECT user_id, MAX(devices_type) AS devices_type FROM devices GROUP BY user_id) d
  ON d.user_id = t.user_id
"""
