"""Small hand-built bank tables for tests.

All rows are made up for the tests; they are not real customers.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from banklens.sources.schemas import COUNTRY_CODE, DEVICES, NOTIFICATIONS, TRANSACTIONS, USER_CHANGES, USERS, Tables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def users_rows(rows):
    """(user_id, birth_year, country, created_date, plan) plus neutral defaults."""
    return [
        (uid, by, c, f"CITY{uid}", ts(created), 0, plan, 1, 0, 3, 1, 0) for uid, by, c, created, plan in rows
    ]


def tx_rows(rows):
    """(transaction_id, user_id, created_date, type, state, amount, merchant_country)."""
    return [
        (
            tid,
            uid,
            ts(created),
            typ,
            state,
            "EUR",
            None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01")),
            "OUTBOUND",
            "TRUE",
            5411,
            "Town",
            mc,
            ts(created),
        )
        for tid, uid, created, typ, state, amount, mc in rows
    ]


def note_rows(rows):
    """(user_id, created_date, reason)."""
    return [(uid, ts(created), reason, "PUSH", "SENT", ts(created)) for uid, created, reason in rows]


def make_tables(
    spark: SparkSession,
    users,
    transactions,
    notifications,
    devices=None,
    codes=(("FRA", "FR"), ("GBR", "GB"), ("DEU", "DE"), ("USA", "US")),
    changes=(),
) -> Tables:
    frames: dict[str, DataFrame] = {
        "users": spark.createDataFrame(users_rows(users), USERS),
        "transactions": spark.createDataFrame(tx_rows(transactions), TRANSACTIONS),
        "notifications": spark.createDataFrame(note_rows(notifications), NOTIFICATIONS),
        "devices": spark.createDataFrame(list(devices or []), DEVICES),
        "country_code": spark.createDataFrame([(a3, a2, i, a3) for i, (a3, a2) in enumerate(codes)], COUNTRY_CODE),
        "user_changes": spark.createDataFrame(list(changes), USER_CHANGES),
    }
    return Tables(spark, "unused", **frames)


GOLDEN_USERS = [
    (1, 1945, "FR", "2018-01-31 10:00:00", "STANDARD"),
    (2, 1981, "GB", "2018-12-15 09:00:00", "PREMIUM"),
    (3, 1997, "FR", "2019-03-01 08:00:00", "METAL"),
    (4, 2011, "DE", "2018-06-10 12:00:00", "METAL_FREE"),
    (5, None, "GB", "2018-02-01 00:00:00", "GOLD"),
]

GOLDEN_TRANSACTIONS = [
    (1, 1, "2018-02-01 10:00:00", "CARD", "COMPLETED", 100, "FRA"),
    (2, 1, "2018-02-03 10:00:00", "CARD", "COMPLETED", 50, "USA"),
    (3, 1, "2018-02-06 10:00:00", "TOPUP", "COMPLETED", 200, None),
    (4, 1, "2018-02-10 10:00:00", "CARD", "DECLINED", 30, "DEU"),
    (5, 1, "2018-02-15 10:00:00", "CARD", "COMPLETED", 50, "GBR"),
    (6, 2, "2018-12-15 11:00:00", "CARD", "COMPLETED", 20, "GBR"),
    (7, 3, "2019-04-01 08:00:00", "CARD", "COMPLETED", 10, "FRA"),
    (8, 3, "2019-05-01 08:00:00", "CARD", "COMPLETED", 30, "XXX"),
    (9, 5, "2018-02-02 00:00:00", "CARD", "COMPLETED", 10, "GBR"),
    (10, 5, "2018-02-02 00:00:00", "CARD", "COMPLETED", 10, "GBR"),
    (11, 5, "2018-02-12 00:00:00", "CARD", "COMPLETED", 20, "FRA"),
]

GOLDEN_NOTIFICATIONS = [
    (1, "2018-02-02 10:00:00", "PROMO"),
    (2, "2018-12-20 09:00:00", "PROMO"),
    (2, "2018-12-21 09:00:00", "PROMO"),
    (3, "2019-03-31 08:00:00", "PROMO"),
    (4, "2018-06-11 12:00:00", "PROMO"),
    (4, "2018-06-12 12:00:00", "PROMO"),
    (4, "2018-06-13 12:00:00", "PROMO"),
]


def golden_tables(spark: SparkSession) -> Tables:
    return make_tables(spark, GOLDEN_USERS, GOLDEN_TRANSACTIONS, GOLDEN_NOTIFICATIONS)
