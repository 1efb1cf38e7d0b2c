"""Declared schemas of the raw bank tables and a checked reader.

Every job reads its inputs through :func:`read_table`, which refuses a table
whose required columns are missing or carry another type. Extra columns are
allowed and kept; they are pruned by Catalyst wherever a job does not use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("created_date", T.TimestampNTZType()),
        T.StructField("user_settings_crypto_unlocked", T.IntegerType()),
        T.StructField("plan", T.StringType()),
        T.StructField("attributes_notifications_marketing_push", T.IntegerType()),
        T.StructField("attributes_notifications_marketing_email", T.IntegerType()),
        T.StructField("num_contacts", T.IntegerType()),
        T.StructField("num_referrals", T.IntegerType()),
        T.StructField("num_successful_referrals", T.IntegerType()),
    ]
)

DEVICES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("devices_type", T.StringType()),
    ]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("created_date", T.TimestampNTZType()),
        T.StructField("transactions_type", T.StringType()),
        T.StructField("transactions_state", T.StringType()),
        T.StructField("transactions_currency", T.StringType()),
        T.StructField("amount_usd", T.DecimalType(18, 2)),
        T.StructField("direction", T.StringType()),
        T.StructField("ea_cardholderpresence", T.StringType()),
        T.StructField("ea_merchant_mcc", T.IntegerType()),
        T.StructField("ea_merchant_city", T.StringType()),
        T.StructField("ea_merchant_country", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

NOTIFICATIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("created_date", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

USER_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("op", T.StringType()),
        T.StructField("plan", T.StringType()),
        T.StructField("user_settings_crypto_unlocked", T.IntegerType()),
        T.StructField("attributes_notifications_marketing_push", T.IntegerType()),
        T.StructField("attributes_notifications_marketing_email", T.IntegerType()),
        T.StructField("num_contacts", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

COUNTRY_CODE = T.StructType(
    [
        T.StructField("alpha_3_code", T.StringType()),
        T.StructField("alpha_2_code", T.StringType()),
        T.StructField("numeric_code", T.IntegerType()),
        T.StructField("country_name", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "devices": DEVICES,
    "transactions": TRANSACTIONS,
    "notifications": NOTIFICATIONS,
    "user_changes": USER_CHANGES,
    "country_code": COUNTRY_CODE,
}


class SchemaMismatch(ValueError):
    """A table lacks a required column or holds it with another type."""


def check_schema(df: DataFrame, expected: T.StructType, name: str = "table") -> DataFrame:
    """Return ``df`` unchanged if it carries every column of ``expected`` with its type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``tables_dir`` and check it against its declared schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return check_schema(df, SCHEMAS[name], name)


class Tables:
    """Lazy, checked access to the raw tables of one folder.

    Attribute access (``tables.users``) reads and checks the table once and keeps
    the DataFrame, so a job that touches a table several times builds one scan.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, **overrides: DataFrame):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}
        for name, df in overrides.items():
            self._cache[name] = check_schema(df, SCHEMAS[name], name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    @classmethod
    def from_catalog(cls, spark: SparkSession, schema: str, names: tuple[str, ...]) -> "Tables":
        """The tables ``names`` of a catalog schema, all looked up and checked at once."""
        return cls(spark, schema, **{name: spark.table(f"{schema}.{name}") for name in names})

    def replace(self, **overrides: DataFrame) -> "Tables":
        """A copy of this view with some tables swapped for other DataFrames."""
        fresh = Tables(self.spark, self.tables_dir)
        fresh._cache = dict(self._cache)
        for name, df in overrides.items():
            fresh._cache[name] = check_schema(df, SCHEMAS[name], name)
        return fresh
