"""Early warning of customers about to fall silent.

A customer who completed a transaction in the last 30 days is at risk of completing none
in the next 30. The model learns how often that happened after earlier dates, from what
was known then, and never sees a row from the date it warns for or later.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banklens.operators.spend import completed

PERIOD_DAYS = 30
#: Earlier dates to learn from, a period apart; each sees ``LOOK_BACK`` periods before it.
TRAINING_DATES = 12
LOOK_BACK = 3
FEATURES = ("days_silent", "log_days_silent", "log_active_days", "log_count", "log_last_week", "log_earlier", "log_before", "new_customer", "log_tenure")


def active_days(transactions: DataFrame) -> DataFrame:
    """Completed transactions per customer and day: all that the model needs to know."""
    return completed(transactions).groupBy("user_id", F.to_date("created_date").alias("day")).agg(F.count("*").alias("n"))


def activity_before(days: DataFrame, users: DataFrame, as_of: dt.date) -> DataFrame:
    """What was known of each active customer at ``as_of`` and at earlier dates, a period apart.

    ``back`` counts the periods from ``as_of`` back to such a date. ``silent`` is 1 if no
    transaction followed within a period; it is NULL for ``as_of`` itself, whose future is
    unknown. Days are summed per period first, and each period then serves the few dates
    that look back on it.
    """
    age = F.datediff(F.lit(as_of), "day") - 1
    period = F.floor(age / PERIOD_DAYS).cast("int")
    in_period = days.filter(F.col("day") < F.lit(as_of)).withColumn("period", period).withColumn("age", age - F.col("period") * PERIOD_DAYS)
    periods = in_period.groupBy("user_id", "period").agg(
        F.sum("n").alias("n"), F.count("*").alias("active"), F.min("age").alias("silent_days"), F.sum(F.when(F.col("age") < 7, F.col("n")).otherwise(0)).alias("week")
    )
    offsets = F.sequence(F.lit(-1), F.lit(LOOK_BACK - 1))  # -1: the period after the date
    seen = periods.withColumn("offset", F.explode(offsets)).withColumn("back", F.col("period") - F.col("offset"))

    def of(offset: int, column: str) -> Column:
        return F.max(F.when(F.col("offset") == offset, F.col(column)))

    facts = seen.filter(F.col("back").between(0, TRAINING_DATES)).groupBy("user_id", "back").agg(
        of(-1, "n").alias("after"), of(0, "n").alias("n"), of(0, "active").alias("active"), of(0, "silent_days").alias("silent_days"),
        of(0, "week").alias("week"), of(1, "n").alias("earlier"), of(2, "n").alias("before"),
    )
    since = users.filter(F.col("created_date") < F.lit(as_of)).select("user_id", F.to_date("created_date").alias("since"))
    tenure = F.greatest(F.datediff(F.lit(as_of), "since") - F.col("back") * PERIOD_DAYS, F.lit(0))
    return facts.filter(F.col("n").isNotNull()).join(since, "user_id").select(
        "user_id", "back", F.when(F.col("back") > 0, F.col("after").isNull().cast("double")).alias("silent"),
        F.col("silent_days").cast("double").alias("days_silent"), F.log1p("silent_days").alias("log_days_silent"), F.log("active").alias("log_active_days"),
        F.log("n").alias("log_count"), F.log1p("week").alias("log_last_week"), F.log1p(F.coalesce("earlier", F.lit(0))).alias("log_earlier"),
        F.log1p(F.coalesce("before", F.lit(0))).alias("log_before"), (tenure < PERIOD_DAYS).cast("double").alias("new_customer"), F.log1p(tenure).alias("log_tenure"),
    )


def _silence_probability(known: DataFrame) -> Column:
    """The chance of silence as an expression over :data:`FEATURES`, learnt from the earlier dates in ``known``.

    If these never saw both outcomes, it is their smoothed share for everyone.
    """
    past = known.filter(F.col("back") > 0)
    rows, silent = past.agg(F.count("*"), F.coalesce(F.sum("silent"), F.lit(0.0))).first()
    if silent in (0, rows):
        return F.lit((silent + 1) / (rows + 2))
    model = LogisticRegression(featuresCol="_x", labelCol="silent", regParam=1e-4, maxIter=200).fit(VectorAssembler(inputCols=list(FEATURES), outputCol="_x").transform(past))
    score = reduce(Column.__add__, (F.col(f) * float(w) for f, w in zip(FEATURES, model.coefficients.toArray())), F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-score))


def silence_warnings(days: DataFrame, users: DataFrame, dates: list[dt.date]) -> DataFrame:
    """For each date, every recently active customer's chance of completing nothing in the next 30 days.

    ``days`` is :func:`active_days`. It is read several times for each date, so it should be
    a written table. Customers who signed up on the date or later get no row.
    """
    warned = []
    for as_of in dates:
        known = activity_before(days, users, as_of)
        now = known.filter(F.col("back") == 0)
        warned.append(now.select(F.lit(as_of).alias("as_of"), "user_id", _silence_probability(known).alias("silence_probability")))
    return reduce(DataFrame.unionByName, warned)


def warning_errors(warnings: DataFrame, days: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Mean squared error of past warnings, beside that of giving everyone the share that fell silent.

    ``dates`` are those to judge; their 30 days must have passed.
    """
    judged = warnings.filter(F.col("as_of").isin(dates))
    after = F.filter(F.array(*map(F.lit, dates)), lambda d: (F.col("day") >= d) & (F.col("day") < F.date_add(d, PERIOD_DAYS)))
    active = days.select(F.explode(after).alias("as_of"), "user_id").distinct().withColumn("active", F.lit(True))
    outcome = F.col("active").isNull().cast("double")
    share = F.avg(outcome)
    return judged.join(active, ["as_of", "user_id"], "left").groupBy("as_of").agg(
        F.count("*").alias("customers"), share.alias("silent_share"), F.avg((F.col("silence_probability") - outcome) ** 2).alias("squared_error"), (share * (1 - share)).alias("constant_error")
    )
