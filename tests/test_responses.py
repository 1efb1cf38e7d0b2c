"""Live notification responses: any order of arrival, repeated rows and restarts give one result."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from banklens.plans import publish
from banklens.sources.schemas import NOTIFICATIONS, TRANSACTIONS, Tables
from banklens.streaming import pipelines

DAY = dt.timedelta(hours=24)
LATE = dt.timedelta(hours=72)


def expected_responses(notifications, transactions):
    """Looks through all transactions of the customer for each notification."""
    paid = defaultdict(set)
    for t in transactions:
        if t["transactions_state"] == "COMPLETED" and t["ingested_at"] <= t["created_date"] + LATE:
            paid[t["user_id"]].add(t["created_date"])
    found = set()
    for n in notifications:
        if n["status"] == "SENT" and n["reason"] is not None and n["ingested_at"] <= n["created_date"] + LATE:
            at = n["created_date"]
            found.add((n["user_id"], n["reason"], at, min((p for p in paid[n["user_id"]] if at < p <= at + DAY), default=None)))
    return found


def run_stream(spark, root, folder):
    sink = pipelines.notification_responses(
        pipelines.stream_table(spark, f"{folder}/notifications", NOTIFICATIONS, 1), pipelines.stream_table(spark, f"{folder}/transactions", TRANSACTIONS, 1), root
    )
    return sink.read(spark).drop("day")


def write(spark, folder, table, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}")


@pytest.mark.parametrize("ahead", ["notifications", "transactions", "both"])
def test_any_interleaving_and_restarts(spark, workdir, ahead):
    """The rows are made up; each round of arrivals is a restart from the checkpoint."""
    rng = random.Random(11)
    start = dt.datetime(2019, 3, 30)

    def row(schema, **values):
        return {f.name: None for f in schema.fields} | values

    def moment():
        return start + dt.timedelta(hours=rng.randint(0, 150), minutes=rng.choice([0, 0, 30]))

    def arrival(at):
        return at + rng.choice([dt.timedelta(0), LATE, LATE + dt.timedelta(seconds=1)])

    notifications, transactions = [], []
    for i in range(150):
        at = moment()
        notifications.append(row(NOTIFICATIONS, user_id=rng.randint(1, 6), created_date=at, reason=rng.choice(["A", "a", "B", None]), channel="SMS", status=rng.choice(["SENT", "SENT", "FAILED"]), ingested_at=arrival(at)))
        at = moment()
        transactions.append(row(TRANSACTIONS, transaction_id=i, user_id=rng.randint(1, 7), created_date=at, transactions_state=rng.choice(["COMPLETED", "COMPLETED", "DECLINED", None]), ingested_at=arrival(at)))
    notifications, transactions = notifications + notifications[:9], transactions + transactions[:9]
    rng.shuffle(notifications), rng.shuffle(transactions)
    parts = {"notifications": (NOTIFICATIONS, [notifications[i::3] for i in range(3)]), "transactions": (TRANSACTIONS, [transactions[i::3] for i in range(3)])}
    order = [(t, i) for i in range(3) for t in parts]
    if ahead != "both":
        order.sort(key=lambda x: x[0] != ahead)
    for table, (schema, _) in parts.items():
        write(spark, workdir, table, schema, [])
    for table, i in order:
        schema, rows = parts[table]
        write(spark, workdir, table, schema, rows[i])
        found = run_stream(spark, f"{workdir}/stream", workdir)
    rows = list(map(tuple, found.collect()))
    assert len(rows) == len(set(rows)) and set(rows) == expected_responses(notifications, transactions)
    assert sum(r[3] is not None for r in rows) > 10


def test_whole_tables_and_untouched_weeks(spark, odd_dir, workdir):
    tables = Tables(spark, odd_dir)
    for name, schema in (("notifications", NOTIFICATIONS), ("transactions", TRANSACTIONS)):
        getattr(tables, name).coalesce(1).write.parquet(f"{workdir}/{name}")
    found = run_stream(spark, f"{workdir}/stream", workdir)
    rows = [[r.asDict() for r in getattr(tables, n).collect()] for n in ("notifications", "transactions")]
    assert set(map(tuple, found.collect())) == expected_responses(*rows)

    before = publish.read_manifest(spark, f"{workdir}/stream/sink")["tables"]["table"]["buckets"]
    one = dict(rows[0][0]) | {"created_date": dt.datetime(2019, 3, 1), "ingested_at": dt.datetime(2019, 3, 1), "status": "SENT", "reason": "LAST"}
    write(spark, workdir, "notifications", NOTIFICATIONS, [one])
    assert run_stream(spark, f"{workdir}/stream", workdir).where("reason = 'LAST'").count() == 1
    after = publish.read_manifest(spark, f"{workdir}/stream/sink")["tables"]["table"]["buckets"]
    assert len(before) > 10 and len(set(after.items()) - set(before.items())) == 1 and set(before) <= set(after)
