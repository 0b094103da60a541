"""Merging loaded lines into the P&L table, and growing a table, against plain Python."""
from quayside.plans.quotes import amplify_table
from quayside.session import fresh_database


def test_amplified_copies_are_spread_and_distinct(spark):
    table = f"{fresh_database(spark, 'amplify_test')}.grown"
    seed = spark.range(50).selectExpr("id AS quote_id", "concat('q', id) AS name").coalesce(1)
    amplify_table(seed, table, key_col="quote_id", copies=4)
    rows = spark.table(table).collect()
    assert len(rows) == 200 and len({r.TransactionID for r in rows}) == 200
    assert sorted(r.name for r in rows) == sorted(f"q{i}" for i in range(50) for _ in range(4))
    assert len(spark.table(table).inputFiles()) > 1
