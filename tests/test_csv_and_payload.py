"""Headered CSV bodies against Python's csv module; payload decoding classes."""

import csv
import io
import json

from pyspark.sql import functions as F

from quayside.functions import payload
from quayside.plans import transactions as T
from quayside.session import fresh_database

# Made-up transaction files covering quoting, line ends and header oddities.
BODIES = {
    1: "txn_id,account_no,txn_date,amount,currency,narrative\nT1,A1,2024-03-01,1.50,gbp,plain\n",
    2: "﻿txn_id,account_no,txn_date,amount,currency,narrative\r\nT2,A1,01/03/2024,\"1,234.00\",,\"a \"\"quoted\"\"\r\nline\"\r\n\r\nT3,A2,2024-03-02,-2,EUR,x",
    3: "narrative,amount,txn_id,currency,account_no,txn_date\n\"n, 1\",3.25,T4,usd,A3,2024-03-03\nshort,1\n",
    4: "txn_id,account_no,txn_date,amount,amount,narrative\nT5,A1,2024-03-01,1,2,dup\n",
    5: "txn_id,account_no,txn_date,amount,currency,narrative\n",
    6: "txn_id,account_no,txn_date,amount,currency,narrative\nT6,A9,2024-03-04,5,GBP,long,extra\n T7 ,A9,2024-03-04, 5 ,GBP,\"  padded  \"\n",
}


def _files(spark):
    return spark.createDataFrame(sorted(BODIES.items()), "file_id BIGINT, body STRING")


def _python_records(body):
    text = body[1:] if body.startswith("﻿") else body
    rows = list(csv.reader(io.StringIO(text, newline="")))
    header = rows[0]
    names = [h + str(i) if header.count(h) > 1 else h for i, h in enumerate(header)]
    return names, [r for r in rows[1:] if r]


def test_records_as_json_match_csv_module(spark):
    got = {(r.file_id, r.record_no): json.loads(r.line) for r in T.records_as_json(_files(spark)).collect()}
    expected = {}
    for file_id, body in BODIES.items():
        names, records = _python_records(body)
        for no, record in enumerate(records, 1):
            expected[(file_id, no)] = {n: (record[i] if i < len(record) and record[i] != "" else None)
                                       for i, n in enumerate(names)}
    assert got == expected


def test_stray_quotes_and_control_characters_are_text(spark):
    # Made-up file: an inch sign, a control character, text after a closing quote, a quote that is never closed.
    body = ('txn_id,account_no,txn_date,amount,currency,narrative\nT1,A1,2024-03-01,1,GBP,5" pipe\n'
            'T2,A1,2024-03-01,2,GBP,a\u0001b\nT3,A1,2024-03-01,3,GBP,"so" called\n'
            'T4,A1,2024-03-01,4,GBP,"open\nT5,A1,2024-03-01,5,GBP,"a, b"\n')
    rows = T.header_scan(spark.createDataFrame([(1, body)], "file_id BIGINT, body STRING")).collect()
    assert {r.txn_id: r.narrative for r in rows} == {
        "T1": '5" pipe', "T2": "a\u0001b", "T3": '"so" called', "T4": '"open', "T5": "a, b"}


def test_first_record_of_a_transaction_counts(spark):
    records = spark.createDataFrame(
        [(2, 1, "T1", "A", "9"), (1, 2, "T1", "A", "1"), (1, 3, None, "A", "2"), (1, 4, None, "A", "2"),
         (1, 5, "T2", None, "5"), (3, 1, "T3", "B", "n/a")],
        "file_id BIGINT, record_no INT, txn_id STRING, account_no STRING, amount STRING")
    got = {r.account_no: (r.n_txn, r.n_valued, r.net_amount) for r in T.account_activity(records).collect()}
    assert got == {"A": (3, 3, 5), "B": (1, 0, None)}


def test_union_by_name_aligns_and_skips(spark):
    records, skipped = T.union_by_name(_files(spark))
    rows = {(r.file_id, r.record_no): r for r in records.collect()}
    assert rows[(3, 1)].txn_id == "T4" and rows[(3, 1)].narrative == "n, 1" and rows[(3, 1)].account_no == "A3"
    assert rows[(3, 2)].narrative == "short" and rows[(3, 2)].txn_id is None
    assert rows[(2, 1)].narrative == 'a "quoted"\r\nline'
    assert {r.file_id for r in skipped.collect()} == {4}


def test_header_audit(spark):
    audit = {r.file_id: r for r in T.header_audit(_files(spark)).collect()}
    assert audit[2].has_bom and audit[2].header_ok and audit[2].in_order and audit[2].n_records == 2
    assert audit[3].header_ok and not audit[3].in_order and audit[3].n_short == 1
    assert not audit[4].header_ok and audit[5].n_records == 0 and audit[6].n_long == 1


def test_daily_totals_and_roundtrip(spark, tmp_path):
    records, _ = T.union_by_name(_files(spark))
    totals = {(str(r.txn_date), r.currency): (r.n_txn, str(r.total_amount))
              for r in T.daily_totals(records).collect()}
    assert totals[("2024-03-01", "GBP")] == (1, "1.50")
    assert totals[("2024-03-02", "EUR")] == (1, "-2.00")
    assert ("2024-03-01", None) not in totals  # thousands separator is not a plain amount
    back = T.csv_roundtrip(records, str(tmp_path / "rt"))
    assert back.exceptAll(records).count() == 0 and records.exceptAll(back).count() == 0


def test_payload_classes(spark):
    # Made-up payloads: valid, wrong types, truncated, empty, not UTF-8.
    samples = [
        b'{"quote_id": 12, "event": "quote_viewed", "premium": "12.5", "event_time": "2024-03-01T00:00:01Z"}',
        b'{"quote_id": "12", "event": "x"}',
        b'{"quote_id": 1.5, "event": "x"}',
        b'{"quote_id": 12, "event": 3}',
        b'{"quote_id": 12, "event": "x"',
        b'[1, 2]',
        b'',
        b'\xff\xfe{',
        b'{"quote_id": 7, "event": "e", "premium": "n/a", "event_time": "soon"}',
    ]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i INT, data BINARY")
    got = {r.i: r for r in payload.with_decoded(df).select(
        "i", "d", payload.payload_class(F.col("data"), F.col("d")).alias("c")).collect()}
    assert [got[i].c for i in range(len(samples))] == [
        "decoded", "undecodable", "undecodable", "undecodable", "undecodable", "undecodable",
        "empty", "binary", "decoded"]
    assert got[0].d.premium == 12.5 and got[0].d.quote_id == 12 and got[0].d.event_time is not None
    assert got[8].d.premium is None and got[8].d.event_time is None


def test_account_statements_post_each_transaction_once(spark):
    table = f"{fresh_database(spark, 'statements_test')}.unposted"
    # Made-up records: a repeated id, two without id, and four that cannot be posted.
    rows = [(1, 1, "t1", "A", "2024-01-02", "10.50", " gbp "), (1, 2, "t1", "A", "2024-01-02", "99", "GBP"),
            (1, 3, None, "A", "01/01/2024", "-1.5", "GBP"), (1, 4, None, "A", "01/01/2024", "-1.5", "GBP"),
            (1, 5, "t2", "A", "2024-01-03", "+2", ""), (1, 6, "t3", "A", "2024-01-05", "9999999999999999.99", "GBP"),
            (2, 1, "t4", None, "2024-01-02", "1", "GBP"), (2, 2, "t5", "A", "2024-02-30", "1", "GBP"),
            (2, 3, "t6", "A", "2024-01-02", "1.234", "GBP"), (2, 4, "t7", "A", "2024-01-02", "5\n", "GBP"),
            (2, 5, "t8", "A", "2024-01-02", None, "GBP")]
    records = spark.createDataFrame(rows, "file_id LONG, record_no INT, txn_id STRING, account_no STRING, "
                                          "txn_date STRING, amount STRING, currency STRING")
    got = {(r.currency, str(r.txn_date)): (r.n_txn, str(r.movement), str(r.closing_balance))
           for r in T.account_statements(records, table).collect()}
    assert got == {("GBP", "2024-01-01"): (2, "-3.00", "-3.00"), ("GBP", "2024-01-02"): (1, "10.50", "7.50"),
                   ("GBP", "2024-01-05"): (1, "9999999999999999.99", "10000000000000007.49"),
                   (None, "2024-01-03"): (1, "2.00", "2.00")}
    assert {r.txn_id: r.reason for r in spark.table(table).collect()} == {
        "t4": "no account", "t5": "no real date", "t6": "no plain amount", "t7": "no plain amount", "t8": "no plain amount"}
