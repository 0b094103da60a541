"""Line splitting, typed conversion and the two disagreeing P&L loaders."""

import math

from pyspark.sql import functions as F

from quayside.plans import pl_lines as P

LINES_DDL = "line_id BIGINT, file_name STRING, line_no INT, line STRING"


def lines_frame(spark, files):
    rows, line_id = [], 1
    for name, lines in files.items():
        for no, line in enumerate(lines, 1):
            rows.append((line_id, name, no, line))
            line_id += 1
    return spark.createDataFrame(rows, LINES_DDL)


def test_split_fields_law_and_edges(spark):
    samples = ["a,1,1.5,2.5", "", ",,,", '"a,b",1', "a,,b,", " x , y "]
    df = lines_frame(spark, {"f": samples})
    out = {r.line_id: r.fields for r in P.split_lines(df).collect()}
    for i, line in enumerate(samples, 1):
        assert ",".join(out[i]) == line
        assert len(out[i]) == line.count(",") + 1


def test_name_fields_pads_and_drops(spark):
    df = lines_frame(spark, {"f": ["a,1", "a,1,2,3,x", ""]})
    rows = sorted(P.name_line_fields(df).collect())
    assert tuple(rows[0])[1:] == ("a", "1", None, None)
    assert tuple(rows[1])[1:] == ("a", "1", "2", "3")
    assert tuple(rows[2])[1:] == ("", None, None, None)


def test_conform_rules(spark):
    cases = {
        "a,1,1.5,2.5": (1, 1.5, 2.5, None),
        "a, 7 ,inf,-Infinity": (7, math.inf, -math.inf, None),
        "a,+3,NaN,1e3": (3, "nan", 1000.0, None),
        "a,,,": (None, None, None, None),
        "a,n/a,1,1": (None, 1.0, 1.0, "scenarioid"),
        "a,1,x,1": (1, None, 1.0, "migration_pl"),
        "a,1,1,1.2.3": (1, 1.0, None, "default_pl"),
    }
    df = lines_frame(spark, {"f": list(cases)})
    got = {r.line_id: r for r in P.conform_lines(df).collect()}
    for i, (line, expected) in enumerate(cases.items(), 1):
        row = got[i]
        assert row.jobid == line.split(",")[0]
        assert row.scenarioid == expected[0]
        if expected[1] == "nan":
            assert math.isnan(row.migration_pl)
        else:
            assert row.migration_pl == expected[1]
        assert row.default_pl == expected[2]
        assert row.error == expected[3]


def test_text_ingest_and_csv_load_disagree(spark):
    # Each file holds one line; the two loaders must treat them differently.
    lines = {
        "plain": ["a,1,1.5,2.5"],
        "short": ["a,1"],
        "long": ["a,1,1.5,2.5,x"],
        "quoted_comma": ['"a,b",1,1.5,2.5'],
        "doubled_quote": ['"a""b",1,1.5,2.5'],
        "commas": [",,,"],
        "blank": [""],
        "bad_int": ["a,x,1,1"],
        "header": ["jobid,scenarioid,migration_pl,default_pl"],
    }
    df = lines_frame(spark, lines)
    ingest = {}
    typed = P.ingest_rows(df.withColumn("tag", F.col("file_name")), keep=("tag",)).collect()
    for r in typed:
        ingest[r.tag] = (r.jobid, r.scenarioid, r.migration_pl, r.default_pl)
    assert ingest["plain"] == ("a", 1, 1.5, 2.5)
    assert ingest["short"] == ("a", 1, None, None)
    assert ingest["long"] == ("a", 1, 1.5, 2.5)
    assert ingest["doubled_quote"] == ('"a""b"', 1, 1.5, 2.5)
    assert ingest["commas"] == ("", None, None, None)
    assert ingest["blank"] == ("", None, None, None)
    assert {"quoted_comma", "bad_int", "header"}.isdisjoint(ingest)

    loaded = {r.file_name: (r.jobid, r.scenarioid, r.migration_pl, r.default_pl)
              for r in P.csv_load_rows(df).collect()}
    assert loaded["plain"] == ("a", 1, 1.5, 2.5)
    assert loaded["quoted_comma"] == ("a,b", 1, 1.5, 2.5)
    assert loaded["doubled_quote"] == ('a"b', 1, 1.5, 2.5)
    assert loaded["commas"] == (None, None, None, None)
    assert set(loaded) == {"plain", "quoted_comma", "doubled_quote", "commas"}


def test_file_is_all_or_nothing_and_manifest(spark):
    df = lines_frame(spark, {"good": ["a,1,1,1", "", "b,2,2,2"],
                             "bad": ["a,1,1,1", "a, 2,1,1", "a,3,inf,1"]})
    loaded = P.csv_load_rows(df).collect()
    assert sorted(r.jobid for r in loaded) == ["a", "b"]
    manifest = {r.file_name: r for r in P.file_manifest(df).collect()}
    assert (manifest["good"].n_lines, manifest["good"].n_blank, manifest["good"].status) == (3, 1, "loaded")
    assert manifest["good"].first_bad_line is None
    assert (manifest["bad"].status, manifest["bad"].first_bad_line) == ("rejected", 2)


def test_duplicate_files_exact(spark):
    df = lines_frame(spark, {"orig": ["a,1", "b,2"], "copy": ["a,1", "b,2"], "swapped": ["b,2", "a,1"],
                             "other": ["a,1"]})
    got = {r.file_name: r.duplicate_of for r in P.duplicate_files(df).collect()}
    assert got == {"orig": None, "copy": "orig", "swapped": None, "other": None}


def test_quarantine_reasons(spark):
    df = lines_frame(spark, {"f": ["a,1,1,1", "a,x,1,1", "a,1,1,zz", ""]})
    got = sorted((r.status, r.reason) for r in P.quarantine_lines(df).collect())
    assert got == [("bad", "bad_default_pl"), ("bad", "bad_scenarioid"), ("ok", None), ("ok", None)]
