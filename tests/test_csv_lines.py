"""The landed-CSV parser against a plain Python parser of the same rules, line by line."""

import datetime as dt
import os
import re

import pytest

from riskloom import schema as S
from riskloom.plans import landing
from riskloom.sources.csv_lines import load_manifest, loaded_rows, parse_landed_lines, quarantined_lines
from tests.support import normalise, rows_of

_INT = re.compile(r"-?[0-9]+")
_DEC = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def _split(line):
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def _clean(f):
    f = f.strip(" ")
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        f = f[1:-1]
    return f


def _value(f, is_double):
    if f.lower() in ("", "na", "nan", "null"):
        return True, None
    if is_double:
        return (True, float(f)) if _DEC.fullmatch(f) else (False, None)
    if _INT.fullmatch(f) and -(2**63) <= int(f) < 2**63:
        return True, int(f)
    return False, None


def brute_force(lines):
    """Expected (loaded, quarantined, manifest) rows for a list of line rows."""
    lines = {(r["file_name"], r["landed_at"], r["line_no"]): r for r in lines}.values()
    first = {}
    for r in lines:
        first[r["file_name"]] = min(first.get(r["file_name"], r["landed_at"]), r["landed_at"])
    loaded, bad, manifest = [], [], {}
    for r in lines:
        key = (r["file_name"], r["landed_at"])
        m = manifest.setdefault(key, [0, first[r["file_name"]] == r["landed_at"], 0, 0, 0])
        m[0] += 1
        if not m[1]:
            continue
        line = r["line"]
        if r["line_no"] == 1 or line.replace(" ", "").replace("\r", "") == "":
            m[4] += 1
            continue
        body = line[:-1] if line.endswith("\r") else line
        fields = [_clean(f) for f in _split(body)]
        reason = None
        values = []
        if len(fields) != len(S.COLUMNS):
            reason = "field_count"
        else:
            for i, (name, f) in enumerate(zip(S.COLUMNS, fields)):
                ok, v = _value(f, name in S.DOUBLE_COLUMNS)
                if i == 0 and ok and v is None:
                    reason = "missing_id"
                    break
                if not ok:
                    reason = "bad_value"
                values.append(v)
        if reason is None:
            loaded.append((r["file_name"], r["line_no"], *values))
            m[2] += 1
        else:
            bad.append((r["file_name"], r["line_no"], line, reason))
            m[3] += 1
    man = [(k[0], k[1], v[0], v[1], v[2], v[3], v[4]) for k, v in manifest.items()]
    return loaded, bad, man


def _check(spark, lines_df):
    parsed = parse_landed_lines(lines_df)
    loaded, bad, man = brute_force([r.asDict() for r in lines_df.collect()])
    assert normalise(rows_of(loaded_rows(parsed))) == normalise(loaded)
    assert normalise(rows_of(quarantined_lines(parsed))) == normalise(bad)
    assert normalise(rows_of(load_manifest(parsed))) == normalise(man)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parser_matches_brute_force(spark, data_root, folder):
    _check(spark, landing.landed_lines(spark, os.path.join(data_root, folder)))


def test_edge_lines(spark):
    t0 = dt.datetime(2005, 10, 1, 12, 0, 0)
    t1 = dt.datetime(2005, 10, 2, 12, 0, 0)
    good = "1000000001,20000,2,2,1,24,2,2,-1,-1,-2,-2,3913,3102,689,0,0,0,0,689,0,0,0,0,1"
    # Made-up landed lines covering each rule of the parser.
    lines = [
        ("f1.csv", 1, "﻿ID,LIMIT_BAL", t0),
        ("f1.csv", 2, good, t0),
        ("f1.csv", 3, good + "\r", t0),
        ("f1.csv", 4, "   \r", t0),
        ("f1.csv", 5, good.replace(",20000,", ', "20000" ,'), t0),
        ("f1.csv", 6, good.replace(",20000,", ',"1,000",'), t0),
        ("f1.csv", 7, good + ",9", t0),
        ("f1.csv", 8, good.rsplit(",", 3)[0], t0),
        ("f1.csv", 9, "NA" + good[10:], t0),
        ("f1.csv", 10, "abc" + good[10:], t0),
        ("f1.csv", 11, good.replace(",3913,", ",12..5,"), t0),
        ("f1.csv", 12, good.replace(",24,", ",99999999999999999999,"), t0),
        ("f1.csv", 13, good.replace(",24,", ",nUlL,").replace(",3913,", ",7016.0,"), t0),
        ("f1.csv", 14, good.replace(",2,2,1,", ",2.0,2,1,"), t0),
        ("f1.csv", 15, "", t0),
        ("f1.csv", 16, good + "\r\r", t0),
        ("f1.csv", 17, good + "," * 100_000, t0),
        ("f1.csv", 2, good, t1),
        ("f2.csv", 2, good.replace("1000000001", "-7"), t1),
        ("f2.csv", 3, good.replace(",0,689,", ',"0,689",'), t1),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string, landed_at timestamp")
    _check(spark, df)
    reasons = {r.line_no: r.reason for r in quarantined_lines(parse_landed_lines(df)).collect() if r.file_name == "f1.csv"}
    assert reasons == {6: "bad_value", 7: "field_count", 8: "field_count", 9: "missing_id", 10: "bad_value",
                       11: "bad_value", 12: "bad_value", 14: "bad_value", 16: "bad_value", 17: "field_count"}


def test_unreadable_input_raises(spark, tmp_path):
    with pytest.raises(Exception, match="(?i)path|not exist|not found"):
        landing.load_account_csv(spark, str(tmp_path / "nowhere"), out=str(tmp_path / "out"))
