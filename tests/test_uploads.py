"""Raw statement lines parsed by Spark against a plain Python reading of the same rules."""

import datetime as dt
import os
import re
from decimal import Decimal

import pytest

from crosscheck.sources import uploads as raw
from crosscheck.sources.files import format_for
from crosscheck.sources.tables import read_table

AMOUNT = re.compile(r"-?[0-9]+(\.[0-9]{1,2})?")


def split_line(line):
    """Fields of one line, or None when a quote is left open or text follows a closing quote."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            j += 1
            if j < n and line[j] != ",":
                return None
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j] or None)
        if j >= n:
            return fields
        i = j + 1


def parse(upload_id, line_no, line):
    if line.endswith("\r"):
        line = line[:-1]
    if line_no == 1 or line.strip(" ") == "":
        return None
    fields = split_line(line)
    if fields is None or len(fields) != len(raw.STATEMENT_FIELDS):
        return ("bad", upload_id, line_no)
    rec = dict(zip(raw.STATEMENT_FIELDS, fields))
    d = rec["transaction_date"]
    if d is not None:
        try:
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d):
                raise ValueError(d)
            rec["transaction_date"] = dt.date.fromisoformat(d)
        except ValueError:
            return ("bad", upload_id, line_no)
    for m in ("amount", "balance"):
        if rec[m] is not None:
            if not AMOUNT.fullmatch(rec[m]):
                return ("bad", upload_id, line_no)
            rec[m] = Decimal(rec[m]).quantize(Decimal("0.01"))
    return ("ok", upload_id, line_no, tuple(rec[f] for f in raw.STATEMENT_FIELDS))


def _expected(rows):
    ok, bad = {}, set()
    for r in rows:
        out = parse(r["upload_id"], r["line_no"], r["line"])
        if out is None:
            continue
        if out[0] == "ok":
            ok[(out[1], out[2])] = out[3]
        else:
            bad.add((out[1], out[2]))
    return ok, bad


def _check(lines):
    parsed = raw.parse_lines(lines).cache()
    got_ok = {
        (r["upload_id"], r["line_no"]): tuple(r[f] for f in raw.STATEMENT_FIELDS) for r in raw.accepted(parsed).collect()
    }
    got_bad = {(r["upload_id"], r["line_no"]) for r in raw.quarantined(parsed).collect()}
    want_ok, want_bad = _expected(lines.collect())
    assert got_bad == want_bad
    assert got_ok == want_ok


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_upload_lines_match_plain_parser(spark, data_root, scale):
    _check(read_table(spark, os.path.join(data_root, scale), "upload_lines"))


def test_made_up_lines(spark):
    # Lines made up for the test: quoting, blanks, carriage returns and broken values.
    lines = [
        (1, 1, "\ufefftransaction_id,transaction_date,description,amount,balance,reference_number,transaction_type,channel,currency"),
        (1, 2, 'T1,2025-01-02,"Shop, ""Main"" St",-12.50,100,REF1,DEBIT,ATM,USD'),
        (1, 3, ",,,,,,,,"),
        (1, 4, ""),
        (1, 5, "T2,2025-02-30,x,1,1,R,CREDIT,ATM,USD"),
        (1, 6, "T3,03/15/2025,x,1,1,R,CREDIT,ATM,USD"),
        (1, 7, 'T4,2025-01-02,"open quote,1,1,R,CREDIT,ATM,USD'),
        (1, 8, "T5,2025-01-02,x,N/A,1,R,CREDIT,ATM,USD"),
        (1, 9, 'T6,2025-01-02,x,"1,234.56",1,R,CREDIT,ATM,USD'),
        (1, 10, "T7,2025-01-02,x,$45.00,1,R,CREDIT,ATM,USD"),
        (1, 11, "T8,2025-01-02,x,1.5,2.25,R,CREDIT,ATM,USD,EXTRA"),
        (1, 12, "T9,2025-01-02,x,1.5,2.25,R,CREDIT,ATM,USD\r"),
        (1, 13, "T10,2025-01-02,Cut off"),
        (1, 14, "T11,2025-01-02,x,1.234,2,R,CREDIT,ATM,USD"),
        (1, 15, '"",2025-01-02,x,1,2,R,CREDIT,ATM,USD'),
    ]
    df = spark.createDataFrame(lines, "upload_id long, line_no int, line string")
    _check(df)
    acc = {r["line_no"]: r for r in raw.accepted(raw.parse_lines(df)).collect()}
    assert set(acc) == {2, 3, 12, 15}
    assert acc[2]["description"] == 'Shop, "Main" St' and acc[2]["amount"] == Decimal("-12.50")
    assert acc[3]["transaction_id"] is None
    assert acc[15]["transaction_id"] == ""


def test_format_routing():
    assert format_for("a.CSV", None) == "csv"
    assert format_for("a.xls", "auto") == "excel"
    assert format_for("a.txt", " Excel ") == "excel"
    assert format_for("a.json", "auto") is None
    assert format_for("a.txt", "CSV") == "csv"
