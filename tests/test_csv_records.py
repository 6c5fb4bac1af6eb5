"""CSV records keep their line numbers and follow each file's own header."""

import os
import tempfile

from crosscheck.sources.files import read_csv_records


def _write(folder, part, text):
    os.makedirs(os.path.join(folder, f"f={part}"))
    with open(os.path.join(folder, f"f={part}", "data.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_records_follow_each_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-records-")
    # Files made up for the test: a byte-order mark, CRLF endings, a blank line, quoting, and swapped columns.
    _write(folder, "a", '\ufeffid,name,amount\r\n1,"Smith, J",10.5\r\n\r\n2,"say ""hi""",\r\n3,"open quote,7\r\n')
    _write(folder, "b", "amount,id\n4.25,9\n,10,extra\n")
    df = read_csv_records(spark, folder)
    assert df.columns == ["f", "line_no", "id", "name", "amount"]
    got = {(r["f"], r["line_no"]): (r["id"], r["name"], r["amount"]) for r in df.collect()}
    assert got == {
        ("a", 2): ("1", "Smith, J", "10.5"),
        ("a", 4): ("2", 'say "hi"', None),
        ("a", 5): ("3", "open quote,7", None),
        ("b", 2): ("9", None, "4.25"),
        ("b", 3): ("10", None, None),
    }


def test_carriage_return_inside_a_line_stays_in_its_field(spark):
    folder = tempfile.mkdtemp(prefix="csv-returns-")
    # Made up for the test: a return within a field, and one that ends a line.
    _write(folder, "a", "id,name\n1,a\rb\n2,c\r\n")
    rows = read_csv_records(spark, folder).select("line_no", "id", "name").collect()
    assert sorted(map(tuple, rows)) == [(2, "1", "a\rb"), (3, "2", "c")]
