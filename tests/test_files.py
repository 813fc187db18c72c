"""TSV scans and the report file, on files the tests write."""

import csv
import datetime as dt
import io
import os
from decimal import Decimal

import pytest

from searchcredit.config import HIT_COLUMNS
from searchcredit.plans.report_file import read_lines, report_name, write_report

# Made-up hit-log files: reordered and missing columns, an extra column,
# quoted tabs and newlines, doubled quotes, short and long rows, blank lines
# and CRLF line ends.
FILES = {
    "a/2026-10-01/one.tsv": "\n".join(
        [
            "\t".join(HIT_COLUMNS),
            "\t".join(["100", "d", '"ua ""q"" x"', "1.1.1.1", "1", "", "", "", "p", "u", "E;A;1;5;", "r"]),
            "",
            "\t".join(["101", "d", "ua", "1.1.1.2"]),
            "\t".join(["102", "", "ua", "1.1.1.3", "", "", "", "", "p", "u", "", "r", "extra", "more"]),
        ]
    )
    + "\n",
    "a/2026-10-02/two.tsv": "\r\n".join(
        [
            "ip\treferrer\thit_time_gmt\tvisit_num",
            '2.2.2.2\t"http://x/?q=a\tb"\t200\t7',
            '2.2.2.3\t"multi\nline"\t201\t8',
            "2.2.2.4\t\t202",
        ]
    )
    + "\r\n",
}


def _write(root):
    for name, text in FILES.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)


def _by_header_in_python(root):
    out = []
    for name in sorted(FILES):
        with open(os.path.join(root, name), encoding="utf-8", newline="") as fh:
            rows = list(csv.reader(fh, delimiter="\t", quotechar='"', doublequote=True))
        header, body = rows[0], [r for r in rows[1:] if r]
        for r in body:
            rec = dict(zip(header, r))
            out.append(tuple((rec.get(c) or None) for c in HIT_COLUMNS) + (name,))
    return out


def _ranked(spark, rows):
    return spark.createDataFrame(
        [(i + 1, d, k, Decimal(v)) for i, (d, k, v) in enumerate(rows)],
        "position int, domain string, keyword string, revenue decimal(38,2)",
    )


def test_report_file_round_trip(spark, scratch):
    rows = [
        ("findwell.example", "lamp", "1234.50"),
        ("seekly.example", 'say "hi"', "290.00"),
        ("seekly.example", "tab\there", "250.00"),
        ("askwise.example", "tie", "99.00"),
        ("lookabout.example", "tie", "99.00"),
    ]
    when = dt.datetime(2026, 10, 15, 8, 30, 5)
    path = write_report(_ranked(spark, rows), scratch, when)
    assert path.endswith("/" + report_name(when)) and os.path.basename(path) == "2026-10-15_08-30-05_keyword_revenue.tab"
    with open(path.removeprefix("file:"), encoding="utf-8", newline="") as fh:
        text = fh.read()
    assert "\r" not in text
    parsed = list(csv.reader(io.StringIO(text), delimiter="\t"))
    assert parsed[0] == ["Search Engine Domain", "Search Keyword", "Revenue"]
    assert [tuple(r) for r in parsed[1:]] == rows
    lines = read_lines(spark, path).orderBy("line_no").collect()
    assert [r["line_no"] for r in lines] == list(range(1, 7))
    assert [r["line"] for r in lines] == text.rstrip("\n").split("\n")
    with pytest.raises(FileExistsError):
        write_report(_ranked(spark, rows), scratch, when)


def test_empty_report_is_header_only(spark, scratch):
    path = write_report(_ranked(spark, []), scratch, dt.datetime(2026, 1, 2, 3, 4, 5))
    with open(path.removeprefix("file:"), encoding="utf-8") as fh:
        assert fh.read() == "Search Engine Domain\tSearch Keyword\tRevenue\n"
