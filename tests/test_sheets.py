"""Import of price sheets: header names, both date forms, rejected lines."""

import datetime as dt

from hearth.plans.markets.sheets import price_sheet_import
from hearth.sources.sinks import read_versioned


def test_sheet_lines_are_typed_or_set_aside(spark, tmp_path):
    # A made-up sheet with columns in another order and four broken lines.
    sheet, out = tmp_path / "sheet.csv", str(tmp_path / "out")
    sheet.write_text("date,name,volume,open,high,low,close,adj_close\n"
                     '2024-01-02," A, ""B"" ",1e3,1,2,,4.5,5\n'
                     "1/3/2024,C,,,,,,\n1/3/2024,C,,,,,,\n"
                     "2024-02-30,C,,,,,,\n3.1.2024,C,,,,,,\n2024-01-02,C,x,,,,,\n2024-01-02,C,1\n")
    rows = sorted(map(tuple, price_sheet_import(spark, str(sheet), out).collect()))
    empty = ("C", dt.date(2024, 1, 3), None, None, None, None, None, None)
    assert rows == [(' A, "B" ', dt.date(2024, 1, 2), 1.0, 2.0, None, 4.5, 5.0, 1000.0), empty, empty]
    assert read_versioned(spark, out + "/rejected_lines").count() == 4
