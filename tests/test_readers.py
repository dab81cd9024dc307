"""Text files: missing-value words."""

from tripwise.sources.readers import scan_csv
from tripwise.sources.sinks import sink_csv


def test_missing_words_become_null(spark, tmp_path):
    """A made-up file: whole cells count, near misses stay text."""
    (tmp_path / "cells.csv").write_text('name,minutes\nNA,1.5\n Na,NA\n"",NaN\n"a, NA",nan\n#N/A N/A,2\n\\N,\n')
    rows = scan_csv(spark, str(tmp_path / "cells.csv"), "name string, minutes double").collect()
    assert [tuple(r) for r in rows] == [(None, 1.5), (" Na", None), (None, None), ("a, NA", None), (None, 2.0), ("\\N", None)]


def test_cells_survive_a_round_trip(spark, tmp_path):
    """Made-up cells with everything that CSV gives a meaning."""
    cells = ["one\ntwo", "a\r\nb\rc", 'say "hi"', "back\\slash", '\\"', "a,b", " spaced ", "été", "\\N", "'", "#x", None]
    table = spark.createDataFrame([(k, cell) for k, cell in enumerate(cells)], "id int, cell string")
    sink_csv(table, f"{tmp_path}/cells.csv")
    assert sorted(map(tuple, scan_csv(spark, f"{tmp_path}/cells.csv", table.schema).collect())) == list(enumerate(cells))
