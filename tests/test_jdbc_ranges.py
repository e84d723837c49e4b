"""Range splitting and preview SQL of the JDBC source (no database needed)."""

from hearth.sources.jdbc import preview_query, range_bounds


def test_ranges_cover_every_value_once():
    for low, high, parts in [(1, 100, 7), (5, 5, 4), (-3, 10, 3), (0, 2, 10)]:
        ranges = range_bounds(low, high, parts)
        covered = [v for lo, hi in ranges for v in range(lo, hi)]
        assert covered == list(range(low, high + 1))
        assert len(ranges) <= parts
        widths = [hi - lo for lo, hi in ranges]
        assert max(widths) - min(widths) <= 1


def test_empty_range():
    assert range_bounds(None, None, 4) == []


def test_preview_sql_keeps_exactly_n_rows():
    assert preview_query("t", 10, dialect="top") == "SELECT TOP 10 * FROM t"
    assert preview_query("t", 10, ["a"], "limit") == "SELECT * FROM t ORDER BY a LIMIT 10"
    assert preview_query("t", 10).endswith("FETCH FIRST 10 ROWS ONLY")
