"""Which texts count as JSON, and writes after a failed one."""
from hearth.sources.sinks import read_versioned, replace_table


def test_a_failed_write_does_not_block_the_next(spark, tmp_path):
    root = str(tmp_path / "t")
    replace_table(spark.range(3), root)
    (tmp_path / "t" / "v000002").mkdir()  # what a write that failed leaves behind
    replace_table(spark.range(5), root)
    assert read_versioned(spark, root).count() == 5
