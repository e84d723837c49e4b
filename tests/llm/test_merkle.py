from hearth.llm import merkle
from hearth.llm.merkle import audit

SCHEMA = "archive string, offset long, record binary"


def differences(spark, first, second):
    frames = [spark.createDataFrame(x, SCHEMA) for x in (first, second)]
    return sorted(map(tuple, audit(*frames).collect()), key=str)


def test_finds_every_damaged_record(spark, monkeypatch):
    monkeypatch.setattr(merkle, "RANGE_BYTES", 64)
    monkeypatch.setattr(merkle, "FAN", 3)
    first = [(f"a{k % 7}.warc", k // 7 * 20, f"record {k}".encode()) for k in range(700)]
    assert differences(spark, first, first[::-1]) == []
    # Made-up damage: one record changed, one lost, one emptied, one that only the second has.
    second = list(first)
    second[100] = (*first[100][:2], b"recorf 100")
    second[300] = (*first[300][:2], None)
    lost = second.pop(200)
    second.append(("b.warc", 0, b"more"))
    assert differences(spark, first, second) == sorted([
        (*first[100][:2], 10, 10, "changed"), (*lost[:2], 10, None, "missing"), (*first[300][:2], 10, None, "changed"),
        ("b.warc", 0, None, 4, "extra")], key=str)


def test_odd_rows(spark):
    odd = [(None, 0, b"x"), ("a", None, b"y"), ("a", 5, b""), ("a", 5, b"z"), ("a", 5, b"z")]
    assert differences(spark, odd, odd) == []
    assert differences(spark, odd, odd[:-1]) == [("a", 5, 1, 1, "changed")]
    assert len(differences(spark, odd, [])) == 3
    assert differences(spark, [], []) == []
