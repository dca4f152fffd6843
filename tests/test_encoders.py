import pytest
from pyspark.sql import functions as F

from fieldbook.operators import encoders


def _rows(spark):
    """Made-up rows with a NULL category, an unseen value and values seen in one fold only."""
    return spark.createDataFrame(
        [(1, "a", "x", 0, 1.0), (2, "a", "y", 1, 2.0), (3, "b", "x", 0, 3.0), (4, None, "y", 1, 4.0),
         (5, "b", None, 2, None), (6, "c", "x", 2, 6.0), (7, "a", "z", 2, 7.0)],
        "id long, c1 string, c2 string, fold int, y double",
    )


def _collect(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("key_extra", [(), ("fold",)])
def test_map_lookup_equals_join_fallback(spark, key_extra):
    rows = _rows(spark)
    if key_extra:
        table = encoders.target_oof_table(rows, ["c1", "c2"], "y", "fold")
    else:
        table = encoders.target_apply_table(rows, ["c1", "c2"], "y")
    by_map = encoders.attach_lookup(rows, table, ["c1", "c2"], "enc", "_e", key_extra)
    by_join = encoders.attach_lookup(rows, table, ["c1", "c2"], "enc", "_e", key_extra, limit=0)
    cols = ["id", "c1_e", "c2_e"]
    assert _collect(by_map, cols) == _collect(by_join, cols)
    got = {r["id"]: r for r in by_map.collect()}
    assert got[4]["c1_e"] is None
    if not key_extra:
        assert got[1]["c1_e"] == pytest.approx((1.0 + 2.0 + 7.0) / 3)
    else:
        # value 'c' occurs in fold 2 only, so no other fold can encode it
        assert got[6]["c1_e"] is None
        assert got[1]["c1_e"] == pytest.approx((2.0 + 7.0) / 2)


def test_one_aggregate_gives_the_three_tables(spark):
    rows = _rows(spark)
    stats = encoders.category_fold_stats(rows, ["c1", "c2"], "y", "fold")
    freq, oof, full = encoders.encoding_tables(stats, "fold")
    key = ["name", "value"]
    got = {(r["name"], r["value"]): r["freq"] for r in freq.collect()}
    want_freq = {(r["name"], r["value"]): r["freq"] for r in encoders.frequency_table(rows, ["c1", "c2"]).collect()}
    assert got.keys() == want_freq.keys()
    assert all(got[k] == pytest.approx(want_freq[k]) for k in got)
    assert _collect(full, key + ["enc"]) == _collect(encoders.target_apply_table(rows, ["c1", "c2"], "y"), key + ["enc"])
    want = encoders.target_oof_table(rows, ["c1", "c2"], "y", "fold")
    assert _collect(oof, key + ["fold", "enc"]) == _collect(want, key + ["fold", "enc"])
    assert oof.where(F.col("value") == "c").first()["enc"] is None
