import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldbook.operators import least_squares
from fieldbook.operators.least_squares import linear_sums
from fieldbook.operators.logistic import fit_logistic
from fieldbook.plans import price_impact as pi
from fieldbook.plans import price_impact_sql as q
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return pi.cleaned_trades(spark, sf001)


@pytest.fixture(scope="module")
def pdf(clean):
    return clean.toPandas().sort_values("trade_id").reset_index(drop=True)


@pytest.mark.parametrize("root_name", ["sf001", "odd_root"])
def test_ingest_matches_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    clean, quarantine = pi.trades_ingest(pi.read_table(spark, root, "trades"))
    assert_same(clean, duck(q.TRADES_INGEST_SQL, root), ["trade_id"])
    raw_ids = pi.read_table(spark, root, "trades").select("trade_id").distinct().count()
    assert clean.count() + quarantine.count() == raw_ids
    assert quarantine.select("trade_id").distinct().count() == quarantine.count()


def test_publish_twice_gives_same_table(spark, sf001, tmp_out):
    raw = pi.read_table(spark, sf001, "trades")
    first = pi.publish_trades(raw, tmp_out).toPandas()
    again = pi.publish_trades(raw, tmp_out)
    assert_same(again, first, ["trade_id"])


def _ols(y, cols):
    x = np.column_stack([np.ones(len(y))] + cols)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    s2 = resid @ resid / (len(y) - x.shape[1])
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * s2)
    return beta, se


def test_adjusted_effect_matches_direct_solution(clean, pdf):
    got = pi.adjusted_effect(clean).first()
    beta, se = _ols(pdf["price_change"].values, [pdf["treated"].values, pdf["volatility"].values, pdf["liquidity_score"].values])
    assert got["effect"] == pytest.approx(beta[1], rel=1e-7)
    assert got["std_error"] == pytest.approx(se[1], rel=1e-6)
    assert got["n"] == len(pdf)


def test_s_and_t_learners_match_direct_solution(clean, pdf):
    xs = [pdf[c].values for c in pi.COVARIATES]
    t = pdf["treated"].values
    beta, _ = _ols(pdf["price_change"].values, xs + [t] + [t * x for x in xs])
    s_want = beta[5] + sum(beta[6 + i] * xs[i] for i in range(4))
    s_got = pi.learner_cate(clean, "s_learner").toPandas().sort_values("trade_id")["cate"].values
    assert np.allclose(s_got, s_want, rtol=1e-6, atol=1e-9)
    m = t == 1
    b1, _ = _ols(pdf["price_change"].values[m], [x[m] for x in xs])
    b0, _ = _ols(pdf["price_change"].values[~m], [x[~m] for x in xs])
    t_want = (b1[0] - b0[0]) + sum((b1[i + 1] - b0[i + 1]) * xs[i] for i in range(4))
    t_got = pi.learner_cate(clean, "t_learner").toPandas().sort_values("trade_id")["cate"].values
    assert np.allclose(t_got, t_want, rtol=1e-6, atol=1e-9)


def test_propensity_is_calibrated(clean, pdf):
    d = pi.Design(clean)
    raw = clean.select("treated", pi.propensity_raw(d).alias("p")).toPandas()
    share = raw["treated"].mean()
    assert abs(raw["p"].mean() - share) < 0.005
    ll = -np.mean(raw["treated"] * np.log(raw["p"]) + (1 - raw["treated"]) * np.log(1 - raw["p"]))
    base = -(share * math.log(share) + (1 - share) * math.log(1 - share))
    assert ll < base
    scores = pi.propensity_scores(clean).toPandas()
    assert scores["propensity"].between(0.01, 0.99).all() and len(scores) == len(pdf)


def test_x_and_dr_learners(clean):
    t_mean = pi.learner_cate(clean, "t_learner").agg(F.avg("cate")).first()[0]
    dr_mean = pi.learner_cate(clean, "dr_learner").agg(F.avg("cate")).first()[0]
    x = pi.learner_cate(clean, "x_learner").toPandas()
    assert abs(dr_mean - t_mean) <= 0.05 * abs(t_mean)
    assert x["cate"].notna().all()
    assert abs(x["cate"].mean() - t_mean) <= 0.05 * abs(t_mean)


def test_condition_bins_and_cut_points(clean, pdf):
    got = pi.effect_by_condition(clean).toPandas()
    assert len(got) == 4 * 3 * 3
    for c in pi.CONDITIONS:
        c1, c2 = pdf[c].quantile(1 / 3), pdf[c].quantile(2 / 3)
        counts = {
            "low": int((pdf[c] <= c1).sum()),
            "medium": int(((pdf[c] > c1) & (pdf[c] <= c2)).sum()),
            "high": int((pdf[c] > c2).sum()),
        }
        for b, n in counts.items():
            rows = got[(got["condition"] == c) & (got["bin"] == b)]
            assert (rows["n"] == n).all() and len(rows) == 4
    approx = {r["condition"]: r for r in pi.condition_cut_points(clean, approx=True).collect()}
    n = len(pdf)
    for c in pi.CONDITIONS:
        vals = np.sort(pdf[c].values)
        for key, p in (("c1", 1 / 3), ("c2", 2 / 3)):
            rank_lo = np.searchsorted(vals, approx[c][key], side="left")
            rank_hi = np.searchsorted(vals, approx[c][key], side="right") - 1
            target = p * (n - 1)
            assert rank_lo - 0.01 * n <= target <= rank_hi + 0.01 * n


def test_time_blocks(clean, pdf):
    got = pi.time_block_effects(clean).toPandas().sort_values("block")
    order = pdf.sort_values(["ts", "trade_id"]).reset_index(drop=True)
    sizes = [len(a) for a in np.array_split(np.arange(len(order)), 10)]
    assert list(got["n"]) == sizes
    start = 0
    for (_, row), size in zip(got.iterrows(), sizes):
        part = order.iloc[start:start + size]
        start += size
        beta, se = _ols(part["price_change"].values, [part["treated"].values, part["volatility"].values, part["liquidity_score"].values])
        assert row["effect"] == pytest.approx(beta[1], rel=1e-6)
        assert pd.Timestamp(row["first_ts"]) == pd.Timestamp(part["ts"].iloc[0])
    dep = {r["scheme"]: r for r in pi.dependence_check(clean).collect()}
    assert dep["time"]["mean_effect"] == pytest.approx(got["effect"].mean(), rel=1e-9)
    adj = pi.adjusted_effect(clean).first()
    assert abs(dep["random"]["mean_effect"] - adj["effect"]) <= 3 * adj["std_error"]


def test_refutations_hold_for_adjusted(clean):
    for fn in (pi.refute_random_cause, pi.refute_placebo, pi.refute_subset):
        rows = {r["estimator"]: r for r in fn(clean).collect()}
        assert set(rows) == set(pi.ESTIMATORS)
        assert rows["adjusted"]["passed"], fn.__name__


def test_comparison_and_study(spark, clean, sf001, tmp_out):
    comp = {r["metric"]: r for r in pi.learner_comparison(clean).collect()}
    assert len(comp) == 1 + 3 + 3 + 9
    for n in pi.LEARNERS:
        assert comp["average_effect"][n] is not None
        assert 0.0 <= comp["placebo_p_value"][n] <= 1.0
    study = pi.price_impact_study(pi.read_table(spark, sf001, "trades"), tmp_out)
    assert study.count() == len(comp)
    for name in ["trades_clean", "trades_quarantine", "adjusted_effect", "learner_effects", "refute_placebo"]:
        assert spark.read.parquet(f"{tmp_out}/{name}").count() > 0


def test_overlong_epoch_values_do_not_parse(spark):
    times = spark.createDataFrame([("1735689600000",), ("9" * 19,), ("9" * 30,), ("N/A",)], "ts string")
    found = [r.t for r in times.select(pi.parse_trade_time(F.col("ts")).alias("t")).collect()]
    assert found[0] is not None and found[1:] == [None, None, None]


def test_comparison_fits_each_data_set_once(clean, monkeypatch):
    """The original rows and three refutations: a propensity model and the cross-fitted ones for each."""
    fitted = []

    def counted(*args, **kwargs):
        fitted.append(args)
        return fit_logistic(*args, **kwargs)

    monkeypatch.setattr(pi, "fit_logistic", counted)
    pi.learner_comparison(clean.where("trade_id % 4 = 0"))
    assert len(fitted) == 2 * 4


def test_learners_share_the_sums_of_their_linear_models(clean, monkeypatch):
    """One pass for all outcome models, and one for the doubly robust learner's last regression."""
    passes = []

    def counted(*args, **kwargs):
        passes.append(args)
        return linear_sums(*args, **kwargs)

    monkeypatch.setattr(pi, "linear_sums", counted)
    monkeypatch.setattr(least_squares, "linear_sums", counted)
    effects = pi.learner_effects(pi.Design(clean)).toPandas()
    assert len(passes) == 2
    # Regressing the imputed effects on the covariates of the arm models gives back the difference of these models.
    assert np.allclose(effects["x_learner"], effects["t_learner"], rtol=1e-6, atol=1e-9)


def test_cross_fitted_models_equal_models_of_the_other_folds(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=300)
    y = (rng.random(300) < 1 / (1 + np.exp(-x))).astype(int)
    rows = [(i % 3, int(b), None if i == 7 else float(a)) for i, (a, b) in enumerate(zip(x, y, strict=True))]
    df = spark.createDataFrame(rows, "fold int, y int, x double").repartition(5)
    together = fit_logistic(df, F.col("y"), {"x": F.col("x")}, F.col("fold"), 3)
    for fold, coef in enumerate(together):
        alone = fit_logistic(df.where(F.col("fold") != fold), F.col("y"), {"x": F.col("x")})[0]
        assert coef == pytest.approx(alone, rel=1e-9)


def test_sums_leave_out_missing_values_and_keep_a_null_group(spark):
    rows = [(None, "a", 1.0, 2.0), (None, "a", 3.0, 4.0), (1, "a", 5.0, 6.0), (1, "b", None, 1.0), (2, "b", 1.0, math.nan)]
    df = spark.createDataFrame(rows, "g int, h string, x double, y double")
    sums = linear_sums(df, F.col("y"), {"x": F.col("x")}, by=["g", "h"])
    assert set(sums) == {(None, "a"), (1, "a")}
    xtx, xty, yty, n = sums[(None, "a")]
    assert (xtx.tolist(), xty.tolist(), yty, n) == ([[2.0, 4.0], [4.0, 10.0]], [6.0, 14.0], 20.0, 2)
