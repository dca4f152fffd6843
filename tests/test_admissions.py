import math

import pytest
from pyspark.sql import functions as F

from fieldbook.functions.distributions import f_upper_p, t_two_sided_p
from fieldbook.plans import admissions as a
from fieldbook.plans import admissions_sql as q
from tests.compare import assert_same, assert_same_multiset, duck


@pytest.mark.parametrize("root_name", ["sf001", "odd_root"])
def test_clean_and_summaries_match_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same(a.colleges_clean_job(spark, root), duck(q.COLLEGES_CLEAN_SQL, root), ["UNITID"])
    assert_same_multiset(a.region_counts_job(spark, root), duck(q.REGION_COUNTS_SQL, root))
    assert_same_multiset(a.adm_rate_by_region_job(spark, root), duck(q.ADM_RATE_BY_REGION_SQL, root))
    assert_same_multiset(a.adm_rate_overall_job(spark, root), duck(q.ADM_RATE_OVERALL_SQL, root))
    assert_same_multiset(a.adm_rate_histogram_job(spark, root), duck(q.ADM_RATE_HISTOGRAM_SQL, root))
    assert_same_multiset(a.branch_rate_density_job(spark, root), duck(q.BRANCH_RATE_DENSITY_SQL, root))
    assert_same_multiset(a.column_type_report_job(spark, root), duck(q.COLUMN_TYPE_REPORT_SQL, root))


@pytest.mark.parametrize("root_name", ["sf001", "odd_root"])
def test_regression_tables_match_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same_multiset(a.ols_by_region_job(spark, root), duck(q.OLS_BY_REGION_SQL, root), rel=1e-7)
    assert_same(a.ols_residuals_job(spark, root), duck(q.OLS_RESIDUALS_SQL, root), ["UNITID"], rel=1e-7, abs_=1e-9)
    assert_same_multiset(a.trend_line_job(spark, root), duck(q.TREND_LINE_SQL, root), rel=1e-9)
    coef = a.ols_coefficients_job(spark, root).drop("p_value")
    assert_same_multiset(coef, duck(q.OLS_COEFFICIENT_ESTIMATES_SQL, root), rel=1e-7)
    fit = a.ols_fit_summary_job(spark, root).drop("p_value")
    assert_same_multiset(fit, duck(q.OLS_FIT_ESTIMATES_SQL, root), rel=1e-7)


def _example(spark):
    rows = [(i, float(i), y) for i, y in zip(range(1, 6), [2.0, 4.0, 5.0, 4.0, 5.0])]
    return spark.createDataFrame(rows, "UNITID bigint, num_branch double, adm_rate double")


def test_worked_example(spark):
    df = _example(spark)
    coef = {r["term"]: r for r in a.ols_coefficients(df).collect()}
    assert coef["num_branch"]["estimate"] == pytest.approx(0.6)
    assert coef["num_branch"]["std_error"] == pytest.approx(0.282843, abs=1e-6)
    assert coef["num_branch"]["p_value"] == pytest.approx(0.124027, abs=1e-6)
    assert coef["(Intercept)"]["estimate"] == pytest.approx(2.2)
    fit = a.ols_fit_summary(df).first()
    assert fit["r_squared"] == pytest.approx(0.6)
    assert fit["sigma"] == pytest.approx(0.894427, abs=1e-6)
    assert fit["aic"] == pytest.approx(16.519539, abs=1e-6)
    assert fit["p_value"] == pytest.approx(0.124027, abs=1e-6)


def test_tail_probabilities():
    # Known values: t = 2.776 with 4 df is the 97.5% point; F(1, 10) = 4.96 is the 95% point.
    assert t_two_sided_p(2.7764451052, 4) == pytest.approx(0.05, abs=1e-8)
    assert f_upper_p(4.9646027437, 1, 10) == pytest.approx(0.05, abs=1e-8)
    assert t_two_sided_p(0.0, 7) == pytest.approx(1.0)


def test_qq_table_quantiles_and_line(spark, sf001):
    got = a.qq_table_job(spark, sf001).orderBy("i").toPandas()
    res = a.ols_residuals_job(spark, sf001).toPandas().sort_values(["residual", "UNITID"])
    n = len(res)
    assert list(got["UNITID"]) == list(res["UNITID"])
    assert list(got["i"]) == list(range(1, n + 1))
    from statistics import NormalDist

    aa = 0.375 if n <= 10 else 0.5
    for i, t in zip(got["i"], got["theoretical"]):
        assert t == pytest.approx(NormalDist().inv_cdf((i - aa) / (n + 1 - 2 * aa)), abs=1e-9)
    q25, q75 = res["residual"].quantile(0.25), res["residual"].quantile(0.75)
    z = NormalDist().inv_cdf(0.75)
    slope = (q75 - q25) / (2 * z)
    assert got["line_slope"].iloc[0] == pytest.approx(slope, rel=1e-9)
    assert got["line_intercept"].iloc[0] == pytest.approx(q25 + slope * z, rel=1e-9, abs=1e-12)


def test_permutation_test_close_to_exact_p(spark):
    # Small planted table: exact p-value by full enumeration of relabellings.
    import itertools

    ys = [0.1, 0.3, 0.35, 0.5, 0.55, 0.7, 0.72, 0.9]
    branches = [1, 1, 1, 1, 2, 3, 2, 4]
    rows = [(i, b, y) for i, (b, y) in enumerate(zip(branches, ys))]
    df = spark.createDataFrame(rows, "UNITID bigint, num_branch bigint, adm_rate double")
    got = a.permutation_test(df, reps=10000, seed=7).first()
    g1 = [y for y, b in zip(ys, branches) if b == 1]
    g2 = [y for y, b in zip(ys, branches) if b > 1]
    obs = sum(g2) / len(g2) - sum(g1) / len(g1)
    total = sum(ys)
    hits = combos = 0
    for idx in itertools.combinations(range(len(ys)), len(g1)):
        s1 = sum(ys[i] for i in idx)
        d = (total - s1) / len(g2) - s1 / len(g1)
        combos += 1
        hits += abs(d) >= abs(obs) - 1e-12
    exact = hits / combos
    assert got["n1"] == 4 and got["n2"] == 4
    assert got["observed"] == pytest.approx(obs)
    assert abs(got["p_value"] - exact) <= 3 * math.sqrt(exact * (1 - exact) / 10000) + 1e-4


def test_study_writes_every_table(spark, sf001, tmp_out):
    out = a.admissions_study(a.read_table(spark, sf001, "colleges"), tmp_out).first()
    coef = a.ols_coefficients_job(spark, sf001).where(F.col("term") == "num_branch").first()
    assert out["slope"] == pytest.approx(coef["estimate"])
    for name in ["colleges_clean", "region_counts", "adm_rate_histogram", "qq_table", "trend_line"]:
        assert spark.read.parquet(f"{tmp_out}/{name}").count() > 0


def test_extract_retyped_agrees_with_its_report(spark, odd_root):
    # Made-up columns beside the extract's own: whole numbers, decimals, words and sentinels as text.
    raw = a.read_table(spark, odd_root, "colleges").withColumns(
        {
            "seats": F.when(F.col("UNITID") % 3 == 0, " NA ").otherwise(F.concat(F.lit(" "), F.col("HIGHDEG").cast("string"))),
            "fee": F.when(F.col("UNITID") % 3 == 0, "PrivacySuppressed").otherwise("1.50"),
            "note": F.when(F.col("UNITID") % 3 == 0, "").otherwise(" as is "),
            "nothing": F.lit("NA"),
        }
    )
    got = a.extract_retyped(raw)
    report = {r["column_name"]: r["inferred_type"] for r in a.column_type_report(raw).collect()}
    assert dict(got.dtypes) == {**dict(raw.dtypes), **report}
    assert [report[c] for c in ("seats", "fee", "note", "nothing")] == ["bigint", "double", "string", "string"]
    missing = F.col("UNITID") % 3 == 0
    assert got.where(missing & F.coalesce("seats", "fee", "note", "nothing").isNotNull()).count() == 0
    wrong = (F.col("seats") != F.col("HIGHDEG")) | (F.col("fee") != 1.5) | (F.col("note") != " as is ")
    assert got.where(~missing & F.coalesce(wrong, F.lit(True))).count() == 0
