"""Admission-rate study: clean a college scorecard extract once, summarise it by region, fit admission
rate on the number of branch campuses, and produce the fit's diagnostics.

Every output is derived from the one cleaned table (``colleges_clean``). Grouped statistics are single
aggregation passes; the regression needs only sums of cross-products (``regr_*`` aggregates), and its
per-row diagnostics attach the one-row fit to the rows by a broadcast join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.distributions import NORMAL_Q75, f_p_value, normal_quantile, t_p_value
from fieldbook.functions.numbers import PLAIN_DECIMAL, PLAIN_INTEGER, nan_to_null, parse_plain_decimal, strip_space
from fieldbook.operators.least_squares import simple_fit
from fieldbook.operators.ranking import global_row_number
from fieldbook.operators.summaries import global_summary, group_counts, grouped_summary, histogram, bin_index
from fieldbook.session import checkpoint_dir, job_table, scratch_path
from fieldbook.sources.files import publish, write_table
from fieldbook.sources.tables import read_table

# Region codes of the scorecard and their names.
REGION_NAMES = {
    0: "U.S. Service Schools",
    1: "New England",
    2: "Mid East",
    3: "Great Lakes",
    4: "Plains",
    5: "Southeast",
    6: "Southwest",
    7: "Rocky Mountains",
    8: "Far West",
    9: "Outlying Areas",
}
# Strings the extract uses for a missing value.
NA_SENTINELS = ("", "NA", "PrivacySuppressed", "NULL")
# Sentinels a re-typing load treats as missing (the extract's 'NULL' text is not among them).
LOAD_NA_VALUES = ("", "NA", "PrivacySuppressed")
# Width of the admission-rate bins of histograms and density tables.
RATE_BIN_WIDTH = 0.05
# Distinct admission rates that one task of the permutation test draws from.
RATES_IN_CHUNK = 4096

CLEAN_COLUMNS = [
    "UNITID", "institution", "num_branch", "adm_rate", "region", "CITY", "STABBR", "HIGHDEG",
    "SATVR25", "SATMT25", "ACTCM25",
]


def recode(col: Column, mapping: dict) -> Column:
    """Look ``col`` up in a literal map; an unlisted or NULL code gives NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col)


def colleges_clean(raw: DataFrame) -> DataFrame:
    """The cleaned extract: sentinels and non-numbers to NULL, admission rate as a number, region names."""
    rate_text = strip_space("ADM_RATE")
    return raw.select(
        "UNITID",
        F.col("INSTNM").alias("institution"),
        F.col("NUMBRANCH").alias("num_branch"),
        F.when(~rate_text.isin(*NA_SENTINELS), parse_plain_decimal("ADM_RATE", PLAIN_DECIMAL)).alias("adm_rate"),
        recode(F.col("REGION"), REGION_NAMES).alias("region"),
        "CITY", "STABBR", "HIGHDEG", "SATVR25", "SATMT25", "ACTCM25",
    )


def region_counts(clean: DataFrame) -> DataFrame:
    """Institutions per region, largest first."""
    return group_counts(clean, ["region"])


def adm_rate_by_region(clean: DataFrame, approx: bool = False) -> DataFrame:
    return grouped_summary(clean, ["region"], "adm_rate", approx)


def adm_rate_overall(clean: DataFrame) -> DataFrame:
    return global_summary(clean, "adm_rate")


def adm_rate_histogram(clean: DataFrame, width: float = RATE_BIN_WIDTH) -> DataFrame:
    return histogram(clean, "adm_rate", width)


def branch_rate_density(clean: DataFrame, width: float = RATE_BIN_WIDTH) -> DataFrame:
    """Counts per (region, branch count, admission-rate bin): the data behind faceted scatter plots."""
    rate = nan_to_null("adm_rate")
    rows = clean.where(F.col("num_branch").isNotNull() & rate.isNotNull())
    return rows.groupBy(
        "region", "num_branch", (bin_index(rate, width) * F.lit(width)).alias("rate_center")
    ).count()


# --------------------------------------------------------------------------------------------------
# Regression of admission rate on branch count
# --------------------------------------------------------------------------------------------------


def rate_fit(clean: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return simple_fit(clean, "adm_rate", "num_branch", by)


def ols_coefficients(clean: DataFrame) -> DataFrame:
    """Estimate, standard error, t and two-sided p for the intercept and the slope."""
    fit = rate_fit(clean)
    usable = (F.col("n") >= 3) & (F.col("sxx") > 0)
    terms = F.explode(F.array(
        F.struct(F.lit("(Intercept)").alias("term"), F.col("intercept").alias("estimate"),
                 F.col("intercept_se").alias("std_error")),
        F.struct(F.lit("num_branch").alias("term"), F.col("slope").alias("estimate"),
                 F.col("slope_se").alias("std_error")),
    ))
    rows = fit.select(terms.alias("t"), "n", usable.alias("usable")).select(
        "t.term",
        F.when(F.col("usable"), F.col("t.estimate")).alias("estimate"),
        F.when(F.col("usable"), F.col("t.std_error")).alias("std_error"),
        "n",
    )
    stat = F.when(F.col("std_error") > 0, F.col("estimate") / F.col("std_error"))
    return rows.select(
        "term", "estimate", "std_error", stat.alias("statistic"),
        t_p_value(stat, F.col("n") - 2).alias("p_value"),
    )


def ols_fit_summary(clean: DataFrame) -> DataFrame:
    """R squared, sigma, F test, log-likelihood, AIC and BIC of the one-predictor fit."""
    fit = rate_fit(clean)
    n = F.col("n")
    ok = (n >= 3) & (F.col("sxx") > 0)
    rss = F.col("rss")
    r2 = F.when(ok, F.col("r_squared"))
    log_lik = F.when(ok & (rss > 0), -n / 2 * (F.log(F.lit(2 * 3.141592653589793)) + F.log(rss / n) + 1))
    fstat = F.when(ok & (rss > 0), (F.col("syy") - rss) / (rss / (n - 2)))
    return fit.select(
        r2.alias("r_squared"),
        (F.lit(1.0) - (F.lit(1.0) - r2) * (n - 1) / (n - 2)).alias("adj_r_squared"),
        F.when(ok, F.col("sigma")).alias("sigma"),
        fstat.alias("statistic"),
        f_p_value(fstat, F.lit(1.0), (n - 2).cast("double")).alias("p_value"),
        F.lit(1).cast("int").alias("df"),
        log_lik.alias("log_lik"),
        (F.lit(-2.0) * log_lik + 6).alias("aic"),
        (F.lit(-2.0) * log_lik + 3 * F.log(n)).alias("bic"),
        F.when(ok, rss).alias("deviance"),
        (n - 2).cast("bigint").alias("df_residual"),
        n.cast("bigint").alias("nobs"),
    )


def ols_by_region(clean: DataFrame) -> DataFrame:
    """The one-predictor fit in every region (a NULL region is a group of its own)."""
    fit = rate_fit(clean, ("region",))
    return fit.select(
        "region", F.col("n").cast("bigint").alias("n"), "intercept", "slope",
        F.col("slope_se"), F.col("r_squared"),
    )


def _fit_rows(clean: DataFrame) -> DataFrame:
    rate = nan_to_null("adm_rate")
    return clean.where(rate.isNotNull() & F.col("num_branch").isNotNull())


def ols_residuals(clean: DataFrame) -> DataFrame:
    """Per fitted row: fitted value, residual, leverage, standardized residual, Cook's distance and the
    leave-one-out sigma. The fit is one aggregate row, broadcast to the rows."""
    fit = rate_fit(clean).select("n", "xbar", "sxx", "rss", "sigma", "slope", "intercept")
    rows = _fit_rows(clean).select("UNITID", "adm_rate", "num_branch")
    x = F.col("num_branch").cast("double")
    fitted = F.col("intercept") + F.col("slope") * x
    h = F.when(F.col("sxx") > 0, F.lit(1.0) / F.col("n") + F.pow(x - F.col("xbar"), 2) / F.col("sxx"))
    base = rows.join(F.broadcast(fit), how="inner").select(
        "UNITID", "adm_rate", "num_branch", fitted.alias("fitted"), (F.col("adm_rate") - fitted).alias("_e"),
        h.alias("_h"), "sigma", "n", "rss",
    )
    e, lev, n = F.col("_e"), F.col("_h"), F.col("n")
    valid = (lev < 1) & (n > 3)
    std_res = F.when(valid & (F.col("sigma") > 0), e / (F.col("sigma") * F.sqrt(F.lit(1.0) - lev)))
    loo = F.when(valid, F.sqrt(F.greatest((F.col("rss") - e * e / (F.lit(1.0) - lev)) / (n - 3), F.lit(0.0))))
    return base.select(
        "UNITID", "adm_rate", "num_branch", "fitted",
        e.alias("residual"),
        lev.alias("leverage"),
        std_res.alias("std_residual"),
        F.when(valid, std_res * std_res * lev / (2 * (F.lit(1.0) - lev))).alias("cooks_distance"),
        loo.alias("sigma_loo"),
    )


def trend_line(clean: DataFrame, points: int = 80) -> DataFrame:
    """The fitted line at ``points`` evenly spaced branch counts across the fitted rows' range.

    With a single distinct branch count there is one point, at the mean rate (the rank-deficient fit).
    """
    fit = rate_fit(clean).where(F.col("n") > 0)
    span = F.col("xmax") - F.col("xmin")
    last = F.when(span > 0, F.lit(points - 1)).otherwise(F.lit(0))
    grid = fit.select(
        "xmin", span.alias("span"), "slope", "intercept", "ybar",
        F.explode(F.sequence(F.lit(0), last)).alias("i"),
    )
    x = F.when(F.col("span") > 0, F.col("xmin") + F.col("i") * F.col("span") / F.lit(points - 1)).otherwise(F.col("xmin"))
    y = F.coalesce(F.col("intercept") + F.col("slope") * F.col("x"), F.col("ybar"))
    return grid.select(F.col("i").cast("int").alias("i"), x.alias("x"), "slope", "intercept", "ybar").select(
        "i", "x", y.alias("y")
    )


def qq_table(clean: DataFrame) -> DataFrame:
    """Residuals in ascending order (ties by UNITID) against normal quantiles, with the line through the
    sample and theoretical quartiles.

    Ranks come from a range-partitioned numbering (no single-task sort); the sample quartiles are read off
    the ranked rows at positions p(n - 1) + 1 by a filter, so nothing is collected.
    """
    res = ols_residuals(clean).select("UNITID", "residual").where(F.col("residual").isNotNull())
    ranked = global_row_number(res, [F.col("residual"), F.col("UNITID")], "i")
    n_df = res.agg(F.count(F.lit(1)).alias("n"))
    with_n = ranked.join(F.broadcast(n_df), how="inner")
    # Quartile interpolation: position p(n - 1) in 0-based order, i.e. rank lo + 1 and lo + 2.
    picks = []
    for p in (0.25, 0.75):
        pos = F.lit(p) * (F.col("n") - 1)
        lo = F.floor(pos)
        frac = pos - lo
        weight = F.when(F.col("i") == lo + 1, F.lit(1.0) - frac).when(F.col("i") == lo + 2, frac).otherwise(F.lit(0.0))
        picks.append(F.sum(weight * F.col("residual")).alias(f"q{int(p * 100)}"))
    near = F.lit(False)
    for p in (0.25, 0.75):
        lo = F.floor(F.lit(p) * (F.col("n") - 1))
        near = near | F.col("i").between(lo + 1, lo + 2)
    quart = with_n.where(near).agg(*picks)
    slope = (F.col("q75") - F.col("q25")) / F.lit(2 * NORMAL_Q75)
    line = quart.select(slope.alias("line_slope"), (F.col("q25") + slope * F.lit(NORMAL_Q75)).alias("line_intercept"))
    a = F.when(F.col("n") <= 10, F.lit(0.375)).otherwise(F.lit(0.5))
    theo = normal_quantile((F.col("i") - a) / (F.col("n") + 1 - 2 * a))
    return with_n.join(F.broadcast(line), how="inner").select(
        "UNITID", "i", "residual", theo.alias("theoretical"), "line_intercept", "line_slope"
    )


def permutation_test(clean: DataFrame, reps: int = 10000, seed: int = 42) -> DataFrame:
    """Difference in mean admission rate, multi-branch minus single-branch institutions, with its permutation p-value.

    Each replicate relabels the rows uniformly at random with the group sizes kept. Only how often each rate falls to
    the first group matters, so no row is copied: rates are counted, and the distinct ones dealt into chunks. A
    replicate first draws how many rows of each chunk it takes, the same in every task, then how many of each rate. So
    what moves grows with replicates times chunks. Up to 10^9 institutions can be drawn from.
    """
    spark = clean.sparkSession
    checkpoint_dir(spark)
    rate = nan_to_null("adm_rate").alias("y")
    second = (F.col("num_branch") > 1).alias("second")
    rates = clean.where(F.col("num_branch").isNotNull()).select(rate, second).where("y is not null").groupBy("y").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("second").alias("n2")
    ).checkpoint()
    sums = (rates.agg(F.sum("n"), F.sum("n2"), F.sum(F.col("y") * F.col("n")), F.sum(F.col("y") * F.col("n2")), F.count("*"))).first()
    n, n2, total, total2, distinct = (v or 0 for v in sums)
    n1 = n - n2
    result = "n1 bigint, n2 bigint, observed double, p_value double"
    if not n1 or not n2:
        return spark.createDataFrame([(n1, n2, None, None)], result)
    observed = total2 / n2 - (total - total2) / n1
    chunks = -(-distinct // RATES_IN_CHUNK)
    dealt = rates.withColumn("chunk", F.pmod(F.xxhash64("y"), F.lit(chunks)))
    sizes = {r["chunk"]: r["n"] for r in dealt.groupBy("chunk").agg(F.sum("n").alias("n")).collect()}
    order = sorted(sizes)

    def draw(table: pa.Table) -> pa.Table:
        table = table.sort_by("y")
        y, n = table["y"].to_numpy(), table["n"].to_numpy()
        chunk, found = table["chunk"][0].as_py(), np.empty(reps)
        for rep in range(reps):
            common = np.random.default_rng([seed, rep])
            taken = common.multivariate_hypergeometric([sizes[c] for c in order], n1, method="marginals")[order.index(chunk)]
            own = np.random.default_rng([seed, rep, chunk])
            found[rep] = own.multivariate_hypergeometric(n, taken, method="marginals") @ y
        return pa.table({"rep": np.arange(reps), "s1": found})

    sums1 = dealt.groupBy("chunk").applyInArrow(draw, "rep long, s1 double").groupBy("rep").agg(F.sum("s1").alias("s1"))
    difference = (F.lit(total) - F.col("s1")) / n2 - F.col("s1") / n1
    hits = sums1.where(F.abs(difference) >= abs(observed) - 1e-12).count()
    return spark.createDataFrame([(n1, n2, observed, hits / reps)], result)


def column_type_report(raw: DataFrame, na_values: tuple[str, ...] = LOAD_NA_VALUES) -> DataFrame:
    """The type a re-typing load would give each text column once the sentinels are blanked.

    One aggregate over the whole table computes, for every string column at once, the counts that decide
    its type; the one-row result is then unpivoted to a row per column.
    """
    string_cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    aggs = []
    for c in string_cols:
        v = strip_space(c)
        na = F.col(c).isNull() | v.isin(*na_values)
        other = ~na
        is_int = v.rlike(PLAIN_INTEGER) & v.try_cast("bigint").isNotNull()
        is_dec = v.rlike(PLAIN_DECIMAL)
        aggs += [
            F.count_if(na).alias(f"{c}__na"),
            F.count_if(other).alias(f"{c}__other"),
            F.count_if(other & ~is_int).alias(f"{c}__not_int"),
            F.count_if(other & ~is_dec).alias(f"{c}__bad"),
        ]
    one = raw.agg(*aggs)
    entries = []
    for c in string_cols:
        typ = (
            F.when(F.col(f"{c}__other") == 0, F.lit("string"))
            .when(F.col(f"{c}__not_int") == 0, F.lit("bigint"))
            .when(F.col(f"{c}__bad") == 0, F.lit("double"))
            .otherwise(F.lit("string"))
        )
        entries.append(F.struct(
            F.lit(c).alias("column_name"), typ.alias("inferred_type"),
            F.col(f"{c}__na").cast("bigint").alias("n_na"), F.col(f"{c}__bad").cast("bigint").alias("n_bad"),
        ))
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def extract_retyped(raw: DataFrame, na_values: tuple[str, ...] = LOAD_NA_VALUES) -> DataFrame:
    """The extract as a load would type it: sentinels become null, and text columns take the type they allow.

    The types are those of ``column_type_report``, decided by one aggregate over all rows. Columns that stay
    text keep every other value as it is; columns that already have a type are not touched.
    """
    types = {r["column_name"]: r["inferred_type"] for r in column_type_report(raw, na_values).collect()}
    typed = {}
    for name, kind in types.items():
        value = F.when(~strip_space(name).isin(*na_values), F.col(name))
        typed[name] = value if kind == "string" else strip_space(value).cast(kind)
    return raw.withColumns(typed)


# --------------------------------------------------------------------------------------------------
# The study end to end
# --------------------------------------------------------------------------------------------------


def admissions_study(raw: DataFrame, out_dir: str) -> DataFrame:
    """Clean once, write the cleaned table and every summary and diagnostic table under ``out_dir``, and
    return the one-row fit summary with the slope and its p-value.

    The cleaned table is written first and every later output reads it back, so the raw extract is
    scanned and parsed exactly once.
    """
    spark = raw.sparkSession
    base = out_dir.rstrip("/")
    write_table(colleges_clean(raw), f"{base}/colleges_clean")
    clean = spark.read.parquet(f"{base}/colleges_clean")
    outputs = {
        "region_counts": region_counts(clean),
        "adm_rate_by_region": adm_rate_by_region(clean),
        "adm_rate_overall": adm_rate_overall(clean),
        "adm_rate_histogram": adm_rate_histogram(clean),
        "branch_rate_density": branch_rate_density(clean),
        "ols_coefficients": ols_coefficients(clean),
        "ols_residuals": ols_residuals(clean),
        "trend_line": trend_line(clean),
        "qq_table": qq_table(clean),
    }
    for name, df in outputs.items():
        write_table(df, f"{base}/{name}")
    coef = spark.read.parquet(f"{base}/ols_coefficients").where(F.col("term") == "num_branch")
    summary = ols_fit_summary(clean)
    return summary.join(
        F.broadcast(coef.select(F.col("estimate").alias("slope"), F.col("p_value").alias("slope_p_value"))),
        how="left",
    ).select(
        "r_squared", "adj_r_squared", "sigma", "statistic", "p_value", "nobs", "slope", "slope_p_value"
    )


# --------------------------------------------------------------------------------------------------
# Jobs over a data folder
# --------------------------------------------------------------------------------------------------


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return colleges_clean(read_table(spark, root, "colleges"))


def colleges_clean_job(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned extract, published as a table."""
    return publish(_clean(spark, root), job_table(spark, "colleges_clean", root))


def region_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return region_counts(_clean(spark, root))


def adm_rate_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    return adm_rate_by_region(_clean(spark, root))


def adm_rate_overall_job(spark: SparkSession, root: str) -> DataFrame:
    return adm_rate_overall(_clean(spark, root))


def adm_rate_summary_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return adm_rate_by_region(_clean(spark, root), approx=True)


def adm_rate_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return adm_rate_histogram(_clean(spark, root))


def branch_rate_density_job(spark: SparkSession, root: str) -> DataFrame:
    return branch_rate_density(_clean(spark, root))


def ols_coefficients_job(spark: SparkSession, root: str) -> DataFrame:
    return ols_coefficients(_clean(spark, root))


def ols_fit_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return ols_fit_summary(_clean(spark, root))


def ols_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    return ols_by_region(_clean(spark, root))


def column_type_report_job(spark: SparkSession, root: str) -> DataFrame:
    return column_type_report(read_table(spark, root, "colleges"))


def extract_retyped_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_retyped(read_table(spark, root, "colleges"))


def ols_residuals_job(spark: SparkSession, root: str) -> DataFrame:
    return ols_residuals(_clean(spark, root))


def trend_line_job(spark: SparkSession, root: str) -> DataFrame:
    return trend_line(_clean(spark, root))


def qq_table_job(spark: SparkSession, root: str) -> DataFrame:
    return qq_table(_clean(spark, root))


def permutation_test_job(spark: SparkSession, root: str) -> DataFrame:
    return permutation_test(_clean(spark, root))


def admissions_study_job(spark: SparkSession, root: str) -> DataFrame:
    return admissions_study(read_table(spark, root, "colleges"), scratch_path(spark, "admissions_study"))
