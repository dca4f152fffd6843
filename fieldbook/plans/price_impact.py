"""Price impact of large trades: clean the trade prints, define large trades, estimate the effect of a
large trade on the short-term price move four ways (S, T, X and doubly robust learners) plus a
confounder-adjusted regression, break the effects down by market conditions, and refute them.

All models are linear or logistic and are fitted from aggregated cross-products (one aggregation job per
fit, or per Newton step), so the trade table is scanned a handful of times and never leaves the
executors; per-trade effects are column expressions over the cleaned table. Random draws (folds, noise,
placebo treatment, subsets) are keyed hashes of (seed, trade_id), so results do not depend on
partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.hashing import keyed_fold, keyed_normal, keyed_uniform
from fieldbook.functions.numbers import nan_to_null, strip_space
from fieldbook.operators.least_squares import LinearFit, fit_linear, fit_one, linear_sums, solve_sums
from fieldbook.operators.logistic import fit_logistic, predict_logistic
from fieldbook.operators.quantiles import exact_quantiles
from fieldbook.operators.ranking import global_row_number, neighbour_correlation
from fieldbook.session import checkpoint_dir, scratch_path
from fieldbook.sources.tables import read_table

# The six measures a print must carry to be kept.
MEASURES = ["trade_size", "price_change", "bid_ask_spread", "order_book_depth", "volatility", "liquidity_score"]
# Market conditions X of the outcome and propensity models.
COVARIATES = ["bid_ask_spread", "order_book_depth", "volatility", "liquidity_score"]
# Common causes of trade size and price move, the adjustment set of the adjusted estimate.
CONFOUNDERS = ["volatility", "liquidity_score"]
# Conditions the effects are broken down by, and their bins.
CONDITIONS = ["liquidity_score", "volatility", "bid_ask_spread"]
BINS = ["low", "medium", "high"]
LEARNERS = ["s_learner", "t_learner", "x_learner", "dr_learner"]
ESTIMATORS = ["adjusted"] + LEARNERS
CLEAN_COLUMNS = ["trade_id", "symbol", "venue", "ts"] + MEASURES + ["treated"]
PROPENSITY_CLIP = (0.01, 0.99)
SEED = 42
DR_FOLDS = 5
TIME_BLOCKS = 10
# Delay beyond which a print counts as late.
LATE_SECONDS = 3600


# --------------------------------------------------------------------------------------------------
# Cleaning
# --------------------------------------------------------------------------------------------------


def parse_trade_time(ts: Column) -> Column:
    """UTC timestamp of a print's time text; NULL when it is in none of the accepted forms.

    Accepted: ISO-8601 'YYYY-MM-DDTHH:MM:SS[.f]Z', 'YYYY-MM-DD HH:MM:SS[.f]' (1 to 6 fraction digits),
    whole epoch milliseconds and 'MM/DD/YYYY HH:MM:SS', with surrounding blanks ignored. An explicit
    +0000 offset is appended before parsing, so the result does not depend on the session time zone.
    """
    s = strip_space(ts)
    iso = F.try_to_timestamp(F.concat(s, F.lit("+0000")), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]'Z'Z"))
    spaced = F.try_to_timestamp(F.concat(s, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS] Z"))
    us = F.try_to_timestamp(F.concat(s, F.lit(" +0000")), F.lit("MM/dd/yyyy HH:mm:ss Z"))
    millis = F.timestamp_millis(s.try_cast("bigint"))
    return (
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}T"), iso)
        .when(s.rlike(r"^\d{4}-\d{2}-\d{2} "), spaced)
        .when(s.rlike(r"^\d{2}/\d{2}/\d{4} "), us)
        .when(s.rlike(r"^\d{1,15}$"), millis)  # longer numbers lie outside the range of timestamps
    )


def first_receipts(raw: DataFrame) -> DataFrame:
    """One row per trade_id. Copies of a print differ at most in when they were received: the first receipt stays."""
    fields = ["received_at", "symbol", "venue", "ts", *MEASURES]
    return raw.groupBy("trade_id").agg(F.min(F.struct(*fields)).alias("p")).select("trade_id", "p.*")


def checked_prints(unique: DataFrame) -> DataFrame:
    """Prints with their parsed time and the ``reason`` a print is dropped, if any."""
    measures = [nan_to_null(F.col(m)).alias(m) for m in MEASURES]
    rows = unique.select("trade_id", "symbol", "venue", F.col("ts").alias("ts_text"),
                         parse_trade_time(F.col("ts")).alias("ts"), *measures, "received_at")
    missing = F.lit(False)
    for m in MEASURES:
        missing = missing | F.col(m).isNull()
    reason = F.when(F.col("ts").isNull(), F.lit("bad time")).when(missing, F.lit("missing measure"))
    return rows.withColumn("reason", reason)


def with_treatment(kept: DataFrame) -> DataFrame:
    """``treated`` = 1 for a trade larger than the exact median trade size of ``kept``.

    The median is found in two passes over the sizes; no task holds them all.
    """
    median = (exact_quantiles(kept, [], "trade_size", [0.5]).first()["quantiles"] or [None])[0]
    return kept.withColumn("treated", (F.col("trade_size") > F.lit(median).cast("double")).cast("int"))


def kept_prints(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select("trade_id", "symbol", "venue", "ts", *MEASURES)


def dropped_prints(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(
        "trade_id", "symbol", "venue", "ts_text", *MEASURES, "received_at", "reason"
    )


def trades_ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned trades, quarantine). The quarantine holds each dropped print once, with its reason.

    Resends are removed and times parsed once: both tables and the median read the checked prints back.
    """
    checkpoint_dir(raw.sparkSession)
    checked = checked_prints(first_receipts(raw)).checkpoint()
    return with_treatment(kept_prints(checked)).select(*CLEAN_COLUMNS), dropped_prints(checked)


def publish_trades(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the cleaned table and the quarantine under ``out_dir`` and return the cleaned table.

    Both are rewritten whole from the full input on every run (each write commits atomically), so a run
    stopped part-way and started again neither loses nor duplicates a trade.
    """
    spark = raw.sparkSession
    clean, quarantine = trades_ingest(raw)
    base = out_dir.rstrip("/")
    clean.write.mode("overwrite").parquet(f"{base}/trades_clean")
    quarantine.write.mode("overwrite").parquet(f"{base}/trades_quarantine")
    return spark.read.parquet(f"{base}/trades_clean")


def late_print_report(raw: DataFrame, threshold: float = LATE_SECONDS) -> DataFrame:
    """How late the feed runs: per venue and UTC day of trading, the prints received more than ``threshold`` seconds
    after their trade time, with the median and greatest delay of these.

    Each trade counts once; prints without a readable time are left out, prints without measures are not.
    """
    unique = first_receipts(raw).select("venue", parse_trade_time(F.col("ts")).alias("ts"), "received_at").where("ts is not null")
    traded = F.unix_micros("ts")
    delay = (F.unix_micros("received_at") - traded) / 1e6
    rows = unique.select(
        "venue", F.date_from_unix_date(F.floor(traded / 86_400_000_000).cast("int")).alias("trade_date"),
        F.when(delay > threshold, delay).alias("late"),
    )
    counts = [F.count(F.lit(1)).alias("prints"), F.count("late").alias("late_prints"), F.max("late").alias("max_delay_s")]
    return exact_quantiles(rows, ["venue", "trade_date"], "late", [0.5], counts).select(
        "venue", "trade_date", "prints", "late_prints", (F.col("late_prints") / F.col("prints")).alias("late_share"),
        F.col("quantiles")[0].alias("median_delay_s"), "max_delay_s",
    )


# --------------------------------------------------------------------------------------------------
# Estimators
# --------------------------------------------------------------------------------------------------


def _x(cols=COVARIATES, extra: Mapping[str, Column] | None = None) -> dict[str, Column]:
    out = {c: F.col(c) for c in cols}
    out.update(extra or {})
    return out


def _clip(p: Column) -> Column:
    lo, hi = PROPENSITY_CLIP
    return F.least(F.greatest(p, F.lit(lo)), F.lit(hi))


class Design:
    """The inputs of one estimation, and the fits made from them, each fitted once for all its uses.

    ``df`` holds trade_id, the treatment, the outcome, the covariates and the fold of cross-fitting as plain columns, so
    that it can be cached: draws and noise are then made once and not for every fit.
    """

    def __init__(self, df: DataFrame, t: Column | None = None, y: Column | None = None,
                 extra: Mapping[str, Column] | None = None):
        treated = (F.col("treated") if t is None else t).alias("treated")
        outcome = (F.col("price_change") if y is None else y).alias("price_change")
        fold = keyed_fold("trade_id", DR_FOLDS, SEED, "dr").alias("_fold")
        self.df = df.select("trade_id", treated, outcome, *[c.alias(name) for name, c in _x(COVARIATES, extra).items()], fold)
        self.t, self.y = F.col("treated"), F.col("price_change")
        self.x, self.confounders = _x([*COVARIATES, *(extra or {})]), _x([*CONFOUNDERS, *(extra or {})])
        self._effects: dict[str, Column] = {}

    @cached_property
    def propensity_fit(self) -> np.ndarray:
        """Coefficients of an unpenalised logistic model of the treatment."""
        return fit_logistic(self.df, self.t, self.x)[0]

    @cached_property
    def sums(self) -> dict[tuple, tuple[np.ndarray, np.ndarray, float, int]]:
        """Cross-products of the covariates and the outcome by fold and treatment: one pass for all linear outcome models."""
        return linear_sums(self.df, self.y, self.x, by=["_fold", "treated"])

    def arm_sums(self, arm: int, without: int | None = None) -> tuple | None:
        """Cross-products over the rows of an arm, but for those of one fold; None if there are no rows."""
        parts = [v for (fold, a), v in self.sums.items() if a == arm and (without is None or fold != without)]
        return tuple(sum(p[i] for p in parts) for i in range(4)) if parts else None

    @cached_property
    def arm_fits(self) -> tuple[LinearFit | None, LinearFit | None]:
        """Outcome models of the treated and of the others."""
        return _arm_fits(self)

    def effect(self, learner: str) -> Column:
        """The learner's effect of each row of ``df``."""
        if learner not in self._effects:
            self._effects[learner] = CATE[learner](self)
        return self._effects[learner]


def adjusted_fit(d: Design) -> LinearFit:
    """price_change on an intercept, treated and the confounders; the coefficient of treated is the effect."""
    return fit_one(d.df, d.y, {"treated": d.t, **d.confounders}, min_rows=5)


def s_learner_cate(d: Design) -> Column:
    """One model on X, T and T * X; the effect is its prediction at T = 1 minus at T = 0."""
    treated, others = d.arm_sums(1), d.arm_sums(0)
    if treated is None or others is None:
        return F.lit(None).cast("double")
    # T and T * X are 1 and X on treated rows, and 0 on the others.
    xtx, xty = treated[:2]
    both = np.block([[xtx + others[0], xtx], [xtx, xtx]]), np.append(xty + others[1], xty)
    fit = solve_sums((*d.x, "treated", *[f"t_{k}" for k in d.x]), (*both, treated[2] + others[2], treated[3] + others[3]))
    if fit.coef is None:
        return F.lit(None).cast("double")
    acc = F.lit(fit.coefficient("treated"))
    for k, v in d.x.items():
        acc = acc + F.lit(fit.coefficient(f"t_{k}")) * v
    return acc


def _arm_fits(d: Design, min_rows: int = 6) -> tuple[LinearFit | None, LinearFit | None]:
    mu1, mu0 = (s and solve_sums(tuple(d.x), s, min_rows) for s in (d.arm_sums(1), d.arm_sums(0)))
    ok = mu1 is not None and mu0 is not None and mu1.coef is not None and mu0.coef is not None
    return (mu1, mu0) if ok else (None, None)


def t_learner_cate(d: Design) -> Column:
    """Separate outcome models per arm; the effect is mu1(X) - mu0(X). NULL if an arm has < 6 rows."""
    mu1, mu0 = d.arm_fits
    if mu1 is None:
        return F.lit(None).cast("double")
    return mu1.predict(d.x) - mu0.predict(d.x)


def propensity(d: Design) -> Column:
    """e(X) = P(T = 1 | X) from an unpenalised logistic model, clipped to [0.01, 0.99]."""
    return _clip(predict_logistic(d.propensity_fit, d.x))


def propensity_raw(d: Design) -> Column:
    return predict_logistic(d.propensity_fit, d.x)


def _residual_sums(sums: tuple, fit: LinearFit) -> tuple:
    """``sums`` with the outcome minus the fit's prediction in the place of the outcome."""
    xtx, xty, yty, n = sums
    coef = np.array(fit.coef)
    return xtx, xty - xtx @ coef, float(yty - 2 * coef @ xty + coef @ xtx @ coef), n


def x_learner_cate(d: Design) -> Column:
    """Impute individual effects per arm with the other arm's model, model them on X, and weight the two
    effect models by the propensity: e * tau0(X) + (1 - e) * tau1(X)."""
    mu1, mu0 = d.arm_fits
    if mu1 is None:
        return F.lit(None).cast("double")
    tau1 = solve_sums(tuple(d.x), _residual_sums(d.arm_sums(1), mu0))
    against = solve_sums(tuple(d.x), _residual_sums(d.arm_sums(0), mu1))  # the effect of the others, negated
    e = propensity(d)
    return (F.lit(1.0) - e) * tau1.predict(d.x) - e * against.predict(d.x)


def dr_learner_cate(d: Design, k: int = DR_FOLDS) -> Column:
    """Cross-fitted doubly robust learner (Kennedy 2020).

    For each of k keyed folds, mu0, mu1 and e are fitted on the other folds: the linear fits from the
    design's cross-products by fold and arm (sums are additive), the logistic fits together in one
    job per Newton step. The pseudo-outcome
    mu1 - mu0 + T (Y - mu1) / e - (1 - T)(Y - mu0) / (1 - e) is then regressed on X.
    """
    mu = {}
    for f in range(k):
        for arm in (0, 1):
            sums = d.arm_sums(arm, without=f)
            fit = sums and solve_sums(tuple(d.x), sums, min_rows=len(d.x) + 2)
            if fit is None or fit.coef is None:
                return F.lit(None).cast("double")
            mu[(f, arm)] = fit
    betas = fit_logistic(d.df, d.t, d.x, F.col("_fold"), k, start=d.propensity_fit)

    def by_fold(make) -> Column:
        expr = None
        for f in range(k):
            expr = F.when(F.col("_fold") == f, make(f)) if expr is None else expr.when(F.col("_fold") == f, make(f))
        return expr

    m1 = by_fold(lambda f: mu[(f, 1)].predict(d.x))
    m0 = by_fold(lambda f: mu[(f, 0)].predict(d.x))
    e = by_fold(lambda f: _clip(predict_logistic(betas[f], d.x)))
    t = d.t.cast("double")
    score = m1 - m0 + t * (d.y - m1) / e - (F.lit(1.0) - t) * (d.y - m0) / (F.lit(1.0) - e)
    final = fit_one(d.df, score, d.x)
    return final.predict(d.x)


CATE = {
    "s_learner": s_learner_cate,
    "t_learner": t_learner_cate,
    "x_learner": x_learner_cate,
    "dr_learner": dr_learner_cate,
}


def learner_effects(d: Design, learners=LEARNERS) -> DataFrame:
    """(trade_id, treated, one cate column per learner) from one projection of the rows."""
    return d.df.select("trade_id", "treated", *[d.effect(name).alias(name) for name in learners])


def average_effects(d: Design) -> tuple[dict[str, float | None], float | None]:
    """Average effect of every estimator (the adjusted coefficient; mean per-trade effect of each learner)
    and the adjusted estimate's standard error. The rows are cached meanwhile."""
    d.df.persist()
    adj = adjusted_fit(d)
    effects = learner_effects(d)
    means = effects.agg(*[F.avg(n).alias(n) for n in LEARNERS]).first()
    d.df.unpersist()
    out = {"adjusted": adj.coefficient("treated")}
    out.update({n: means[n] for n in LEARNERS})
    return out, adj.error("treated")


# --------------------------------------------------------------------------------------------------
# Query-shaped results
# --------------------------------------------------------------------------------------------------


def adjusted_effect(clean: DataFrame) -> DataFrame:
    fit = adjusted_fit(Design(clean))
    return clean.sparkSession.createDataFrame(
        [(fit.coefficient("treated"), fit.error("treated"), fit.n)], "effect double, std_error double, n bigint"
    )


def propensity_scores(clean: DataFrame) -> DataFrame:
    d = Design(clean)
    return clean.select("trade_id", "treated", propensity(d).alias("propensity"))


def learner_cate(clean: DataFrame, learner: str) -> DataFrame:
    d = Design(clean)
    return d.df.select("trade_id", "treated", d.effect(learner).alias("cate"))


def condition_cut_points(clean: DataFrame, approx: bool = False) -> DataFrame:
    """(condition, c1, c2): the 1/3 and 2/3 quantiles of each condition column.

    Exact by default (linear interpolation); with ``approx``, a bounded-memory sketch per column (rank error at most
    1/10000 of the rows).
    """
    stacked = clean.select(_by_condition().alias("c")).select("c.*")
    if approx:
        q = stacked.groupBy("condition").agg(
            F.percentile_approx("value", F.array(F.lit(1 / 3), F.lit(2 / 3)), 10000).alias("quantiles")
        )
    else:
        q = exact_quantiles(stacked, ["condition"], "value", [1 / 3, 2 / 3])
    return q.select("condition", F.col("quantiles")[0].alias("c1"), F.col("quantiles")[1].alias("c2"))


def _by_condition() -> Column:
    """A row for each market condition of a trade, with its name and value."""
    return F.explode(F.array(*[F.struct(F.lit(c).alias("condition"), F.col(c).alias("value")) for c in CONDITIONS]))


def effect_by_condition(clean: DataFrame, design: Design | None = None) -> DataFrame:
    """Mean per-trade effect of each learner in the low, medium and high tertile of each condition.

    ``design`` is that of ``clean``, if its fits are there already. The rows are cached while models are fitted."""
    d = design or Design(clean)
    d.df.persist()
    effects = [d.effect(name).cast("double").alias(name) for name in LEARNERS]
    d.df.unpersist()
    cuts = condition_cut_points(clean)
    stacked = d.df.select(*CONDITIONS, *effects).select(_by_condition().alias("c"), *LEARNERS).select("c.*", *LEARNERS)
    low, medium = F.col("value") <= F.col("c1"), F.col("value") <= F.col("c2")
    binned = stacked.join(F.broadcast(cuts), "condition").withColumn(
        "bin", F.when(low, "low").when(medium, "medium").otherwise("high")
    )
    means = binned.groupBy("condition", "bin").agg(F.count(F.lit(1)).alias("n"), *[F.avg(n).alias(n) for n in LEARNERS])
    return means.unpivot(["condition", "bin", "n"], LEARNERS, "learner", "mean_effect").select(
        "learner", "condition", "bin", "n", "mean_effect"
    )


def _time_ranked(clean: DataFrame) -> DataFrame:
    ranked = global_row_number(clean, [F.col("ts"), F.col("trade_id")], "i")
    n = clean.agg(F.count(F.lit(1)).alias("n_all"))
    return ranked.join(F.broadcast(n), how="inner")


def _time_block(blocks: int) -> Column:
    """Block of row number i (from 1) when n rows are cut into ``blocks`` consecutive near-equal parts,
    earlier blocks taking the extra rows."""
    n, i = F.col("n_all"), F.col("i")
    q = F.floor(n / blocks)
    r = n - q * blocks
    big = r * (q + 1)
    return F.when(i <= big, F.floor((i - 1) / (q + 1))).otherwise(r + F.floor((i - 1 - big) / q)).cast("int")


def _block_fits(df: DataFrame, block: str, extra: Mapping[str, Column] | None = None) -> dict[int, LinearFit]:
    fits = fit_linear(df, F.col("price_change"), {"treated": F.col("treated"), **_x(CONFOUNDERS, extra)}, by=[block], min_rows=5)
    return {k[0]: v for k, v in fits.items()}


def time_block_effects(clean: DataFrame, blocks: int = TIME_BLOCKS) -> DataFrame:
    """The adjusted effect within each of ``blocks`` consecutive time blocks (ordered by ts, trade_id)."""
    spark = clean.sparkSession
    ranked = _time_ranked(clean).withColumn("block", _time_block(blocks))
    fits = _block_fits(ranked, "block")
    stats = ranked.groupBy("block").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    est = spark.createDataFrame(
        [(int(b), f.coefficient("treated"), f.error("treated")) for b, f in fits.items()],
        "block int, effect double, std_error double",
    )
    out = stats.join(est, "block", "left").select("block", "n", "first_ts", "last_ts", "effect", "std_error")
    return out


def dependence_check(clean: DataFrame, blocks: int = TIME_BLOCKS, seed: int = SEED) -> DataFrame:
    """Spread of block effects over time-ordered blocks against randomly formed blocks, with the lag-1
    correlation of price moves within blocks (consecutive rows of a block in time order)."""
    spark = clean.sparkSession
    time_ranked = _time_ranked(clean).withColumn("block", _time_block(blocks))
    time_effects = [f.coefficient("treated") for f in _block_fits(time_ranked, "block").values()]
    rnd = clean.withColumn("rblock", keyed_fold("trade_id", blocks, seed, "block"))
    rnd_ranked = global_row_number(rnd, [F.col("rblock"), F.col("ts"), F.col("trade_id")], "i")
    rnd_effects = [f.coefficient("treated") for f in _block_fits(rnd_ranked, "rblock").values()]

    def spread(vals):
        v = [x for x in vals if x is not None]
        mean = float(np.mean(v)) if v else None
        var = float(np.var(v, ddof=1)) if len(v) > 1 else None
        return mean, var

    rows = []
    for scheme, effects, ranked, col in (
        ("time", time_effects, time_ranked, "block"), ("random", rnd_effects, rnd_ranked, "rblock")
    ):
        mean, var = spread(effects)
        rows.append((scheme, mean, var, neighbour_correlation(ranked, col, "price_change")))
    return spark.createDataFrame(rows, "scheme string, mean_effect double, var_effect double, lag1_corr double")


# --------------------------------------------------------------------------------------------------
# Refutations
# --------------------------------------------------------------------------------------------------


def _refutation_rows(original: dict, refuted: dict, passed: dict) -> list[tuple]:
    return [(e, original.get(e), refuted.get(e), bool(passed.get(e))) for e in ESTIMATORS]


_REFUTATION_SCHEMA = "estimator string, original_effect double, refuted_effect double, passed boolean"


def _close(a, b, tol) -> bool:
    return a is not None and b is not None and tol is not None and abs(a - b) <= tol


def placebo_treatment(clean: DataFrame, seed: int = SEED) -> Column:
    """A random treatment equal to 1 with the observed treated share, keyed on (seed, trade_id)."""
    share = clean.agg(F.avg("treated")).first()[0] or 0.0
    return (keyed_uniform("trade_id", seed, "placebo") < F.lit(float(share))).cast("int")


def refuted_random_cause(clean: DataFrame, seed: int = SEED) -> tuple[dict, float | None]:
    """Average effects with a standard-normal noise covariate added, and the adjusted estimate's error."""
    return average_effects(Design(clean, extra={"noise": keyed_normal("trade_id", seed, "noise")}))


def refuted_placebo(clean: DataFrame, seed: int = SEED) -> tuple[dict, float | None]:
    """Average effects with the treatment replaced by a placebo, and the placebo adjusted error."""
    return average_effects(Design(clean.withColumn("treated", placebo_treatment(clean, seed))))


def refuted_subset(clean: DataFrame, fraction: float = 0.8, seed: int = SEED) -> tuple[dict, float | None]:
    """Average effects on a keyed random subset, and the subset's adjusted error."""
    return average_effects(Design(clean.where(keyed_uniform("trade_id", seed, "subset") < F.lit(fraction))))


def _random_cause_passed(original: dict, refuted: dict, se: float | None) -> dict:
    return {
        e: original[e] is not None and _close(refuted[e], original[e], 0.1 * abs(original[e]) + 2 * (se or 0.0))
        for e in ESTIMATORS
    }


def _placebo_passed(refuted: dict, se: float | None) -> dict:
    return {e: _close(refuted[e], 0.0, 3 * se if se is not None else None) for e in ESTIMATORS}


def _subset_passed(original: dict, refuted: dict, se: float | None) -> dict:
    return {e: _close(refuted[e], original[e], 3 * se if se is not None else None) for e in ESTIMATORS}


def refute_random_cause(clean: DataFrame, seed: int = SEED) -> DataFrame:
    """Re-estimate with a standard-normal noise covariate; passes when the effect moves by at most
    10% of itself plus two standard errors of the adjusted estimate."""
    original, se = average_effects(Design(clean))
    refuted, _ = refuted_random_cause(clean, seed)
    rows = _refutation_rows(original, refuted, _random_cause_passed(original, refuted, se))
    return clean.sparkSession.createDataFrame(rows, _REFUTATION_SCHEMA)


def refute_placebo(clean: DataFrame, seed: int = SEED) -> DataFrame:
    """Re-estimate with a placebo treatment; passes when the effect is within three standard errors of 0."""
    original, _ = average_effects(Design(clean))
    refuted, se = refuted_placebo(clean, seed)
    rows = _refutation_rows(original, refuted, _placebo_passed(refuted, se))
    return clean.sparkSession.createDataFrame(rows, _REFUTATION_SCHEMA)


def refute_subset(clean: DataFrame, fraction: float = 0.8, seed: int = SEED) -> DataFrame:
    """Re-estimate on a keyed random subset; passes when the effect moves by at most three standard
    errors of the adjusted estimate on the subset."""
    original, _ = average_effects(Design(clean))
    refuted, se = refuted_subset(clean, fraction, seed)
    rows = _refutation_rows(original, refuted, _subset_passed(original, refuted, se))
    return clean.sparkSession.createDataFrame(rows, _REFUTATION_SCHEMA)


def _two_sided_normal_p(z: float | None) -> float | None:
    return None if z is None or math.isnan(z) else math.erfc(abs(z) / math.sqrt(2.0))


def refutation_results(clean: DataFrame, seed: int = SEED, design: Design | None = None) -> dict:
    """Original average effects and the three refuted sets, each estimated once. ``design`` is that of ``clean``."""
    original, se = average_effects(design or Design(clean))
    noise, _ = refuted_random_cause(clean, seed)
    placebo, se_placebo = refuted_placebo(clean, seed)
    subset, se_subset = refuted_subset(clean, seed=seed)
    return {
        "original": original, "se": se, "random_cause": noise, "placebo": placebo,
        "se_placebo": se_placebo, "subset": subset, "se_subset": se_subset,
    }


def refutation_tables(spark: SparkSession, r: dict) -> dict[str, DataFrame]:
    """The three refutation tables from ``refutation_results``."""
    o = r["original"]
    return {
        "refute_random_cause": spark.createDataFrame(
            _refutation_rows(o, r["random_cause"], _random_cause_passed(o, r["random_cause"], r["se"])), _REFUTATION_SCHEMA),
        "refute_placebo": spark.createDataFrame(
            _refutation_rows(o, r["placebo"], _placebo_passed(r["placebo"], r["se_placebo"])), _REFUTATION_SCHEMA),
        "refute_subset": spark.createDataFrame(
            _refutation_rows(o, r["subset"], _subset_passed(o, r["subset"], r["se_subset"])), _REFUTATION_SCHEMA),
    }


def learner_comparison(clean: DataFrame, seed: int = SEED, by_condition: DataFrame | None = None,
                       results: dict | None = None) -> DataFrame:
    """One column per learner; rows: the average effect, the mean effect in each condition bin, the
    three refuted effects and their p-values.

    A refutation's p-value is two-sided for z = (refuted - expected) / se, where expected is 0 for the
    placebo and the original effect otherwise, and se is the adjusted estimate's standard error in the
    refuted data (the full data for the noise covariate). A small p-value flags a failed refutation.
    """
    spark = clean.sparkSession
    d = Design(clean)
    r = refutation_results(clean, seed, d) if results is None else results
    original = r["original"]

    def z(value, expected, scale):
        if value is None or expected is None or not scale:
            return None
        return (value - expected) / scale

    rows = [("average_effect", *[original[n] for n in LEARNERS])]
    for label in ("random_cause", "placebo", "subset"):
        rows.append((f"{label}_effect", *[r[label][n] for n in LEARNERS]))
    rows.append(("random_cause_p_value",
                 *[_two_sided_normal_p(z(r["random_cause"][n], original[n], r["se"])) for n in LEARNERS]))
    rows.append(("placebo_p_value", *[_two_sided_normal_p(z(r["placebo"][n], 0.0, r["se_placebo"])) for n in LEARNERS]))
    rows.append(("subset_p_value",
                 *[_two_sided_normal_p(z(r["subset"][n], original[n], r["se_subset"])) for n in LEARNERS]))
    schema = "metric string, " + ", ".join(f"{n} double" for n in LEARNERS)
    head = spark.createDataFrame(rows, schema)
    bins = effect_by_condition(clean, d) if by_condition is None else by_condition
    wide = bins.select(F.concat_ws("_", "condition", "bin").alias("metric"), "learner", "mean_effect").groupBy(
        "metric"
    ).pivot("learner", LEARNERS).agg(F.first("mean_effect"))
    return head.unionByName(wide.select("metric", *[F.col(n).cast("double") for n in LEARNERS]))


def price_impact_study(raw: DataFrame, out_dir: str, seed: int = SEED) -> DataFrame:
    """The whole study: clean the prints (written with their quarantine), estimate the adjusted effect,
    the propensity and the four learners' per-trade effects, break them down by condition, refute them,
    and write every table under ``out_dir``. Returns the learner comparison table.

    The cleaned table is written once and read back for every later step; each refutation is estimated
    once and feeds both its own table and the comparison.
    """
    spark = raw.sparkSession
    base = out_dir.rstrip("/")
    clean = publish_trades(raw, base)
    d = Design(clean)
    adjusted_effect(clean).write.mode("overwrite").parquet(f"{base}/adjusted_effect")
    clean.select("trade_id", "treated", propensity(d).alias("propensity")).write.mode("overwrite").parquet(
        f"{base}/propensity_scores"
    )
    learner_effects(d).write.mode("overwrite").parquet(f"{base}/learner_effects")
    effect_by_condition(clean, d).write.mode("overwrite").parquet(f"{base}/effect_by_condition")
    bins = spark.read.parquet(f"{base}/effect_by_condition")
    results = refutation_results(clean, seed, d)
    for name, table in refutation_tables(spark, results).items():
        table.write.mode("overwrite").parquet(f"{base}/{name}")
    learner_comparison(clean, seed, by_condition=bins, results=results).write.mode("overwrite").parquet(
        f"{base}/learner_comparison"
    )
    return spark.read.parquet(f"{base}/learner_comparison")


# --------------------------------------------------------------------------------------------------
# Jobs over a data folder
# --------------------------------------------------------------------------------------------------


def cleaned_trades(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned trade table; the estimators make several passes over its checked prints."""
    return trades_ingest(read_table(spark, root, "trades"))[0]


def trades_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_trades(read_table(spark, root, "trades"), scratch_path(spark, "trades_ingest"))


def late_print_report_job(spark: SparkSession, root: str) -> DataFrame:
    return late_print_report(read_table(spark, root, "trades"))


def adjusted_effect_job(spark: SparkSession, root: str) -> DataFrame:
    return adjusted_effect(cleaned_trades(spark, root))


def propensity_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return propensity_scores(cleaned_trades(spark, root))


def s_learner_job(spark: SparkSession, root: str) -> DataFrame:
    return learner_cate(cleaned_trades(spark, root), "s_learner")


def t_learner_job(spark: SparkSession, root: str) -> DataFrame:
    return learner_cate(cleaned_trades(spark, root), "t_learner")


def x_learner_job(spark: SparkSession, root: str) -> DataFrame:
    return learner_cate(cleaned_trades(spark, root), "x_learner")


def dr_learner_job(spark: SparkSession, root: str) -> DataFrame:
    return learner_cate(cleaned_trades(spark, root), "dr_learner")


def effect_by_condition_job(spark: SparkSession, root: str) -> DataFrame:
    return effect_by_condition(cleaned_trades(spark, root))


def condition_tertiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    checked = checked_prints(first_receipts(read_table(spark, root, "trades")))
    return condition_cut_points(kept_prints(checked), approx=True)


def time_block_effects_job(spark: SparkSession, root: str) -> DataFrame:
    return time_block_effects(cleaned_trades(spark, root))


def dependence_check_job(spark: SparkSession, root: str) -> DataFrame:
    return dependence_check(cleaned_trades(spark, root))


def refute_random_cause_job(spark: SparkSession, root: str) -> DataFrame:
    return refute_random_cause(cleaned_trades(spark, root))


def refute_placebo_job(spark: SparkSession, root: str) -> DataFrame:
    return refute_placebo(cleaned_trades(spark, root))


def refute_subset_job(spark: SparkSession, root: str) -> DataFrame:
    return refute_subset(cleaned_trades(spark, root))


def learner_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    return learner_comparison(cleaned_trades(spark, root))


def price_impact_study_job(spark: SparkSession, root: str) -> DataFrame:
    return price_impact_study(read_table(spark, root, "trades"), scratch_path(spark, "price_impact_study"))
