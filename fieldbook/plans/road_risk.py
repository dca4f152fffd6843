"""Road accident-risk regression: feature derivation, folds and categorical encodings.

``risk_features`` adds 61 derived columns to the 12 road attributes in a few wide projections (no
``withColumn`` chains) plus one grouped aggregate for the per-category statistics; the encoders fit on
training rows in single aggregation passes. Models and the ensemble live in ``road_models``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.hashing import keyed_fold, keyed_uniform
from fieldbook.operators import encoders
from fieldbook.operators.summaries import column_profile
from fieldbook.sources.tables import read_table

# Road attributes in input order (after the id, before the label).
BASE_COLUMNS = [
    "road_type", "num_lanes", "curvature", "speed_limit", "lighting", "weather", "road_signs_present",
    "public_road", "time_of_day", "holiday", "school_season", "num_reported_accidents",
]
BOOLEAN_COLUMNS = ["road_signs_present", "public_road", "holiday", "school_season"]
CATEGORY_COLUMNS = ["road_type", "lighting", "weather", "time_of_day"]
# Three-way crosses: output name and the columns joined, in order.
TRIPLE_CROSSES = {
    "weather_lighting_time": ("weather", "lighting", "time_of_day"),
    "road_weather_lighting": ("road_type", "weather", "lighting"),
    "road_speed_weather": ("road_type", "speed_limit", "weather"),
}
PAIR_CROSSES = {
    f"{a}_{b}": (a, b) for i, a in enumerate(CATEGORY_COLUMNS) for b in CATEGORY_COLUMNS[i + 1:]
}
CROSS_COLUMNS = list(PAIR_CROSSES) + list(TRIPLE_CROSSES)
STRING_COLUMNS = CATEGORY_COLUMNS + CROSS_COLUMNS
# Columns summarised per category value, and the statistics, in output order.
GROUP_KEYS = ["road_type", "weather", "lighting"]
GROUP_STATS = ["accidents_sum", "accidents_mean", "speed_mean", "curvature_mean"]
# Folds: five for encodings and tuning, ten for the model ensemble; one seed for all assignments.
ENCODING_FOLDS = 5
MODEL_FOLDS = 10
FOLD_SEED = 42


def _text(c: str) -> Column:
    """The value as pandas ``astype(str)`` writes it: a missing value becomes 'nan'."""
    return F.coalesce(F.col(c).cast("string"), F.lit("nan"))


def _cross(cols: tuple[str, ...]) -> Column:
    return F.concat_ws("_", *[_text(c) for c in cols])


def _flag(cond: Column) -> Column:
    """1 when ``cond`` is true, else 0 (a missing comparison is 0)."""
    return F.when(cond, 1).otherwise(0)


def risk_features(df: DataFrame, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """The 12 road attributes (booleans as 0/1) and 61 derived columns, in the original order.

    Category statistics (sum and mean of accidents, mean speed and curvature per road type, weather and
    lighting) are computed over ``df`` itself, as the original did for each table separately; rows with a
    missing category get NULL statistics.
    """
    speed, lanes, curv, acc = F.col("speed_limit"), F.col("num_lanes"), F.col("curvature"), F.col("num_reported_accidents")
    base = df.select(
        *keep,
        *[F.col(c).cast("int").alias(c) if c in BOOLEAN_COLUMNS else F.col(c) for c in BASE_COLUMNS],
    )
    derived = base.select(
        "*",
        *[_cross(v).alias(k) for k, v in PAIR_CROSSES.items()],
        *[_cross(v).alias(k) for k, v in TRIPLE_CROSSES.items()],
        (speed * lanes).alias("speed_lanes"),
        (speed * curv).alias("speed_curvature"),
        (curv * lanes).alias("curvature_lanes"),
        (speed * acc).alias("speed_accidents"),
        (curv * acc).alias("curvature_accidents"),
        (lanes * acc).alias("lanes_accidents"),
        (speed * speed).alias("speed_squared"),
        F.pow(curv, 2).alias("curvature_squared"),
        (lanes * lanes).alias("lanes_squared"),
        (acc * acc).alias("accidents_squared"),
        (speed * speed * speed).alias("speed_cubed"),
        F.pow(curv, 3).alias("curvature_cubed"),
        (speed / (lanes + 0.1)).alias("speed_per_lane"),
        (acc / (lanes + 0.1)).alias("accidents_per_lane"),
        (curv / (speed + 1)).alias("curvature_per_speed"),
        (speed / (curv + 0.01)).alias("speed_curvature_ratio"),
        F.log1p(speed).alias("log_speed"),
        F.log1p(acc).alias("log_accidents"),
        F.log1p(lanes).alias("log_lanes"),
        _flag(speed >= 60).alias("high_speed"),
        _flag(curv > 0.7).alias("very_curved"),
        _flag(acc >= 2).alias("many_accidents"),
        _flag(lanes <= 2).alias("few_lanes"),
        _flag(F.col("weather").isin("rainy", "foggy")).alias("bad_weather"),
        _flag(F.col("lighting").isin("dim", "night")).alias("poor_lighting"),
    )
    derived = derived.select(
        "*",
        (F.col("bad_weather") * F.col("poor_lighting")).alias("dangerous_conditions"),
        _flag(F.col("road_type") == "urban").alias("urban_road"),
        _flag(F.col("road_type") == "highway").alias("highway_road"),
        _flag(F.col("road_type") == "rural").alias("rural_road"),
        _flag(F.col("time_of_day") == "morning").alias("morning"),
        _flag(F.col("time_of_day") == "evening").alias("evening"),
        _flag(F.col("time_of_day") == "afternoon").alias("afternoon"),
        (F.col("high_speed") + F.col("very_curved") + F.col("bad_weather") + F.col("poor_lighting")).alias("risk_score_1"),
        (speed / 70 + curv + F.col("bad_weather") * 0.5 + F.col("poor_lighting") * 0.5).alias("risk_score_2"),
        (F.col("road_signs_present") * F.col("public_road")).alias("signs_public"),
        (F.col("holiday") * F.col("school_season")).alias("holiday_school"),
        ((1 - F.col("road_signs_present")) * (1 - F.col("public_road"))).alias("no_signs_not_public"),
        (F.col("high_speed") * F.col("very_curved")).alias("high_speed_curved"),
        _flag((F.col("lighting") == "night") & (F.col("weather") == "rainy")).alias("night_rainy"),
        _flag((F.col("weather") == "foggy") & (F.col("time_of_day") == "morning")).alias("foggy_morning"),
    )
    return _with_group_stats(derived, df)


def _with_group_stats(rows: DataFrame, source: DataFrame) -> DataFrame:
    """Attach the per-category statistics of ``source`` from one aggregation over the stacked keys."""
    stacked = source.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("name"), F.col(k).alias("value")) for k in GROUP_KEYS])).alias("g"),
        "num_reported_accidents", "speed_limit", "curvature",
    ).select("g.name", "g.value", "num_reported_accidents", "speed_limit", "curvature")
    stats = stacked.where(F.col("value").isNotNull()).groupBy("name", "value").agg(
        F.struct(
            F.sum("num_reported_accidents").alias("accidents_sum"),
            F.avg("num_reported_accidents").alias("accidents_mean"),
            F.avg("speed_limit").alias("speed_mean"),
            F.avg("curvature").alias("curvature_mean"),
        ).alias("stats")
    )
    out = encoders.attach_lookup(rows, stats, GROUP_KEYS, "stats", "_stats")
    return out.select(
        *rows.columns, *[F.col(f"{k}_stats")[st].alias(f"{k}_{st}") for k in GROUP_KEYS for st in GROUP_STATS]
    )


def feature_columns() -> list[str]:
    """The 73 feature column names in order (the 12 attributes, then the 61 derived columns)."""
    derived = CROSS_COLUMNS + [
        "speed_lanes", "speed_curvature", "curvature_lanes", "speed_accidents", "curvature_accidents",
        "lanes_accidents", "speed_squared", "curvature_squared", "lanes_squared", "accidents_squared",
        "speed_cubed", "curvature_cubed", "speed_per_lane", "accidents_per_lane", "curvature_per_speed",
        "speed_curvature_ratio", "log_speed", "log_accidents", "log_lanes", "high_speed", "very_curved",
        "many_accidents", "few_lanes", "bad_weather", "poor_lighting", "dangerous_conditions", "urban_road",
        "highway_road", "rural_road", "morning", "evening", "afternoon", "risk_score_1", "risk_score_2",
        "signs_public", "holiday_school", "no_signs_not_public", "high_speed_curved", "night_rainy",
        "foggy_morning",
    ] + [f"{k}_{s}" for k in GROUP_KEYS for s in GROUP_STATS]
    return BASE_COLUMNS + derived


# --------------------------------------------------------------------------------------------------
# Folds and encodings
# --------------------------------------------------------------------------------------------------


def assign_folds(df: DataFrame, k: int = ENCODING_FOLDS, seed: int = FOLD_SEED, key: str = "id") -> DataFrame:
    """(id, fold): a shuffled fold in 0..k-1 that depends only on (seed, id)."""
    return df.select(key, keyed_fold(key, k, seed).alias("fold"))


def _labelled(train: DataFrame, test: DataFrame) -> DataFrame:
    return train.select("id", F.lit("train").alias("split"), *CATEGORY_COLUMNS).unionByName(
        test.select("id", F.lit("test").alias("split"), *CATEGORY_COLUMNS)
    )


def frequency_encoding(train: DataFrame, test: DataFrame) -> DataFrame:
    """Each category's share of non-null training rows, for training and test rows alike."""
    return encoders.frequency_encode(train, _labelled(train, test), CATEGORY_COLUMNS, ["id", "split"])


def target_encoding_oof(train: DataFrame, k: int = ENCODING_FOLDS, seed: int = FOLD_SEED) -> DataFrame:
    """Out-of-fold mean accident risk per category value, with the row's fold."""
    rows = train.select("*", keyed_fold("id", k, seed).alias("fold"))
    return encoders.target_encode_oof(rows, CATEGORY_COLUMNS, "accident_risk", "fold", ["id"])


def target_encoding_apply(train: DataFrame, test: DataFrame) -> DataFrame:
    """Mean accident risk per category value over all training rows, applied to test rows."""
    return encoders.target_encode_apply(train, test, CATEGORY_COLUMNS, "accident_risk", ["id"])


def _string_columns(df: DataFrame) -> DataFrame:
    """id plus the 13 encoded strings (categories with a missing value written 'nan', and crosses)."""
    return df.select(
        "id",
        *[_text(c).alias(c) for c in CATEGORY_COLUMNS],
        *[_cross(v).alias(k) for k, v in {**PAIR_CROSSES, **TRIPLE_CROSSES}.items()],
    )


def label_encoding(train: DataFrame, test: DataFrame) -> DataFrame:
    """Codes of the 13 category strings, numbered over training and test values together."""
    tr, te = _string_columns(train), _string_columns(test)
    codes = encoders.label_codes([tr, te], STRING_COLUMNS)
    rows = tr.select("id", F.lit("train").alias("split"), *STRING_COLUMNS).unionByName(
        te.select("id", F.lit("test").alias("split"), *STRING_COLUMNS)
    )
    return encoders.label_encode(rows, codes, STRING_COLUMNS, ["id", "split"])


def risk_encoded_features(train: DataFrame, test: DataFrame) -> DataFrame:
    """(id, split, features array<double> of 81, label): the model input for training and test rows.

    The 73 features with their 13 strings replaced by label codes, then the 4 frequency encodings, then
    the 4 target encodings (out-of-fold for training rows, fitted on all training rows for test rows).
    The encoders are fitted by a few small aggregations and attached to the one stream of feature rows as
    lookups, so the rows themselves are never joined or shuffled.
    """
    codes = encoders.label_codes([_string_columns(train), _string_columns(test)], STRING_COLUMNS)
    feats = risk_features(train, ("id", "accident_risk")).withColumn("split", F.lit("train")).unionByName(
        risk_features(test, ("id",)).withColumn("accident_risk", F.lit(None).cast("double")).withColumn("split", F.lit("test"))
    )
    train_folds = train.select("*", keyed_fold("id", ENCODING_FOLDS, FOLD_SEED).alias("fold"))
    rows = feats.select(
        "*",
        F.when(F.col("split") == "train", keyed_fold("id", ENCODING_FOLDS, FOLD_SEED)).alias("fold"),
        *[F.col(c).cast("string").alias(f"_cat_{c}") for c in CATEGORY_COLUMNS],
    )
    cats = [f"_cat_{c}" for c in CATEGORY_COLUMNS]

    def renamed(table: DataFrame) -> DataFrame:
        return table.withColumn("name", F.concat(F.lit("_cat_"), F.col("name")))

    freq, oof, full = encoders.encoding_tables(
        encoders.category_fold_stats(train_folds, CATEGORY_COLUMNS, "accident_risk", "fold"), "fold"
    )
    rows = encoders.attach_lookup(rows, codes, STRING_COLUMNS, "code", "_code")
    rows = encoders.attach_lookup(rows, renamed(freq), cats, "freq", "_freq")
    rows = encoders.attach_lookup(rows, renamed(oof), cats, "enc", "_oof", ["fold"])
    rows = encoders.attach_lookup(rows, renamed(full), cats, "enc", "_all")
    overall = train.agg(F.avg("accident_risk").alias("_overall"))
    rows = rows.join(F.broadcast(overall), how="inner")
    target = [
        F.when(F.col("split") == "train", F.col(f"_cat_{c}_oof"))
        .otherwise(F.coalesce(F.col(f"_cat_{c}_all"), F.col("_overall")))
        for c in CATEGORY_COLUMNS
    ]
    cols = [F.col(f"{c}_code" if c in STRING_COLUMNS else c) for c in feature_columns()]
    cols += [F.col(f"_cat_{c}_freq") for c in CATEGORY_COLUMNS] + target
    return rows.select(
        "id", "split", F.array(*[c.cast("double") for c in cols]).alias("features"),
        F.col("accident_risk").alias("label"),
    )


# --------------------------------------------------------------------------------------------------
# Checks on a numeric column
# --------------------------------------------------------------------------------------------------


def risk_label_profile(df: DataFrame, column: str = "accident_risk", approx: bool = False) -> DataFrame:
    return column_profile(df, column, approx)


def risk_sample(df: DataFrame, n: int = 20, seed: int = FOLD_SEED, key: str = "id") -> DataFrame:
    """Exactly min(n, rows) rows without replacement, chosen by the smallest keyed draw (seed, id).

    Each task keeps its own n smallest draws and the driver merges those (``TakeOrderedAndProject``), so
    the whole table is never sorted.
    """
    u = keyed_uniform(key, seed, "sample")
    return df.orderBy(u, F.col(key)).limit(n)


# --------------------------------------------------------------------------------------------------
# Jobs over a data folder
# --------------------------------------------------------------------------------------------------


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "roads_train"), read_table(spark, root, "roads_test")


def risk_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The 73 named features of every road, training and test roads derived apart, as one table."""
    train, test = (risk_features(table) for table in _tables(spark, root))
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))


def fold_assignment_job(spark: SparkSession, root: str) -> DataFrame:
    return assign_folds(read_table(spark, root, "roads_train"))


def frequency_encoding_job(spark: SparkSession, root: str) -> DataFrame:
    return frequency_encoding(*_tables(spark, root))


def target_encoding_oof_job(spark: SparkSession, root: str) -> DataFrame:
    return target_encoding_oof(read_table(spark, root, "roads_train"))


def target_encoding_apply_job(spark: SparkSession, root: str) -> DataFrame:
    return target_encoding_apply(*_tables(spark, root))


def label_encoding_job(spark: SparkSession, root: str) -> DataFrame:
    return label_encoding(*_tables(spark, root))


def risk_encoded_features_job(spark: SparkSession, root: str) -> DataFrame:
    return risk_encoded_features(*_tables(spark, root))


def risk_label_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return risk_label_profile(read_table(spark, root, "roads_train"))


def risk_label_profile_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return risk_label_profile(read_table(spark, root, "roads_train"), approx=True)


def risk_sample_job(spark: SparkSession, root: str) -> DataFrame:
    return risk_sample(read_table(spark, root, "roads_test"))
