"""SQL statements of the road-risk feature and encoding jobs, for DuckDB over the input tables."""

_CATS = ["road_type", "lighting", "weather", "time_of_day"]


def _fold(k: int, seed: int = 42) -> str:
    return (f"CAST(floor(CAST(('0x' || substr(md5('{seed}:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) "
            f"/ 4294967296.0 * {k}) AS INTEGER)")


FOLD_ASSIGNMENT_SQL = f"SELECT id, {_fold(5)} AS fold FROM roads_train"

_ROWS = """
rows AS (
  SELECT id, 'train' AS split, road_type, lighting, weather, time_of_day FROM roads_train
  UNION ALL
  SELECT id, 'test', road_type, lighting, weather, time_of_day FROM roads_test
)
"""

FREQUENCY_ENCODING_SQL = "WITH" + _ROWS + "," + ",\n".join(
    f"""{c}_f AS (
  SELECT {c} AS v, count(*) / (SELECT count({c}) FROM roads_train) AS freq
  FROM roads_train WHERE {c} IS NOT NULL GROUP BY {c}
)""" for c in _CATS
) + """
SELECT id, split, """ + ", ".join(f"{c}_f.freq AS {c}_freq" for c in _CATS) + """
FROM rows """ + " ".join(f"LEFT JOIN {c}_f ON rows.{c} = {c}_f.v" for c in _CATS)

TARGET_ENCODING_OOF_SQL = f"""
WITH t AS (SELECT *, {_fold(5)} AS fold FROM roads_train)
SELECT id, fold, """ + ",\n".join(
    f"""(SELECT avg(o.accident_risk) FROM t o WHERE o.{c} = t.{c} AND o.fold <> t.fold) AS {c}_target"""
    for c in _CATS
) + " FROM t"

TARGET_ENCODING_APPLY_SQL = """
SELECT id, """ + ",\n".join(
    f"""coalesce((SELECT avg(o.accident_risk) FROM roads_train o WHERE o.{c} = t.{c}),
             (SELECT avg(accident_risk) FROM roads_train)) AS {c}_target"""
    for c in _CATS
) + " FROM roads_test t"

_TEXT = {c: f"coalesce(CAST({c} AS VARCHAR), 'nan')" for c in _CATS + ["speed_limit"]}
_CROSSES = {
    "road_type_lighting": ("road_type", "lighting"),
    "road_type_weather": ("road_type", "weather"),
    "road_type_time_of_day": ("road_type", "time_of_day"),
    "lighting_weather": ("lighting", "weather"),
    "lighting_time_of_day": ("lighting", "time_of_day"),
    "weather_time_of_day": ("weather", "time_of_day"),
    "weather_lighting_time": ("weather", "lighting", "time_of_day"),
    "road_weather_lighting": ("road_type", "weather", "lighting"),
    "road_speed_weather": ("road_type", "speed_limit", "weather"),
}
_STRINGS = {**{c: _TEXT[c] for c in _CATS}, **{k: " || '_' || ".join(_TEXT[c] for c in v) for k, v in _CROSSES.items()}}

LABEL_ENCODING_SQL = (
    "WITH s AS (\n  SELECT id, 'train' AS split, "
    + ", ".join(f"{e} AS {k}" for k, e in _STRINGS.items())
    + " FROM roads_train\n  UNION ALL\n  SELECT id, 'test', "
    + ", ".join(f"{e}" for e in _STRINGS.values())
    + " FROM roads_test\n)\nSELECT id, split, "
    + ", ".join(
        f"CAST((SELECT count(DISTINCT x.{k}) FROM s x WHERE x.{k} COLLATE \"C\" < s.{k} COLLATE \"C\") AS INTEGER) AS {k}"
        for k in _STRINGS
    )
    + " FROM s"
)

RISK_LABEL_PROFILE_SQL = """
WITH v AS (SELECT CASE WHEN isnan(accident_risk) THEN NULL ELSE accident_risk END AS x FROM roads_train)
SELECT count(*) AS n_rows, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS max, count(DISTINCT x) AS n_distinct, coalesce(stddev_samp(x) > 0.01, false) AS varies
FROM v
"""
