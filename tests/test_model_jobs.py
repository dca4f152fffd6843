"""Whole model jobs with small presets: what they return must follow from what they fitted."""

import numpy as np
import pytest
from fieldbook.plans import admissions, matchups, road_risk
from fieldbook.sources.tables import read_table


@pytest.fixture(scope="module")
def roads(spark, sf0001):
    return read_table(spark, sf0001, "roads_train"), read_table(spark, sf0001, "roads_test")


def test_approximate_summaries_are_near_the_exact_ones(spark, sf001):
    clean = admissions.colleges_clean(read_table(spark, sf001, "colleges"))
    exact, near = (admissions.adm_rate_by_region(clean, approx).toPandas().set_index("region") for approx in (False, True))
    assert near.loc[exact.index, "count"].tolist() == exact["count"].tolist()
    for region, rates in clean.select("region", "adm_rate").toPandas().groupby("region").adm_rate:
        rates = np.sort(rates.dropna())
        if len(rates):
            middle = near["median"][region]
            assert rates[(len(rates) - 1) // 2] <= middle <= rates[len(rates) // 2]
    roads = read_table(spark, sf001, "roads_train")
    exact, near = (road_risk.risk_label_profile(roads, approx=approx).first() for approx in (False, True))
    assert [near[q] for q in ("q25", "q50", "q75")] == pytest.approx([exact[q] for q in ("q25", "q50", "q75")], abs=0.005)
    assert near["n_distinct"] == pytest.approx(exact["n_distinct"], rel=0.05) and near["n_rows"] == exact["n_rows"]


def test_absent_injuries_are_a_typed_empty_table(spark, tmp_path):
    absent = matchups.injuries_source(spark, str(tmp_path))
    assert absent.count() == 0 and dict(absent.dtypes)["injury_impact"] == "double"
