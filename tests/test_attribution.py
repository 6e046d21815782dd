"""Test waiting time attribution against the closed-form ridge regression solution."""

import numpy as np
import pandas as pd

from haulscope.models.attribution import FACTORS, attribute_waits, wait_attribution
from haulscope.operators.gazetteer import Gazetteer
from haulscope.plans.geocoding_sql import LABELLED_READINGS_SQL
from haulscope.session import MAX_BROADCAST_BYTES, overridden
from tests.comparison import assert_rows_equal, run_query
from tests.tables import make_df


def test_sample_effects_match_exact_solution_within_tolerance(spark, sample_dir):
    factor_exprs = ", ".join(
        f"{column}::VARCHAR AS {factor}" for factor, column in FACTORS.items()
    )
    rows = run_query(
        f"SELECT {factor_exprs}, waiting_time FROM ({LABELLED_READINGS_SQL})",
        sample_dir,
    )
    rows = rows.to_pandas().dropna()
    design = pd.get_dummies(rows[list(FACTORS)], prefix_sep=":", dtype=float)
    one_hot = design.to_numpy()
    waits = rows.waiting_time.to_numpy()
    expected = np.linalg.solve(
        one_hot.T @ one_hot + 10 * np.eye(len(one_hot.T)),
        (waits - waits.mean()) @ one_hot,
    )

    actual = wait_attribution(spark, sample_dir).toPandas()
    assert len(actual) == len(expected)
    actual = actual.set_index(actual.factor + ":" + actual.level).loc[design.columns]
    assert np.abs(actual.effect - expected).max() <= 0.001 * waits.std()
    assert np.array_equal(actual.readings, one_hot.sum(axis=0))
    assert np.allclose(actual.avg_waiting_time, waits @ one_hot / one_hot.sum(axis=0))


def test_asset_effect_is_not_attributed_to_places_with_broadcast_disabled(spark):
    places = [{"plat": float(n), "plon": 1.0} for n in (1, 2)]
    rows = [
        {
            "asset_id": asset,
            "waiting_time": wait,
            "latitude": place["plat"],
            "longitude": 1.0,
        }
        for asset, wait in (("slow", 30), ("quick", 10))
        for place in places * 5
    ]
    readings = make_df(
        spark, "telemetry", [row | {"traffic_status": "Clear"} for row in rows]
    )
    gazetteer = Gazetteer(make_df(spark, "places", places))
    with overridden(spark, {MAX_BROADCAST_BYTES: "0"}):
        effects = attribute_waits(readings, gazetteer).select("level", "effect")
    assert_rows_equal(
        effects,
        [("slow", 5.0), ("quick", -5.0), ("1", 0.0), ("2", 0.0), ("Clear", 0.0)],
    )


def test_empty_input_returns_no_effects(spark, empty_dir):
    assert wait_attribution(spark, empty_dir).isEmpty()
