"""Clustering for fleet planning: standby vehicle staging sites and asset segmentation."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    lit,
    rint,
    sqrt,
    stddev_pop,
    when,
)

from haulscope.functions.geo import EARTH_RADIUS_KM, chord_to_arc_km, is_fix, to_point
from haulscope.functions.numbers import finite_or_null
from haulscope.functions.rules import is_delayed
from haulscope.operators.clustering import k_means, with_nearest_centre
from haulscope.operators.cubes import AXES
from haulscope.plans.readings import load_history
from haulscope.session import materialize

SITES = 20
SITE_TOLERANCE_KM = 5.0

SEGMENTS = 4
MIN_PROFILE_READINGS = 20
PROFILE = ("avg_utilization", "avg_waiting_time", "delay_rate")

# Convergence tolerance, in standard deviations.
_SEGMENT_TOLERANCE = 0.01


def propose_sites(readings: DataFrame, num_sites: int = SITES) -> DataFrame:
    """Cluster delay locations into staging sites, numbered by latitude, then longitude."""
    # Round to a micrometre so equivalent positions (any longitude at a pole, 180 and -180) merge.
    coordinates = zip(AXES, to_point("latitude", "longitude"), strict=True)
    points = materialize(
        readings.filter(is_fix() & is_delayed())
        .groupBy(
            *((rint(value * 1e9) / 1e9).alias(axis) for axis, value in coordinates)
        )
        .agg(count("*").alias("weight"))
    )
    centres = k_means(
        points,
        AXES,
        num_sites,
        SITE_TOLERANCE_KM,
        _project_to_surface,
        _sort_by_lat_lon,
    ).centres

    latitudes, longitudes = (
        lit(degrees.tolist()).cast("array<double>") for degrees in _to_lat_lon(centres)
    )
    weighted_sq_distance = col("weight") * chord_to_arc_km(sqrt("square")) ** 2
    return (
        with_nearest_centre(points, AXES, centres)
        .groupBy("cluster")
        .agg(
            F.sum("weight").alias("readings"),
            F.sum(weighted_sq_distance).alias("squares"),
        )
        .select(
            (col("cluster") + 1).alias("site_id"),
            get(latitudes, "cluster").alias("latitude"),
            get(longitudes, "cluster").alias("longitude"),
            "readings",
            sqrt(col("squares") / col("readings")).alias("rms_km"),
        )
    )


def profile_assets(readings: DataFrame) -> DataFrame:
    """Return mean utilization, mean wait and delay rate for each asset with enough readings."""
    return (
        readings.filter(col("asset_id").isNotNull())
        .groupBy("asset_id")
        .agg(
            count("*").alias("readings"),
            avg(finite_or_null("asset_utilization")).alias("avg_utilization"),
            avg("waiting_time").alias("avg_waiting_time"),
            avg(is_delayed().cast("int")).alias("delay_rate"),
        )
        .filter(col("readings") >= MIN_PROFILE_READINGS)
        .dropna()
        .select("asset_id", *PROFILE)
    )


def segment_assets(readings: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Return each asset's profile and ``segment``, numbered by ascending mean utilization."""
    profiles = materialize(profile_assets(readings))
    stddevs = profiles.agg(
        *(
            when(F.min(name) < F.max(name), stddev_pop(name)).alias(name)
            for name in PROFILE
        )
    ).first()
    scaled_features = {
        f"scaled_{name}": col(name) / stddevs[name] if stddevs[name] else lit(0.0)
        for name in PROFILE
    }
    feature_cols = list(scaled_features)
    points = profiles.withColumns(scaled_features)

    weighted_points = points.groupBy(feature_cols).agg(count("*").alias("weight"))
    clusters = k_means(weighted_points, feature_cols, num_segments, _SEGMENT_TOLERANCE)
    segment_ids = np.argsort(np.lexsort(clusters.means.T[::-1])) + 1
    segment = get(lit(segment_ids.tolist()).cast("array<int>"), "cluster")
    return with_nearest_centre(points, feature_cols, clusters.centres).select(
        *profiles.columns, segment.alias("segment")
    )


def staging_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose twenty sites for standby vehicles, as close as possible to where delays happen."""
    return propose_sites(load_history(spark, data_dir))


def asset_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assets into four segments of similar utilization, waiting time and delay rate."""
    return segment_assets(load_history(spark, data_dir))


def _project_to_surface(means: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(means, axis=1, keepdims=True)
    return means * EARTH_RADIUS_KM / np.where(norms > 0, norms, 1.0)


def _to_lat_lon(centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x, y, z = centres.T
    return np.degrees(np.arctan2(z, np.hypot(x, y))), np.degrees(np.arctan2(y, x))


def _sort_by_lat_lon(centres: np.ndarray) -> np.ndarray:
    latitudes, longitudes = _to_lat_lon(centres)
    return centres[np.lexsort((longitudes, latitudes))]
