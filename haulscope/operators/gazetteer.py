"""Reverse geocoding: label a position with the nearest place in a gazetteer table."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from haulscope.functions.geo import is_valid_position
from haulscope.functions.labels import city_label, preferred_name, display_name
from haulscope.operators.nearest import PlaceIndex
from haulscope.operators.skew import Lookup

DEFAULT_RADIUS_KM = 25.0


class Gazetteer(PlaceIndex):
    """A :class:`PlaceIndex` that also looks up place names."""

    def __init__(self, places: DataFrame, radius_km: float = DEFAULT_RADIUS_KM):
        super().__init__(places, radius_km)
        self._places = places

    def label(self, df: DataFrame) -> DataFrame:
        """Add the :meth:`nearest` columns and ``city``: the place name or why it is missing."""
        with_names = self._names.attach(self.nearest(df))
        city = city_label(
            is_valid_position(), col("place_id").isNotNull(), col("_name")
        )
        return with_names.select(
            *df.columns, "place_id", "distance_km", city.alias("city")
        )

    @cached_property
    def _names(self) -> Lookup:
        names = self._places.select("place_id", preferred_name(col).alias("_name"))
        return Lookup(
            names.withColumn("_name", display_name(col("_name"))), ["place_id"]
        )
