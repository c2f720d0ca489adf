"""Joins of places that lie close together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    a, b = F.radians(lat), F.radians(other_lat)
    across = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(other_lon) - F.radians(lon)) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(across, F.lit(1.0))))


def nearby_pairs(places: DataFrame, group: str, radius_km: float, block: int = 500) -> DataFrame:
    """``place, other, km``: every two different places that share a value of the
    array column ``group`` and lie at most ``radius_km`` apart, in both directions.

    ``places`` has ``id, latitude, longitude`` in degrees, ``group`` and any further
    columns; ``place`` and ``other`` hold whole rows.  Places meet by group in the cubes
    of a grid through the globe, which has no seam at the date line or the poles.  A
    cube's places are cut into blocks of about ``block``, and each two blocks meet by
    themselves, so a crowded centre spreads over many tasks.
    """
    lat, lon = F.radians("place.latitude"), F.radians("place.longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cube = lambda axis, shift: F.floor(axes[axis] * (EARTH_KM / radius_km) + shift)
    rows = (places.select(F.struct(*places.columns).alias("place"))
                  .select("place", F.explode(F.array_distinct(f"place.{group}")).alias("member")))
    key = ["member", *axes]
    home = rows.select("place", "member", *[cube(a, 0).alias(a) for a in axes])
    crowd = home.groupBy(key).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    # A little more than one cube each way, so that rounding loses no place on the edge.
    reach = rows
    for a in axes:
        reach = reach.select("*", F.explode(F.sequence(cube(a, -1.001), cube(a, 1.001))).alias(a))
    own = F.pmod(F.xxhash64("place.id"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = reach.join(crowd, key).select("place", *key, own.alias("i"), every.alias("j"))
    right = home.join(crowd, key).select(F.col("place").alias("other"), *key, own.alias("j"), every.alias("i"))
    km = distance_km(F.col("place.latitude"), F.col("place.longitude"), F.col("other.latitude"), F.col("other.longitude"))
    # Two places may share several groups; they meet in each and count in the first.
    first = F.get(F.array_intersect(f"place.{group}", f"other.{group}"), F.lit(0)) == F.col("member")
    return (left.join(right, [*key, "i", "j"]).filter((F.col("place.id") != F.col("other.id")) & first)
                .select("place", "other", km.alias("km")).filter(F.col("km") <= radius_km))
