"""Nearest places on the globe, found through a spatial grid.

Points are laid on a sphere in three dimensions and dealt into cubes, which works also at the poles and at
the date line.  A point stays in its own cube, and places are copied into every cube that they are near to.
The search begins with small cubes, where few places are near enough to be compared, and only
points that found nothing go on to larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeguard.sources.intermediate import stored

EARTH_KM = 6371.0
# Each cube size is this many times the one before it.
GROWTH = 5
# Cubes are looked for a little farther than the distance searched, so that rounding loses no neighbour.
WIDER = 1.000001


def distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    def half_sine(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half_sine(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_sine(lng_a, lng_b)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def _on_sphere(lat: Column, lng: Column) -> dict[str, Column]:
    across = F.cos(F.radians(lat))
    return {"x": EARTH_KM * across * F.cos(F.radians(lng)), "y": EARTH_KM * across * F.sin(F.radians(lng)), "z": EARTH_KM * F.sin(F.radians(lat))}


def in_cube(points: DataFrame, lat: str, lng: str, near_km: float) -> DataFrame:
    """``points`` with the cube in which they lie: columns x, y and z.  Cubes are twice as wide as ``near_km``."""
    return points.withColumns({name: F.floor(at / (2 * near_km)) for name, at in _on_sphere(F.col(lat), F.col(lng)).items()})


def in_cubes_near(points: DataFrame, lat: str, lng: str, near_km: float) -> DataFrame:
    """``points`` once for every cube of ``in_cube`` that may hold something within ``near_km`` of them: 8 in all.

    Spark does not foresee these copies when it estimates sizes, so joins need the hint "merge" to not broadcast them.
    """
    for name, at in _on_sphere(F.col(lat), F.col(lng)).items():
        first, last = [F.floor((at + way * WIDER * near_km) / (2 * near_km)) for way in (-1, 1)]
        points = points.withColumn(name, F.explode(F.sequence(first, last)))
    return points


def nearest_places(points: DataFrame, places: DataFrame, on: str, max_km: float, lat: str = "lat", lng: str = "lng", smallest_km: float = 20) -> DataFrame:
    """For each point, the nearest place with an equal ``on``, at most ``max_km`` away.

    ``points`` has ``on``, ``lat`` and ``lng``, each row once; ``places`` the same columns and any others.
    Returns the columns of ``points``, ``distance_km`` and ``place``, a struct of the place's other
    columns.  Ties go to the smaller ``lat``, then ``lng``.  Points without such a place give no row.
    """
    others = [c for c in places.columns if c not in (on, lat, lng)]
    steps, size = [], smallest_km
    while size < max_km:
        steps.append(size)
        size *= GROWTH
    steps.append(max_km)
    found, left = None, points.select(on, lat, lng).where(F.col(lat).isNotNull() & F.col(lng).isNotNull() & F.col(on).isNotNull())
    sites = places.select(F.col(on).alias("__on"), F.col(lat).alias("__lat"), F.col(lng).alias("__lng"), F.struct(*others).alias("__place"))
    apart = distance_km(F.col(lat), F.col(lng), F.col("__lat"), F.col("__lng"))
    for size in steps:
        cells = in_cube(left, lat, lng, size)
        asked = F.broadcast(cells.select("x", "y", "z").distinct())  # bounded by the surface of the earth
        around = in_cubes_near(sites, "__lat", "__lng", size).join(asked, ["x", "y", "z"], "left_semi").hint("merge").alias("around")
        cells = cells.alias("cells")
        same_cube = (F.col(on) == F.col("__on")) & F.expr("cells.x = around.x and cells.y = around.y and cells.z = around.z")
        # Grouping by the cube as well leaves the rows where the join has put them.
        near = (cells.join(around, same_cube & (apart <= size), "left")
                .select(on, lat, lng, "cells.x", "cells.y", "cells.z", F.when(F.col("__on").isNotNull(), F.struct(apart.alias("distance_km"), "__lat", "__lng", "__place")).alias("near"))
                .groupBy(on, "x", "y", "z", lat, lng).agg(F.min("near").alias("best")))
        near = stored(near.select(on, lat, lng, "best"), "nearest")
        hits = near.where("best is not null").select(on, lat, lng, "best.distance_km", F.col("best.__place").alias("place"))
        found = hits if found is None else found.unionByName(hits)
        left = near.where("best is null").select(on, lat, lng)
    return found
