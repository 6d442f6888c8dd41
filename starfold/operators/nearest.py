"""The nearest other place of the same group, for every place, wherever on the sphere.

Places are points in space, in cubes of one width. Whatever is no farther than that width lies in a place's own cube
or one of the 26 around it, also across longitude 180 and at the poles. Places that find nothing so near look again
in cubes ``GROWTH`` times as wide. They are then that far from each other, so only a few of them meet in the same
wide cubes, however many places these hold. Places on one spot are settled before, without being paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.functions.geo import EARTH_RADIUS_KM, haversine_km
from starfold.operators.numbering import kept
from starfold.session import new_work_dir

#: Width of the first cubes in earth radii: about 64 metres.
FIRST_WIDTH = 1e-5
GROWTH = 8
#: Places that one task looks up, at most about; each counts once for every cube around it.
TASK_ROWS = 500_000


def nearest_other(places: DataFrame) -> DataFrame:
    """(group, id, other, distance_km) for each distinct place (group, id, latitude, longitude) that has another in its group.

    Of equally near places the one with the smallest id is taken.
    """
    spark, work = places.sparkSession, new_work_dir(places.sparkSession, "nearest")
    pole, dateline = F.abs("latitude") == 90, F.col("longitude") == 180
    lon = F.when(pole, 0.0).when(dateline, -180.0).otherwise(F.col("longitude"))
    places = kept(places.select("group", "id", (F.col("latitude") + 0.0).alias("lat"), (lon + 0.0).alias("lon")), f"{work}/places")

    spot = ["group", "lat", "lon"]
    spots = kept(places.groupBy(*spot).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")), f"{work}/spots")
    shared = places.join(spots.where("n > 1").select(*spot, F.col("id").alias("first")), spot)
    second = shared.where("id != first").groupBy(*spot).agg(F.min("id").alias("second"))
    found = [shared.join(second, spot).select("group", "id", F.when(F.col("id") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("other"),
                                              F.lit(0.0).alias("distance_km"))]

    flat = F.cos(F.radians("lat"))
    points = spots.select(*spot, "id", "n", (flat * F.cos(F.radians("lon"))).alias("x"), (flat * F.sin(F.radians("lon"))).alias("y"),
                          F.sin(F.radians("lat")).alias("z"))
    more = points.groupBy("group").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("group")
    left, width, at = kept(points.where("n = 1").join(more, "group", "left_semi"), f"{work}/left"), FIRST_WIDTH, 0
    while not left.isEmpty():
        cube = [F.floor(F.col(c) / width) for c in "xyz"]
        near = [F.explode(F.sequence(c - 1, c + 1)) for c in cube]
        asked = (left.select("group", "id", "lat", "lon", "y", "z", near[0].alias("cx")).select("*", near[1].alias("cy"))
                 .select("group", "id", "lat", "lon", "cx", "cy", near[2].alias("cz")))
        held = points.select("group", F.col("id").alias("other"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"),
                             *[c.alias(f"c{axis}") for c, axis in zip(cube, "xyz", strict=True)])
        distance = haversine_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2"))
        cell = ["group", "cx", "cy", "cz"]
        tasks = max(spark.sparkContext.defaultParallelism, -(-27 * left.count() // TASK_ROWS))
        best = (asked.repartition(tasks, *cell).join(held.repartition(tasks, *cell).hint("merge"), cell).where("id != other")
                .groupBy("group", "id").agg(F.min(F.struct(distance.alias("distance_km"), "other")).alias("best")))
        # straight through the sphere, the distance is less than along it
        sure = F.lit(True) if width > 2 else 2 * F.sin(F.col("best.distance_km") / (2 * EARTH_RADIUS_KM)) <= width
        best = kept(best.where(sure).select("group", "id", "best.other", "best.distance_km"), f"{work}/best-{at}")
        found.append(best)
        left = kept(left.join(best, ["group", "id"], "left_anti"), f"{work}/left-{at}")
        width, at = width * GROWTH, at + 1
    everything = found[0]
    for rows in found[1:]:
        everything = everything.unionByName(rows)
    return everything
