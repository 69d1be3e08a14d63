"""Monthly temperatures against the nearest stations: checks, gap filling and breaks.

A station's neighbours are found on a grid of cubes around the globe, so neither
the date line nor the poles are special. Each station looks into its own cube
and those around it. When its neighbours could lie further off, it looks again
in cubes twice as wide; few stations share such a wide, thinly settled area, so
the work of every pass grows with the number of stations, not with its square.

Readings are compared as anomalies: the difference from the station's mean of
that measure and calendar month over all years. Every reading is told to some ten
stations, so a station's year travels as one row: an array with a slot for each
measure and month. Records with months other than 1 to 12 are left out.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationclimate.functions.stats import exact_mean
from stationclimate.operators.joins import checked_small
from stationclimate.session import written

EARTH_RADIUS_M = 6_371_000

N_NEIGHBOURS = 10
LEAST_NEIGHBOURS = 3
TEMPERATURES = ["tmax_c", "tmin_c"]

# The finest grid halves the globe's cube this many times, to cubes of under a kilometre.
_FINEST = 14

# What each slot of a year's array holds.
_SLOTS = [(measure, month) for measure in TEMPERATURES for month in range(1, 13)]


def _cell(axis: str, edge: Column | float) -> Column:
    return F.floor((F.col(axis) + 1) / edge).cast("int")


def _first_level(points: DataFrame) -> int:
    """The finest grid on which a station still shares its cube with a few others, on average."""
    levels = points.withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(_FINEST))))
    edge = F.lit(2.0) / F.pow(F.lit(2.0), F.col("level"))
    shared = levels.groupBy("level", *[_cell(c, edge).alias(c) for c in "xyz"]).agg(F.count("*").alias("n"))
    crowd = shared.groupBy("level").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("crowd"))
    return crowd.where("crowd >= 4").agg(F.max("level")).first()[0] or 0


def nearest_stations(stations: DataFrame, k: int = N_NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest other stations of each: ``station``, ``neighbour``, ``distance_m``.

    ``stations`` has one row per ``station`` with ``latitude`` and ``longitude``
    in degrees. Distances are great circles on a sphere, equal to the millimetre
    ones in order of station.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = written(stations.select(
        "station", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")), "station-points")
    waiting, found = points, []
    for level in range(_first_level(points), -1, -1):
        edge = 2.0 / 2 ** level
        looking = waiting.select("station", *"xyz")
        for c in "xyz":
            looking = looking.select("*", F.explode(F.sequence(_cell(c, edge) - 1, _cell(c, edge) + 1)).alias(f"c{c}"))
        others = points.select(F.col("station").alias("neighbour"), *[F.col(c).alias(f"o{c}") for c in "xyz"],
                               *[_cell(c, edge).alias(f"c{c}") for c in "xyz"])
        chord = F.sqrt(reduce(Column.__add__, [F.pow(F.col(c) - F.col(f"o{c}"), 2) for c in "xyz"]))
        pairs = looking.join(others, ["cx", "cy", "cz"]).where("station != neighbour").select(
            "station", "neighbour", chord.alias("chord"),
            F.round(2 * EARTH_RADIUS_M * F.asin(F.least(chord / 2, F.lit(1.0))), 3).alias("distance_m"))
        by_distance = Window.partitionBy("station").orderBy("distance_m", "neighbour")
        near = pairs.withColumn("place", F.row_number().over(by_distance)).where(F.col("place") <= k)
        if level > 0:
            # All stations within one edge lie in the cubes looked at.
            sure = near.where((F.col("place") == k) & (F.col("chord") <= edge)).select("station")
            near = written(near.join(sure, "station", "left_semi"), "near-stations")
            waiting = written(waiting.join(near.select("station").distinct(), "station", "left_anti"), "waiting-stations")
        found.append(near.select("station", "neighbour", "distance_m"))
        if level > 0 and waiting.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)


def neighbours_of(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Neighbours among the stations that have records and known coordinates, with each station's ``region``."""
    located = registry.where("latitude is not null and longitude is not null").select(
        F.col("file_name").alias("station"), "latitude", "longitude")
    region = (F.floor("latitude") * 360 + F.floor("longitude")).cast("int").alias("region")
    near = nearest_stations(located.join(records.select("station").distinct(), "station", "left_semi"))
    return near.join(located.select("station", region), "station")


def _in_slots() -> Column:
    """Aggregate: an array with the value of every slot's measure in its month."""
    return F.array(*[F.max(F.when(F.col("month") == month, F.col(measure))) for measure, month in _SLOTS])


def station_norms(records: DataFrame) -> DataFrame:
    """Per station, the ``norms`` of all slots and its ``first`` and ``last`` month, counted from year 0."""
    number = F.col("year") * 12 + F.col("month") - 1
    months = records.groupBy("station", "month").agg(
        *[exact_mean(c).alias(c) for c in TEMPERATURES], F.min(number).alias("first"), F.max(number).alias("last"))
    return months.groupBy("station").agg(_in_slots().alias("norms"), F.min("first").alias("first"), F.max("last").alias("last"))


def temperature_years(records: DataFrame, norms: DataFrame) -> DataFrame:
    """Per station and year, the ``readings`` of all slots and their ``anomalies``, NULL where there is none.

    ``records`` has one row per station, year and month.
    """
    years = records.groupBy("station", "year").agg(_in_slots().alias("readings"))
    return years.join(norms.select("station", "norms"), "station").select(
        "station", "year", "readings", F.zip_with("readings", "norms", lambda value, norm: value - norm).alias("anomalies"))


def neighbour_anomalies(years: DataFrame, neighbours: DataFrame, summary: Callable[[Column], Column]) -> DataFrame:
    """Per station and year, the ``summary`` of its neighbours' sorted anomalies in each slot: ``around``, an array.

    NULL stands where fewer than three neighbours have an anomaly.
    """
    pairs = checked_small(neighbours.select(F.col("neighbour").alias("_from"), F.col("station").alias("_to"), "region"))
    told = years.join(pairs, F.col("station") == F.col("_from")).select(
        "region", F.col("_to").alias("station"), "year", "anomalies")
    # Most stations that hear of a year lie in one region. Dealt out by region, its
    # copies travel side by side, where compression leaves little of them.
    gathered = told.repartition("region", "year").groupBy("region", "year", "station").agg(F.collect_list("anomalies").alias("told"))
    sorted_in = lambda slot: F.sort_array(F.array_compact(F.transform("told", lambda year: F.get(year, slot))))
    found = F.transform(F.sequence(F.lit(0), F.lit(len(_SLOTS) - 1)), sorted_in)
    return gathered.select("station", "year", F.transform(
        found, lambda values: F.when(F.size(values) >= LEAST_NEIGHBOURS, summary(values))).alias("around"))


def _median(values: Column) -> Column:
    n = F.size(values)
    return (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2


def _calendar(records: DataFrame) -> DataFrame:
    columns = ["station", "year", "month", *TEMPERATURES]
    return written(records.where(F.col("month").between(1, 12)).select(*columns), "temperature-records")


def judged_readings(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Every reading that at least three neighbours can judge, with its ``difference`` from their median anomaly."""
    records = _calendar(records)
    years = written(temperature_years(records, station_norms(records)), "temperature-years")
    around = neighbour_anomalies(years, neighbours_of(records, registry), lambda values: F.struct(
        F.size(values).cast("long").alias("n"), _median(values).alias("median")))
    slots = F.posexplode(F.arrays_zip("readings", "anomalies", "around")).alias("slot", "at")
    names = F.array(*[F.struct(F.lit(month).alias("month"), F.lit(measure).alias("measure")) for measure, month in _SLOTS])
    readings = years.join(around, ["station", "year"]).select("station", "year", slots).select(
        "station", "year", F.get(names, F.col("slot")).alias("name"), "at.*")
    return readings.where(F.col("readings").isNotNull() & F.col("around").isNotNull()).select(
        "station", "year", "name.month", "name.measure", F.col("readings").alias("value"),
        F.col("around.n").alias("n_neighbours"), (F.col("anomalies") - F.col("around.median")).alias("difference"))


def neighbour_check(records: DataFrame, registry: DataFrame, limit: float = 5.0) -> DataFrame:
    """Readings that differ from their neighbours' median anomaly by more than ``limit`` degrees."""
    return judged_readings(records, registry).where(F.abs("difference") > limit)


def complete_temperature_series(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Every station's months from first to last, missing temperatures filled from its neighbours.

    A missing value becomes the station's own norm for the month plus the mean
    anomaly of its neighbours. It stays NULL without a norm or with fewer than
    three neighbours' readings. Filled values are never used to fill others.
    """
    records = _calendar(records)
    norms = written(station_norms(records), "station-norms")
    years = written(temperature_years(records, norms), "temperature-years")
    mean = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b) / F.size(values)
    shifts = neighbour_anomalies(years, neighbours_of(records, registry), mean).withColumnRenamed("around", "shifts")
    in_year = lambda number: F.floor(F.col(number) / 12).cast("int")
    spans = norms.withColumn("year", F.explode(F.sequence(in_year("first"), in_year("last"))))
    months = spans.join(years.select("station", "year", "readings"), ["station", "year"], "left").join(
        shifts, ["station", "year"], "left").withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))).where(
        (F.col("year") * 12 + F.col("month") - 1).between(F.col("first"), F.col("last")))
    columns = []
    for measure in TEMPERATURES:
        slot = F.col("month") + (_SLOTS.index((measure, 1)) - 1)
        value, fill = F.get("readings", slot), F.get("norms", slot) + F.get("shifts", slot)
        columns += [F.coalesce(value, fill).alias(measure), (value.isNull() & fill.isNotNull()).alias(f"{measure[:4]}_filled")]
    return months.select("station", "year", "month", *columns)


def station_breaks(judged: DataFrame, least_years: int = 20) -> DataFrame:
    """Per station, the year from which its maximum temperatures most likely jumped against its neighbours'.

    Takes judged readings. The years with all twelve months are split in two at
    every place; the split whose halves lie furthest from the common mean, in
    standard deviations and weighted by their length, gives ``statistic``,
    ``break_year`` and ``shift_c``. A tie goes to the earliest year. Stations
    with fewer than ``least_years`` such years, or equal ones only, have no row.
    """
    months = F.array_sort(F.collect_list(F.struct("month", "difference")))
    total = F.aggregate(months, F.lit(0.0), lambda a, m: a + m["difference"])
    years = judged.where("measure = 'tmax_c'").groupBy("station", "year").agg(
        F.count("*").alias("n"), (total / 12).alias("d")).where("n = 12")
    # A station has at most as many rows here as the calendar has years.
    station = Window.partitionBy("station")
    so_far = station.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    whole = station.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    splits = years.select(
        "station", "year", F.count("*").over(whole).alias("n"), F.avg("d").over(whole).alias("mean"),
        F.stddev_samp("d").over(whole).alias("sd"), (F.max("d").over(whole) - F.min("d").over(whole)).alias("spread"),
        F.sum("d").over(whole).alias("total"), F.count("*").over(so_far).alias("k"), F.sum("d").over(so_far).alias("before"))
    left, right = F.col("before") / F.col("k"), (F.col("total") - F.col("before")) / (F.col("n") - F.col("k"))
    z = lambda mean: (mean - F.col("mean")) / F.col("sd")
    statistic = F.col("k") * F.pow(z(left), 2) + (F.col("n") - F.col("k")) * F.pow(z(right), 2)
    scored = splits.where((F.col("n") >= least_years) & (F.col("spread") > 1e-9) & (F.col("k") > 0)).select(
        "station", F.col("n").alias("n_years"), "year", statistic.alias("statistic"), (right - left).alias("shift_c"))
    # Statistics that differ by rounding errors only are ties.
    best = F.max_by(F.struct("year", "statistic", "shift_c"), F.struct(F.round("statistic", 9), -F.col("year")))
    return scored.groupBy("station", "n_years").agg(best.alias("best")).select(
        "station", "n_years", F.col("best.year").alias("break_year"), "best.statistic", "best.shift_c")
