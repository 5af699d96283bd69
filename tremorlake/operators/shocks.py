"""Shocks: one event per shock from both catalogs, and their sequences.

Two stored catalogs record many of the same shocks, a second or two apart and
with slightly different places. Here the events that record one shock are
paired, the pairs are counted once, and the shocks are grouped into main shocks
with their foreshocks and aftershocks.

Both tasks are stated as a walk through a sorted list. They are solved in
parallel rounds with the same result: what comes before everything it competes
with can be settled at once. The callers pass ``save``, which writes a table to
shared storage and reads it back, so that no round repeats an earlier one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tremorlake import schemas
from tremorlake.operators import merge, reports

Save = Callable[[DataFrame], DataFrame]

EARTH_KM = 6371.0

# Events of one shock lie at most this far apart in the two catalogs.
PAIR_SECONDS = 2
PAIR_METRES = 10_000

# A cell with more network events is a crowd. Its pairs are sought step by step, up to these distances.
CROWD = 64
CROWD_METRES = (50, 700, PAIR_METRES)

NETWORK_KEY = ["id", "date_time", "lat", "lon"]
EVENT_KEY = ["catalog", "id", "date_time", "lat", "lon"]
PAIR_SIDES = ["feed_id"], ["network_id", "network_time", "network_lat", "network_lon"]
CELL = ["x", "y", "z", "t"]


def _seconds(time: Column) -> Column:
    return F.unix_seconds(time.cast("timestamp"))


def great_circle_metres(a: Column, b: Column) -> Column:
    """Distance of two structs with lat and lon on a sphere, in whole metres."""
    lat_a, lat_b = F.radians(a["lat"]), F.radians(b["lat"])
    half = (F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b)
            * F.pow(F.sin(F.radians(b["lon"] - a["lon"]) / 2), 2))
    return F.round(F.asin(F.sqrt(F.least(half, F.lit(1.0)))) * (2000 * EARTH_KM)).cast("bigint")


def _axes(cell_km: float, cell_seconds: float) -> dict[str, tuple[Column, float]]:
    """Coordinates in a ball, so that poles and the date line need no care, and time; with cell sizes."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return {"x": (F.cos(lat) * F.cos(lon) * EARTH_KM, cell_km),
            "y": (F.cos(lat) * F.sin(lon) * EARTH_KM, cell_km),
            "z": (F.sin(lat) * EARTH_KM, cell_km),
            "t": (_seconds(F.col("date_time")), cell_seconds)}


def in_cells(events: DataFrame, cell_km: float, cell_seconds: float) -> DataFrame:
    """The events with the cell x, y, z, t that each is in."""
    return events.select("*", *[F.floor(at / size).alias(axis)
                                for axis, (at, size) in _axes(cell_km, cell_seconds).items()])


def in_reached_cells(sources: DataFrame, km: Column, seconds: Column,
                     cell_km: float, cell_seconds: float) -> DataFrame:
    """The sources, each once for every cell x, y, z, t that it can reach."""
    far = {axis: km * 1.0001 + 0.001 for axis in "xyz"} | {"t": seconds}
    axes = _axes(cell_km, cell_seconds)
    found = sources.select("*", *[
        F.sequence(F.floor((at - far[axis]) / size), F.floor((at + far[axis]) / size)).alias(axis)
        for axis, (at, size) in axes.items()])
    for axis in axes:
        found = found.withColumn(axis, F.explode(axis))
    return found


def within_reach(sources: DataFrame, events: DataFrame, km: Column, seconds: Column,
                 cell_km: float, cell_seconds: float, how: str = "inner") -> DataFrame:
    """All (source, event, distance_m) where the event lies within the source's reach.

    km and seconds are expressions over the sources' columns, limits included.
    Space and time are cut into cells. Each event is in one cell and each source
    goes to the cells it can reach, so pairs meet in an equi-join, each once.
    Events without a place or time are in no pair. The cell sizes only decide
    the amount of work. With how="right", an event that no source reaches comes
    once, without a source.
    """
    left = in_reached_cells(sources.withColumns({"reach_s": seconds, "reach_m": km * 1000}),
                            km, seconds, cell_km, cell_seconds) \
        .select(F.struct(*sources.columns).alias("source"), "reach_s", "reach_m", *CELL)
    right = in_cells(events, cell_km, cell_seconds).select(
        F.struct(*events.columns).alias("event"), *[F.col(c).alias(f"event_{c}") for c in CELL])
    apart = F.abs(_seconds(F.col("event.date_time")) - _seconds(F.col("source.date_time")))
    distance = great_circle_metres(F.col("source"), F.col("event"))
    near = [*[F.col(c) == F.col(f"event_{c}") for c in CELL],
            apart <= F.col("reach_s"), distance <= F.col("reach_m")]
    return left.join(right, near, how).select("source", "event", distance.alias("distance_m"))


def _first_rows(rows: DataFrame, keys: list[str], greatest: list[str], save: Save) -> DataFrame:
    """As `merge.first_per_key`; rows whose key occurs once stay where they are."""
    repeated = save(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                    .select(*[F.col(k).alias(f"same_{k}") for k in keys]))
    same = [F.col(k).eqNullSafe(F.col(f"same_{k}")) for k in keys]
    return rows.join(repeated, same, "left_anti").unionByName(
        merge.first_per_key(rows.join(repeated, same, "left_semi"), keys, greatest))


def _as_is(rows: DataFrame) -> DataFrame:
    return rows


def feed_events(quake: DataFrame, save: Save = _as_is) -> DataFrame:
    """One stored row per feed event: the newest version, of equal ones the strongest."""
    return _first_rows(quake.select(*schemas.QUAKE_COLUMNS), ["id"], ["updated_datetime", "mag"], save)


def network_shocks(network: DataFrame, save: Save = _as_is) -> DataFrame:
    """One stored row per network event, the strongest; shocks of one second share an id."""
    return _first_rows(network.select(*schemas.NETWORK_COLUMNS), NETWORK_KEY, ["mag"], save)


def pair_candidates(feed: DataFrame, network: DataFrame, metres: int = PAIR_METRES,
                    seconds: int = PAIR_SECONDS, **cells: float) -> DataFrame:
    """Feed and network events that are near enough in time and place to be one shock."""
    pairs = within_reach(feed.select(*NETWORK_KEY), network.select(*NETWORK_KEY),
                         F.lit(metres / 1000), F.lit(seconds), **cells)
    return pairs.select(
        F.col("source.id").alias("feed_id"), F.col("source.date_time").alias("feed_time"),
        *[F.col(f"event.{c}").alias(name) for c, name in zip(NETWORK_KEY, PAIR_SIDES[1])],
        (_seconds(F.col("event.date_time")) - _seconds(F.col("source.date_time"))).cast("int")
        .alias("seconds_apart"), "distance_m")


def _settle(candidates: DataFrame, left: list[str], right: list[str], order: list[Column],
            save: Save, known: Column) -> tuple[DataFrame, DataFrame]:
    """(kept, open) candidates; see `one_to_one`.

    Where `known` is false, the left side may have candidates that are not given.
    Such candidates, and what depends on them, stay open.
    """
    key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)])
    rest, kept = candidates, []
    while True:
        sides = [Window.partitionBy(*side) for side in (left, right)]
        state = save(rest.withColumn("key", key).select(
            "*", *[(F.min("key").over(side) == F.col("key")).alias(f"first_{i}") for i, side in enumerate(sides)],
            *[(F.count(F.lit(1)).over(side) > 1).alias(f"rivals_{i}") for i, side in enumerate(sides)]).drop("key"))
        first = F.col("first_0") & F.col("first_1") & known
        kept.append(state.where(first).select(*candidates.columns))
        rest = state.where(~first).select(*candidates.columns)
        if rest.isEmpty() or kept[-1].isEmpty():
            return reduce(DataFrame.unionByName, kept), rest
        for i, side in enumerate((left, right)):
            rest = rest.join(state.where(first & F.col(f"rivals_{i}")).select(*side), side, "left_anti")
        rest = rest.select(*candidates.columns)


def one_to_one(candidates: DataFrame, left: list[str], right: list[str], order: list[Column],
               save: Save) -> DataFrame:
    """Candidates kept when going through them in order, each side at most once.

    A candidate that comes first for both of its sides is kept whatever the rest
    does. Each round keeps all of those and drops what they rule out. `order`
    must tell all candidates apart.
    """
    return _settle(candidates, left, right, order, save, F.lit(True))[0]


def catalog_matches(quake: DataFrame, network: DataFrame, save: Save) -> DataFrame:
    """Pairs of the feed event and the network event that record one shock.

    Of the candidates, the nearest in time and then in place pair first. Each
    event is in at most one pair, and no two events without a pair are candidates.

    Where many events share a moment and a place, candidates would grow with the
    square of their number. There only the nearest ones are sought and paired
    first, and further ones only among the events that are left.
    """
    feed_side, network_side = PAIR_SIDES
    order = [F.abs("seconds_apart"), F.col("distance_m"), F.col("feed_id"), *map(F.col, network_side)]
    cells = {"cell_km": PAIR_METRES / 40, "cell_seconds": 8 * PAIR_SECONDS}
    feed = feed_events(quake, save).select(*NETWORK_KEY)
    placed = in_cells(network.select(*NETWORK_KEY).where("lon IS NOT NULL"), **cells)
    crowds = save(placed.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD).select(*CELL))
    single = placed.join(crowds, CELL, "left_anti").select(*NETWORK_KEY).distinct()
    candidates = pair_candidates(feed, single, **cells)
    if crowds.isEmpty():
        return one_to_one(candidates, feed_side, network_side, order, save)

    network = save(placed.join(crowds, CELL, "left_semi").select(*NETWORK_KEY).distinct())
    moments = crowds.select(F.explode(F.array(F.col("t") - 1, "t", F.col("t") + 1)).alias("t"))
    feed = in_cells(feed, **cells).join(moments, "t", "left_semi").select(*NETWORK_KEY)
    feed = save(in_reached_cells(feed, F.lit(PAIR_METRES / 1000), F.lit(PAIR_SECONDS), **cells)
                .join(crowds, CELL, "left_semi").select(*NETWORK_KEY).distinct())
    near_crowd = feed.select(F.col("id").alias("feed_id"), F.lit(True).alias("in_crowd"))
    kept, rest = _settle(candidates.join(near_crowd, "feed_id", "left"), feed_side, network_side, order, save,
                         F.col("in_crowd").isNull())
    kept, rest = [kept.drop("in_crowd")], rest.drop("in_crowd")
    for seconds in range(PAIR_SECONDS + 1):
        for metres in CROWD_METRES:
            # What is nearer is settled, so no event that is left has such a candidate.
            apart = F.abs("seconds_apart")
            near = rest.where((apart < seconds) | (apart == seconds) & (F.col("distance_m") <= metres))
            found = pair_candidates(feed, network, metres, seconds, cell_km=metres / 250,
                                    cell_seconds=cells["cell_seconds"])
            pairs = save(one_to_one(near.unionByName(found), feed_side, network_side, order, save))
            kept.append(pairs)
            gone = [pairs.select(*[F.col(name).alias(c) for c, name in zip(NETWORK_KEY, side)])
                    for side in PAIR_SIDES]
            feed = save(feed.join(gone[0], ["id"], "left_anti"))
            network = save(network.join(gone[1], NETWORK_KEY, "left_anti"))
            rest = save(rest.join(pairs, feed_side, "left_anti").join(pairs, network_side, "left_anti")
                        .select(*pairs.columns))
    return save(reduce(DataFrame.unionByName, kept))


def deduplicated_catalog(quake: DataFrame, network: DataFrame, matches: DataFrame,
                         save: Save = _as_is) -> DataFrame:
    """Every shock of both catalogs once: all feed events, and network events without a pair."""
    paired = matches.select(*[F.col(name).alias(c) for c, name in zip(NETWORK_KEY, PAIR_SIDES[1])])
    return reports.unified_catalog(
        feed_events(quake, save), network_shocks(network, save).join(paired, NETWORK_KEY, "left_anti"))


def reach_km(mag: Column) -> Column:
    """How far from a main shock its aftershocks lie (Gardner and Knopoff's windows)."""
    return F.pow(F.lit(10.0), 0.1238 * mag + 0.983)


def reach_days(mag: Column) -> Column:
    """How long before and after a main shock its sequence lasts."""
    return F.pow(F.lit(10.0), F.when(mag >= 6.5, 0.032 * mag + 2.7389).otherwise(0.5409 * mag - 0.547))


def _reached(sources: DataFrame, events: DataFrame, top: int, how: str = "inner") -> DataFrame:
    """As `within_reach`, by magnitude; no source is stronger than `top`."""
    mag = F.col("mag")
    return within_reach(sources, events, reach_km(mag), reach_days(mag) * 86_400,
                        cell_km=4 * 10 ** (0.1238 * top + 0.983),
                        cell_seconds=4 * 86_400 * 10 ** min(0.5409 * top - 0.547, 2.97), how=how)


def _main_shocks(pool: DataFrame, top: int, save: Save) -> DataFrame:
    """The events of the pool that no earlier main shock of the pool reaches.

    Only events within each other's reach depend on each other. In each round,
    events that no undecided earlier one reaches are main shocks, and what they
    reach is none.
    """
    pairs = save(_reached(pool, pool, top).where("source.turn < event.turn")
                 .select(F.col("source.turn").alias("earlier"), F.col("event.turn").alias("later")))
    while not pairs.isEmpty():
        mains = pairs.join(pairs.select(F.col("later").alias("earlier")), "earlier", "left_anti")
        taken = save(mains.select(F.col("later").alias("turn")).distinct())
        pool = pool.join(taken, "turn", "left_anti")
        free = pairs.join(taken.withColumnRenamed("turn", "later"), "later", "left_anti") \
            .join(taken.withColumnRenamed("turn", "earlier"), "earlier", "left_anti")
        pairs = save(free.select("earlier", "later"))
    return pool


def aftershock_sequences(catalog: DataFrame, save: Save, min_mag: float = 1.0) -> DataFrame:
    """One row per main shock with the size of its sequence.

    From the strongest event down, each event that is in no sequence yet starts
    one and takes all free events within its reach. This goes by whole
    magnitudes, strongest first: the main shocks of one magnitude are settled
    together, then take their events, and only what is left goes on. So a dense
    swarm leaves with its main shock before its small shocks are compared.

    The events are sorted and numbered once. From then on only their numbers,
    times, places and magnitudes move, and each magnitude reads the free events
    once: those that no main shock reaches are free for the next.
    """
    events = save(catalog.where((F.col("mag") >= min_mag) & ~F.isnan("mag") & F.col("lon").isNotNull())
                  .select(*EVENT_KEY, "mag", "region")
                  .orderBy(-F.col("mag"), "date_time", "catalog", "id", "lat", "lon")
                  .withColumn("turn", F.monotonically_increasing_id()))
    free = events.select("turn", "mag", "date_time", "lat", "lon")
    main = [F.col("source.turn").alias("main"), F.col("source.date_time").alias("main_time")]
    found = [free.where("false").select("*", F.col("turn").alias("main"), F.col("date_time").alias("main_time"))]
    classes = [r[0] for r in free.select(F.floor("mag").cast("int")).distinct().collect()]
    for whole in sorted(classes, reverse=True):
        mains = save(_main_shocks(free.where(F.floor("mag") == whole), whole + 1, save))
        reached = save(_reached(mains, free, whole + 1, "right").select("event.*", *main))
        found.append(reached.where("main IS NOT NULL"))
        free = reached.where("main IS NULL").select(*free.columns)
    # An event that several main shocks reach belongs to the first of them.
    members = reduce(DataFrame.unionByName, found).groupBy("turn").agg(
        F.min("main").alias("main"), F.min_by("main_time", "main").alias("main_time"),
        F.first("date_time").alias("date_time"), F.first("mag").alias("mag"))
    other, before = F.col("turn") != F.col("main"), F.col("date_time") < F.col("main_time")
    sequences = members.groupBy(F.col("main").alias("turn")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(other & before).alias("foreshocks"),
        F.count_if(other & ~before).alias("aftershocks"), F.max("date_time").alias("last_time"),
        F.max(F.when(other, F.col("mag"))).alias("max_other_mag"))
    return events.join(sequences, "turn").select(
        *EVENT_KEY, "mag", "region", "events", "foreshocks", "aftershocks", "last_time", "max_other_mag")
