"""Jobs over shocks: pairs across the catalogs, the catalog without double counts, sequences."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tremorlake.operators import magnitudes, shocks
from tremorlake.plans.common import run_folder, write_snapshot
from tremorlake.sources import placemarks, tables

# Whole years in which both catalogs record.
COMPLETE_YEARS = (1986, 2025)


def _saver(spark: SparkSession, job: str) -> Callable[[DataFrame], DataFrame]:
    """Writes each table it gets to its own folder of this run and reads it back."""
    folder, steps = run_folder(spark, job), count()
    return lambda rows: write_snapshot(rows, f"{folder}/{next(steps):04d}")


def catalog_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of stored feed and network events that record one shock."""
    return shocks.catalog_matches(tables.quake_events(spark, data_dir),
                                  tables.network_events(spark, data_dir),
                                  _saver(spark, "catalog_matches"))


def deduplicated_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both stored catalogs with every shock once."""
    return shocks.deduplicated_catalog(tables.quake_events(spark, data_dir),
                                       tables.network_events(spark, data_dir),
                                       catalog_matches(spark, data_dir),
                                       _saver(spark, "deduplicated_catalog"))


def aftershock_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main shocks of both catalogs with the counts of their foreshocks and aftershocks."""
    return shocks.aftershock_sequences(deduplicated_catalog(spark, data_dir),
                                       _saver(spark, "aftershock_sequences"))


def uniform_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both catalogs on the feed's magnitude scale; writes the line of each magnitude type."""
    quake, network = tables.quake_events(spark, data_dir), tables.network_events(spark, data_dir)
    matches, save = catalog_matches(spark, data_dir), _saver(spark, "uniform_magnitudes_rows")
    lines = write_snapshot(magnitudes.magnitude_lines(quake, network, matches, save),
                           f"{run_folder(spark, 'uniform_magnitudes')}/lines")
    return magnitudes.uniform_magnitudes(shocks.deduplicated_catalog(quake, network, matches, save), lines)


def region_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return times of shocks of magnitude 5 or more in each seismic region."""
    polygons = placemarks.region_polygons(tables.region_placemarks(spark, data_dir))
    return magnitudes.region_recurrence(deduplicated_catalog(spark, data_dir), polygons, *COMPLETE_YEARS)
