"""tremorlake: earthquake catalog ETL and reporting on Apache Spark.

The package turns landed feed responses, catalog pages and region
placemarks into keyed event tables, labels events with seismic regions by
point-in-polygon, keeps the tables current with versioned upserts (batch or
Structured Streaming) and computes daily, regional and magnitude reports.

Every operator is a function from DataFrames to DataFrames built from
Spark's own column expressions, so Catalyst plans, prunes and pushes down the
whole job.
"""

from tremorlake.session import build_session, workspace_path

__all__ = ["build_session", "workspace_path"]
