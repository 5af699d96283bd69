"""Cutting a job's lineage with files in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tremorlake.session import workspace_root


def stored(frame: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder.

    Later steps read them from there, also after executors are lost.
    """
    spark = frame.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(workspace_root(spark))
    return frame.checkpoint()
