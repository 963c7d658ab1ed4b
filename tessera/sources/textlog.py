"""A plain-text, append-only log of lines, such as the error log of a training run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """All lines of the log as ``(line)``; an absent log reads as empty."""
    try:
        return spark.read.text(path).withColumnRenamed("value", "line")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], "line string")
        raise


def append_lines(lines: DataFrame, path: str, staging: str) -> DataFrame:
    """Append the lines not yet in the log and return exactly the lines added.

    Earlier lines are never rewritten: new lines are written as new files next to them.
    The added lines are staged first, so the returned DataFrame does not change once they
    are part of the log.
    """
    spark = lines.sparkSession
    fresh = lines.select("line").distinct().join(read_log(spark, path), "line", "left_anti")
    staged = f"{staging.rstrip('/')}/{uuid.uuid4().hex}"
    fresh.write.text(staged)
    added = spark.read.text(staged).withColumnRenamed("value", "line")
    added.coalesce(1).write.mode("append").text(path)
    return added


def error_line(step, errors) -> F.Column:
    """The error-log layout: step, a space, a comma, a space, then the error count."""
    return F.concat_ws(" , ", F.col(step).cast("string"), F.col(errors).cast("string"))
