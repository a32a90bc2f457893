"""Word splitting and batch sizes shared by the text operators."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import channelscope

WHITE_SPACE = r"[ \t\n\x0B\f\r]+"


def words_of(text: Column) -> Column:
    """The words of a text, split at ASCII white space only; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    Inside a higher-order function an outer expression would be evaluated again
    for every element; a lambda variable is not.
    """
    return F.transform(F.array(value), use)[0]


def ready_for_python(spark: SparkSession, megabytes: int = 8) -> None:
    """Prepare a session for operators that run Python on the executors.

    Arrow batches are bounded by bytes, so that long texts fit in memory, and the
    package is sent to executors that do not have it installed.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(megabytes << 20))
    package = Path(channelscope.__file__).parent
    sent = f"{package.name}.zip"
    if not any(file.endswith(f"/{sent}") for file in spark.sparkContext.listFiles):
        archive = Path(tempfile.mkdtemp(prefix="package-"), package.name)
        spark.sparkContext.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))
