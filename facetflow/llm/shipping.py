"""Make this package importable in Spark's Python workers."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import facetflow


def ship_package(spark: SparkSession) -> None:
    """Send the package's sources to the executors, once per Spark application.

    Operators run their Python code in workers by importing it; a session
    started without ``--py-files`` has workers that cannot find it otherwise.
    """
    context = spark.sparkContext
    if any(name.startswith("facetflow-") for name in context._python_includes):
        return
    package = os.path.dirname(os.path.abspath(facetflow.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="facetflow-"), f"facetflow-{facetflow.__version__}")
    context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
