"""Import path setup that makes this package available to Spark's Python workers."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

_IMPORT_ROOT = str(Path(__file__).resolve().parents[2])


def share_package_with_workers() -> None:
    """Add this package's import root to the workers' ``PYTHONPATH`` in local mode.

    Only affects Python functions passed to Spark after this call. This is a no-op on a cluster,
    where the package must be installed on the executors or shipped with ``--py-files``.
    """
    context = SparkSession.active().sparkContext
    paths = context.environment.get("PYTHONPATH", "").split(os.pathsep)
    if context.master.partition("[")[0] == "local" and _IMPORT_ROOT not in paths:
        context.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*paths, _IMPORT_ROOT])
        )
