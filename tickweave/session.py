"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder,
    since there driver and executors share one machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tickweave-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers of a local-mode session.

    Needed only by operators that run Python in tasks (keyed streaming
    state).  On a cluster the package is deployed with the application
    (``spark-submit --py-files`` or an installed wheel) and nothing is done
    here.  In local mode the archive is built once, in the checkpoint folder,
    and handed to Spark with ``addPyFile``.
    """
    import os
    import zipfile

    marker = "spark.tickweave.shipped"
    sc = spark.sparkContext
    if not sc.master.startswith("local") or spark.conf.get(marker, "0") == "1":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = checkpoint_root(spark)
    target_dir = root[len("file:"):] if root.startswith("file:") else root
    os.makedirs(target_dir, exist_ok=True)
    archive = os.path.join(target_dir, f"tickweave-{os.getpid()}.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(base, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    spark.conf.set(marker, "1")
