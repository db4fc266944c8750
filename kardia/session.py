"""Session helpers: the settings the jobs rely on and where they may write."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall-clock for timestamps, adaptive execution for
# runtime re-planning (partition coalescing, skew-join splitting, broadcast only when
# the measured size is small), and Arrow for the few pandas-backed steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "kardia") -> SparkSession:
    """A session with the recommended settings (local use and tests)."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("KARDIA_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write checkpoints, quarantine tables and reports only below this folder, so
    that every executor sees them and they survive the loss of any one machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, run_tag: str | None = None) -> str:
    """A fresh output folder for one run of a job, below the shared folder."""
    tag = run_tag or uuid.uuid4().hex[:12]
    return os.path.join(shared_dir(spark), "kardia", job, tag)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``kardia`` importable in executor Python workers (once per application).

    Steps that run NumPy inside tasks pickle references to this package's functions.
    When the package is not installed on the executors, a zip of it is handed to
    ``SparkContext.addPyFile``, which distributes it like ``--py-files``.  Set
    ``kardia.shipPackage=false`` when the package is installed cluster-wide.
    """
    import tempfile
    import zipfile

    if spark.conf.get("kardia.shipPackage", "true").lower() == "false":
        return
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    out_dir = tempfile.mkdtemp(prefix="kardia-pyfiles-")
    path = os.path.join(out_dir, "kardia.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(app)


def cut_lineage(df):
    """Write ``df`` below the shared folder and continue from the written table.

    Long multi-stage jobs (split -> draws -> fits -> metrics) otherwise build plans so
    deep that planning itself becomes the cost; a written table also lets a later stage
    survive the loss of the executors that computed the earlier ones.  It is stored by
    columns, so a later step reads only those that it needs.
    """
    path = job_dir(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
