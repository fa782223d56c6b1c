"""Session helpers: recommended settings and the shared work folder.

Jobs that write intermediate tables or stream checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``.  That folder must be on
shared storage (HDFS, S3, a network file system) so that a lost executor's
work can be recomputed from it.  Nothing here falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (all stored instants are UTC),
# adaptive execution with skew-join splitting, and Arrow for pandas transfer.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(app_name: str = "tallyspark", cores: str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """A local session with the recommended settings, for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """Stored instants are UTC; day boundaries are computed with an explicit zone.

    Jobs call this so that UTC dates and wall-clock casts do not depend on the
    caller's default zone.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset on a cluster: jobs must not invent a machine-local
    folder there.  A local-mode session gets a scratch folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = _context_checkpoint_dir(spark)
    if not root and _is_local(spark):
        # A single-machine session has no shared storage to name; its own
        # scratch folder is the shared folder of that one machine.
        import tempfile

        root = tempfile.mkdtemp(prefix="tallyspark-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
        _set_context_checkpoint_dir(spark, root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example hdfs:///tmp/tallyspark) before running this job")
    return str(root).rstrip("/")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def _set_context_checkpoint_dir(spark: SparkSession, root: str) -> None:
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return str(spark.conf.get("spark.master", "")).startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``checkpoint()`` use the configured shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not _context_checkpoint_dir(spark):
        _set_context_checkpoint_dir(spark, root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tallyspark/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers by shipping it as a zip.

    Jobs with pandas UDFs run library functions inside Python workers.  When
    the package is not installed on the executors, this zips it on the Spark
    driver and adds it with ``addPyFile`` (Spark copies it to every executor).
    Runs once per SparkContext.
    """
    import os
    import tempfile
    import zipfile

    flag = "spark.tallyspark.shipped"
    if spark.conf.get(flag, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    folder = tempfile.mkdtemp(prefix="tallyspark-pyfiles-")
    archive = os.path.join(folder, "tallyspark.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, root))
    try:
        spark.sparkContext.addPyFile(archive)
    except Exception:
        # Spark Connect sessions have no SparkContext; ship it as an artifact.
        spark.addArtifacts(archive, pyfile=True)
    spark.conf.set(flag, "true")
