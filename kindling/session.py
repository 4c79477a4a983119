"""Access to the cluster-wide shared folder used for checkpoints and job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints, stream progress and written tables go below it, so that they
    survive the loss of any executor.  The setting is read, never invented: a
    job that needs durable scratch space fails clearly when it is unset.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; configure a folder shared by all executors"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: point the SparkContext at the shared folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``.

    Every run gets its own folder, so nothing earlier is overwritten or removed.
    """
    return f"{shared_dir(spark)}/kindling-runs/{job}/{uuid.uuid4().hex}"


#: Bytes of a batch of rows on its way to a Python worker.  Texts are long, and a batch exists several times over.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Limit batches for Python workers by their bytes, not just by their rows, unless the session has a limit of its own."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, str(BATCH_BYTES))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of a local application.

    Jobs that run Python functions on executors (grouped-map state, Arrow
    batches) need ``kindling`` there.  On a cluster the package is installed
    on every node (or shipped with ``--py-files``) and nothing happens here.
    In local mode the workers may start from another directory than the
    driver's import path, so a zip of the package is written once per
    application below the shared folder and added with ``addPyFile``.

    Batches for these workers are bounded too (see ``bound_batches``).
    """
    import os
    import zipfile

    bound_batches(spark)
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    folder = run_folder(spark, "package")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    if not context.master.startswith("local") or "://" in local:
        _SHIPPED.add(context.applicationId)
        return
    package = os.path.dirname(os.path.abspath(__file__))
    os.makedirs(local, exist_ok=True)
    archive = os.path.join(local, "kindling.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zipped:
        for base, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(base, name)
                    zipped.write(path, os.path.relpath(path, os.path.dirname(package)))
    context.addPyFile(archive)
    _SHIPPED.add(context.applicationId)
