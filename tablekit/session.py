"""Session helpers: table loading and the shared scratch folder.

Jobs that write intermediate data (round trips, checkpoints of iterative
loops, streaming state) put it below the folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent do they choose a
folder themselves.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid
import zipfile
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (UDFs, pandas
    functions, the streaming source): zip it once per application and add it
    with ``addPyFile``, which Spark distributes to every executor."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="tablekit-pkg-"), "tablekit.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(app)


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet``.

    Passing ``columns`` projects at the scan so only those columns are read.
    """
    ship_package(spark)
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session (or the context's
    checkpoint directory). When neither is set, a folder is chosen and
    registered: a private one if everything runs in one local process, else
    one in the warehouse, which all executors share.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master == "local" or master.startswith("local["):
            root = tempfile.mkdtemp(prefix="tablekit-")
        else:
            root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_tablekit-{uuid.uuid4().hex[:12]}"
        spark.conf.set(_CHECKPOINT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and drop its lineage.

    Used by iterative loops so the plan does not grow with every round and a
    lost executor recomputes from the checkpoint, not from the first round.
    """
    checkpoint_root(df.sparkSession)
    # Cached first, so writing the checkpoint does not compute it twice.
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


@contextmanager
def shuffle_width(spark: SparkSession, rows: int, rows_per_partition: int = 2_000_000):
    """Within the block, shuffles use a partition count sized to ``rows``
    (at least the cluster's default parallelism); the session's setting is
    restored afterwards. Iterative jobs shuffle their state every round, so
    a width sized to the data matters more there than anywhere else."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    width = max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_partition))
    spark.conf.set(key, str(width))
    try:
        yield width
    finally:
        spark.conf.set(key, before)
