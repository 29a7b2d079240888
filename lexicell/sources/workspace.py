"""Where jobs put the files they write for themselves.

Jobs that save reports, stage table rewrites or cut lineage write below the
shared folder the session names in ``spark.checkpoint.dir``, which a cluster
points at distributed storage. Each run gets a fresh sub-folder so runs never
overwrite one another. Only a local session without that setting falls back
to a fresh temporary folder, which is then recorded as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions if absent."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="lexicell-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder below the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/lexicell/{job}-{uuid.uuid4().hex[:12]}"


def checkpoint(df):
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
