"""Where jobs keep the files they write: the cluster's shared checkpoint folder.

Jobs that export samples, quarantine rows, keep streaming state or cut
lineage write under ``spark.checkpoint.dir``, which a cluster points at
shared storage that survives the loss of any executor.  Each run takes a
fresh sub-folder, so nothing a run did not create is ever touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``); an error when unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_DIR_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder on shared storage "
            "(for example hdfs:///tmp/checkpoints) when creating the session"
        )
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever storage its path names."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cinelytics/{purpose}/{uuid.uuid4().hex}"
