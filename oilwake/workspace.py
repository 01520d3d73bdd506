"""Store intermediate results in a shared checkpoint directory so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from oilwake.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out, and then gets a temporary folder. On a cluster
    no such folder would be visible to every machine, so a missing setting is an error.
    """
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="oilwake-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputing a result that is read several times."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def temporarily_staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet so that readers benefit from column pruning.

    The files are written to the checkpoint directory and deleted when the context exits.
    """
    spark = rows.sparkSession
    folder = Folder(spark, get_checkpoint_dir(spark))
    name = f"staged-{uuid.uuid4().hex}"
    try:
        rows.write.parquet(folder.join(name))
        yield spark.read.schema(rows.schema).parquet(folder.join(name))
    finally:
        folder.remove(name)
