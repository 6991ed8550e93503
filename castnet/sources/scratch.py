"""Materialise intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from castnet.sources.files import HadoopFileSystem


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The application's folder under `spark.checkpoint.dir`.

    Where that is unset, a local session gets a temporary folder. A cluster has to name one, since
    no other machine could read a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not configured_dir and not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="castnet-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to reliable storage and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Materialise a DataFrame as Parquet so that the optimiser gets accurate size statistics.

    A `checkpoint` inherits its plan's size estimate. After an explode, the estimate is far too low
    and may cause a large DataFrame to be broadcast. In iterative self-joins, its digit count doubles
    each iteration until planning stalls. The result is bound to `read_session`, if provided.
    """
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(path)


class Relay:
    """Context manager that stages each iteration's result and retains only the latest.

    It deletes only the directories that it created.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest = None

    def __enter__(self) -> "Relay":
        return self

    def __exit__(self, *_) -> None:
        self._hand_over(None)

    def stage(self, df: DataFrame) -> DataFrame:
        """Stage a DataFrame as Parquet. The previous one is deleted and can no longer be read."""
        path = new_scratch_path(self._spark, "relay")
        df.write.parquet(path)
        self._hand_over(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def _hand_over(self, path: str | None) -> None:
        if self._latest:
            HadoopFileSystem(self._spark, self._latest).remove(self._latest)
        self._latest = path


def release_shuffles(df: DataFrame) -> None:
    """Trigger JVM garbage collection so that Spark deletes unreferenced shuffle files."""
    df.sparkSession.sparkContext._jvm.System.gc()
