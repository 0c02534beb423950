"""Session-level helpers: scratch locations and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType

# Default bounds under which a join side is shipped to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 << 20


def shared_dir(spark: SparkSession) -> str:
    """Folder that every executor can reach, taken from the session's checkpoint setting.

    On a cluster ``spark.checkpoint.dir`` names shared storage (HDFS, object
    store), and a session without it is refused.  A local session, whose
    executors run in one process, may leave it out: then a fresh temporary
    folder is created and registered as the checkpoint directory.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="lokerflow-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return base.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/lokerflow/{name}-{stamp}-{uuid.uuid4().hex[:12]}"


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
             max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether the rows, counted and measured, stay under both bounds."""
    width = F.lit(8 * len(df.columns))
    for field in df.schema.fields:
        if not isinstance(field.dataType, NumericType):
            cell = F.col(f"`{field.name}`")
            text = cell if isinstance(field.dataType, (StringType, BinaryType)) else F.to_json(F.struct(cell))
            width = width + F.coalesce(F.octet_length(text), F.lit(0))
    rows, size = df.agg(F.count(F.lit(1)), F.sum(width.cast("long"))).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its rows and bytes are proven small.

    Above a bound the frame is returned unchanged and the planner (with AQE)
    chooses a shuffle join instead.
    """
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df


def spread_if_narrow(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread a scan over the cluster's cores before heavy per-row work.

    A scan with fewer partitions than cores is small (at most that many
    file splits), so moving it once costs little and lets every core parse.
    A scan that is already wide is returned unchanged: no shuffle at scale.
    """
    spark = df.sparkSession
    target = partitions or spark.sparkContext.defaultParallelism
    try:
        current = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(target) if current < target else df
