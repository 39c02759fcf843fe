"""Session helpers: the shared scratch folder and output-path safety checks."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession

# Number of rows below which a lookup side may be broadcast. Lookup tables are measured
# before they are broadcast; a larger one falls back to a shuffle join.
BROADCAST_ROW_LIMIT = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    Jobs materialise intermediate tables and streaming progress there. On a local master with
    no folder configured, a fresh folder is made and set; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="taxflow-")
        sc.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


_SCRATCH_MADE: list[str] = []


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder for one intermediate table."""
    path = f"{shared_dir(spark)}/taxflow/{label}-{uuid.uuid4().hex}"
    _SCRATCH_MADE.append(path)
    return path


def release_scratch(spark: SparkSession, *paths: str) -> int:
    """Delete intermediate tables this process created, all or those at `paths`; returns how many.

    DataFrames that read them must not be used afterwards. Paths the caller passed in are never
    touched: only folders handed out by `scratch_path` in this process.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    for made in [p for p in _SCRATCH_MADE if not paths or p in paths]:
        _SCRATCH_MADE.remove(made)
        path = jvm.org.apache.hadoop.fs.Path(made)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            fs.delete(path, True)
            removed += 1
    return removed


def _fixed_part(path: str) -> tuple[str, str, str]:
    """Scheme, host and folder of a path; of a glob, the folders before its first wildcard."""
    fixed = re.split(r"[*?\[{]", path, maxsplit=1)[0]
    parsed = urlparse(fixed if fixed == path else fixed.rpartition("/")[0] + "/")
    folder = os.path.realpath(parsed.path) if parsed.scheme in ("", "file") else parsed.path
    return parsed.scheme, parsed.netloc, folder.rstrip("/") + "/"


def require_disjoint(out_path: str, *in_paths: str) -> None:
    """Refuse an output path that equals, contains or lies inside an input path.

    Jobs replace their output folder; an overlap would delete input before it is read. A path
    without scheme or host may be on any store the cluster defaults to, so it is compared by its
    folder alone.
    """
    out = _fixed_part(out_path)
    for p in in_paths:
        src = _fixed_part(p)
        same_store = all(not a or not b or a == b for a, b in zip(out[:2], src[:2]))
        if same_store and (out[2].startswith(src[2]) or src[2].startswith(out[2])):
            raise ValueError(f"output path {out_path!r} overlaps input path {p!r}")


def cluster_settings(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Spark settings for running these jobs over `input_bytes` of landed data on a cluster.

    Shuffle partitions are sized so that each holds about `target_partition_bytes` of input; adaptive execution coalesces small partitions and splits skewed ones (a hot ZIP or
    state) at run time. Streaming state lives in RocksDB so per-payer state does not sit on the
    JVM heap. Apply them when building the session; nothing here is set implicitly.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(min(target_partition_bytes, 512 << 20)),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
    }
