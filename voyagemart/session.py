"""Session settings and shared scratch locations.

Jobs that cut lineage or keep a warehouse of their own write under the checkpoint folder the
cluster names in ``spark.checkpoint.dir``; that folder must be shared by all executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Settings recommended for the voyage jobs at scale: adaptive re-planning with skew-join splits,
# UTC timestamps, partition-wise overwrites and a disk-backed state store for streams.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "voyagemart", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, from ``spark.checkpoint.dir``.

    A local-mode session (one machine) without the setting gets a new temporary folder; on a
    cluster the setting is required, because every executor must reach the folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="voyagemart-"))
        else:
            raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder shared by all executors")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage like ``DataFrame.checkpoint`` but stores columns compressed instead of
    serialised rows, which is far cheaper to write and read. The table survives executor loss.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/voyagemart/materialised/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialise_counted(df: DataFrame, **metrics) -> tuple[DataFrame, int] | tuple[DataFrame, int, dict]:
    """``reliable_checkpoint`` that also returns the row count, observed while writing, so
    counting costs no extra job. Extra named aggregate ``metrics`` over ``df`` are observed in
    the same pass and returned as a third element."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/voyagemart/materialised/{uuid.uuid4().hex}"
    seen = Observation(f"rows-{uuid.uuid4().hex}")
    extra = [m.alias(name) for name, m in metrics.items()]
    df.observe(seen, F.count(F.lit(1)).alias("rows"), *extra).write.parquet(path)
    values = seen.get
    out = spark.read.schema(df.schema).parquet(path)
    if metrics:
        return out, int(values["rows"]), {name: values[name] for name in metrics}
    return out, int(values["rows"])


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/voyagemart/{name}-{uuid.uuid4().hex}"
