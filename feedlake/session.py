"""Spark session settings and shared scratch locations.

Jobs in this package never pick a machine-local folder on their own.  Whatever a
job writes as an intermediate (checkpointed lineage, tables it creates and reads
back, stream checkpoints) goes below the folder the cluster names in
``spark.checkpoint.dir``; the session only sets one when none is configured,
as tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC session time (epoch seconds are compared
# as integers, timestamps are shown in UTC), adaptive execution so that joins of
# growing tables switch to broadcast only when their measured size allows it,
# and skew splitting for the hot community.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # A long-running stream driver keeps only recent job and query history.
    "spark.ui.retainedJobs": "200",
    "spark.ui.retainedStages": "200",
    "spark.sql.ui.retainedExecutions": "100",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * 1024 * 1024,
                           minimum: int = 200) -> int:
    """Shuffle partitions for a job reading ``input_bytes``: about one per
    ``target_bytes`` of input, so no reducer has to hold more than that;
    adaptive execution coalesces the small ones at run time."""
    return max(minimum, -(-input_bytes // target_bytes))


def build_session(master: str | None = None, app_name: str = "feedlake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.skewJoin.enabled"):
        spark.conf.set(key, conf[key])
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the running context (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``).  In local mode a new temporary folder is used when
    none is set; on a cluster it raises, because a machine-local folder would
    break as soon as an executor is lost.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir()
    if not found and spark.sparkContext.master.startswith("local"):
        # One machine: its disk is the shared disk.  A new folder per session.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and intermediate tables")
    return found.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/feedlake-{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, eager: bool = True):
    """Materialise ``df`` into the shared checkpoint folder (reliable checkpoint)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def ship_package(spark: SparkSession) -> str:
    """Zip this package into the checkpoint folder and add it to every
    executor's Python path (what ``--py-files`` does at submit time).  Needed
    by the jobs that run Python on executors (image fetch and store, text
    normalisation) when the package is not installed there."""
    import io
    import zipfile
    from pathlib import Path

    from pyarrow import fs

    pkg = Path(__file__).resolve().parent
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in sorted(pkg.rglob("*.py")):
            zf.write(f, f"{pkg.name}/{f.relative_to(pkg)}")
    target = f"{scratch_path(spark, 'code')}/{pkg.name}.zip"
    uri = target
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if "://" not in uri:
        uri = "file://" + uri
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with filesystem.open_output_stream(path) as out:
        out.write(buf.getvalue())
    spark.sparkContext.addPyFile(target)
    return target


def materialize(df, label: str):
    """Write ``df`` as a Parquet table below the checkpoint folder and return
    a DataFrame reading it back.

    Used where one expensive intermediate (parsed wall positions) feeds
    several branches of a plan: the branches then read a columnar table with
    only the columns they need instead of each re-parsing the source, and
    the lineage is cut at a table that survives executor loss.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
