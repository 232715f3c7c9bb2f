"""Session helpers: shared scratch storage and a configured local session.

Jobs that cut lineage or store intermediate tables write under the folder
named by ``spark.checkpoint.dir``.  On a cluster that setting names shared
storage every executor can reach; the helpers here only fall back to a fresh
private folder when it is unset, as in a local test session.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """Return the shared folder for stored tables, setting one only if unset.

    A private temporary folder is only a fallback for a local master, whose
    one machine is the whole cluster; any other master must name shared
    storage in ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder on storage every executor can reach")
        root = tempfile.mkdtemp(prefix="vecrec-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed to the shared checkpoint folder.

    Used before a step that reads its input twice (such as a salted lookup
    join, which counts keys and then joins), so an expensive input like a
    search result is computed once, and a lost executor does not recompute it.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def source_digest(*paths: str) -> str:
    """A short digest of input paths with their sizes, file counts and times.

    Stored outputs are keyed by it, together with the library's own source,
    so a job that skips an existing output never returns a result computed
    from different input files or by different code.
    """
    h = hashlib.sha1()
    h.update(_code_digest().encode())
    spark = SparkSession.active()
    conf = spark._jsc.hadoopConfiguration()
    for p in paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        h.update(str(fs.makeQualified(path)).encode())
        if fs.exists(path):
            summary = fs.getContentSummary(path)
            newest = max((st.getModificationTime() for st in fs.listStatus(path)), default=0)
            h.update(f"{summary.getLength()}:{summary.getFileCount()}:{newest}".encode())
    return h.hexdigest()[:16]


_CODE_DIGEST: list[str] = []


def _code_digest() -> str:
    if not _CODE_DIGEST:
        h = hashlib.sha1()
        pkg = os.path.dirname(os.path.abspath(__file__))
        for folder, _, files in sorted(os.walk(pkg)):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    with open(os.path.join(folder, name), "rb") as fh:
                        h.update(fh.read())
        _CODE_DIGEST.append(h.hexdigest())
    return _CODE_DIGEST[0]


def output_dir(spark: SparkSession, job: str, *inputs: str, fresh: bool = False) -> str:
    """Folder for a job's stored output under the scratch root.

    With ``fresh`` the folder is new for this call, so an earlier run is never
    overwritten or read by mistake; otherwise it is keyed by the inputs.
    """
    key = uuid.uuid4().hex[:12] if fresh else source_digest(*inputs)
    return f"{scratch_root(spark)}/vecrec/{job}/{key}"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "vecrec") -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    return builder.getOrCreate()
