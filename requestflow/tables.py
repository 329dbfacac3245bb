"""Where tables live: a folder of ``<name>.parquet`` tables, and the shared work area.

Jobs write their results, lakes and load state under the shared folder that
the cluster names in ``spark.checkpoint.dir``; nothing goes to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads the Parquet table ``name`` of a tables folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session's settings."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/requestflow-work/{job}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in executor Python processes (once per session).

    Needed only by code that runs Python on executors (the records-API data
    source). Zips the package into the shared folder and adds it with
    ``addPyFile``; clusters that already ship it with ``--py-files`` lose
    nothing.
    """
    import io
    import zipfile
    from pathlib import Path

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = Path(__file__).parent
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(root.rglob("*")):
            if path.is_file() and "__pycache__" not in path.parts:
                zf.write(path, str(Path(root.name) / path.relative_to(root)))
    digest = uuid.uuid5(uuid.NAMESPACE_OID, buf.getvalue().hex()).hex[:12]
    target = f"{shared_dir(spark)}/requestflow-work/pkg-{digest}/{root.name}.zip"
    jpath = spark._jvm.org.apache.hadoop.fs.Path(target)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        out = fs.create(jpath, True)
        try:
            out.write(bytearray(buf.getvalue()))
        finally:
            out.close()
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as a Parquet table at ``path`` (a folder this run owns) and reads it back.

    Cuts the lineage like ``checkpoint()``, but the copy is columnar and
    compressed, and later scans read only the columns they use.
    """
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder this run created (never one passed in by a caller)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)
