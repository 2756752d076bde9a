"""Scratch storage for intermediate results that are reused and must survive executor loss."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from risecast.sources.files import Folder
from risecast.sources.tables import overwrite_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
PACKAGE_ARCHIVE = "risecast-tasks.zip"
_package_lock = threading.Lock()
# Scratch directories created so far by the current ``materialize_step`` call.
_step_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_step")


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory on shared storage that is deleted on application exit."""
    name = f"risecast-{purpose}-{uuid.uuid4().hex}"
    return Folder(spark, get_shared_dir(spark)).make_temporary(name)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
    )


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python tasks can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _package_lock:
        # If the package is not a directory, it is running from an archive submitted with the job.
        if not package_dir.is_dir() or any(
            uri.endswith(PACKAGE_ARCHIVE) for uri in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, create_scratch_dir(spark, "code"))
        folder.write_bytes(PACKAGE_ARCHIVE, buffer.getvalue())
        fs_uri, path = folder.resolved()
        sc.addPyFile(f"{fs_uri}{quote(path.lstrip('/'))}/{PACKAGE_ARCHIVE}")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to a scratch table to truncate lineage and give Spark accurate size stats."""
    scratch_dir = create_scratch_dir(rows.sparkSession, purpose)
    _step_scratch_paths.get([]).append(scratch_dir)
    return overwrite_table(rows, f"{scratch_dir}/rows")


def materialize_step(step: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Materialize a step's result, then delete the intermediate scratch tables it created."""
    scratch_dirs: list[str] = []
    token = _step_scratch_paths.set(scratch_dirs)
    try:
        rows = step()
    finally:
        _step_scratch_paths.reset(token)
    result = materialize(rows, purpose)
    for scratch_dir in scratch_dirs:
        Folder(rows.sparkSession, scratch_dir).remove("rows")
    return result


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows. Unlike ``materialize``, this preserves partitioning and row order."""
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(create_scratch_dir(spark, "checkpoints"))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
