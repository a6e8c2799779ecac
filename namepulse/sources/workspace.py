"""Working directories on storage shared by all nodes in the cluster."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from namepulse.sources.location import StoragePath

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_applications_with_package: set[str] = set()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="namepulse-", ignore_cleanup_errors=True)


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


class Workspace:
    """A new folder under ``spark.checkpoint.dir`` for the files of one job run.

    Intermediate results are saved here as Parquet. That cuts their lineage, survives the loss of
    any executor, and tells the planner their real size.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.root = (
            StoragePath(spark, _get_shared_dir(spark)) / f"{label}-{uuid.uuid4().hex}"
        )
        self._saved: dict[DataFrame, StoragePath] = {}

    def path(self, name: str) -> str:
        return (self.root / name).path

    def save(self, rows: DataFrame, name: str | None = None) -> DataFrame:
        """Write ``rows`` to Parquet and return a DataFrame backed by the written files."""
        output_dir = self.root / (name or f"step-{uuid.uuid4().hex}")
        rows.write.parquet(output_dir.path)
        saved_df = self.spark.read.schema(rows.schema).parquet(output_dir.path)
        self._saved[saved_df] = output_dir
        return saved_df

    def save_measured(
        self, rows: DataFrame, name: str | None = None, /, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Like ``save``, but also return aggregate metrics computed in the same pass."""
        observation = Observation()
        metric_exprs = [expr.alias(label) for label, expr in aggregates.items()]
        saved_df = self.save(rows.observe(observation, *metric_exprs), name)
        return saved_df, observation.get

    def discard(self, *dfs: DataFrame) -> None:
        """Delete the files backing DataFrames returned by ``save``. Ignore other DataFrames."""
        for df in dfs:
            if df in self._saved:
                self._saved.pop(df).remove()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per application."""
    app_id = spark.sparkContext.applicationId
    if app_id in _applications_with_package:
        return
    package_dir = Path(__file__).resolve().parents[1]
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        zip_path = (
            Workspace(spark, "package").root
            / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        zip_path.publish_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.path)
    _applications_with_package.add(app_id)
