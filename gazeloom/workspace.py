"""Manage the checkpoint directory, which holds intermediate tables and, by default, job output."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from gazeloom.filesystem import remove_folder

Step = TypeVar("Step", bound=Callable)

# Only directories registered here by ``materialize`` are ever deleted.
_checkpoint_dir_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_step_checkpoints: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "made_by_step"
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gazeloom-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/gazeloom/{name}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the checkpoint directory and read it back.

    The result survives executor loss, is computed only once however often it is used, and has
    size statistics that Spark uses to decide whether to broadcast it in a join.
    """
    spark = frame.sparkSession
    path = new_checkpoint_path(spark, "intermediate")
    _step_checkpoints.get([]).append((spark, path))
    frame.write.parquet(path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    _checkpoint_dir_by_df[materialized_df] = path
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read again."""
    for df in dfs:
        remove_folder(df.sparkSession, _checkpoint_dir_by_df.pop(df))


def releases_intermediates(step: Step) -> Step:
    """Wrap ``step`` to delete, on exit, the tables it materialized that its result doesn't read.

    The step must return a DataFrame or a value that contains no DataFrames. Ownership of the tables
    that the result does read passes to the enclosing step, if there is one.
    """

    @functools.wraps(step)
    def wrapper(*args, **kwargs):
        checkpoints, result = [], None
        token = _step_checkpoints.set(checkpoints)
        try:
            result = step(*args, **kwargs)
            return result
        finally:
            _step_checkpoints.reset(token)
            input_files = (
                result.inputFiles()
                if checkpoints and isinstance(result, DataFrame)
                else []
            )
            referenced_dirs = {file.split("/")[-2] for file in input_files}
            for spark, path in checkpoints:
                if path.split("/")[-1] in referenced_dirs:
                    _step_checkpoints.get([]).append((spark, path))
                else:
                    remove_folder(spark, path)

    return wrapper
