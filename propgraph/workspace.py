"""Working storage in the shared folder that ``spark.checkpoint.dir`` names.

Intermediate results are written there as Parquet. A written table survives the loss of any executor,
cuts the lineage of iterative jobs, and gives the optimizer true sizes to choose joins by.
"""

import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from propgraph import files

WORK_DIR_VARIABLE = "PROPGRAPH_WORK_DIR"

_RUN_FOLDER = f"propgraph-{uuid.uuid4().hex}"

# Paths of the scratch tables written by this process. Cleanup only ever deletes these paths.
_scratch_tables: set[str] = set()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured when running on a cluster.

    Local sessions fall back to ``PROPGRAPH_WORK_DIR``, then to the warehouse directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return os.environ.get(WORK_DIR_VARIABLE) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def resolve_output_folder(
    spark: SparkSession, purpose: str, chosen: str | None = None
) -> str:
    """Return ``chosen`` if provided, otherwise a unique path under the checkpoint root."""
    return chosen or files.join(
        get_checkpoint_root(spark), _RUN_FOLDER, f"{purpose}-{uuid.uuid4().hex[:12]}"
    )


@dataclass(frozen=True)
class Saved:
    """A scratch table and the metrics (``figures``) observed while writing it."""

    rows: DataFrame
    figures: dict[str, Any]
    path: str

    def discard(self) -> None:
        """Delete the table's files; ``rows`` cannot be read afterwards."""
        _remove_scratch(self.rows.sparkSession, self.path)


def write_scratch_table(
    rows: DataFrame,
    *,
    replacing: Saved | None = None,
    codec: str | None = None,
    **metrics: Column,
) -> Saved:
    """Write rows to a scratch table and compute the aggregates in ``metrics`` in the same pass.

    The ``replacing`` table, such as the previous iteration's state, is deleted after the write.
    """
    spark = rows.sparkSession
    path = resolve_output_folder(spark, "scratch")
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    rows.write.parquet(path, compression=codec)
    _scratch_tables.add(path)
    if replacing:
        replacing.discard()
    return Saved(
        spark.read.schema(rows.schema).parquet(path),
        observation.get if metrics else {},
        path,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a DataFrame backed by the resulting scratch table."""
    return write_scratch_table(rows).rows


def read_scratch_tables(tables: Sequence[Saved]) -> DataFrame:
    """Read scratch tables that share a schema in a single scan."""
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(table.path for table in tables)
    )


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch tables. Call only after all results have been consumed."""
    for path in list(_scratch_tables):
        _remove_scratch(spark, path)


def _remove_scratch(spark: SparkSession, path: str) -> None:
    if path in _scratch_tables:
        fs, hadoop_path = files.resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        _scratch_tables.discard(path)
