"""Shared model utilities: the default training cutoff date and versioned model persistence."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from cardwarden.storage.files import Folder
from cardwarden.storage.scratch import new_scratch_path

DEFAULT_CUTOFF = date(2024, 3, 2)


def save_and_reload(
    spark: SparkSession, model: PipelineModel, model_dir: str | None
) -> PipelineModel:
    """Save and reload a model so that scoring uses the persisted version.

    Existing versions are never overwritten: each save goes to the next numbered subdirectory.
    """
    model_folder = Folder(spark, model_dir or new_scratch_path(spark, "model"))
    model.save(model_folder.path(str(_get_latest_version(model_folder) + 1)))
    return load_model(spark, model_folder.root)


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest model version from ``model_dir``."""
    model_folder = Folder(spark, model_dir)
    return PipelineModel.load(model_folder.path(str(_get_latest_version(model_folder))))


def _get_latest_version(model_folder: Folder) -> int:
    return max(
        (int(name) for name in model_folder.names_in("") if name.isdecimal()), default=0
    )
