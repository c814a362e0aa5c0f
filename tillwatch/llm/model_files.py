"""Model persistence, so that operators can score new data without the training rows.

A saved model is a directory of Parquet tables plus a ``model.json`` metadata file with its kind and settings.
"""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.files import FileSystemClient

_METADATA_FILE = "model.json"


def raise_if_exists(spark: SparkSession, folder: str | None) -> None:
    """Raise if ``folder`` is not empty, so no model is overwritten. Called before training, which may take hours."""
    if folder and FileSystemClient(spark).entries(folder):
        raise FileExistsError(f"a model needs a new or empty folder: {folder}")


def save_model(
    spark: SparkSession,
    folder: str,
    kind: str,
    settings: Mapping[str, Any],
    **tables: DataFrame,
) -> None:
    """Save a model. The metadata file is written last so that a partial save is not mistaken for a complete model."""
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}")
    FileSystemClient(spark).write_bytes(
        f"{folder}/{_METADATA_FILE}",
        json.dumps({"kind": kind, **settings}, indent=2).encode(),
    )


class SavedModel:
    """Reader for a saved model's ``settings`` and tables. Raises unless ``folder`` holds a complete model of that ``kind``."""

    def __init__(self, spark: SparkSession, folder: str, kind: str):
        fs = FileSystemClient(spark)
        metadata_path = f"{folder}/{_METADATA_FILE}"
        if not fs.exists(metadata_path):
            raise FileNotFoundError(f"there is no model in {folder}")
        self.spark = spark
        self._folder = folder
        self.settings = json.loads(fs.read_bytes(metadata_path))
        if self.settings["kind"] != kind:
            raise ValueError(
                f"the model in {folder} is for {self.settings['kind']}, not for {kind}"
            )

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._folder}/{name}")
