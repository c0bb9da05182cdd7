"""Save and load fitted model parameters as JSON files."""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from marketbook.sources import files


def save_parameters(
    spark: SparkSession, folder: str, name: str, parameters: Mapping
) -> None:
    """Write the parameters to `<folder>/<name>.json`, overwriting any existing file."""
    files.write_note(spark, f"{folder}/{name}.json", json.dumps(parameters))


def load_parameters(spark: SparkSession, folder: str, name: str) -> dict:
    """Load the parameters written by `save_parameters`."""
    text = files.read_marker(spark, f"{folder}/{name}.json")
    if not text:
        raise FileNotFoundError(f"No model named {name} is stored in {folder}.")
    return json.loads(text)
