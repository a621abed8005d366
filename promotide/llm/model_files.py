"""Save and load fitted quality and language models for reuse on other corpora."""

import json
from dataclasses import asdict
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from promotide.sources import files

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a ``FlatTrees`` or ``LanguageModel`` to a new JSON file on any filesystem Spark supports."""

    def serialize_array(array: np.ndarray) -> dict:
        return {"dtype": array.dtype.str, "values": array.tolist()}

    files.create_text_file(
        spark, path, json.dumps(asdict(model), default=serialize_array)
    )


def load_model(spark: SparkSession, model_type: type[Model], path: str) -> Model:
    """Load a model from a JSON file written by ``save_model``."""

    def deserialize(value: object) -> object:
        if isinstance(value, dict):
            return np.array(value["values"], value["dtype"])
        return tuple(value) if isinstance(value, list) else value

    return model_type(
        **{
            name: deserialize(value)
            for name, value in json.loads(files.read_text(spark, path)).items()
        }
    )
