"""Model registry that stores trained models and their evaluation metrics in the warehouse."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from playtide.session import create_literal_df
from playtide.sources.warehouse import MODELS_SCHEMA, Warehouse

logger = logging.getLogger(__name__)


def save_model(
    warehouse: Warehouse,
    name: str,
    model: PipelineModel,
    metrics: Mapping[str, float | None],
) -> None:
    """Save a model to a new folder, and only then register it as the current version of ``name``."""
    folder = f"models/{name}/{uuid.uuid4().hex}"
    model.save(warehouse.path(folder))
    entry = (name, folder, list(metrics.items()))
    warehouse.models.upsert(create_literal_df(warehouse.spark, [entry], MODELS_SCHEMA))
    logger.info("Saved the %s model; on held-out rows: %s", name, dict(metrics))


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model saved under ``name``."""
    entry = warehouse.models.read().filter(F.col("model") == name).first()
    if entry is None:
        raise LookupError(f"No model named {name!r} has been saved in {warehouse.root}")
    return PipelineModel.load(warehouse.path(entry.folder))
