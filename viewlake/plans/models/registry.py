"""Persist fitted models and their held-out metrics in a store. Retraining never overwrites an earlier model."""

from __future__ import annotations

import logging
import uuid

from pyspark.ml.util import MLWritable

from viewlake.sources.store import Store, Transaction

log = logging.getLogger(__name__)


def save_model(store: Store, txn: Transaction, model: MLWritable) -> None:
    """Save a model. It becomes the store's current model when the transaction commits."""
    model_dir = f"_models/{uuid.uuid4().hex}"
    model.save(str(store.root / model_dir))
    txn.marks.update(model=model_dir, metrics={})


def get_model_path(store: Store) -> str | None:
    """Return the path of the current model, or ``None`` if no model has been trained."""
    model_dir = store.snapshot().marks.get("model")
    return model_dir and str(store.root / model_dir)


def report_metrics(store: Store, **values: float | None) -> None:
    """Log held-out metrics and save them with the current model."""
    log.info("Held-out metrics of the model in %s: %s", store.root, values)
    with store.transaction() as txn:
        txn.marks["metrics"] = values


def metrics(store: Store) -> dict[str, float | None]:
    return store.snapshot().marks.get("metrics", {})
