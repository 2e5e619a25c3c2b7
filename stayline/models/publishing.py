"""Publish the champion model with metadata on its training and intended use."""

from __future__ import annotations

from dataclasses import asdict
from datetime import UTC, datetime
from typing import Any

from stayline.functions.features import NON_PROTECTED_FEATURES
from stayline.functions.risk import tier_thresholds
from stayline.models.linear import METADATA_TABLE, LinearEnsemble
from stayline.schema import PROTECTED_ATTRIBUTES
from stayline.settings import Economics
from stayline.sources.sinks import Output


def publish_model(
    champion: LinearEnsemble,
    writer: Output,
    seed: int,
    economics: Economics,
    **extra_metadata: Any,
) -> None:
    """Write the model tables, then their metadata. The directory can be passed as ``model_dir`` to any scoring job."""
    champion.save(writer)
    writer.json(
        METADATA_TABLE,
        {
            "model_version": champion.version,
            "created_at": datetime.now(UTC).isoformat(timespec="seconds"),
            "seed": seed,
            "champion": {
                "model": "logistic",
                "calibration": "sigmoid",
                "members": len(champion.members),
            },
            "threshold": champion.threshold,
            "risk_tiers": tier_thresholds(champion.threshold),
            "features": {
                **asdict(NON_PROTECTED_FEATURES),
                "withheld": PROTECTED_ATTRIBUTES,
            },
            "costs": asdict(economics),
            **extra_metadata,
        },
    )
