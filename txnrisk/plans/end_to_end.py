"""End-to-end batch pipeline, from raw deliveries to investigated cases."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from txnrisk.functions.embedding import Embedder, hashed_term_counts
from txnrisk.functions.generation import Generator
from txnrisk.operators.model import BoostingParams
from txnrisk.operators.review import ALERT_THRESHOLD, is_high_risk
from txnrisk.plans.cases import investigate_transactions, update_risk_factors
from txnrisk.plans.features import build_feature_tables
from txnrisk.plans.indexing import build_policy_index
from txnrisk.plans.rings import update_card_graph
from txnrisk.plans.scoring import score_feature_table
from txnrisk.plans.training import train_on_stored_features
from txnrisk.plans.transactions import rebuild_silver, update_enriched
from txnrisk.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = (
    "bronze",
    "silver",
    "enriched",
    "rings",
    "features",
    "model",
    "scores",
    "rules",
    "policies",
    "cases",
)


@dataclass(frozen=True)
class RunSettings:
    boosting: BoostingParams = BoostingParams()
    threshold: float = ALERT_THRESHOLD
    embedder: Embedder = hashed_term_counts
    generator: Generator | None = None


def run_pipeline(
    warehouse: Warehouse,
    deliveries: DataFrame,
    policies: DataFrame | str,
    settings: RunSettings = RunSettings(),
    start_at: str = STAGES[0],
) -> None:
    """Run ``STAGES`` in order, beginning with ``start_at``.

    Stages share data only through stored tables, so an interrupted run can resume from any stage.
    """
    if start_at not in STAGES:
        raise ValueError(
            f"Unknown stage {start_at!r}; the stages are {', '.join(STAGES)}."
        )

    def open_cases() -> None:
        flagged_ids = (
            warehouse.scores.read()
            .filter(is_high_risk(settings.threshold))
            .select("transaction_id")
        )
        investigate_transactions(
            warehouse, flagged_ids, settings.generator, settings.embedder
        )

    actions = {
        "bronze": lambda: warehouse.bronze.overwrite(deliveries),
        "silver": lambda: rebuild_silver(warehouse, warehouse.bronze.read()),
        "enriched": lambda: update_enriched(warehouse),
        "rings": lambda: update_card_graph(warehouse),
        "features": lambda: build_feature_tables(warehouse),
        "model": lambda: train_on_stored_features(warehouse, settings.boosting),
        "scores": lambda: score_feature_table(
            warehouse, max(warehouse.models.versions(), default=1)
        ),
        "rules": lambda: update_risk_factors(warehouse),
        "policies": lambda: build_policy_index(warehouse, policies, settings.embedder),
        "cases": open_cases,
    }
    warehouse.create_namespaces()
    for stage in STAGES[STAGES.index(start_at) :]:
        log.info("Starting stage %s", stage)
        actions[stage]()
