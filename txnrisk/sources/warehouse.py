"""Warehouse layout: all tables shared between jobs, under one root folder."""

from pyspark.sql import SparkSession

from txnrisk.sources import files
from txnrisk.sources.models import ModelStore
from txnrisk.sources.tables import KeyedTable, Table

NAMESPACES = ("bronze", "silver", "gold", "features", "docs")


class VectorIndex(KeyedTable):
    """Chunk embeddings. An index with centroids also stores each chunk's ``cell`` for approximate search."""

    def __init__(self, spark: SparkSession, path: str, centroids: Table | None):
        super().__init__(spark, path, ["chunk_id"])
        self.centres = centroids


class Warehouse:
    """Catalog of warehouse tables. The table ``namespace.name`` is stored at ``root/namespace/name``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables: dict[str, Table | KeyedTable] = {}

        self.landing = self._table("bronze.landing")
        self.bronze = self._table("bronze.transactions")
        self.untimely_messages = self._table("bronze.untimely_messages")
        self.decision_audit = self._table("bronze.decision_audit")

        self.silver = self._table("silver.transactions")
        self.timely_messages = self._table("silver.timely_messages")
        self.small_payments = self._table("silver.small_payments")
        self.quality_by_batch = self._table("silver.quality_by_batch")
        self.quality_by_day = self._keyed_table(
            "silver.quality_by_day", "delivery_day", "rule_name"
        )

        self.card_behavior = self._keyed_table("gold.card_behavior", "card1")
        self.card_norms = self._table("gold.card_norms")
        self.card_domains = self._table("gold.card_domains")
        self.live_card_moments = self._keyed_table("gold.live_card_moments", "card1")
        self.enriched = self._keyed_table("gold.enriched", "transaction_id")
        self.card_graph = self._table("gold.card_graph")
        self.components = self._keyed_table("gold.components", "vertex_id")
        self.scores = self._table("gold.scores")
        self.new_scores = self._table("gold.new_scores")
        self.request_scores = self._table("gold.request_scores")
        self.inferences = self._table("gold.inferences")
        self.feed_scores = self._table("gold.feed_scores")
        self.training_scores = self._table("gold.training_scores")
        self.retraining_scores = self._table("gold.retraining_scores")
        self.out_of_time_scores = self._table("gold.out_of_time_scores")
        self.out_of_time_metrics = self._table("gold.out_of_time_metrics")
        self.calibration = self._table("gold.calibration")
        self.risk_factors = self._table("gold.risk_factors")
        self.cases = self._keyed_table("gold.cases", "transaction_id")
        self.evaluation = self._table("gold.evaluation")
        self.agreement = self._table("gold.agreement")
        self.current_decisions = self._keyed_table(
            "gold.current_decisions", "transaction_id"
        )
        self.burst_alerts = self._table("gold.burst_alerts")
        self.takeover_alerts = self._table("gold.takeover_alerts")

        self.features = self._keyed_table("features.transactions", "transaction_id")
        self.feature_drift = self._table("features.drift")
        self.labels = self._table("features.labels")
        self.corrected_labels = self._table("features.corrected_labels")

        self.policy_chunks = self._table("docs.policy_chunks")
        self.policy_index = self._index("docs.policy_index")
        self.note_chunks = self._table("docs.note_chunks")
        self.note_index = self._index(
            "docs.note_index", self._table("docs.note_centres")
        )
        self.document_index = self._index(
            "docs.document_index", self._table("docs.document_centres")
        )
        self.note_sync_actions = self._table("docs.note_sync_actions")
        self.note_heads = self._keyed_table("docs.note_heads", "doc_name")
        self.live_note_index = self._keyed_table("docs.live_note_index", "doc_name")

        self.models = ModelStore(spark, f"{self.root}/models/fraud")

    def create_namespaces(self) -> None:
        for namespace in NAMESPACES:
            files.make_folder(self.spark, f"{self.root}/{namespace}")

    def create_views(self) -> list[str]:
        """Register each existing table as a temp view named ``namespace_name`` and return the view names."""
        tables_by_view = {
            name.replace(".", "_"): table
            for name, table in self.tables.items()
            if table.exists()
        }
        for view, table in tables_by_view.items():
            table.read().createOrReplaceTempView(view)
        return list(tables_by_view)

    def checkpoint(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location, kept with the tables as neither is valid without the other."""
        return f"{self.root}/streams/{job_name}/checkpoint"

    def seen_by(self, job_name: str) -> Table:
        """Return the table of seen IDs that a streaming job without a bronze table uses for deduplication."""
        return Table(self.spark, f"{self.root}/streams/{job_name}/seen")

    def _table(self, name: str) -> Table:
        return self.tables.setdefault(name, Table(self.spark, self._path(name)))

    def _keyed_table(self, name: str, *keys: str) -> KeyedTable:
        return self.tables.setdefault(
            name, KeyedTable(self.spark, self._path(name), keys)
        )

    def _index(self, name: str, centroids: Table | None = None) -> VectorIndex:
        return self.tables.setdefault(
            name, VectorIndex(self.spark, self._path(name), centroids)
        )

    def _path(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"
