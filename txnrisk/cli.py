"""Run one job on a warehouse.

Unless stated otherwise, inputs are Parquet files or folders, or warehouse tables such as gold.inferences. Streaming
jobs read their input incrementally, in micro-batches of about --batch-mb.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame

from txnrisk.functions.clock import DAY
from txnrisk.functions.embedding import hashed_term_counts
from txnrisk.operators.documents import CHUNK_WORDS
from txnrisk.operators.metrics import score_levels
from txnrisk.operators.model import BoostingParams
from txnrisk.operators.review import ALERT_THRESHOLD, join_scores_with_labels
from txnrisk.operators.rings import MAX_HOPS
from txnrisk.operators.search import HITS, with_chunk_text
from txnrisk.plans import (
    cases,
    catalog,
    end_to_end,
    features,
    indexing,
    landing,
    rings,
    scoring,
    training,
)
from txnrisk.plans.transactions import exclude_feed_rows
from txnrisk.session import (
    EMBEDDER_CONFIG_KEY,
    GENERATOR_CONFIG_KEY,
    build_session,
    load_configured_model,
)
from txnrisk.sources import files
from txnrisk.sources.documents import read_documents
from txnrisk.sources.tables import Table
from txnrisk.sources.warehouse import Warehouse
from txnrisk.streaming import alerts, feed, review, transactions
from txnrisk.streaming import scoring as live_scoring

BATCH_MB = 65_536
MAX_DISPLAY_ROWS = 200


class Commands:
    """Each public method is a command. Its parameters become arguments, or options if they have a default."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._embedder = (
            load_configured_model(warehouse.spark, EMBEDDER_CONFIG_KEY)
            or hashed_term_counts
        )
        self._generator = load_configured_model(warehouse.spark, GENERATOR_CONFIG_KEY)

    def load(self, csv_path: str, anchor: str = "", rename: str = "") -> None:
        """Overwrite the landing table with CSV exports, each parsed by its header; rename as in Old=new,Other=other.

        Timestamps are shifted so the latest row falls at the anchor time (ISO 8601; default: now).
        """
        anchor_time = datetime.fromisoformat(anchor) if anchor else None
        column_mapping = dict(pair.split("=") for pair in rename.split(",") if pair)
        print(
            *landing.load_exports_by_header(
                self._warehouse, csv_path, column_mapping, anchor_time
            ).preview,
            sep="\n",
        )

    def watch_exports(self, csv_folder: str, batch_mb: int = BATCH_MB) -> None:
        """Append new CSV exports from a folder to the landing table."""
        transactions.ingest_export_files(
            self._warehouse, csv_folder, **_batch_limit_options(batch_mb)
        )

    def refresh(self, batch_mb: int = BATCH_MB) -> None:
        """Stream new landing rows into bronze and silver, and update card statistics and enriched rows."""
        table = self._warehouse.landing
        landing_stream = self._stream(table.path, batch_mb) if table.exists() else None
        transactions.refresh_transaction_tables(self._warehouse, landing_stream)

    def publish(self, source: str, destination: str) -> None:
        """Write transactions as JSON messages in time order, to the next run=N folder of the destination."""
        landing.publish_messages(
            self._read(source),
            files.next_run_folder(self._warehouse.spark, destination),
        )

    def publish_tables(
        self, deliveries: str, partition_by: str = "delivery_day"
    ) -> None:
        """Store the raw, clean, graph and feature tables in the session's catalog, as namespace.table."""
        catalog.publish_named_tables(
            self._read(deliveries), f"{self._warehouse.root}/published", partition_by
        )

    def rings(self, max_hops: int = MAX_HOPS) -> None:
        """Rebuild the card graph from the silver table, and report the largest rings."""
        silver = self._warehouse.silver
        rings.build_card_graph(
            silver.read(), self._warehouse.card_graph, max_hops, silver.version()
        )

    def update_components(self, clean_rows: str) -> None:
        """Merge edges from new clean transactions into the stored connected components."""
        rings.update_components(self._warehouse, self._read(clean_rows))

    def features(self) -> None:
        """Upsert current features into the feature table, and overwrite the label table."""
        features.update_features(self._warehouse)

    def train(
        self, rounds: int = BoostingParams.rounds, stop_early: bool = False
    ) -> None:
        """Build the feature tables, train and evaluate a model, and save it as the next version."""
        features.update_feature_inputs(self._warehouse)
        train_fn = (
            training.train_with_early_stopping
            if stop_early
            else training.train_fraud_model
        )
        train_fn(self._warehouse, BoostingParams(rounds))

    def retrain(self, rounds: int = BoostingParams.rounds) -> None:
        """Train on labels corrected by analyst decisions, and compare with the source labels."""
        decisions = self._warehouse.current_decisions.read()
        training.retrain_with_feedback(
            self._warehouse, decisions, BoostingParams(rounds)
        )

    def validate(self, cutoff_day: int, rounds: int = BoostingParams.rounds) -> None:
        """Run out-of-time validation to avoid leakage: train on data before the cutoff day and score the rest."""
        training.validate_out_of_time(
            self._warehouse, cutoff_day * DAY, BoostingParams(rounds)
        )

    def calibrate(self, score_log: str) -> None:
        """Compute and store the calibration of each model version in a score log, using the corrected labels."""
        labels = features.correct_labels(
            self._warehouse, self._warehouse.current_decisions.read()
        )
        labelled_scores = join_scores_with_labels(self._read(score_log), labels)
        training.calibrate_scores(
            self._warehouse, score_levels(labelled_scores, ["model_version"])
        )

    def score(self, version: int, ids: str) -> None:
        """Score a table of transaction ids with a saved model."""
        scoring.score_requests(self._warehouse, version, self._read(ids))

    def score_feed(self, version: int, batch_mb: int = BATCH_MB) -> None:
        """Refresh the features, and score the feed's new transactions into gold.feed_scores."""
        live_scoring.score_feed(
            self._warehouse, version, **_batch_limit_options(batch_mb)
        )

    def drift(self, cutoff_day: int) -> None:
        """Store and show weekly feature drift, using data before the cutoff day as the baseline."""
        features.update_feature_inputs(self._warehouse)
        features.measure_drift(self._warehouse, cutoff_day * DAY).orderBy(
            "week_no", "feature_name"
        ).show(MAX_DISPLAY_ROWS)

    def index_policies(self, text_folder: str) -> None:
        """Index a folder of Markdown or text files as the policies that investigations cite."""
        indexing.build_policy_index(self._warehouse, text_folder, self._embedder)

    def sync_notes(self, revisions: str) -> None:
        """Sync the note index with a change log of case notes."""
        indexing.sync_note_index(self._warehouse, self._read(revisions), self._embedder)

    def chunk_notes(self, revisions: str, max_words: int = CHUNK_WORDS) -> None:
        """Split the active case notes into chunks and overwrite the chunk table."""
        indexing.chunk_case_notes(self._warehouse, self._read(revisions), max_words)

    def sync_documents(self, text_folder: str, revisions: str) -> None:
        """Sync the combined document index with a folder of policies and a change log of case notes."""
        policies = read_documents(self._warehouse.spark, text_folder)
        indexing.sync_document_index(
            self._warehouse, policies, self._read(revisions), self._embedder
        )

    def search(
        self, text: str, index: str = "docs.document_index", hits: int = HITS
    ) -> None:
        """Show the closest documents in docs.document_index, docs.note_index or docs.policy_index."""
        index_table = self._warehouse.tables[index]
        results = with_chunk_text(
            indexing.search_index(index_table, text, hits, self._embedder),
            index_table.read(),
        )
        results.orderBy("hit_rank").select(
            "hit_rank", "doc_name", "similarity", "chunk_text"
        ).show(hits, truncate=100)

    def rules(self) -> None:
        """Run the fraud pattern rules and store each transaction's risk factors."""
        cases.update_risk_factors(self._warehouse)

    def queue(self, limit: int = 50) -> None:
        """Show the review queue: the top-ranked transactions exceeding twice their card's mean amount."""
        cases.current_queue(self._warehouse, limit).show(limit)

    def investigate(self, what: str) -> None:
        """Open or refresh cases, given "queue", one transaction id, or a table of ids. Other cases are unchanged."""
        ids = (
            None
            if what == "queue"
            else int(what) if what.isdigit() else self._read(what)
        )
        request_no = self._warehouse.cases.version() + 1
        stored_cases = cases.investigate_transactions(
            self._warehouse, ids, self._generator, self._embedder, request_no
        )
        for case in stored_cases.filter(stored_cases.last_request == request_no).take(
            MAX_DISPLAY_ROWS
        ):
            print(f"Transaction {case.transaction_id}\n{case.case_summary}\n")

    def revisit(self) -> None:
        """Reinvestigate the undecided cases, and show those whose recommended action has changed."""
        decisions_table = self._warehouse.current_decisions
        decisions = decisions_table.read() if decisions_table.exists() else None
        refreshed_cases = cases.revisit_open_cases(
            self._warehouse, decisions, self._generator, self._embedder
        )
        refreshed_cases.filter("action_changed").select(
            "transaction_id", "first_action", "recommended_action"
        ).show(MAX_DISPLAY_ROWS)

    def evaluate(self, labelled_cases: str, csv_output: str) -> None:
        """Investigate hand-labelled cases, report the agreement rate, and write to the next run=N output folder."""
        labelled = self._read(labelled_cases)
        folder = files.next_run_folder(self._warehouse.spark, csv_output)
        cases.evaluate_investigations(
            self._warehouse, labelled, folder, self._generator, self._embedder
        )

    def run_all(
        self,
        deliveries: str,
        text_folder: str,
        rounds: int = BoostingParams.rounds,
        start_at: str = "bronze",
    ) -> None:
        """Run every batch stage from raw deliveries to cases, or resume from a given stage."""
        settings = end_to_end.RunSettings(
            BoostingParams(rounds), embedder=self._embedder, generator=self._generator
        )
        end_to_end.run_pipeline(
            self._warehouse, self._read(deliveries), text_folder, settings, start_at
        )

    def ingest_feed(self, messages: str, batch_mb: int = BATCH_MB) -> None:
        """Parse a stream of JSON messages into the bronze and silver tables."""
        feed.ingest_message_feed(self._warehouse, self._stream(messages, batch_mb))

    def dedup_feed(self, messages: str, batch_mb: int = BATCH_MB) -> None:
        """Deduplicate a message stream with bounded state, and quarantine messages outside the allowed time range."""
        feed.deduplicate_timely_messages(
            self._warehouse, self._stream(messages, batch_mb)
        )

    def track_quality(self, deliveries: str, batch_mb: int = BATCH_MB) -> None:
        """Maintain daily data quality counts for a stream of deliveries."""
        transactions.track_quality(self._warehouse, self._stream(deliveries, batch_mb))

    def track_cards(self, messages: str, batch_mb: int = BATCH_MB) -> None:
        """Incrementally update card statistics from a stream of messages, starting from the bronze history."""
        feed.track_card_behavior(
            self._warehouse, self._stream(messages, batch_mb), self._history()
        )

    def burst_alerts(self, messages: str, batch_mb: int = BATCH_MB) -> None:
        """Raise card-testing alerts from a stream of messages."""
        alerts.raise_burst_alerts(self._warehouse, self._stream(messages, batch_mb))

    def card_history(self) -> None:
        """Store per-card statistics and email domains from silver, excluding feed rows, for takeover alerts."""
        alerts.store_card_history(
            self._warehouse, exclude_feed_rows(self._warehouse.silver.read())
        )

    def takeover_alerts(self, messages: str, batch_mb: int = BATCH_MB) -> None:
        """Raise account takeover alerts by checking a stream of messages against the stored card history."""
        alerts.raise_takeover_alerts(
            self._warehouse, self._stream(messages, batch_mb), self._history()
        )

    def serve(self, version: int, requests: str, batch_mb: int = BATCH_MB) -> None:
        """Score a stream of requests into the inference table."""
        live_scoring.serve_requests(
            self._warehouse, self._stream(requests, batch_mb), version
        )

    def open_cases(
        self,
        score_log: str,
        threshold: float = ALERT_THRESHOLD,
        batch_mb: int = BATCH_MB,
    ) -> None:
        """Investigate each transaction that a stream of scores, such as gold.inferences, puts above a threshold."""
        scores = self._stream(score_log, batch_mb)
        log_name = quote(score_log.rstrip("/"), safe="").replace("%", "_")
        models = self._generator, self._embedder
        live_scoring.investigate_new_flags(
            self._warehouse, scores, threshold, *models, log_name
        )

    def feed_to_cases(
        self,
        version: int,
        messages: str,
        threshold: float = ALERT_THRESHOLD,
        batch_mb: int = BATCH_MB,
    ) -> None:
        """Ingest a stream of messages, score its new transactions, and open cases from those scores."""
        stream = self._stream(messages, batch_mb)
        live_scoring.feed_to_cases(
            self._warehouse, stream, version, threshold, self._generator, self._embedder
        )

    def record_decisions(self, submissions: str, batch_mb: int = BATCH_MB) -> None:
        """Update the audit trail and the current decisions from a stream of analyst submissions."""
        review.record_decisions(self._warehouse, self._stream(submissions, batch_mb))

    def follow_notes(self, revisions: str, batch_mb: int = BATCH_MB) -> None:
        """Sync the live note index with a stream of revisions."""
        review.sync_case_note_index(
            self._warehouse, self._stream(revisions, batch_mb), self._embedder
        )

    def _read(self, source: str) -> DataFrame:
        table = self._warehouse.tables.get(source)
        return table.read() if table else self._warehouse.spark.read.parquet(source)

    def _stream(self, source: str, batch_mb: int) -> DataFrame:
        table = self._warehouse.tables.get(source) or Table(
            self._warehouse.spark, source
        )
        return table.read_stream(**_batch_limit_options(batch_mb))

    def _history(self) -> DataFrame:
        return exclude_feed_rows(self._warehouse.bronze.read())


def _batch_limit_options(batch_mb: int) -> dict[str, str]:
    return {"maxBytesPerTrigger": str(batch_mb * 2**20)}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="txnrisk", description=__doc__)
    parser.add_argument("warehouse", help="root folder of the stored tables")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, method in vars(Commands).items():
        if name.startswith("_"):
            continue
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=method.__doc__, description=method.__doc__
        )
        subparser.set_defaults(method=method)
        for parameter in list(inspect.signature(method).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=parameter.annotation)
            else:
                option = f"--{parameter.name.replace('_', '-')}"
                option_kwargs = (
                    {"action": "store_true"}
                    if parameter.annotation is bool
                    else {"type": parameter.annotation}
                )
                subparser.add_argument(
                    option, default=parameter.default, **option_kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("txnrisk").setLevel(logging.INFO)
    method = args.pop("method")
    root = args.pop("warehouse")
    method(Commands(Warehouse(build_session(), root)), **args)
