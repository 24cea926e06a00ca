"""Queries for reviewing and investigating flagged transactions, and evaluating results against manual labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.generation import Generator
from txnrisk.operators import evaluation, investigation, review
from txnrisk.operators.behavior import is_above_average, enrich_transactions
from txnrisk.operators.quality import clean_transactions
from txnrisk.operators.verdicts import build_case_verdicts
from txnrisk.plans import cases
from txnrisk.plans.indexing import build_policy_index
from txnrisk.queries.inputs import (
    RULE_COLUMNS,
    build_case_warehouse,
    read_dataset,
    load_current_decisions,
    read_deliveries,
    build_feature_warehouse,
    create_scratch_warehouse,
    materialize_clean_transactions,
    build_temp_index,
)
from txnrisk.session import (
    GENERATOR_CONFIG_KEY,
    run_concurrently,
    load_configured_model,
)
from txnrisk.sources.csv_files import write_report
from txnrisk.sources.scratch import materialize, create_scratch_folder
from txnrisk.sources.warehouse import Warehouse


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 transactions above twice their card's mean, ranked by amount-to-mean ratio."""
    return review.build_review_queue(
        build_feature_warehouse(spark, data_dir).features.read()
    )


def flag_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose latest logged score exceeds the alert threshold."""
    flagged_df = review.flag_by_score(read_dataset(spark, data_dir, "inference_log"))
    return flagged_df.select(
        "transaction_id", "model_version", "scored_at", "risk_score"
    )


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions flagged by amount or score that have no final analyst decision."""
    enriched_df = enrich_transactions(
        materialize_clean_transactions(spark, data_dir, "transaction_amt")
    )
    scores_df = review.get_current_scores(
        read_dataset(spark, data_dir, "inference_log")
    )
    return review.build_review_backlog(
        enriched_df, scores_df, load_current_decisions(spark, data_dir)
    )


def case_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and ring membership of each transaction opened by an analyst."""
    warehouse = build_feature_warehouse(spark, data_dir)
    opened_ids_df = (
        read_dataset(spark, data_dir, "analyst_decisions")
        .select("transaction_id")
        .distinct()
    )
    return investigation.case_context(
        opened_ids_df, warehouse.features.read(), warehouse.card_graph.read()
    )


def investigation_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search text, retrieved evidence and LLM prompt for each flagged transaction."""
    warehouse, index = run_concurrently(
        spark,
        lambda: build_feature_warehouse(spark, data_dir),
        lambda: build_temp_index(read_dataset(spark, data_dir, "policy_documents")),
    )
    flagged_df = investigation.case_context(
        _get_flagged_ids(warehouse),
        warehouse.features.read(),
        warehouse.card_graph.read(),
    )
    prompts_df = investigation.investigation_prompts(flagged_df, index)
    return prompts_df.select(
        "transaction_id", "search_text", "evidence_block", "prompt_text"
    )


def summarize_cases_with_model(
    spark: SparkSession, data_dir: str, model: Generator | None = None
) -> DataFrame:
    """Generate a summary of at most 400 tokens for each investigation prompt using the given language model.

    ``model`` defaults to the one configured in ``spark.txnrisk.generator``. If neither is set, the summary falls
    back to the rule-based verdict.
    """
    warehouse = build_case_warehouse(spark, data_dir)
    model = model or load_configured_model(spark, GENERATOR_CONFIG_KEY)
    cases_df = cases.investigate_transactions(
        warehouse, _get_flagged_ids(warehouse), model
    )
    return cases_df.select("transaction_id", "case_summary")


def investigate_flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full case with one recommended action for each transaction above twice its card's mean."""
    warehouse = build_case_warehouse(spark, data_dir)
    return cases.investigate_transactions(
        warehouse, _get_flagged_ids(warehouse)
    ).select(
        *(
            "transaction_id",
            "card1",
            "transaction_amt",
            "avg_amt",
            "component_id",
            "component_size",
        ),
        *(
            "evidence_docs",
            "risk_factors",
            "closest_pattern",
            "recommended_action",
            "case_summary",
        ),
    )


def investigate_on_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case table after three requests: the review queue, all analyst-opened IDs and the top queue entry."""
    warehouse = build_case_warehouse(spark, data_dir)
    queue_df = materialize(
        cases.current_queue(warehouse).select("transaction_id", "queue_position")
    )
    cases.investigate_transactions(warehouse, request_no=1)
    cases.investigate_transactions(
        warehouse, read_dataset(spark, data_dir, "analyst_decisions"), request_no=2
    )
    if top_row := queue_df.filter("queue_position = 1").first():
        cases.investigate_transactions(warehouse, top_row.transaction_id, request_no=3)
    cases_df = warehouse.cases.read().join(queue_df, "transaction_id", "left")
    return cases_df.select(
        *("transaction_id", "first_request", "last_request", "queue_position", "found"),
        *("evidence_docs", "risk_factors", "recommended_action", "case_summary"),
    )


def revisit_open_cases(
    spark: SparkSession, data_dir: str, cutoff_day: int = 120
) -> DataFrame:
    """Create cases from deliveries through ``cutoff_day``, then refresh the undecided ones using all deliveries."""
    warehouse = create_scratch_warehouse(spark)
    deliveries_df = read_deliveries(spark, data_dir)
    columns = ["transaction_id", "card1", *RULE_COLUMNS]
    build_policy_index(warehouse, read_dataset(spark, data_dir, "policy_documents"))

    initial_batch_df = deliveries_df.filter(F.col("delivery_day") <= cutoff_day)
    warehouse.silver.overwrite(clean_transactions(initial_batch_df).select(columns))
    risk_factors_df = cases.update_risk_factors(warehouse)
    cases.investigate_transactions(
        warehouse, build_case_verdicts(warehouse.enriched.read(), risk_factors_df)
    )

    warehouse.silver.overwrite(clean_transactions(deliveries_df).select(columns))
    return cases.revisit_open_cases(
        warehouse, load_current_decisions(spark, data_dir)
    ).select(
        *("transaction_id", "is_closed", "first_action", "avg_amt", "component_size"),
        *(
            "evidence_docs",
            "risk_factors",
            "recommended_action",
            "action_changed",
            "case_summary",
        ),
    )


def evaluate_investigations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investigate each hand-labelled case and compare its recommended action with the expected verdict."""
    warehouse = build_case_warehouse(spark, data_dir)
    cases.evaluate_investigations(
        warehouse,
        read_dataset(spark, data_dir, "eval_cases"),
        f"{create_scratch_folder(spark)}/results",
    )
    return warehouse.evaluation.read()


def verdict_matches(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Check each hand-labelled case's latest logged summary for the expected verdict and save the results as CSV."""
    results_df = materialize(_match_logged_verdicts(spark, data_dir))
    write_report(results_df, output_path or f"{create_scratch_folder(spark)}/results")
    return results_df


def agreement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agreement rate between logged summaries and hand-labelled verdicts."""
    return evaluation.agreement_rate(_match_logged_verdicts(spark, data_dir))


def _get_flagged_ids(warehouse: Warehouse) -> DataFrame:
    return warehouse.features.read().filter(is_above_average()).select("transaction_id")


def _match_logged_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.evaluate_verdicts(
        read_dataset(spark, data_dir, "eval_cases"),
        read_dataset(spark, data_dir, "summary_log"),
    )
