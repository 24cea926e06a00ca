"""Tests that run CLI commands in sequence, as a scheduler would. Policies and messages are synthetic."""

from datetime import datetime

import pytest

from tests.support import make_message, make_transactions, collect_sorted_rows
from txnrisk.cli import build_parser, main
from txnrisk.queries.inputs import read_dataset
from txnrisk.sources.csv_files import restore_exports


def test_pipeline_from_csv_exports_to_cases(
    spark, data_dir, warehouse, tmp_path, capsys
):
    exports_dir = tmp_path / "exports"
    policies_dir = tmp_path / "policies"
    restore_exports(read_dataset(spark, data_dir, "export_lines"), str(exports_dir))
    policies_dir.mkdir()
    (policies_dir / "large_amounts.md").write_text(
        "Call the holder when a transaction amount is far above the average."
    )

    for command in (
        ["load", str(exports_dir)],
        ["refresh"],
        ["rings", "--max-hops", "2"],
        ["train", "--rounds", "2"],
    ):
        main([warehouse.root, *command])
    main([warehouse.root, "queue"])
    assert "queue_position" in capsys.readouterr().out

    resume_args = [
        warehouse.root,
        "run-all",
        warehouse.landing.path,
        str(policies_dir),
        "--start-at",
    ]
    main([*resume_args, "scores"])
    cases = collect_sorted_rows(
        warehouse.cases.read(), "transaction_id", "evidence_docs"
    )
    flagged = collect_sorted_rows(
        warehouse.scores.read().filter("risk_score > 0.8"), "transaction_id"
    )
    assert cases and cases == [(txn_id, ["large_amounts"]) for (txn_id,) in flagged]

    main([*resume_args, "policies"])
    assert (
        collect_sorted_rows(warehouse.cases.read(), "transaction_id", "evidence_docs")
        == cases
    )
    assert warehouse.models.versions() == [1]

    with pytest.raises(ValueError, match="reload would double"):
        main([warehouse.root, "load", str(exports_dir)])


def test_purchase_after_a_burst_in_the_feed_gets_one_flagged_case(
    spark, warehouse, tmp_path, capsys
):
    def run_cli(*command):
        main([warehouse.root, *map(str, command)])

    def write_parquet(name, df):
        df.coalesce(1).write.parquet(str(tmp_path / name))
        return tmp_path / name

    (tmp_path / "policies").mkdir()
    (tmp_path / "policies" / "bursts.md").write_text(
        "A large amount after tiny ones is card testing."
    )
    card_amounts = [
        (card, amount) for card in range(1, 9) for amount in (1.0, 1.0, 1.0, 900.0)
    ]
    history = [
        {
            "card1": card,
            "transaction_amt": amount,
            "is_fraud": int(amount > 100),
            "transaction_dt": 10_000 * n,
        }
        for n, (card, amount) in enumerate(card_amounts)
    ]
    run_cli(
        "run-all",
        write_parquet("history", make_transactions(spark, history)),
        tmp_path / "policies",
        "--rounds",
        1,
    )
    initial_case_count = warehouse.cases.read().count()

    messages = [
        (
            n,
            datetime(2025, 8, 1),
            make_message(
                transaction_id=100 + n,
                card1=9,
                transaction_dt=n,
                transaction_amt=amount,
            ),
        )
        for n, amount in enumerate([1, 1, 1, 900])
    ]
    run_cli(
        "ingest-feed",
        write_parquet(
            "feed",
            spark.createDataFrame(
                messages, ["message_offset", "arrived_at", "payload"]
            ),
        ),
    )
    run_cli("score-feed", 1)
    run_cli("refresh", "--batch-mb", 1)
    requests_df = spark.sql(
        "SELECT explode(array(1, 2)) request_id, 103 transaction_id, now() requested_at"
    )
    run_cli("serve", 1, write_parquet("asked", requests_df))
    for score_log in ("gold.inferences", "gold.feed_scores"):
        run_cli("open-cases", score_log)
    new_cases_df = warehouse.cases.read().filter("transaction_id >= 100")
    assert collect_sorted_rows(
        new_cases_df, "transaction_id", "inference_id", "recommended_action"
    ) == [(103, 1, "flag")]

    run_cli("investigate", 101)
    assert "Transaction 101\nRisk factors: none" in capsys.readouterr().out
    assert warehouse.cases.read().count() == initial_case_count + 2
    run_cli("search", "tiny amount", "--index", "docs.policy_index")
    assert "bursts" in capsys.readouterr().out

    labelled_path = write_parquet(
        "labelled",
        spark.sql("SELECT 1 case_id, 103 transaction_id, 'flag' expected_verdict"),
    )
    for _ in range(2):
        run_cli("evaluate", labelled_path, tmp_path / "reports")
        run_cli("publish", "silver.transactions", tmp_path / "topic")
    assert collect_sorted_rows(warehouse.agreement.read()) == [(1, 1, 1.0)]
    assert (tmp_path / "reports" / "run=2").exists() and (
        tmp_path / "topic" / "run=2"
    ).exists()


def test_streaming_commands_accept_batch_size():
    single_input_commands = "watch-exports ingest-feed dedup-feed track-quality track-cards burst-alerts takeover-alerts open-cases"
    commands = [
        [name, "in"]
        for name in [*single_input_commands.split(), "record-decisions", "follow-notes"]
    ]
    for command in [
        *commands,
        ["refresh"],
        ["score-feed", "1"],
        ["serve", "1", "in"],
        ["feed-to-cases", "1", "in"],
    ]:
        assert (
            build_parser().parse_args(["root", *command, "--batch-mb", "5"]).batch_mb
            == 5
        )


def test_unknown_command_is_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["anywhere", "bogus"])
    assert "invalid choice" in capsys.readouterr().err
