"""Tests for each stage of the corpus pipeline. All documents are synthetic."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.support import make_documents, random_text, with_conflicting_columns
from tests.support import collect_sorted_rows
from txnrisk.llm import recipe
from txnrisk.sources.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(15)
    license_text = "\n".join(random_text(rng, 8) for _ in range(3))
    long_text = random_text(rng, 30_000)
    duplicate_row = {
        "doc_id": 8,
        "text": random_text(rng, 60),
        "lang": None,
        "source": None,
        "n_chars": None,
    }
    unique_text = random_text(rng, 70)
    rows = [
        f"{random_text(rng, 60)}\n{license_text}",
        f"{license_text}\n{unique_text}",
        license_text,
        long_text,
        f"{long_text} abc",
        None,
        "",
    ]
    rows += [
        {"text": "ωψχ φυτ σρπ", "lang": None},
        duplicate_row,
        duplicate_row,
        {"doc_id": None, "text": random_text(rng, 60)},
    ]

    docs, stage_outputs = make_documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, with_conflicting_columns(docs), "unused"))
        stage_outputs.append(docs)
    lang_filtered_ids, line_deduped_ids, near_deduped_ids, mixed_ids, _ = (
        [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]
        for df in stage_outputs
    )

    assert [df.dtypes for df in stage_outputs[:-1]] == [
        make_documents(spark, []).dtypes
    ] * 4
    assert lang_filtered_ids == [0, 1, 2, 3, 4, 8, 8, None]
    assert line_deduped_ids == [0, 1, 3, 4, 8, 8, None]
    assert collect_sorted_rows(
        stage_outputs[1].filter("doc_id = 1"), "text", "n_chars"
    ) == [(unique_text, len(unique_text))]
    assert near_deduped_ids == [0, 1, 3, 8, None]
    assert (
        set(mixed_ids) == set(near_deduped_ids)
        and mixed_ids.count(8) == 2
        and max(Counter(mixed_ids).values()) == 2
    )
    assert Counter(
        doc_id for (doc_id,) in collect_sorted_rows(docs.filter("start = 0"), "doc_id")
    ) == Counter(mixed_ids)


def test_empty_input_produces_empty_manifest(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    manifest_df = corpus_pipeline.run(spark, str(tmp_path))
    assert manifest_df.isEmpty() and "sequence_id" in manifest_df.columns


def test_limits_arrow_batch_size_only_when_unset(spark, configure):
    configure(recipe.BATCH_BYTES_CONF, "1m")
    recipe.limit_arrow_batch_size(spark)
    assert spark.conf.get(recipe.BATCH_BYTES_CONF) == "1m"

    spark.conf.unset(recipe.BATCH_BYTES_CONF)
    recipe.limit_arrow_batch_size(spark)
    assert spark.conf.get(recipe.BATCH_BYTES_CONF) == str(recipe.BATCH_BYTES)
