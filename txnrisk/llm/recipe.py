"""Production settings for the corpus operators, shared by the predefined queries and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.language import LanguageFilters, fit_language_filters
from txnrisk.llm.mixing import Mix, cyclic_weights
from txnrisk.llm.packing import SequenceLimits, tokenize_and_split, pack_pieces

LINE_WINDOW = 3
MIN_COSINE = 0.9
SUBSTRING_WORDS = 35
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
# Toxic-term counts at which a toxic example escalates from mild to moderate, then to severe.
SEVERITY_STEPS = (4, 10)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1
# Without a prompt every token counts toward the loss, so a lower loss-token limit would only add padding.
SEQUENCE_LIMITS = SequenceLimits(tokens=2048, segments=64, loss_tokens=2048)
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES`` unless the session already sets a limit. This does not affect results.

    The JVM and the Python worker each hold several copies of a batch, and full texts reach Spark's default limit.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language identification training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_language_filters(docs: DataFrame) -> LanguageFilters:
    return fit_language_filters(docs.filter(~held_out()))


def plan_source_mix(docs: DataFrame) -> Mix:
    return Mix.plan(docs, cyclic_weights(SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum in place of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_split(docs, tokenizer_file, END_ID, SEQUENCE_LIMITS)
    sequences = pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LIMITS
    )
    segments = sequences.select("sequence_id", F.inline("segments"))
    return segments.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
