"""Jobs that load CSV exports into the landing table and publish stored transactions as messages."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.functions.clock import event_time
from txnrisk.operators.ordering import add_row_numbers
from txnrisk.operators.quality import ARRIVAL_COLUMNS
from txnrisk.sources import files
from txnrisk.sources.csv_files import read_csv, read_exports, read_exports_by_header
from txnrisk.sources.messages import encode_message
from txnrisk.sources.schemas import TRANSACTION
from txnrisk.sources.scratch import temp_table_scope
from txnrisk.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10


@dataclass(frozen=True)
class LandingReport:
    row_count: int
    column_count: int
    schema: StructType
    preview: list[Row]


def anchor_event_time(transactions: DataFrame, anchor: datetime) -> DataFrame:
    """Add ``event_time`` by shifting ``transaction_dt`` so the latest row falls on ``anchor``, preserving time gaps."""
    max_dt = transactions.agg(F.max("transaction_dt")).first()[0] or 0
    offset_seconds = F.try_subtract("transaction_dt", F.lit(max_dt))
    return transactions.withColumn(
        "event_time", event_time(offset_seconds, int(anchor.timestamp()))
    )


def load_landing_table(
    warehouse: Warehouse,
    csv_path: str,
    anchor: datetime | None = None,
    schema: StructType | None = TRANSACTION,
) -> LandingReport:
    """Overwrite the landing table with the exports under ``csv_path``. ``anchor`` defaults to the current time.

    Columns are matched by position. If ``schema`` is None, names come from the header and types are inferred, which
    costs an extra pass. Raises ``ValueError`` if a stream already uses the table.
    """
    spark = warehouse.spark
    raw_df = (
        read_csv(spark, csv_path)
        if schema is None
        else read_exports(spark, csv_path, schema).drop("file_name")
    )
    return _write_landing_table(warehouse, raw_df, anchor)


@temp_table_scope()
def load_exports_by_header(
    warehouse: Warehouse,
    csv_path: str,
    renames: Mapping[str, str] | None = None,
    anchor: datetime | None = None,
) -> LandingReport:
    """Like ``load_landing_table``, but match columns by header to support exports with different schemas.

    Nothing is written if a file is missing a required column. ``renames`` maps header names to landing table column
    names. Undeclared columns are preserved.
    """
    return _write_landing_table(
        warehouse,
        read_exports_by_header(warehouse.spark, csv_path, renames or {}),
        anchor,
    )


def _write_landing_table(
    warehouse: Warehouse, raw_df: DataFrame, anchor: datetime | None
) -> LandingReport:
    if any(
        files.exists(warehouse.spark, warehouse.checkpoint(job))
        for job in ("refresh", "export_files")
    ):
        raise ValueError(
            "A stream uses the landing table, so a reload would double its rows. Use ingest_export_files."
        )
    warehouse.create_namespaces()
    landing_df = warehouse.landing.overwrite(
        anchor_event_time(raw_df, anchor or datetime.now(UTC))
    )
    report = LandingReport(
        landing_df.count(),
        len(landing_df.columns),
        landing_df.schema,
        landing_df.take(PREVIEW_ROWS),
    )
    log.info(
        "Landed %d rows of %d columns: %s",
        report.row_count,
        report.column_count,
        report.schema.simpleString(),
    )
    return report


@temp_table_scope()
def publish_messages(source: DataFrame, destination: str) -> int:
    """Write each row of ``source`` to a new directory as a JSON message and return the message count.

    The output is Parquet with two columns: ``send_order``, a 1-based sequence number in time order, and the binary
    ``value`` that a Kafka sink expects.
    """
    files.require_path_absent(source.sparkSession, destination)
    sort_columns = [
        "transaction_dt",
        *[name for name in ARRIVAL_COLUMNS if name in source.columns],
    ]
    numbered_df = add_row_numbers(source, sort_columns, "send_order")
    numbered_df.select(
        "send_order", encode_message(source.schema).alias("value")
    ).write.parquet(destination)
    n_messages = source.sparkSession.read.parquet(destination).count()
    log.info("Published %d messages to %s", n_messages, destination)
    return n_messages
