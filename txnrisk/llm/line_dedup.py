"""Deduplicate multi-line passages across the corpus, such as licences and email footers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.frames import digest, join_on_row_key, row_key, unique_column_name
from txnrisk.llm.words import WHITESPACE
from txnrisk.operators.sizing import repartition_small_input
from txnrisk.operators.skew import lookup
from txnrisk.sources.scratch import materialize


def remove_repeated_lines(
    docs: DataFrame,
    window_size: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every line covered by a window of ``window_size`` consecutive lines that duplicates an earlier window.

    Lines are split on ``\\n`` and trimmed for comparison. Windows overlap and skip blank lines, which are dropped only
    if they fall inside a removed window. Occurrences are ordered by id (nulls last), then by line number.

    Returns all rows and columns with the text deduplicated, and adds or replaces two columns: ``removed_lines``, the
    merged half-open ``(start, stop)`` ranges of zero-based line numbers, and ``n_lines_removed``. Texts that are null,
    empty or shorter than a window are unchanged, a text with all lines removed becomes empty, and there is no length
    limit. Rows with the same id and text are treated as one document and get the same result. Empty input gives empty
    output.
    """
    if window_size < 1:
        raise ValueError("A window needs at least one line.")
    key_col, spans_col, lines_col = (
        unique_column_name(docs, base_name) for base_name in ("key", "spans", "lines")
    )
    doc_key = row_key(id_col, text_col)
    lines = F.split(text_col, "\n")

    hashed = repartition_small_input(docs).select(
        doc_key.alias("document"), _hash_lines(lines).alias("lines")
    )
    windows = materialize(
        hashed.select(
            "document", F.inline(_sliding_windows(F.col("lines"), window_size))
        )
    )
    duplicates = _find_later_occurrences(windows).groupBy("document")
    # collect_set bounds a document's windows by its line count, however many duplicate rows it has.
    duplicates = duplicates.agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("windows")
    )
    removals = materialize(
        duplicates.select(
            F.col("document").alias(key_col),
            _merge_spans(F.col("windows")).alias(spans_col),
        )
    )

    joined = join_on_row_key(
        docs.withColumn(key_col, doc_key), removals, key_col, id_col
    ).withColumn(lines_col, lines)
    removed_spans = F.coalesce(spans_col, F.array())
    output_columns = {
        text_col: F.when(F.isnull(spans_col), F.col(text_col)).otherwise(
            _remove_line_spans(F.col(lines_col), F.col(spans_col))
        ),
        "removed_lines": removed_spans,
        "n_lines_removed": F.aggregate(
            removed_spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.stop - span.start,
        ),
    }
    return joined.withColumns(output_columns).drop(key_col, spans_col, lines_col)


def _hash_lines(lines: Column) -> Column:
    """Return the ``number`` and ``digest`` of each non-blank line."""
    trimmed = F.transform(lines, lambda line: F.btrim(line, F.lit(WHITESPACE)))

    def hash_line(line: Column, line_number: Column) -> Column:
        return F.when(
            line != "",
            F.struct(line_number.alias("number"), digest(line).alias("digest")),
        )

    return F.array_compact(F.transform(trimmed, hash_line))


def _sliding_windows(lines: Column, window_size: int) -> Column:
    def build_window(line: Column, index: Column) -> Column:
        return F.struct(
            digest(F.slice(lines, index + 1, window_size).digest).alias("digest"),
            line.number.alias("start"),
            (F.get(lines, index + window_size - 1).number + 1).alias("stop"),
        )

    return F.transform(
        F.slice(lines, 1, F.greatest(F.size(lines) - window_size + 1, F.lit(0))),
        build_window,
    )


def _find_later_occurrences(windows: DataFrame) -> DataFrame:
    position = F.struct("document", "start")
    digest_stats = windows.groupBy("digest").agg(
        F.min(position).alias("first"), F.count("*").alias("n_seen")
    )
    duplicate_digests = materialize(digest_stats.filter("n_seen > 1").drop("n_seen"))
    return lookup(windows, duplicate_digests, ["digest"], "inner").filter(
        position != F.col("first")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both the starts and the stops must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > F.get(spans, i - 1).stop)
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span.stop < F.get(spans, i + 1).start),
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("stop", last.stop)
    )


def _remove_line_spans(lines: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans.stop, 0)
    stops = F.array_append(spans.start, F.size(lines))
    retained_slices = F.zip_with(
        starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
    )
    return F.array_join(F.flatten(retained_slices), "\n")
