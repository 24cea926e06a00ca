"""Language identification with one Bloom filter of character n-grams per language.

The filters are bit-sliced: they share their hash functions, and a cell holds one bit per language. ANDing an n-gram's
cells thus gives, in one step, the bitmask of all languages that contain it. A text is assigned the language with the
most hits, after correcting for each filter's false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.frames import in_sample, share, unique_column_name, with_text_columns
from txnrisk.llm.words import lengths_to_offsets, iter_text_slices, segment_sums
from txnrisk.operators.sizing import get_shuffle_partitions, repartition_small_input
from txnrisk.sources.scratch import materialize

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double"
MAX_NGRAM_ORDER = 5
MAX_LANGUAGES = 512
COUNT_BATCH_BYTES = 2**21

# An n-gram's two cell indices are the bit ranges of its 64-bit hash that end at these positions.
CELL_TOP_BITS = (64, 40)
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class LanguageFilters:
    """Fitted Bloom filters. Bit ``i % 8`` of ``cells[i // 8]`` belongs to ``languages[i]``."""

    languages: tuple[str, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the ``lang_pred`` and ``score`` columns, computed only from each row's full text.

        The score, from 0 to 1, estimates the fraction of the text's n-grams that are true hits in the language's
        filter. Ties go to the language that sorts first. Null texts and texts without letters get ``und`` and 0, as do
        all texts if no language was fitted. Duplicate rows get identical results, and empty input gives empty output.
        """
        shared_model = share(docs.sparkSession, self)
        return with_text_columns(
            repartition_small_input(docs),
            text_col,
            lambda texts: shared_model.value.predict(texts),
            PREDICTION_SCHEMA,
        )

    def keep_recognized(
        self, docs: DataFrame, min_score: float = 0.3, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows, unchanged, whose text scores at least ``min_score`` in any fitted language.

        This drops unknown scripts, gibberish and texts without letters. If no language was fitted, all rows are kept.
        """
        if not self.languages:
            return docs
        shared_model = share(docs.sparkSession, self)
        score_col = unique_column_name(docs, "score")

        def score_texts(texts: pa.Array) -> pa.StructArray:
            return pa.StructArray.from_arrays(
                [shared_model.value.predict(texts).field("score")], [score_col]
            )

        scored = with_text_columns(
            repartition_small_input(docs), text_col, score_texts, f"{score_col} double"
        )
        return scored.filter(F.col(score_col) >= min_score).drop(score_col)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for a batch of non-null texts."""
        codes, offsets = _letter_code_points(texts)
        cell_bits = self.cells.shape[1].bit_length() - 1
        ngram_counts = np.zeros(len(codes), np.uint8)
        hits = np.zeros((len(self.languages), len(codes)), np.uint8)
        for hashes, is_valid in _hash_ngrams(codes, offsets):
            ngram_counts += is_valid
            cell_indices = [
                (hashes.view(np.int64) >> top_bit - cell_bits) & (2**cell_bits - 1)
                for top_bit in CELL_TOP_BITS
            ]
            masks = (
                np.bitwise_and.reduce(
                    [self.cells.take(indices, axis=1) for indices in cell_indices]
                )
                * is_valid
            )
            for lang_index, language_hits in enumerate(hits):
                language_hits += (masks[lang_index // 8] >> lang_index % 8) & 1

        totals = segment_sums(ngram_counts, offsets)
        hit_rates = np.add.reduceat(
            hits, offsets[:-1], axis=1, dtype=np.int64
        ) / np.maximum(totals, 1)
        false_positive_rates = np.minimum(self.false_positive_rates, 0.999)[:, None]
        scores = (hit_rates - false_positive_rates) / (1 - false_positive_rates)
        # Append a fallback row for UNDETERMINED, selected only when there are no n-grams or no languages.
        scores = np.vstack(
            [
                np.where(totals > 0, scores, -np.inf),
                np.full(len(texts), np.finfo(float).min),
            ]
        )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(
            scores.argmax(axis=0)
        )
        return pa.StructArray.from_arrays(
            [predictions, scores.max(axis=0).clip(0, 1)], ["lang_pred", "score"]
        )


def fit_language_filters(
    labelled: DataFrame,
    docs_per_language: int = 5000,
    min_frequency: float = 1e-6,
    min_share: float = 0.25,
    cell_bits: int = 21,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageFilters:
    """Fit the filters on a deterministic sample of up to about ``docs_per_language`` distinct texts per language.

    An n-gram of one to five characters is added to a language's filter if its relative frequency there is at least
    ``min_frequency``, and at least ``min_share`` times its highest frequency in any language. This excludes n-grams
    from foreign-language quotations. Rows with a null text or language are ignored, and duplicate texts count once.
    The filters use ``2 ** cell_bits`` bits per language, for at most ``MAX_LANGUAGES`` languages.
    """
    if not 6 <= cell_bits <= 24:
        raise ValueError("cell_bits must be from 6 to 24.")
    examples = labelled.select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    ).dropna(subset="lang")
    doc_counts = dict(
        examples.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"Column {lang_col} has more than {MAX_LANGUAGES} languages.")

    filters = np.zeros((len(doc_counts), 2**cell_bits // 64), "<i8")
    if doc_counts:
        language = (F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1).cast(
            "int"
        )
        sample = examples.filter(
            in_sample(
                docs_per_language,
                F.get(F.lit(list(doc_counts.values())), language),
                "text",
            )
        )
        sample = sample.select(language.alias("language"), "text").distinct()
        ngrams = _select_frequent_ngrams(
            sample.repartition(get_shuffle_partitions(sample)), min_frequency, min_share
        )
        lang_indices, word_indices, bits = (
            column.to_numpy()
            for column in _build_filter_bitmaps(ngrams, cell_bits).toArrow()
        )
        filters[lang_indices, word_indices] = bits

    cells = np.zeros((-(-len(doc_counts) // 8), 2**cell_bits), np.uint8)
    for lang_index, bitmap in enumerate(filters):
        cells[lang_index // 8] |= (
            np.unpackbits(bitmap.view(np.uint8), bitorder="little") << lang_index % 8
        )
    fill_ratios = np.bitwise_count(filters.view(np.uint64)).sum(axis=1) / 2**cell_bits
    return LanguageFilters(tuple(doc_counts), cells, fill_ratios ** len(CELL_TOP_BITS))


def _letter_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lowercased letters, with a single 0 around each word, and the text offsets."""
    codes = np.frombuffer(
        "".join(f" {text} " for text in texts.to_pylist()).encode("utf-32-le"), "<u4"
    )
    distinct_codes = np.flatnonzero(np.bincount(codes, minlength=1))
    lowercase_map = np.zeros(codes.max(initial=0) + 1, np.uint32)
    lowercase_map[distinct_codes] = [
        ord(char.lower()[0]) if char.isalpha() else 0
        for char in map(chr, distinct_codes.tolist())
    ]
    codes = lowercase_map.take(codes)
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 2)
    keep_mask = (codes | np.roll(codes, 1)) != 0
    keep_mask[offsets[:-1]] = True
    return codes[keep_mask].astype(np.uint64), lengths_to_offsets(keep_mask)[offsets]


def _hash_ngrams(
    codes: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the hash at every position and a validity mask.

    An n-gram is valid if it contains a letter and does not cross a text boundary.
    """
    hashes = np.ones(len(codes), np.uint64)
    in_bounds = np.ones(len(codes), bool)
    for order in range(1, MAX_NGRAM_ORDER + 1):
        hashes = (hashes ^ (hashes >> 32) ^ np.roll(codes, 1 - order)) * HASH_MULTIPLIER
        yield hashes, in_bounds.copy() if order > 1 else codes != 0
        in_bounds[np.maximum(offsets[1:] - order, offsets[:-1])] = False


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["language"]):
            for _, texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["language"], language)),
                COUNT_BATCH_BYTES,
            ):
                for hashes, is_valid in _hash_ngrams(*_letter_code_points(texts)):
                    ngrams, counts = np.unique(
                        hashes[is_valid].view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )


def _select_frequent_ngrams(
    sample: DataFrame, min_frequency: float, min_share: float
) -> DataFrame:
    counts = sample.mapInArrow(_count_ngrams, "language int, gram long, n long")
    counts = materialize(counts.groupBy("language", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    frequencies = counts.join(F.broadcast(totals), "language").withColumn(
        "frequency", F.expr("n / total")
    )
    threshold = F.greatest(
        F.lit(min_frequency),
        min_share * F.max("frequency").over(Window.partitionBy("gram")),
    )
    return (
        frequencies.withColumn("floor", threshold)
        .filter("frequency >= floor")
        .select("language", "gram")
    )


def _build_filter_bitmaps(ngrams: DataFrame, cell_bits: int) -> DataFrame:
    """Return the non-zero 64-bit words of all filters as (language, word index, bits) rows."""

    def get_cell_index(top_bit: int) -> Column:
        return F.shiftright("gram", top_bit - cell_bits).bitwiseAND(2**cell_bits - 1)

    cells = ngrams.select(
        "language",
        F.explode(F.array(*map(get_cell_index, CELL_TOP_BITS))).alias("cell"),
    )
    return cells.groupBy("language", F.expr("cell DIV 64")).agg(
        F.expr("bit_or(shiftleft(1L, int(cell % 64)))")
    )
