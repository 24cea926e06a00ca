"""Score text toxicity as the expected severity grade from an ordinal regression on term counts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.frames import in_sample, with_text_columns
from txnrisk.llm.ordinal import SparseMatrix, exceedance_probabilities, fit_ordinal
from txnrisk.llm.words import Words, iter_text_slices
from txnrisk.operators.sizing import repartition_small_input
from txnrisk.sources.scratch import materialize

PREDICTION_SCHEMA = (
    "expected_severity double, grade long, toxic_probability double, toxic boolean"
)
SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
# Non-ASCII punctuation to trim from both ends of a word.
UNICODE_PUNCTUATION = "«»“”„‘’¿¡…–—"
COUNT_BATCH_BYTES = 2**22
# In large samples, weakly associated common words become significant. They add little signal and would make the features dense.
MIN_ODDS_RATIO = 2


@dataclass(frozen=True)
class SeverityModel:
    """A cumulative-link model. Features are ``log(1 + count)`` for each term, followed by ``log(1 + total words)``."""

    terms: tuple[str, ...]
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Score the full text of each row and add the prediction columns, replacing any with the same name.

        ``expected_severity`` is the mean grade and ``grade`` is the median (the lower one on a tie).
        ``toxic_probability`` is the probability of a grade above 0, and ``toxic`` is true when it exceeds 0.5. Null
        text is scored as empty, with no terms. Duplicate rows get identical results. Empty input gives empty output.
        """
        return with_text_columns(
            repartition_small_input(docs), text_col, self.predict, PREDICTION_SCHEMA
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Compute the ``score`` columns for a batch of non-null texts."""
        exceedance_probs = exceedance_probabilities(
            _features(_count_terms(texts, self.terms)).times(self.weights),
            self.thresholds,
        )
        grade_probs = -np.diff(exceedance_probs, prepend=1, append=0)
        median = self.grades[(exceedance_probs > 0.5).sum(axis=1)]
        columns = [
            (grade_probs * self.grades).sum(axis=1),
            median,
            grade_probs[:, self.grades > 0].sum(axis=1).clip(0, 1),
        ]
        return pa.StructArray.from_arrays(
            [*columns, median > 0],
            ["expected_severity", "grade", "toxic_probability", "toxic"],
        )


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "grade",
    escalate_at: Sequence[int] = (),
    max_examples: int = 50_000,
    max_terms: int = 4096,
    min_g_statistic: float = 15.0,
    penalty: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SeverityModel:
    """Fit a model on documents joined to ``labels`` by id. Grade 0 is non-toxic, and higher integers are more severe.

    Training uses a deterministic sample of at most about ``max_examples`` labels, which bounds the broadcast size. The
    vocabulary is the ``max_terms`` lowercased words most associated with toxic documents, each with a G-test statistic
    of at least ``min_g_statistic``. For binary labels, ``escalate_at`` lists term-count thresholds: a toxic example's
    grade increases by one for each threshold it reaches.

    Labels with a null id, a null grade or no matching document are ignored. A document with multiple labels takes the
    highest grade. With no training examples, the model always predicts grade 0.
    """
    valid_labels = labels.select(
        F.col(id_col).alias("id"), F.col(grade_col).cast("long").alias("grade")
    ).dropna()
    sample = valid_labels.filter(in_sample(max_examples, valid_labels.count(), "id"))
    sample = sample.groupBy("id").agg(F.max("grade").alias("grade"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    examples = (
        texts.join(F.broadcast(sample), "id")
        .groupBy("text")
        .agg(F.max("grade").alias("grade"))
    )
    examples = repartition_small_input(materialize(examples))

    terms = _select_informative_terms(examples, max_terms, min_g_statistic)
    counts, grades = _training_counts(examples, terms)
    n_occurrences = counts.times(np.arange(len(terms) + 1) < len(terms))
    grades = grades + (grades > 0) * np.searchsorted(
        sorted(escalate_at), n_occurrences, side="right"
    )
    grades, ranks = np.unique(grades, return_inverse=True)
    weights, thresholds = fit_ordinal(_features(counts), ranks, penalty)
    return SeverityModel(
        terms, weights, grades if len(grades) else np.zeros(1, np.int64), thresholds
    )


def _normalize_terms(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary, lowercased and trimmed of punctuation, and each word's index into it."""
    vocabulary, word_ids = words.encoded
    return pc.utf8_trim(pc.utf8_lower(vocabulary), UNICODE_PUNCTUATION), word_ids


def _count_terms(texts: pa.Array, terms: Sequence[str]) -> SparseMatrix:
    """Build a document-term count matrix with the total word count as its last column. Entries are ordered by text."""
    words = Words(texts, SEPARATORS)
    normalized_vocab, word_ids = _normalize_terms(words)
    term_indices = pc.fill_null(
        pc.index_in(normalized_vocab, pa.array(terms, pa.large_string())), -1
    ).to_numpy()[word_ids]
    n_features = len(terms) + 1
    flat_indices = np.concatenate(
        [
            (words.text_of * n_features + term_indices)[term_indices >= 0],
            np.arange(1, len(texts) + 1) * n_features - 1,
        ]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(flat_indices, n_features)
    counts[columns == len(terms)] = words.counts
    return SparseMatrix((len(texts), n_features), rows, columns, counts)


def _features(counts: SparseMatrix) -> SparseMatrix:
    return counts._replace(values=np.log1p(counts.values))


def _training_counts(
    examples: DataFrame, terms: Sequence[str]
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect the term counts and grades of the sampled examples in a deterministic order."""

    def count_batch_terms(texts: pa.Array) -> pa.Array:
        counts = _count_terms(texts, terms)
        offsets = np.searchsorted(counts.rows, np.arange(len(texts) + 1))
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (counts.columns, counts.values)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["columns", "counts"])

    counts_df = with_text_columns(
        examples, "text", count_batch_terms, "columns array<long>, counts array<long>"
    )
    table = (
        counts_df.select(
            F.xxhash64("text").alias("place"), "grade", "columns", "counts"
        )
        .toArrow()
        .sort_by("place")
    )
    columns = table["columns"]
    entries = (
        pc.list_parent_indices(columns),
        pc.list_flatten(columns),
        pc.list_flatten(table["counts"]),
    )
    counts = SparseMatrix(
        (table.num_rows, len(terms) + 1), *(values.to_numpy() for values in entries)
    )
    return counts, table["grade"].to_numpy()


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"], COUNT_BATCH_BYTES):
            words = Words(texts, SEPARATORS)
            normalized_vocab, word_ids = _normalize_terms(words)
            terms = normalized_vocab.dictionary_encode()
            text_term_pairs = pc.unique(
                pa.array(words.text_of << 32 | terms.indices.to_numpy()[word_ids])
            ).to_numpy()
            text_indices, term_indices = np.divmod(text_term_pairs, 2**32)
            is_toxic = batch["grade"][row_slice].to_numpy()[text_indices] > 0
            n_docs, n_toxic = (
                np.bincount(indices, minlength=len(terms.dictionary))
                for indices in (term_indices, term_indices[is_toxic])
            )
            yield pa.record_batch(
                {
                    "term": terms.dictionary.cast(pa.string()),
                    "n_docs": n_docs,
                    "n_toxic": n_toxic,
                }
            )


def _select_informative_terms(
    examples: DataFrame, max_terms: int, min_g_statistic: float
) -> tuple[str, ...]:
    def log_likelihood(n_toxic: Column, n_docs: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(F.try_divide(n, n_docs))).otherwise(0)
            for n in (n_toxic, n_docs - n_toxic)
        )

    total_toxic, total_docs = map(
        F.lit, examples.agg(F.count_if(F.col("grade") > 0), F.count("*")).first()
    )
    counts = examples.mapInArrow(
        _document_frequencies, "term string, n_docs long, n_toxic long"
    ).groupBy("term")
    counts = counts.agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_toxic").alias("n_toxic")
    )
    toxic_freq = F.col("n_toxic")
    doc_freq = F.col("n_docs")
    alt_log_likelihood = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        total_toxic - toxic_freq, total_docs - doc_freq
    )
    scored_terms = counts.withColumn(
        "evidence", 2 * (alt_log_likelihood - log_likelihood(total_toxic, total_docs))
    )
    exceeds_min_odds_ratio = (
        toxic_freq * (total_docs - total_toxic)
        > MIN_ODDS_RATIO * (doc_freq - toxic_freq) * total_toxic
    )
    informative_terms = scored_terms.filter(
        exceeds_min_odds_ratio & (F.col("evidence") >= min_g_statistic)
    )
    return tuple(
        row.term
        for row in informative_terms.orderBy(F.desc("evidence"), "term").take(max_terms)
    )
