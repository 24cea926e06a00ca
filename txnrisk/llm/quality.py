"""Rule-based quality filtering as a short-circuit cascade.

Each rule is evaluated only on documents that passed all earlier rules. Expected cost is lowest when rules run in
descending order of rejection rate per unit cost; both rate and cost are estimated on a sample. Rule order never affects
which documents are kept.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.frames import with_text_columns
from txnrisk.llm.words import (
    WORD_PATTERN,
    Words,
    iter_text_slices,
    segment_sums,
    to_utf8,
)
from txnrisk.operators.sizing import repartition_small_input

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


class Measures:
    """Per-text metrics for a batch of texts, computed lazily and cached."""

    def __init__(self, texts: pa.Array):
        self.texts = texts

    def only(self, mask: np.ndarray) -> "Measures":
        """Filter the texts by a boolean mask, preserving any cached counts."""
        if mask.all():
            return self
        subset = Measures(self.texts.filter(mask))
        vars(subset).update(
            {
                name: cached[mask]
                for name, cached in vars(self).items()
                if isinstance(cached, np.ndarray)
            }
        )
        return subset

    @cached_property
    def words(self) -> Words:
        return Words(self.texts)

    @cached_property
    def lines(self) -> Words:
        return Words(self.texts, separators="\n")

    @cached_property
    def n_words(self) -> np.ndarray:
        return self.words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Total length of all words, in Unicode code points."""
        return segment_sums(
            pc.utf8_length(self.words.strings).to_numpy(), self.words.bounds
        )

    @cached_property
    def n_symbols(self) -> np.ndarray:
        data, bounds = to_utf8(self.texts)
        is_symbol = np.frombuffer(
            data.tobytes().translate(bytes(byte in SYMBOLS for byte in range(256))),
            bool,
        )
        return np.diff(np.searchsorted(np.flatnonzero(is_symbol), bounds))

    @cached_property
    def n_letter_words(self) -> np.ndarray:
        return self._count_words(
            lambda vocabulary: pc.match_substring_regex(vocabulary, r"\pL")
        )

    @cached_property
    def n_upper_words(self) -> np.ndarray:
        return self._count_words(pc.utf8_is_upper)

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines."""
        return segment_sums(self._worded_lines(), self.lines.bounds)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line in the same text."""
        is_nonblank = self._worded_lines()
        text_indices = self.lines.text_of[is_nonblank]
        _, first_indices = np.unique(
            _pair_ids(text_indices, self.lines.encoded[1][is_nonblank]),
            return_index=True,
        )
        return self.n_lines - np.bincount(
            text_indices[first_indices], minlength=len(self.texts)
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by trigrams that occur more than once in the same text."""
        _, word_ids = self.words.encoded
        starts = self.words.window_starts(3)
        ngram_ids = self.words.text_of[starts]
        for offset in range(3):
            ngram_ids = _pair_ids(ngram_ids, word_ids[starts + offset])
            is_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
            starts = starts[is_duplicate]
            ngram_ids = ngram_ids[is_duplicate]
        in_repeat = np.zeros(len(word_ids), bool)
        in_repeat[starts[:, None] + np.arange(3)] = True
        return segment_sums(in_repeat, self.words.bounds)

    def _count_words(self, predicate: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        vocabulary, word_ids = self.words.encoded
        return segment_sums(
            predicate(vocabulary).to_numpy(zero_copy_only=False)[word_ids],
            self.words.bounds,
        )

    def _worded_lines(self) -> np.ndarray:
        return pc.match_substring_regex(self.lines.strings, WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )


@dataclass(frozen=True)
class Rule:
    """A named quality rule. ``rejects`` returns one boolean per text and must not depend on other rules."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


TOO_SHORT = Rule("too_short", lambda m: m.n_words < MIN_WORDS)
REPETITIVE = Rule(
    "repetitive", lambda m: 100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words
)

# Most of these follow the heuristics of Rae et al. (2021), relaxed for languages with long words.
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("many_symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule(
        "odd_word_length",
        lambda m: (m.word_chars < 3 * m.n_words) | (m.word_chars > 12 * m.n_words),
    ),
    Rule("few_letters", lambda m: 5 * m.n_letter_words < 4 * m.n_words),
    Rule("shouting", lambda m: 2 * m.n_upper_words > m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and cost, measured in isolation on a sample."""

    rule: Rule
    rejection_rate: float = 0.0
    seconds_per_doc: float = 0.0

    @property
    def rejections_per_second(self) -> float:
        return self.rejection_rate / max(self.seconds_per_doc, 1e-12)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_size: int = 2000,
    text_col: str = "text",
) -> list[RuleEstimate]:
    """Profile each rule on a seeded sample of about ``sample_size`` texts.

    Estimates are sorted by rejections per second, descending. Ties keep their input order; on empty input all rules tie.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in iter_text_slices(batch[0]):
                yield pa.RecordBatch.from_pylist(
                    [
                        {"rule": i, **_profile_rule(rule, texts)}
                        for i, rule in enumerate(rules)
                    ]
                )

    sample = docs.select(text_col).sample(
        fraction=min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    stats_by_rule = sample.mapInArrow(
        profile_batches, "rule long, n_docs long, n_rejected long, seconds double"
    ).groupBy("rule")
    rates = stats_by_rule.agg(
        F.expr("sum(n_rejected) / sum(n_docs)"), F.expr("sum(seconds) / sum(n_docs)")
    )
    rates_by_rule = {rule_idx: values for rule_idx, *values in rates.collect()}
    estimates = [
        RuleEstimate(rule, *rates_by_rule.get(rule_idx, ()))
        for rule_idx, rule in enumerate(rules)
    ]
    return sorted(estimates, key=lambda estimate: -estimate.rejections_per_second)


def apply_cascade(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    text_col: str = "text",
) -> DataFrame:
    """Apply ``rules`` in order to each full text, adding ``kept`` and ``rejected_by`` (the first failed rule).

    ``report`` lists ``Measures`` counts to add as columns for every row, including rejected ones. Added columns
    overwrite any of the same name. Null text is treated as empty, duplicate rows get identical results, and empty input
    produces empty output.
    """

    def evaluate_rules(texts: pa.Array) -> pa.Array:
        measures = Measures(texts)
        report_columns = [getattr(measures, name) for name in report]
        failed_rule_idx = np.full(len(texts), len(rules))
        active_rows = np.arange(len(texts))
        for rule_idx, rule in enumerate(rules):
            if len(active_rows):
                rejected = rule.rejects(measures)
                failed_rule_idx[active_rows[rejected]] = rule_idx
                active_rows, measures = active_rows[~rejected], measures.only(~rejected)
        rejected_by = pa.array(
            [*(rule.name for rule in rules), None], pa.string()
        ).take(failed_rule_idx)
        return pa.StructArray.from_arrays(
            [*report_columns, failed_rule_idx == len(rules), rejected_by],
            [*report, "kept", "rejected_by"],
        )

    schema = ", ".join(
        [*(f"{name} long" for name in report), "kept boolean", "rejected_by string"]
    )
    return with_text_columns(
        repartition_small_input(docs), text_col, evaluate_rules, schema
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_size: int = 2000,
    text_col: str = "text",
) -> DataFrame:
    """Run ``apply_cascade`` on all documents, using the cheapest rule order estimated by ``profile_rules``."""
    ordered_rules = [
        estimate.rule for estimate in profile_rules(docs, rules, sample_size, text_col)
    ]
    return apply_cascade(docs, ordered_rules, report, text_col)


def _profile_rule(rule: Rule, texts: pa.Array) -> dict[str, float]:
    start = time.thread_time()
    n_rejected = int(rule.rejects(Measures(texts)).sum())
    return {
        "n_docs": len(texts),
        "n_rejected": n_rejected,
        "seconds": time.thread_time() - start,
    }


def _pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign an integer id to each distinct ``(left, right)`` pair of 32-bit values."""
    return (
        pa.array(left << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
