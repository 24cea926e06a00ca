"""Resample sources to target mixture weights, with a cap on the number of epochs per source."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.words import WORD_PATTERN
from txnrisk.operators.ordering import BLOCK_COLUMN, add_row_numbers, add_running_totals
from txnrisk.operators.sizing import get_shuffle_partitions, repartition_small_input
from txnrisk.operators.skew import lookup
from txnrisk.sources.scratch import materialize

# Adds a non-negative ``weight`` to a materialized DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key ``None`` matches the null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn(
            "weight", F.coalesce(*weight_cases, F.lit(float(default)))
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(
            sources.withColumn("unnamed", F.isnull("source")),
            ["unnamed", "source"],
            "number",
        )
        index = ((F.col("number") - 1) % len(weights)).cast("int")
        return numbered.select(
            *sources.columns,
            F.get(F.lit(list(map(float, weights))), index).alias("weight")
        )

    return add_weights


def allocate_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column that splits ``budget`` times the total ``source_size`` in proportion to ``weight``.

    Uses water-filling: each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed
    to the other sources until no more reach their cap. If all are capped, the remaining budget is left unused.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = next_level


@dataclass(frozen=True)
class Mix:
    """A sampling plan that determines the number of copies of each document.

    A document gets one copy per full epoch of its source, plus one if its ``draw`` (a seeded hash) is within the
    source's cutoff. ``sources`` has one row per ``source`` with its ``source_size``, ``weight``, ``target``,
    ``whole_epochs``, ``last_draw`` (the cutoff) and ``n_passed_over`` (the number of duplicate rows to skip at the
    cutoff). This is enough to sample each document, so mixing does not need to shuffle the texts.
    """

    sources: DataFrame
    sizes: DataFrame
    source: Column
    draw: Column
    id_col: str

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weight_fn: Weighting,
        budget: float = 1.0,
        max_epochs: float = 2,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
    ) -> "Mix":
        """Plan a mix of ``budget`` times the word count of ``docs``, using ``allocate_targets``.

        The partial epoch is filled with whole documents in a seeded order, to within half a document of the target.
        The result is deterministic for the same rows and seed, regardless of partitioning.

        A null text has zero words, and a null source is treated as a regular source. Sources with no words or zero
        weight are excluded. Ids may be null. Rows with the same id, text and source are all counted and are
        interchangeable: the partial epoch samples as many as it needs. Other columns are not read, and empty input
        gives an empty mix.
        """
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, text_col), 1)
        word_count = F.zeroifnull(F.regexp_count(text_col, F.lit(WORD_PATTERN))).cast(
            "long"
        )
        sizes = (
            repartition_small_input(docs)
            .select(id_col, source_col, word_count, draw)
            .toDF("id", "source", "size", "draw")
        )
        sizes = materialize(sizes)

        totals = materialize(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources = allocate_targets(materialize(weight_fn(totals)), budget, max_epochs)
        whole_epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
        sources = sources.withColumns(
            {"key": _null_safe_key(F.col("source")), "whole_epochs": whole_epochs}
        )
        sources = sources.join(
            _find_sampling_cutoffs(sizes, sources), "key", "left"
        ).drop("key")
        return cls(materialize(sources), sizes, F.col(source_col), draw, id_col)

    def allocation(self) -> DataFrame:
        """Return the allocation for each planned row.

        The columns are the id, ``size``, ``source_size``, ``target``, ``taken`` (words sampled), ``n_copies`` and
        ``source``.
        """
        with_counts = self._counted(self.sizes, F.col("source"), F.col("draw"))
        size_columns = (
            "row.size",
            "plan.source_size",
            "plan.target",
            (F.col("row.size") * F.col("n_copies")).alias("taken"),
        )
        return with_counts.select(
            F.col("row.id").alias(self.id_col), *size_columns, "n_copies", "row.source"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, in which each planned row appears unchanged ``n_copies`` times."""
        copies = F.explode(F.array_repeat(F.lit(0), F.col("n_copies").cast("int")))
        return (
            self._counted(docs, self.source, self.draw)
            .select("row", copies)
            .select("row.*")
        )

    def _counted(self, df: DataFrame, source: Column, draw: Column) -> DataFrame:
        """Return each ``row`` as a struct, with its source's ``plan`` and its ``n_copies``."""
        plans = self.sources.select(
            _null_safe_key(F.col("source")).alias("key"), F.struct("*").alias("plan")
        )
        keyed = df.select(
            F.struct("*").alias("row"),
            _null_safe_key(source).alias("key"),
            draw.alias("draw"),
        )
        flagged = lookup(keyed, plans, ["key"], "inner").withColumn(
            "is_drawn", F.expr("draw <= plan.last_draw")
        )
        if not self.sources.filter("n_passed_over > 0").isEmpty():
            flagged = _break_cutoff_ties(flagged)
        return flagged.selectExpr(
            "row", "plan", "plan.whole_epochs + if(is_drawn, 1, 0) AS n_copies"
        )


def _null_safe_key(source: Column) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(source.alias("source"))


def _break_cutoff_ties(flagged: DataFrame) -> DataFrame:
    """Number the duplicate rows tied at the sampling cutoff in partition order, and deselect the excess."""
    is_tied = F.expr("draw <=> plan.last_draw AND plan.n_passed_over > 0")
    tied = materialize(
        flagged.filter(is_tied).withColumn(BLOCK_COLUMN, F.spark_partition_id())
    )
    numbered = add_running_totals(tied, ["key"], [], {"n_before": (F.sum, F.lit(1))})
    resolved = numbered.withColumn(
        "is_drawn", F.zeroifnull("n_before") >= F.col("plan.n_passed_over")
    )
    return flagged.filter(~is_tied).unionByName(resolved.drop("n_before"))


def _find_sampling_cutoffs(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each source's sampling cutoff and the number of rows to skip at that cutoff.

    The cutoff is the largest draw with a row whose midpoint falls within the partial epoch.
    """
    draws = sizes.groupBy(_null_safe_key(F.col("source")).alias("key"), "draw")
    draws = draws.agg(F.sum("size").alias("size"), F.count("*").alias("n_rows"))
    # Draws are uniform, so their leading bits range-partition even the largest source into equally sized blocks.
    blocks = draws.withColumn(
        BLOCK_COLUMN,
        F.shiftright("draw", 63 - get_shuffle_partitions(sizes).bit_length()),
    )
    running_totals = add_running_totals(
        blocks, ["key"], ["draw"], {"before": (F.sum, F.col("size"))}
    )
    partial_targets = sources.selectExpr(
        "key", "target - whole_epochs * source_size AS wanted"
    )
    remaining = F.col("wanted") - F.zeroifnull("before")
    row_size = F.col("size") / F.col("n_rows")
    n_sampled = F.least("n_rows", F.ceil(F.try_divide(remaining, row_size) - 0.5))
    sampled = (
        lookup(running_totals, partial_targets, ["key"], "inner")
        .filter(row_size / 2 < remaining)
        .groupBy("key")
    )
    return sampled.agg(
        F.max("draw").alias("last_draw"),
        F.max(F.col("n_rows") - n_sampled).alias("n_passed_over"),
    )
