"""Mix the sources of a corpus to target weights by upsampling and downsampling documents.

Only built-in Spark functions are used. The documents are not shuffled as long as the table of
sources is small enough to broadcast; beyond that, hot sources are salted.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    create_map,
    desc,
    explode,
    floor,
    get,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    try_element_at,
    zeroifnull,
)

from offblock.errors import ConfigurationError
from offblock.functions.draws import uniform_draw
from offblock.operators.lookups import join_lookup
from offblock.operators.ranking import with_rank, running_totals
from offblock.scratch import Measured, checkpoint_and_measure, stage

MAX_REPEATS = 3.0
SEEDS = range(64)
TOLERANCE = 0.005

_SOURCE_STAT_COLUMNS = ("source_size", "target", "rate")

# Adds a ``weight`` column to a table that has one row per ``source``.
Weighting = Callable[[Measured], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Weight sources by name; the key ``None`` matches documents with a null source."""
    _check_weights([*weights.values(), default])

    def add_weights(sources: Measured) -> DataFrame:
        pairs = [(_source_key(lit(name)), lit(float(w))) for name, w in weights.items()]
        by_name = create_map(*(part for pair in pairs for part in pair))
        weight = try_element_at(
            by_name.cast("map<string,double>"), _source_key(col("source"))
        )
        return sources.rows.withColumn("weight", coalesce(weight, lit(float(default))))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code-point order, nulls last."""
    _check_weights(weights)

    def add_weights(sources: Measured) -> DataFrame:
        weight = get(lit([float(w) for w in weights]), (col("rank") - 1) % len(weights))
        return with_rank(sources, [asc_nulls_last("source")]).withColumn(
            "weight", weight
        )

    return add_weights


@dataclass(frozen=True)
class Mixture:
    """Sampling plan with ``source_size``, ``target`` size, ``rate`` and ``seed`` per ``source``."""

    sources: Measured
    key: str
    source: str

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        size: Column,
        weighting: Weighting,
        share: float = 1.0,
        max_repeats: float = MAX_REPEATS,
        key: str = "doc_id",
        source: str = "source",
        seeds: Sequence[int] = SEEDS,
        tolerance: float = TOLERANCE,
    ) -> "Mixture":
        """Allocate a budget of ``share`` times the corpus size across sources by weight.

        Each source is capped at ``max_repeats`` times its own size; the excess is redistributed by
        weight. Null is treated as a separate source, and a null size as 0. A source with zero
        weight or size gets a target and rate of 0.

        Sampling uses the first of the ``seeds``. A few long documents can push a small source far
        from its target, so a source whose relative error exceeds ``tolerance`` tries all seeds and
        uses the one with the lowest error. Pass a single seed to keep all draws independent.
        """
        if min(share, max_repeats, tolerance) < 0 or not seeds:
            raise ConfigurationError(
                "A seed is needed, and no share or limit can be negative."
            )
        source_col = col(source).cast("string").alias("source")
        doc_sizes = stage(
            docs.select(col(key).alias("id"), source_col, size.alias("size")), "sizes"
        )
        totals = doc_sizes.groupBy("source").agg(
            zeroifnull(F.sum("size")).alias("source_size")
        )
        rates = _compute_sampling_rates(
            checkpoint_and_measure(totals), weighting, share, max_repeats
        )
        return cls(
            checkpoint_and_measure(_select_seeds(doc_sizes, rates, seeds, tolerance)),
            key,
            source,
        )

    def describe(self, docs: DataFrame) -> DataFrame:
        """Return each document as a ``doc`` struct, joined to its source's sampling parameters."""
        return _join_sources(docs, self.source, self.sources)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Emit each row ``floor(rate)`` times, plus once with probability ``rate - floor(rate)``.

        Sampling hashes the key, so it is consistent across reruns, task retries and rows with equal
        or null keys. Documents whose source is not in the plan are dropped.
        """
        copies = _sample_copy_count(col("doc")[self.key], col("seed"))
        repeated = self.describe(docs).select(
            "doc", explode(array_repeat(lit(True), copies))
        )
        return repeated.select("doc.*")


def _sample_copy_count(key: Column, seed: Column) -> Column:
    base_copies = floor("rate")
    has_extra_copy = (
        uniform_draw(struct(key, seed.cast("long")), "mixture")
        < col("rate") - base_copies
    )
    return (base_copies + has_extra_copy.cast("int")).cast("int")


def _select_seeds(
    doc_sizes: DataFrame, rates: Measured, seeds: Sequence[int], tolerance: float
) -> DataFrame:
    """Select a seed per source, trying the others only if the first is outside ``tolerance``.

    Sampling error averages out in large sources, so most of a large corpus is sampled only once.
    """
    initial = checkpoint_and_measure(_target_deviations(doc_sizes, rates, seeds[:1]))
    off_target = initial.rows.filter(col("miss") > tolerance * col("target"))
    retries = _target_deviations(
        doc_sizes,
        initial.reduced_to(off_target.select("source", *_SOURCE_STAT_COLUMNS)),
        seeds[1:],
    )
    best_seed = min_by("seed", struct("miss", "seed")).alias("seed")
    return (
        initial.rows.unionByName(retries)
        .groupBy("source", *_SOURCE_STAT_COLUMNS)
        .agg(best_seed)
    )


def _target_deviations(
    doc_sizes: DataFrame, rates: Measured, seeds: Sequence[int]
) -> DataFrame:
    """Compute ``miss``, the absolute deviation from target, per source in ``rates`` and seed."""
    deviation = F.abs(
        F.sum(col("size") * _sample_copy_count(col("id"), col("seed"))) - col("target")
    )
    return (
        _join_sources(doc_sizes, "source", rates)
        .filter(col("rate").isNotNull())
        .select(
            "doc.*",
            *_SOURCE_STAT_COLUMNS,
            explode(lit(list(seeds)).cast("array<long>")).alias("seed")
        )
        .groupBy("source", *_SOURCE_STAT_COLUMNS, "seed")
        .agg(deviation.alias("miss"))
    )


def _join_sources(docs: DataFrame, source: str, sources: Measured) -> DataFrame:
    keyed = docs.select(struct("*").alias("doc"), _source_key(col(source)).alias("key"))
    lookup = sources.rows.withColumn("key", _source_key(col("source"))).drop("source")
    return join_lookup(keyed, sources.bounding(lookup), ["key"]).drop("key")


def _compute_sampling_rates(
    sizes: Measured, weighting: Weighting, share: float, max_repeats: float
) -> Measured:
    weighted = sizes.bounding(
        weighting(sizes).select("source", "source_size", "weight")
    )
    uncapped_target = col("weight") * _size_per_weight(weighted, share, max_repeats)
    uncapped_rate = coalesce(try_divide(uncapped_target, "source_size"), lit(0.0))
    capped = {
        "target": least(uncapped_target, col("source_size") * float(max_repeats)),
        "rate": least(uncapped_rate, lit(float(max_repeats))),
    }
    return weighted.bounding(weighted.rows.withColumns(capped))


def _size_per_weight(sources: Measured, share: float, max_repeats: float) -> float:
    """Return the size allocated per unit of weight to sources that stay below their cap.

    Sources reach their caps in order of size per weight. Capping one more source raises the quota
    of the others if and only if that source exceeded its cap, so the largest quota is the final
    one.
    """
    eligible = sources.bounding(sources.rows.filter(col("weight") > 0))
    reverse_cap_order = [desc(col("source_size") / col("weight")), "source"]
    cumulative = running_totals(
        eligible,
        reverse_cap_order,
        {"open_size": "source_size", "open_weight": "weight"},
    )
    budget = share * (sources.rows.agg(F.sum("source_size")).first()[0] or 0)
    capped_size = (col("open_size_final") - col("open_size")) * float(max_repeats)
    return (
        cumulative.agg(F.max((budget - capped_size) / col("open_weight"))).first()[0]
        or 0.0
    )


def _source_key(source: Column) -> Column:
    """Build a null-safe join key from the source."""
    return coalesce(concat(lit("="), source.cast("string")), lit(""))


def _check_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ConfigurationError("Weights must be given, finite and not negative.")
