"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

1. Allocate the word budget by weight. Each source is capped at ``max_copies`` times its size, and any excess
   is redistributed to the other sources.
2. Copy every document once for each full pass over its source that fits within the source's target.
3. Sample the remainder of the target. A document's inclusion probability for one extra copy is proportional
   to its priority, and documents whose probability reaches 1 are always selected.
4. Rank the other documents by the odds of a uniform random number divided by their inclusion odds, and select
   a fixed number with the lowest ranks. Sampling is stratified by size band, so a fixed document count also
   gives a nearly fixed word count.

The sampling plan is built from one narrow row per document and reduces to a cutoff rank per band. Documents
are then compared with their cutoff in their existing partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.columns import (
    complex_literal,
    doc_id,
    evaluate_once,
    text_or_empty,
    words,
)
from eventlens.llm.frames import null_safe_join, prepare_lookup_table
from eventlens.storage.scratch import materialize

_BANDS_PER_DOUBLING = 4
_LEVELS_PER_DOUBLING = 32
_PRIORITY_RANGE = 2.0**-20, 2.0**20
_BAND_KEYS = ["source", "band"]
_CELL_KEYS = [*_BAND_KEYS, "level"]


@dataclass(frozen=True, kw_only=True)
class MixConfig:
    """Source weights and sampling settings for a mix.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence cycled over the
    sources in code point order, nulls last. ``share`` is the budget as a multiple of the total word count.
    ``priority`` names a numeric column, such as a quality score. Its values are quantized to about 1%, and null or
    tiny values get the lowest priority. The default priority is the square root of the word count, which slightly
    favours longer documents.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_copies: int = 3
    priority: str | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share) < 0 or self.max_copies < 1:
            raise ValueError(
                "a mix needs weights and a share that are not negative, and max_copies of at least 1"
            )


def allocate_copies(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each row the mix includes. ``documents`` must also have a ``source`` column.

    Returns ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target`` (per source), ``inclusion``
    (the probability of a sampled copy) and ``copies``. Null is treated as a separate source. Null texts and texts
    without words have size 0 and are only copied by full passes over their source. The random number is a hash of
    the seed, ID and text, so results are deterministic, null IDs are safe, and duplicate rows tie: either all or
    none of them are sampled. Empty input returns an empty result.
    """
    features = materialize(_compute_sampling_features(documents, config, doc_id()))
    allocations = _with_copies(features, _build_sampling_plan(features, config))
    return allocations.select(
        "doc_id", "source", "size", "source_size", "target", "inclusion", "copies"
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row of ``documents``, unchanged, the number of times given by `allocate_copies`."""
    plan = _build_sampling_plan(
        materialize(_compute_sampling_features(documents, config)), config
    )
    allocations = _with_copies(
        _compute_sampling_features(documents, config, F.struct("*").alias("row")), plan
    )
    return allocations.select(F.inline(F.array_repeat("row", F.col("copies"))))


def _compute_sampling_features(
    documents: DataFrame, config: MixConfig, *passthrough_columns: Column
) -> DataFrame:
    """Compute each row's source, word count, size band, priority level and the log-odds of its random number."""
    uniform = (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(config.seed), doc_id(), text_or_empty()), 12
        )
        + 0.5
    ) / 2**52
    raw_priority = (
        F.nanvl(F.col(config.priority).cast("double"), F.lit(0.0))
        if config.priority
        else F.lit(None)
    )
    features = documents.select(
        *passthrough_columns,
        F.col("source").cast("string"),
        F.log(uniform / (1 - uniform)).alias("draw"),
        raw_priority.alias("priority"),
        evaluate_once(F.size(words(text_or_empty())).cast("long")).alias("size"),
    )
    min_priority, max_priority = map(F.lit, _PRIORITY_RANGE)
    priority = F.least(
        F.greatest(
            F.col("priority") if config.priority else F.sqrt("size"), min_priority
        ),
        max_priority,
    )
    band = F.coalesce(F.floor(F.log2("size") * _BANDS_PER_DOUBLING), F.lit(-1))
    level = F.rint(F.log2(priority) * _LEVELS_PER_DOUBLING).cast("int")
    return features.withColumns({"band": band, "level": level}).drop("priority")


def _pareto_rank() -> Column:
    """Return the log of the Pareto ranking variable, or null where the inclusion probability is 0 or 1."""
    return F.col("draw") - F.log("inclusion") + F.log(1 - F.col("inclusion"))


def _with_copies(features: DataFrame, plan: DataFrame) -> DataFrame:
    extra_copy = F.when(
        (F.col("inclusion") >= 1) | (_pareto_rank() <= F.col("cutoff")), 1
    ).otherwise(0)
    return null_safe_join(features, plan, _CELL_KEYS).withColumn(
        "copies", (F.col("whole") + extra_copy).cast("int")
    )


def _build_sampling_plan(features: DataFrame, config: MixConfig) -> DataFrame:
    """Build a lookup table of source targets, inclusion probabilities and rank cutoffs by source, band and level."""
    cells = materialize(
        features.groupBy(*_CELL_KEYS).agg(
            F.count("*").alias("members"), F.sum("size").alias("words")
        )
    )
    cells = null_safe_join(cells, _compute_source_targets(cells, config), ["source"])
    priority = F.pow(F.lit(2), F.col("level") / _LEVELS_PER_DOUBLING)
    remainder = F.col("target") - F.col("whole") * F.col("source_size")
    cells = _allocate_budget(
        cells, ["source"], remainder, priority * F.col("words"), F.col("words")
    )
    inclusion_probability = F.coalesce(F.try_divide("portion", "words"), F.lit(0.0))
    cells = materialize(cells.withColumn("inclusion", inclusion_probability))
    fractional_cells = cells.filter((F.col("inclusion") > 0) & (F.col("inclusion") < 1))
    sampling_params = null_safe_join(
        fractional_cells.select(*_CELL_KEYS, "inclusion"),
        _compute_sample_sizes(fractional_cells),
        _BAND_KEYS,
    )
    cutoffs = _compute_rank_cutoffs(
        null_safe_join(features, prepare_lookup_table(sampling_params), _CELL_KEYS)
    )
    plan = cells.select(*_CELL_KEYS, "source_size", "target", "whole", "inclusion")
    return prepare_lookup_table(null_safe_join(plan, cutoffs, _BAND_KEYS, "left"))


def _compute_source_targets(cells: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with its size, its target word count and the number of full copies that fit in it."""
    sources = cells.groupBy("source").agg(F.sum("words").alias("source_size"))
    if isinstance(config.weights, Mapping):
        weight_map = complex_literal(
            {name: value for name, value in config.weights.items() if name is not None},
            "map<string,double>",
        )
        fallback_weight = F.when(
            F.isnull("source"), config.weights.get(None, 0.0)
        ).otherwise(0.0)
        weight = F.coalesce(
            F.try_element_at(weight_map, F.col("source")), fallback_weight
        )
    else:
        source_index = (
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        )
        weight = F.get(
            complex_literal(list(config.weights), "array<double>"),
            source_index % len(config.weights),
        )
    budget = float(config.share) * F.sum("source_size").over(Window.partitionBy())
    sources = sources.withColumns({"weight": weight, "budget": budget})
    sources = _allocate_budget(
        sources,
        [],
        F.col("budget"),
        F.col("weight"),
        config.max_copies * F.col("source_size"),
    )
    full_copies = F.coalesce(F.floor(F.try_divide("portion", "source_size")), F.lit(0))
    return sources.select(
        "source",
        "source_size",
        F.col("portion").alias("target"),
        full_copies.alias("whole"),
    )


def _allocate_budget(
    df: DataFrame, keys: list[str], budget: Column, weight: Column, capacity: Column
) -> DataFrame:
    """Add a ``portion`` column that splits each group's budget by weight, redistributing any excess over capacity.

    Uses water-filling: rows saturate in order of capacity / weight. Assuming that all rows before a given row are
    saturated gives a candidate rate per unit of weight for the rest. An incorrect assumption leaves budget
    unallocated, so the highest candidate rate is the correct one.
    """
    group_window = Window.partitionBy(*keys)
    saturation_rate = F.try_divide(capacity, weight)
    saturated_capacity = F.sum(capacity).over(
        group_window.orderBy(saturation_rate.asc_nulls_last())
    ) - F.sum(capacity).over(
        group_window.orderBy(saturation_rate.asc_nulls_last()).rangeBetween(
            Window.currentRow, Window.currentRow
        )
    )
    unsaturated_weight = F.sum(weight).over(
        group_window.orderBy(saturation_rate.desc_nulls_first())
    )
    rates = df.withColumn(
        "rate", F.try_divide(budget - saturated_capacity, unsaturated_weight)
    )
    rate = F.greatest(F.max("rate").over(group_window), F.lit(0.0))
    return rates.withColumn(
        "portion", F.least(capacity.cast("double"), rate * weight)
    ).drop("rate")


def _compute_sample_sizes(cells: DataFrame) -> DataFrame:
    """Compute each band's population size (``candidates``) and sample size (``picks``).

    The sample size is the rounded sum of the band's inclusion probabilities. The rounding error, in words, carries
    over to bands of smaller documents, which absorb it by reducing their allocation or using spare capacity. If they
    cannot, the rounding direction with the smaller unabsorbed error is used.
    """
    bands = cells.groupBy(*_BAND_KEYS).agg(
        F.sum("members").alias("candidates"),
        F.sum("portion").alias("due"),
        F.sum(F.col("words") - F.col("portion")).alias("spare"),
        (F.sum("portion") / F.sum(F.col("members") * F.col("inclusion"))).alias(
            "typical"
        ),
    )
    smaller_bands_window = (
        Window.partitionBy("source")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slack_columns = {
        f"later_{name}": F.coalesce(F.sum(name).over(smaller_bands_window), F.lit(0.0))
        for name in ("due", "spare")
    }
    bands = bands.withColumns(slack_columns)

    def allocate_band(acc: Column, band: Column) -> Column:
        target_words = acc.owed + band.due

        def score_rounding(offset: int) -> Column:
            sample_size = F.least(
                F.greatest(F.floor(target_words / band.typical) + offset, F.lit(0)),
                band.candidates,
            )
            residual = target_words - sample_size * band.typical
            error = F.greatest(
                -residual - band.later_due, residual - band.later_spare, F.lit(0.0)
            )
            return F.struct(
                F.round(error, 3).alias("miss"),
                F.round(F.abs(residual), 3).alias("rest"),
                sample_size.alias("picks"),
            )

        sample_size = F.least(score_rounding(0), score_rounding(1)).picks
        allocation = F.struct(
            band.band.alias("band"),
            band.candidates.alias("candidates"),
            sample_size.alias("picks"),
        )
        carryover = target_words - sample_size * band.typical
        return F.struct(
            carryover.alias("owed"),
            F.array_append(acc.bands, allocation).alias("bands"),
        )

    initial_state = complex_literal(
        {"owed": 0, "bands": []},
        "owed double, bands array<struct<band:long,candidates:long,picks:long>>",
    )
    bands_desc = F.sort_array(
        F.collect_list(
            F.struct("band", "candidates", "due", "typical", *slack_columns)
        ),
        asc=False,
    )
    allocations = bands.groupBy("source").agg(
        F.aggregate(bands_desc, initial_state, allocate_band).bands.alias("bands")
    )
    return allocations.select("source", F.inline("bands"))


def _compute_rank_cutoffs(candidates: DataFrame) -> DataFrame:
    """Find the rank of the last sampled document in each band.

    To avoid sorting a whole band, a histogram of its ranks locates the bin containing the cutoff, and only that bin
    is sorted. The bin count and the largest bin's size both grow roughly as the square root of the band's row count.
    """
    ranked_df = candidates.select(
        *_BAND_KEYS,
        "picks",
        _pareto_rank().alias("rank"),
        F.floor(_pareto_rank() * F.sqrt("candidates") / 4).alias("bin"),
    )
    bins = ranked_df.groupBy(*_BAND_KEYS, "picks", "bin").count()
    preceding_count = F.sum("count").over(
        Window.partitionBy(*_BAND_KEYS).orderBy("bin")
    ) - F.col("count")
    bins = bins.withColumn("needed", F.col("picks") - preceding_count).filter(
        F.col("needed").between(1, F.col("count"))
    )
    cutoff_bin_rows = null_safe_join(
        ranked_df,
        prepare_lookup_table(bins.select(*_BAND_KEYS, "bin", "needed")),
        [*_BAND_KEYS, "bin"],
    )
    rank_counts = cutoff_bin_rows.groupBy(*_BAND_KEYS, "needed", "rank").count()
    meets_quota = F.sum("count").over(
        Window.partitionBy(*_BAND_KEYS).orderBy("rank")
    ) >= F.col("needed")
    return (
        rank_counts.withColumn("reached", meets_quota)
        .filter("reached")
        .groupBy(*_BAND_KEYS)
        .agg(F.min("rank").alias("cutoff"))
    )
