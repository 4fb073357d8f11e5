"""Weighted mixing of data sources, with a cap on epochs per source. No Python code runs on the executors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    floor,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from caseflow.functions.columns import coalesce_zero
from caseflow.llm.documents import (
    left_join_on_key,
    document_key,
    text_or_empty,
    with_struct_fields,
    word_count,
)
from caseflow.plans.joins import join_null_safe, join_lookup
from caseflow.plans.lineage import materialize, storing_only_result
from caseflow.plans.ordered_groups import OrderedGroups, position

# The sampling key (``draw``) has 62 bits. The cutoff search resolves ten bits in each of two passes, then the rest.
_HISTOGRAM_SHIFTS = (62, 52, 42, 0)


@dataclass(frozen=True)
class MixConfig:
    """Target composition and size of a data mix. Sizes are measured in words.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence of weights assigned
    round-robin to the sources in code point order, with the null source last. The mix is ``budget`` times the size of
    the corpus, provided this is achievable without any source exceeding ``max_epochs`` epochs.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(
    docs: DataFrame,
    recipe: MixConfig,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each row's number of ``copies`` in the mix, its word count (``size``) and its words contributed (``taken``).

    The per-source ``source_size``, ``weight``, ``target``, ``epochs`` and ``cutoff`` are also added. Every document is
    included once per full epoch. For the fractional epoch, a source's documents are sampled in seeded random order up
    to the cutoff closest to the target, so a source deviates from its target by at most half a document. The result
    is independent of input partitioning.

    Null is treated as a regular source. A null or empty text has size 0, and a source with no words gets no copies.
    Duplicate rows each count towards their source's size and are sampled together. Empty input produces empty output.
    Texts are not shuffled unless there are too many sources to broadcast.
    """
    source = col(source_col).cast("string")
    size = word_count(text_or_empty(text_col))
    sample_key = shiftrightunsigned(
        xxhash64(lit(recipe.seed), *document_key(id_col, text_col).values()), 2
    )
    quotas = _compute_source_quotas(
        docs.select(
            source.alias("source"), sample_key.alias("draw"), size.alias("size")
        ),
        recipe,
    )

    with_quotas = left_join_on_key(
        with_struct_fields(docs, struct(size.alias("size"))),
        quotas,
        {"source": source},
        hot_keys=True,
    )
    copies = (floor("epochs") + (sample_key < col("cutoff")).cast("int")).cast("int")
    return with_quotas.withColumns({"copies": copies, "taken": copies * col("size")})


def mix_corpus(
    docs: DataFrame,
    recipe: MixConfig,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build the mixed corpus by emitting each ``plan_mix`` row ``copies`` times, with a one-based ``repetition``."""
    copies = col("copies")
    planned = plan_mix(docs, recipe, source_col, id_col, text_col).filter(copies > 0)
    return planned.withColumn("repetition", explode(sequence(lit(1), copies)))


@storing_only_result
def _compute_source_quotas(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    sized = materialize(sized)
    sources = materialize(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = water_fill(
        materialize(_with_weights(sources, recipe.weights)),
        recipe.budget,
        recipe.max_epochs,
    )
    quotas = targets.withColumn(
        "epochs", coalesce_zero(try_divide("target", "source_size"))
    )
    remainder = col("target") - floor("epochs") * col("source_size")
    cutoffs = _find_sampling_cutoffs(
        sized, quotas.select("source", remainder.alias("wanted"))
    )
    return join_null_safe(quotas, cutoffs, ["source"], "left").withColumn(
        "cutoff", coalesce_zero("cutoff")
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = col("source")
    if isinstance(weights, Mapping):
        entries = [
            lit(item)
            for name, value in weights.items()
            if name is not None
            for item in (name, float(value))
        ]
        mapped_weight = try_element_at(
            create_map(*entries).cast("map<string,double>"), source
        )
        weight = when(source.isNull(), float(weights.get(None, 0))).otherwise(
            coalesce_zero(mapped_weight)
        )
        return sources.withColumn("weight", weight)
    sort_keys = {"is_unnamed": source.isNull(), "name": coalesce(source, lit(""))}
    ranked = (
        OrderedGroups.of(sources.withColumns(sort_keys), [], list(sort_keys))
        .with_columns(rank=position())
        .result
    )
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        "source_size",
        lit([float(value) for value in weights])[weight_index].alias("weight"),
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``, computed by water-filling from its ``source_size`` and ``weight``.

    The budget is allocated in proportion to weight. Sources above their cap are clamped and the excess is redistributed
    until no source exceeds its cap. Only the water level (words per unit of weight) is collected to the driver.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_clamped = weight * level >= cap
        remaining_budget = F.sum("source_size") * float(budget) - coalesce_zero(
            F.sum(when(is_clamped, cap))
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_clamped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(cap, weight * level))
        level = next_level


def _find_sampling_cutoffs(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Find, per source, the ``draw`` cutoff below which the total word count is closest to ``wanted``.

    Sorting a whole source would move it to a single partition. Instead, a histogram of sampling keys locates the bin
    containing the cutoff and only that bin is refined, so the final sort covers about one millionth of the source.
    """
    words = col("words")
    remaining_words = col("wanted")
    preceding_words = (
        F.sum(words).over(Window.partitionBy("source").orderBy("bin")) - words
    )
    cutoff_bins = targets.withColumn("bin", lit(0).cast("long"))
    for coarse_shift, fine_shift in pairwise(_HISTOGRAM_SHIFTS):
        docs_in_bin = join_lookup(
            sized.withColumn("bin", shiftright("draw", coarse_shift)),
            cutoff_bins.drop("words"),
            ["source", "bin"],
        )
        bins = docs_in_bin.groupBy(
            "source", "wanted", shiftright("draw", fine_shift).alias("bin")
        )
        cutoff_bins = bins.agg(F.sum("size").alias("words")).withColumn(
            "wanted", remaining_words - preceding_words
        )
        cutoff_bins = cutoff_bins.filter(
            (remaining_words > 0) & (remaining_words <= words)
        )
    return cutoff_bins.select(
        "source",
        (col("bin") + (2 * remaining_words >= words).cast("long")).alias("cutoff"),
    )
