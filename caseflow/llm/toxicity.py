"""Detect toxic text by comparing its compressed size under toxic and non-toxic Zstandard dictionaries.

A toxic document is mostly non-toxic text with a few toxic spans. Compressing it whole would dilute that signal, so it
is compressed in short windows, and the toxic dictionary is trained only on windows distinctive of toxic documents.
Labelled data covers only some forms of a toxic word, so window prefixes (stems) are compressed as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    concat,
    count_if,
    desc,
    exp,
    explode,
    inline,
    lit,
    log,
    struct,
    substring,
    when,
    zip_with,
)

from caseflow.llm.documents import make_text_udf, text_or_empty, with_struct_fields
from caseflow.llm.training import LabeledExamples, fit_logistic
from caseflow.llm.words import ALPHANUMERIC, parts
from caseflow.plans.lineage import materialize, scratch_tables

# One (max compressed bytes, min bytes saved) pair per level. A window is flagged at a level if the toxic dictionary
# meets both limits, with savings measured against the non-toxic dictionary. Calibration sets each level's weight.
DISTINCTIVENESS_THRESHOLDS = ((2, 2), (4, 2), (6, 2), (6, 5), (8, 5))

# A stem is flagged only if the toxic dictionary contains it in full. To be included, it must be a prefix of at least
# _MIN_STEM_FORMS toxic windows.
STEM_THRESHOLDS = (3, 2)
_MIN_STEM_FORMS = 3

# A document's flagged window counts are binned as 0, 1, 2-3, 4-7 or 8+.
_COUNT_CLASSES = 5

_PUNCTUATION_TO_SPACE = bytes(
    byte if is_alnum else 32 for byte, is_alnum in enumerate(ALPHANUMERIC)
)

# The delimiters around a window make a full match compress much better than a partial one. Without the padding,
# Zstandard would store such a short input uncompressed.
_OPEN = b"\x01\x02\x03"
_CLOSE = b"\x04\x05\x06"
_PADDING = bytes(32)

# These bytes never occur in a window, so a stem cannot be mistaken for a whole word.
_STEM_END = b"\x0e\x0f"
_FRAMED_STEM_RE = re.compile(_OPEN + rb"([^\x00-\x1f]+)" + _STEM_END + _CLOSE)

_MAX_CACHED_WINDOWS = 2**19


def iter_word_windows(texts: pa.Array, width: int) -> Iterator[list[bytes]]:
    """Yield each text's ``width``-word windows, lowercased and without punctuation. A shorter text is one window."""
    for chunk in parts(texts):
        for text in pc.utf8_lower(texts[chunk]).cast(pa.large_binary()).to_pylist():
            words = text.translate(_PUNCTUATION_TO_SPACE).split()
            shifted = (words[offset:] for offset in range(min(width, len(words))))
            yield words if width == 1 else list(map(b" ".join, zip(*shifted)))


class WindowCompressor:
    """Measures the compressed size of a window under a given dictionary."""

    def __init__(self, dictionary: bytes):
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY,
            window_log=14,
            hash_log=15,
            chain_log=15,
            search_log=6,
            min_match=6,
        )
        zstd_dict = zstandard.ZstdCompressionDict(dictionary + _OPEN + _CLOSE)
        zstd_dict.precompute_compress(compression_params=params)
        self._compress = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=params
        ).compress
        self._overhead = len(self._compress(b"\x07" + _PADDING))

    def length(self, window: bytes) -> int:
        """Return the compressed length in bytes, excluding the fixed frame overhead."""
        return len(self._compress(_OPEN + window + _CLOSE + _PADDING)) - self._overhead


@dataclass(frozen=True)
class CompressionDictionaries:
    """Toxic and non-toxic (``ordinary``) dictionaries for windows of ``window_words`` words."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    def evidence(self, text: Column) -> Column:
        """Return features: bit lengths of distinct window counts (total, flagged per level, with a flagged stem)."""

        def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            comparer = _WindowComparer(self)
            for texts in batches:
                rows = [
                    comparer.evidence(set(windows))
                    for windows in iter_word_windows(texts, self.window_words)
                ]
                yield pa.array(rows, pa.list_(pa.int8()))

        return arrow_udf(extract_features, "array<tinyint>")(text)


class _WindowComparer:
    """Compares windows' compressed lengths under both dictionaries, with a bounded per-task result cache."""

    def __init__(self, dictionaries: CompressionDictionaries):
        self._toxic = WindowCompressor(dictionaries.toxic)
        self._ordinary = WindowCompressor(dictionaries.ordinary)
        self._longest = max(max_len for max_len, _ in DISTINCTIVENESS_THRESHOLDS)
        stems = set(
            filter(self._is_suspect_stem, _FRAMED_STEM_RE.findall(dictionaries.toxic))
        )
        self._stems_by_initial = [
            tuple(stem for stem in stems if stem[0] == first_byte)
            for first_byte in range(256)
        ]
        self._harmless: set[bytes] = set()
        self._suspect: dict[bytes, list[bool]] = {}

    def evidence(self, windows: set[bytes]) -> list[int]:
        if len(self._harmless) + len(self._suspect) > _MAX_CACHED_WINDOWS:
            self._harmless, self._suspect = set(), {}
        window_flags = filter(None, map(self._levels, windows - self._harmless))
        counts = map(
            sum, zip([0] * (len(DISTINCTIVENESS_THRESHOLDS) + 1), *window_flags)
        )
        return [
            len(windows).bit_length(),
            *(min(count.bit_length(), _COUNT_CLASSES - 1) for count in counts),
        ]

    def _levels(self, window: bytes) -> list[bool] | None:
        if window in self._suspect:
            return self._suspect[window]
        length = self._toxic.length(window)
        has_stem = window.startswith(self._stems_by_initial[window[0]])
        if has_stem or length <= self._longest:
            saved = self._ordinary.length(window) - length
            flags = [
                *(
                    length <= max_len and saved >= min_saved
                    for max_len, min_saved in DISTINCTIVENESS_THRESHOLDS
                ),
                has_stem,
            ]
            if any(flags):
                return self._suspect.setdefault(window, flags)
        self._harmless.add(window)
        return None

    def _is_suspect_stem(self, stem: bytes) -> bool:
        (max_len, min_saved), length = STEM_THRESHOLDS, self._toxic.length(
            stem + _STEM_END
        )
        return (
            length <= max_len
            and self._ordinary.length(stem + _STEM_END) - length >= min_saved
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model over features derived from the compression dictionaries."""

    dictionaries: CompressionDictionaries
    intercept: float
    weights: tuple[float, ...]

    def score(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Add ``score``, the toxicity probability, and ``predicted``, which is 1 if it is at least ``threshold``.

        The score uses all of the text's windows and nothing else, so identical texts get the same score. Null or empty
        text is scored from the intercept alone. Empty input produces empty output, and no shuffle is needed.
        """
        features = self.dictionaries.evidence(text_or_empty(text_col))
        terms = zip_with(
            features, lit(list(self.weights)), lambda value, weight: value * weight
        )
        log_odds = aggregate(terms, lit(self.intercept), lambda acc, x: acc + x)
        scored = with_struct_fields(
            docs, struct((1 / (1 + exp(-log_odds))).alias("score"))
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


@scratch_tables()
def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    window_words: int = 1,
    dictionary_bytes: int = 2**16,
    sample_per_label: int = 2_500,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    stem_bytes: Sequence[int] = (4, 5, 6, 7, 8),
) -> ToxicityModel:
    """Fit a model that predicts ``label_col`` from text; see ``LabeledExamples`` for which labels are used.

    The dictionaries are trained on a sample of at most ``sample_per_label`` ids per label. The weights for flagged
    windows and document length are then calibrated on all labelled rows, using a bounded-size histogram of their
    features. Wider windows capture phrases but need far more labelled text. ``stem_bytes`` lists the stem lengths;
    if it is empty, only whole windows are used.

    Without labels, every text scores 0.5. With only one class, all scores are biased towards that class.
    """
    examples = LabeledExamples.of(docs, labels, label_col, id_col, text_col)
    counts = materialize(
        _count_windows(examples.sample(sample_per_label, seed), window_words)
    )
    is_distinctive = _is_distinctive(counts)
    counts_with_stems = counts.union(_count_stems(counts, stem_bytes))
    dictionaries = CompressionDictionaries(
        toxic=_train_dictionary(
            counts_with_stems.filter(is_distinctive), "n_toxic", dictionary_bytes
        ),
        ordinary=_train_dictionary(
            counts.filter(~is_distinctive), "n_ordinary", dictionary_bytes
        ),
        window_words=window_words,
    )

    features_df = examples.all().select(
        dictionaries.evidence(col("text")).alias("evidence"), "label"
    )
    histogram = sorted(features_df.groupBy("evidence", "label").count().collect())
    matrix = np.array(
        [[*features, label, n] for features, label, n in histogram], float
    )
    matrix = matrix.reshape(-1, len(DISTINCTIVENESS_THRESHOLDS) + 4)
    intercept, *weights = fit_logistic(
        matrix[:, :-2], matrix[:, -2], matrix[:, -1], penalty=0.3
    ).tolist()
    return ToxicityModel(dictionaries, intercept, tuple(weights))


def _count_windows(sample: DataFrame, width: int) -> DataFrame:
    """Count the toxic (``n_toxic``) and non-toxic (``n_ordinary``) documents per ``window``, deduplicated by context.

    Among documents that have the window between the same neighbours, only one per label is counted. Otherwise a
    heavily duplicated toxic document would make all of its words look toxic.
    """

    def extract_window_contexts(texts: pa.Array) -> pa.Array:
        all_windows, contexts, offsets = [], [], [0]
        for windows in iter_word_windows(texts, width):
            all_windows += windows
            contexts += map(
                xxhash.xxh32_intdigest,
                map(b" ".join, zip([b"", *windows], windows, [*windows[1:], b""])),
            )
            offsets.append(len(all_windows))
        fields = pa.array(all_windows, pa.binary()), pa.array(contexts, pa.int64())
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["window", "context"])
        )

    contexts_udf = make_text_udf(
        extract_window_contexts, "array<struct<window:binary,context:long>>"
    )
    occurrences = sample.select("id", "label", inline(contexts_udf("text")))
    deduped = (
        occurrences.groupBy("window", "context", "label")
        .agg(F.min("id").alias("id"))
        .drop("context")
        .distinct()
    )
    counts = F.sum("label").alias("n_toxic"), F.sum(1 - col("label")).alias(
        "n_ordinary"
    )
    return deduped.groupBy("window").agg(*counts)


def _count_stems(counts: DataFrame, stem_bytes: Sequence[int]) -> DataFrame:
    """Sum window counts by stem, keeping stems shared by at least ``_MIN_STEM_FORMS`` windows of toxic documents."""
    n_bytes = explode(array(*map(lit, stem_bytes)).cast("array<int>"))
    forms = counts.withColumn("n_bytes", n_bytes).filter(
        col("n_bytes") <= F.length("window")
    )
    stem = concat(substring("window", 1, col("n_bytes")), lit(_STEM_END))
    totals = (F.sum(name).alias(name) for name in ("n_toxic", "n_ordinary"))
    stems = forms.groupBy(stem.alias("window")).agg(
        *totals, count_if(col("n_toxic") > 0).alias("n_forms")
    )
    return stems.filter(col("n_forms") >= _MIN_STEM_FORMS).drop("n_forms")


def _is_distinctive(
    counts: DataFrame, min_ratio: float = 20.0, min_log_likelihood: float = 6.0
) -> Column:
    """Return whether a window is overrepresented in toxic text by both frequency ratio and log-likelihood ratio."""
    toxic = col("n_toxic")
    ordinary = col("n_ordinary")
    total_toxic, total_ordinary = (
        (total or 0) + 1 for total in counts.agg(F.sum(toxic), F.sum(ordinary)).first()
    )

    def llr_term(count: Column, total: int) -> Column:
        expected = (toxic + ordinary) * (total / (total_toxic + total_ordinary))
        return when(count > 0, count * log(count / expected)).otherwise(0)

    meets_min_ratio = (
        toxic / total_toxic >= min_ratio * (ordinary + 0.25) / total_ordinary
    )
    return meets_min_ratio & (
        llr_term(toxic, total_toxic) + llr_term(ordinary, total_ordinary)
        >= min_log_likelihood
    )


def _train_dictionary(counts: DataFrame, count_col: str, n_bytes: int) -> bytes:
    """Train a dictionary of up to roughly ``n_bytes`` on the most frequent windows by ``count_col``."""
    eligible = counts.filter((col(count_col) > 0) & (F.length("window") <= 256))
    top_rows = (
        eligible.orderBy(desc(count_col), "window")
        .limit(n_bytes // 8)
        .select("window", count_col)
        .collect()
    )
    framed_counts = {
        _OPEN + bytes(window) + _CLOSE: count for window, count in top_rows
    }
    samples = [
        window
        for power in range(16)
        for window, count in framed_counts.items()
        if count >> power
    ]
    try:
        dictionary = zstandard.train_dictionary(
            n_bytes // 2, samples, k=256, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        dictionary = b""
    # The trainer rejects very small inputs and splits segments arbitrarily, so append missing frequent windows in full.
    missing_windows = b"".join(
        window for window in reversed(framed_counts) if window not in dictionary
    )
    return dictionary + missing_windows[len(dictionary) - n_bytes :]
