import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from caseflow.llm import words as kernel
from tests.llm.corpus import words

TEXT_FRAGMENTS = [
    "a",
    "b",
    " ",
    " ",
    "\n",
    "\t",
    "\0",
    "é",
    "\xa0",
    "long" * 2,
    "longer" * 6,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_window_hashes_are_equal_iff_words_are_equal(texts, width, keep_short):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    window_hashes = kernel.hash_windows(
        kernel.hash_words(kernel.split_words(sliced)), width, keep_short
    )
    pairs = set()
    for row, doc_words in enumerate(map(words, texts)):
        windows = [
            tuple(doc_words[start : start + width])
            for start in range(max(len(doc_words) - width + 1, keep_short))
        ]
        pairs |= set(zip(windows, window_hashes.row(row).tolist(), strict=True))
        assert kernel.distinct(window_hashes).row(row).tolist() == sorted(
            set(window_hashes.row(row).tolist())
        )
    assert (
        len(pairs)
        == len({window for window, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_parts_split_batch_into_bounded_slices():
    texts = pa.array(["x" * 100_000] * 20 + [None, "y" * 2_000_000, "z"])
    parts = [texts[part] for part in kernel.parts(texts)]
    assert pa.concat_arrays(parts) == texts
    assert all(len(part) <= 6 for part in parts)
