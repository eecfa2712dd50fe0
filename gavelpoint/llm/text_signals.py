"""Language-independent quality signals that distinguish prose from menus, spam and filler."""

import numpy as np

from gavelpoint.llm.arrays import find_run_bounds, bounds_to_run_ids, reduce_runs, mix64
from gavelpoint.llm.texts import Tokens, translate

CHARACTER_KINDS = (
    "lower",
    "upper",
    "digit",
    "line_break",
    "space",
    "stop",
    "pause",
    "symbol",
)
STOPS = ".?!…。？！"
PAUSES = ",;:'\"()-–—‘’“”«»¿¡、，"
SIGNALS = (
    "characters",
    "words",
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
    "mean_word_length",
    "longest_word",
    "short_word_share",
    "longest_sentence",
    "stutter_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "top_trigram_share",
    "distinct_line_share",
    "top_line_share",
)


def compute_signals(texts: list[bytes]) -> np.ndarray:
    """Return one row of ``SIGNALS`` per full text. Ratios with a zero denominator are 0."""
    tokens = Tokens.of(texts)
    char_counts = np.diff(tokens.point_bounds) - 1
    word_counts = np.diff(tokens.bounds)
    char_kinds = translate(tokens.points, _classify_character)
    bin_indices = (
        bounds_to_run_ids(tokens.point_bounds) * len(CHARACTER_KINDS) + char_kinds
    )
    kind_counts = np.bincount(bin_indices, minlength=len(texts) * len(CHARACTER_KINDS))
    kind_counts = kind_counts.reshape(len(texts), -1)
    kind_counts[:, CHARACTER_KINDS.index("line_break")] -= 1

    doc_ids = bounds_to_run_ids(tokens.bounds)
    word_lengths = tokens.ends - tokens.starts
    hashes = tokens.caseless_hashes(tokens.starts, tokens.ends)
    adjacent_repeat_doc_ids = doc_ids[1:][
        (hashes[1:] == hashes[:-1]) & (doc_ids[1:] == doc_ids[:-1])
    ]
    is_same_doc = doc_ids[2:] == doc_ids[:-2]
    trigrams = mix64(mix64(hashes[:-2] ^ 1) + 3 * hashes[1:-1] + hashes[2:])[
        is_same_doc
    ]

    is_line_break = char_kinds == CHARACTER_KINDS.index("line_break")
    line_ends = np.flatnonzero(is_line_break)
    line_starts = np.r_[0, line_ends[:-1] + 1]
    line_starts, line_ends = np.array([line_starts, line_ends])[
        :, line_starts < line_ends
    ]
    line_doc_ids = np.searchsorted(tokens.point_bounds, line_starts, "right") - 1
    sentence_ends = np.flatnonzero(
        is_line_break | (char_kinds == CHARACTER_KINDS.index("stop"))
    )
    sentence_lengths = np.diff(np.searchsorted(tokens.starts, sentence_ends), prepend=0)

    return np.column_stack(
        [
            char_counts,
            word_counts,
            _safe_ratio(kind_counts, char_counts[:, None]),
            _safe_ratio(reduce_runs(word_lengths, tokens.bounds), word_counts),
            reduce_runs(word_lengths, tokens.bounds, np.maximum),
            _safe_ratio(reduce_runs(word_lengths <= 3, tokens.bounds), word_counts),
            reduce_runs(
                sentence_lengths,
                np.searchsorted(sentence_ends, tokens.point_bounds),
                np.maximum,
            ),
            _safe_ratio(
                np.bincount(adjacent_repeat_doc_ids, minlength=len(texts)), word_counts
            ),
            *_repetition_ratios(hashes, doc_ids, len(texts)),
            *_repetition_ratios(trigrams, doc_ids[2:][is_same_doc], len(texts)),
            *_repetition_ratios(
                tokens.caseless_hashes(line_starts, line_ends), line_doc_ids, len(texts)
            ),
        ]
    )


def _classify_character(sign: str) -> int:
    checks = (
        sign.isalpha() and not sign.isupper(),
        sign.isupper(),
        sign.isdigit(),
        sign == "\n",
    )
    return (*checks, sign.isspace(), sign in STOPS, sign in PAUSES, True).index(True)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _repetition_ratios(
    hashes: np.ndarray, doc_ids: np.ndarray, num_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct-item ratio and the relative frequency of its most common item."""
    run_bounds = find_run_bounds(np.sort(doc_ids << 40 | (hashes >> 24).view(np.int64)))
    doc_bounds = np.searchsorted(doc_ids[run_bounds[:-1]], np.arange(num_docs + 1))
    item_counts = np.bincount(doc_ids, minlength=num_docs)
    top_counts = reduce_runs(np.diff(run_bounds), doc_bounds, np.maximum)
    return _safe_ratio(np.diff(doc_bounds), item_counts), _safe_ratio(
        top_counts, item_counts
    )
