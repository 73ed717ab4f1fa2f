"""Text quality features, computed over the full content of each text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyard.llm.arrays import Ragged
from tallyard.llm.words import STOP_WORDS, hash_shingles, hash_words

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t",
    "line_break": b"\n\r",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "bracket": b"()[]{}<>\"'",
    "symbol": b"#$%&*+/=@\\^_`|~",
    "non_ascii": bytes(range(128, 256)),
}


def compute_text_statistics(texts: Ragged) -> dict[str, np.ndarray]:
    """Return per-text values keyed by statistic name. All statistics are 0 for an empty text."""
    return _byte_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)


def _byte_statistics(texts: Ragged) -> dict[str, np.ndarray]:
    counts = np.array([np.bincount(text, minlength=256) for text in texts]).reshape(
        -1, 256
    )
    shares = _safe_ratio(counts, texts.lengths[:, None])
    return {
        "log_bytes": np.log1p(texts.lengths),
        "byte_entropy": -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(
            axis=1
        ),
        **{
            f"{name}_share": shares[:, list(codes)].sum(axis=1)
            for name, codes in BYTE_CLASSES.items()
        },
    }


def _word_statistics(texts: Ragged) -> dict[str, np.ndarray]:
    words, word_sizes = hash_words(texts)
    stop_words, _ = hash_words(Ragged.of_bytes(pa.array([" ".join(STOP_WORDS)])))
    is_stop_word = pc.is_in(words.values, pa.array(stop_words.values)).to_numpy(False)
    repeats_previous = words.values == np.roll(words.values, 1)
    repeats_previous[words.starts[words.lengths > 0]] = False
    _, counts = words.tally()
    trigrams = hash_shingles(words, 3)
    n_repeated_trigrams = trigrams.lengths - trigrams.tally()[0].lengths

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return _safe_ratio(Ragged(word_values, words.offsets).sums(), words.lengths)

    return {
        "log_words": np.log1p(words.lengths),
        "mean_word_bytes": mean_per_text(word_sizes.values),
        "short_word_share": mean_per_text(word_sizes.values <= 2),
        "long_word_share": mean_per_text(word_sizes.values >= 15),
        "stop_word_share": mean_per_text(is_stop_word),
        "echoed_word_share": mean_per_text(repeats_previous),
        "distinct_word_share": _safe_ratio(counts.lengths, words.lengths),
        "top_word_share": _safe_ratio(
            np.array([row.max(initial=0) for row in counts]), words.lengths
        ),
        "repeated_phrase_share": _safe_ratio(n_repeated_trigrams, trigrams.lengths),
    }


def _line_statistics(texts: Ragged) -> dict[str, np.ndarray]:
    lines_per_text = [list(filter(None, text.tobytes().splitlines())) for text in texts]
    n_lines = np.array([len(lines) for lines in lines_per_text])
    n_distinct = np.array([len(set(lines)) for lines in lines_per_text])
    return {
        "log_line_bytes": np.log1p(_safe_ratio(texts.lengths, n_lines)),
        "repeated_line_share": _safe_ratio(n_lines - n_distinct, n_lines),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
