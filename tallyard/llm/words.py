"""Tokenize batches of text into 64-bit hashes of words and word shingles.

Text is split on ASCII whitespace, and only A-Z are lowercased.
"""

import numpy as np

from tallyard.llm.arrays import GOLDEN_GAMMA, Ragged, hash_spans, concat_ranges, mix64

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in is it
    not of on or she that the their there they this to was we were which will with would you

    als auch auf aus bei das dass dem den der des die ein eine er es für hat ich im ist mit nach
    nicht sich sie sind und von war wie wird zu

    au avec ce dans de du elle en est et il je la le les ne nous par pas plus pour que qui se sont
    sur un une à

    al como con del el las lo los más no para pero por su sus una y
    """.split())


def hash_words(texts: Ragged) -> tuple[Ragged, Ragged]:
    """Return the hash and byte length of every word, grouped by text."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]).lower(), np.uint8)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    bounds = (in_word[1:] != in_word[:-1]).nonzero()[0] + 1
    starts = bounds[::2].copy()
    lengths = bounds[1::2] - bounds[::2]
    offsets = starts.searchsorted(texts.offsets + np.arange(len(texts) + 1))
    return Ragged(hash_spans(data, starts, lengths), offsets), Ragged(lengths, offsets)


def hash_shingles(words: Ragged, n_words: int) -> Ragged:
    """Hash every shingle of ``n_words`` words. Shorter texts yield one, or none if empty."""
    pad_offsets = np.arange(len(words)) * (n_words - 1)
    padded = np.zeros(len(words.values) + (len(words) + 1) * (n_words - 1), np.uint64)
    padded[concat_ranges(words.starts + pad_offsets, words.lengths)] = words.values
    hashes = padded
    for shift in range(1, n_words):
        hashes = hashes[:-1] * GOLDEN_GAMMA + padded[shift:]
    counts = np.maximum(words.lengths - n_words + 1, words.lengths > 0)
    return Ragged.of_lengths(
        mix64(hashes[concat_ranges(words.starts + pad_offsets, counts)]), counts
    )
