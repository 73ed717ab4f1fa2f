"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import re
from array import array
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyard.llm.arrays import Ragged

# Bytes of text encoded per chunk. Larger chunks have a higher share of repeated words.
ENCODE_CHUNK_BYTES = 1 << 21

# A task clears its cache of encoded words once the estimated size exceeds this limit.
CACHE_BYTES = 80 << 20
CACHE_ENTRY_BYTES = 150

# ASCII and Latin-1 letters.
LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]"

# Normalizers and pre-tokenizers for which a word's token ids do not depend on adjacent words.
LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
KEEP_MATCHES = {"type": "Split", "behavior": "Removed", "invert": True}
LOCAL_PRE_TOKENIZERS = (
    [BYTE_LEVEL | {"use_regex": True}],
    [
        KEEP_MATCHES | {"pattern": {"Regex": WORD_PATTERN}},
        BYTE_LEVEL | {"use_regex": False},
    ],
)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition, shipped with each task, and the end-of-document id."""

    definition: str
    end_id: int
    id_type: str

    @classmethod
    def load(cls, file: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Load ``file`` from ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
        definition = path.read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, "<u2" if max_id < 2**16 else "<u4")


class Encoder:
    """Encodes texts without truncation, adding no special tokens except the end-of-document id.

    If the tokenizer is known to treat words independently, texts are split into words and each
    distinct word is encoded only once. This produces the same ids several times faster.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._tokenize_word = self._tokenizer.model.tokenize
        self._memo, self._memo_bytes = {}, 0

        config = json.loads(vocabulary.definition)
        self._is_local = _tokenizes_words_independently(config)
        # Never split before a byte that can occur inside a special token.
        special_bytes = "".join(
            token["content"] for token in config["added_tokens"]
        ).encode()
        self._ends_word = np.array(
            [byte < 128 and byte not in special_bytes for byte in range(256)]
        )
        self._is_plain_word = re.compile(f" ?{LETTER_PATTERN}+").fullmatch
        self._spelling = self._model_spelling() if self._is_local else {}

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each UTF-8 text. Invalid bytes become replacement characters."""
        boundaries = texts.offsets
        if self._is_local:
            is_boundary = self._word_bounds(texts)
            is_boundary[texts.offsets] = True
            boundaries = is_boundary.nonzero()[0]
        pieces = Ragged(texts.values, boundaries).to_binary().dictionary_encode()

        if self._memo_bytes > CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        get_cached = self._memo.get
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        encoded = [get_cached(piece) or self._learn(piece) for piece in distinct_pieces]
        packed = Ragged.of_bytes(
            pa.array(encoded, pa.large_binary()).take(pieces.indices)
        )

        ids = packed.values.view(np.uint32).astype(self._vocabulary.id_type)
        offsets = packed.offsets[boundaries.searchsorted(texts.offsets)] // 4
        terminated_ids = np.insert(ids, offsets[1:], self._vocabulary.end_id)
        return Ragged(terminated_ids, offsets + np.arange(len(offsets)))

    def _word_bounds(self, texts: Ragged) -> np.ndarray:
        """Mark guaranteed pre-tokenizer split points: after a word and at its leading space."""
        data = texts.values
        is_letter = (data | 32) - np.uint8(ord("a")) < 26
        # Latin-1 letters are two bytes that start with 0xC3; so are the signs × and ÷.
        is_accented = (
            (data[:-1] == 0xC3) & (data[1:] >> 6 == 2) & (data[1:] | 32 != 0xB7)
        )
        starts_letter = is_letter.copy()
        ends_letter = is_letter.copy()
        starts_letter[:-1] |= is_accented
        ends_letter[1:] |= is_accented
        starts_letter[texts.starts[texts.lengths > 0]] = False

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & starts_letter[1:]
        is_boundary[2:-1] |= (
            (data[:-2] == ord(".")) & (data[1:-1] == ord("\n")) & starts_letter[2:]
        )
        word_ends = (ends_letter[:-1] & ~is_letter[1:]).nonzero()[0] + 1
        is_boundary[word_ends[self._ends_word[data[word_ends]]]] = True
        return is_boundary

    def _learn(self, piece: bytes) -> bytes:
        text = piece.decode(errors="replace")
        if self._is_local and self._is_plain_word(text):
            ids = [
                token.id
                for token in self._tokenize_word(text.translate(self._spelling))
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        self._memo[piece] = packed = array("I", ids).tobytes()
        self._memo_bytes += len(piece) + len(packed) + CACHE_ENTRY_BYTES
        return packed

    def _model_spelling(self) -> dict[int, str]:
        """Map each letter, and a word's leading space, to its normalized, pre-tokenized form."""

        def preprocess(text: str) -> str:
            if self._tokenizer.normalizer is not None:
                text = self._tokenizer.normalizer.normalize_str(text)
            return self._tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]

        letters = re.findall(LETTER_PATTERN, bytes(range(256)).decode("latin-1"))
        return str.maketrans(
            dict(zip(letters, map(preprocess, letters))) | {" ": preprocess(" a")[:-1]}
        )


def _tokenizes_words_independently(config: dict) -> bool:
    def get_steps(stage: dict | None, sequence_key: str) -> list[dict]:
        return stage.get(sequence_key, [stage]) if stage else []

    def is_simple_token(token: dict) -> bool:
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not depends_on_context and bool(
            re.fullmatch(r"<[!-~]+>", token["content"])
        )

    normalizers = get_steps(config["normalizer"], "normalizers")
    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    keeps_spaces = pre_tokenizers == LOCAL_PRE_TOKENIZERS[0]
    return (
        pre_tokenizers in LOCAL_PRE_TOKENIZERS
        and all(step in LOCAL_NORMALIZERS and not keeps_spaces for step in normalizers)
        and all(map(is_simple_token, config["added_tokens"]))
        and not config["model"].get("dropout")
    )
