"""Encode whole texts as token IDs, stored as little-endian unsigned 32-bit integers."""

import os
from array import array
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from strandline.llm.batches import Words
from strandline.runtime import BATCH_BYTES

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_CACHED_WORDS = 1_000_000

# Latin letters, which Unicode normalisation neither changes nor merges.
_LETTERS = "".join(
    filter(
        str.isalpha,
        map(chr, [*range(0x41, 0x7B), *range(0xC0, 0x130), *range(0x131, 0x180)]),
    )
)
_PROBE_TEXT = "It's  Twelve, 12.5%\tÉTÉ Straße...\n\n(don't) é ́x İı ΟΔΟΣ 字字 a b <|endoftext|> End. "


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled. Defaults to DEFAULT_TOKENIZER in $TOKENIZER_DIR."""
    tokenizer = Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextEncoder:
    """Encodes each text as is, without adding special tokens. Nulls are treated as empty strings."""

    slab_bytes = 1 << 18

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __call__(self, texts: pa.Array) -> pa.Array:
        encodings = self.tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [array("I", encoding.ids).tobytes() for encoding in encodings], pa.binary()
        )


class WordEncoder(TextEncoder):
    """A much faster equivalent of TextEncoder for case-insensitive tokenizers that encode each word independently.

    Each distinct word is encoded once and cached. Plain words (Latin letters only) are split from trailing full stops
    and commas, normalised with a per-letter lookup table derived from the tokenizer, and passed directly to its model.
    """

    slab_bytes = BATCH_BYTES

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        pre_tokens = (
            tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(c)
            )
            for c in _LETTERS
        )
        self.spelling = {
            ord(letter): parts[0][0] for letter, parts in zip(_LETTERS, pre_tokens)
        }
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts.cast(pa.string()))
        trimmed = pc.ascii_rtrim(words.vocabulary, ".,")
        is_plain = _is_plain_word(trimmed)
        stems = pc.if_else(is_plain, pc.ascii_lower(trimmed), words.vocabulary)
        suffixes = pc.if_else(is_plain, pc.utf8_ltrim(words.vocabulary, _LETTERS), "")
        ids = self._remembered(pa.concat_arrays([stems, suffixes]))
        word_ids = pc.binary_join_element_wise(
            ids[: len(stems)], ids[len(stems) :], b""
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(words.offsets, word_ids.take(words.codes)),
            b"",
        )

    def _remembered(self, words: pa.Array) -> pa.Array:
        if len(self.words) > MAX_CACHED_WORDS:
            self.words, self.ids = (
                self.words[: MAX_CACHED_WORDS // 2],
                self.ids[: MAX_CACHED_WORDS // 2],
            )
        n_cached = len(self.words)
        encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        self.words = encoded.dictionary
        self.ids = pa.concat_arrays(
            [self.ids, self._encode_words(self.words[n_cached:])]
        )
        return self.ids.take(encoded.indices[n_cached:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = _is_plain_word(words).to_numpy(zero_copy_only=False)
        tokenize = self.tokenizer.model.tokenize
        get_id = attrgetter("id")
        plain_ids = [
            array("I", map(get_id, tokenize(word.translate(self.spelling)))).tobytes()
            for word in words.filter(is_plain).to_numpy(zero_copy_only=False)
        ]
        ids = pa.concat_arrays(
            [
                super().__call__(words.filter(~is_plain)),
                pa.array(plain_ids, pa.binary()),
            ]
        )
        return ids.take(np.argsort(np.argsort(is_plain, kind="stable"), kind="stable"))


def _is_plain_word(words: pa.Array) -> pa.Array:
    return pc.equal(pc.utf8_ltrim(words, _LETTERS), "")


def select_encoder(tokenizer: Tokenizer) -> type[TextEncoder]:
    """Return WordEncoder if it is compatible with the tokenizer, otherwise TextEncoder.

    The tokenizer must use an end-of-word suffix, and both encoders must produce the same IDs on edge-case inputs.
    """
    end_of_word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not (end_of_word_suffix and tokenizer.normalizer and tokenizer.pre_tokenizer):
        return TextEncoder
    probe = pa.array([_PROBE_TEXT, " ".join(_LETTERS), _LETTERS])
    return (
        WordEncoder
        if WordEncoder(tokenizer)(probe) == TextEncoder(tokenizer)(probe)
        else TextEncoder
    )
