"""Encode texts with a byte-level tokenizer, caching the token ids of each distinct word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from strandline.functions.arrays import (
    CodePointArray,
    lengths_to_offsets,
    pack_binary,
    translate,
    unpack_binary,
)
from strandline.llm.tokens import MAX_CACHED_WORDS, TextEncoder
from strandline.runtime import BATCH_BYTES

_OTHER, _LETTER, _SIGN, _STOP, _GAP = range(5)
# UTF-8 lead bytes of all non-ASCII whitespace characters, keyed by encoded length in bytes.
_MULTIBYTE_SPACE_LEAD_BYTES = {2: b"\xc2", 3: b"\xe1\xe2\xe3"}
# A word that the pre-tokenizer regex never splits: an optional space, then Latin, Greek or Cyrillic letters.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ſΑ-ΡΣ-ώЀ-џ]+$"
_WORDS_PER_CALL = 512


def _classify_byte(byte: int) -> int:
    char = bytes([byte])
    if char.isalpha():
        return _LETTER
    return (
        _GAP
        if char in b" \n"
        else _STOP if char in b".," else _SIGN if byte > ord(" ") else _OTHER
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return byte offsets where the pre-tokenizer regex always splits.

    These are a space or line feed after a visible character, and a full stop or comma after a letter.
    """
    byte_classes = translate(data, _BYTE_CLASSES)
    positions = np.flatnonzero(byte_classes[1:] >= _STOP) + 1
    prev_classes = byte_classes[positions - 1]
    follows_visible = (prev_classes != _OTHER) & (prev_classes != _GAP)
    after_multibyte = np.flatnonzero(data[positions - 1] > 0x7F)
    for length, lead_bytes in _MULTIBYTE_SPACE_LEAD_BYTES.items():
        follows_visible[after_multibyte] &= ~np.isin(
            data[np.maximum(positions[after_multibyte] - length, 0)], list(lead_bytes)
        )
    return positions[
        np.where(
            byte_classes[positions] == _GAP, follows_visible, prev_classes == _LETTER
        )
    ]


class ByteWordEncoder(TextEncoder):
    """A much faster equivalent of `TextEncoder` that splits texts into words and caches each word's token ids."""

    slab_bytes = BATCH_BYTES

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())
        self.model = Tokenizer(tokenizer.model)
        self.model.pre_tokenizer = WhitespaceSplit()
        # The vocabulary maps printable bytes to themselves, and the rest to consecutive code points from U+0100.
        is_printable = np.isin(np.arange(256), list(map(ord, ByteLevel.alphabet())))
        self.spelling = np.where(
            is_printable, np.arange(256), 255 + np.cumsum(~is_printable)
        ).astype("<u2")
        self.spelling[ord("\n")] = ord("\n")
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Return whether this encoder supports the tokenizer.

        It must split by the byte-level regex alone, cover every byte, and have no normalizer and no added token that
        could span a split point.
        """
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        is_plain_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        spans_splits = any(
            t.lstrip or t.rstrip or t.content.isalpha() or set(t.content) & set(" \n.,")
            for t in added_tokens
        )
        has_all_bytes = None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        return (
            is_plain_byte_level
            and has_all_bytes
            and not spans_splits
            and tokenizer.normalizer is None
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        data = unpack_binary(texts, np.uint8)
        text_offsets = lengths_to_offsets(
            pc.binary_length(texts).fill_null(0).to_numpy()
        )
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[_find_safe_split_points(data)] = is_split_point[text_offsets] = (
            True
        )
        split_points = np.flatnonzero(is_split_point)
        words = CodePointArray(data, split_points).to_arrow().dictionary_encode()
        ids = self._remembered(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.LargeListArray.from_arrays(
                np.searchsorted(split_points, text_offsets), ids
            ),
            b"",
        )

    def _remembered(self, words: pa.Array) -> pa.Array:
        if len(self.words) > MAX_CACHED_WORDS:
            self.words, self.ids = (
                self.words[: MAX_CACHED_WORDS // 2],
                self.ids[: MAX_CACHED_WORDS // 2],
            )
        cache_hits = pc.index_in(self.words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[cache_hits.drop_null().to_numpy()] = pc.indices_nonzero(
            cache_hits.is_valid()
        ).to_numpy()
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self.words) + np.arange(is_new.sum())
        new_words = words.filter(is_new)
        self.words, self.ids = pa.concat_arrays(
            [self.words, new_words]
        ), pa.concat_arrays([self.ids, self._encoded(new_words)])
        return self.ids.take(cache_indices)

    def _encoded(self, words: pa.Array) -> pa.Array:
        """Encode words. Plain words go directly to the model in batches, and their ids are split by byte offset."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words = words.filter(is_plain)
        batches = pa.LargeListArray.from_arrays(
            [*range(0, len(plain_words), _WORDS_PER_CALL), len(plain_words)],
            plain_words,
        )
        batch_bytes = pc.binary_join(batches, "\n").cast(pa.binary()).to_pylist()
        model_inputs = [
            self.spelling[np.frombuffer(data, np.uint8)].tobytes().decode("utf-16-le")
            for data in batch_bytes
        ]
        ids = unpack_binary(
            TextEncoder(self.model)(pa.array(model_inputs, pa.string())), np.uint32
        )
        word_offsets = lengths_to_offsets(pc.binary_length(plain_words).to_numpy())
        plain_ids = pack_binary(
            ids,
            np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), word_offsets),
        )
        all_ids = pa.concat_arrays(
            [super().__call__(words.filter(~is_plain)), plain_ids]
        )
        return all_ids.take(
            np.argsort(np.argsort(is_plain, kind="stable"), kind="stable")
        )
