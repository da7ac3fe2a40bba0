"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

import os
from array import array
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelftally.llm.memo import MemoCache
from shelftally.llm.tasks import to_binary_array

_REMEMBERED_WORDS = 1 << 20
_ENCODE_BATCH_SIZE = 2_000
_WORDS_PER_LINE = 64

_LATIN_LETTERS = "".join(
    letter for letter in map(chr, range(256)) if letter.isupper() or letter.islower()
)
_PUNCTUATION_MARKS = ".,;:!?)#$%&*"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default ``TOKENIZER_DIR``), which every node must have."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class Encoder:
    """Encodes texts as arrays of ``id_type``, the narrowest unsigned type that fits the vocabulary.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. Each distinct word is
    then encoded once and kept in a bounded cache, which is several times faster than encoding whole texts. If it is
    also case-insensitive and splits off trailing punctuation, such variants of a Latin word share one cache entry.
    """

    def __init__(self, path: str):
        # Only tokenization needs this package. Import it lazily so that all operators can be imported without it.
        from tokenizers import Tokenizer

        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self._by_word = self._drops_white_space()
        self._by_stem = self._by_word and self._ignores_case_and_marks()
        self._ends_word = self._word_end_flags()
        self._recall = MemoCache(self._encode_words, _REMEMBERED_WORDS)

    def encode(self, texts: list[str], eos_id: int) -> pa.Array:
        """Return each text's token ids, followed by ``eos_id``, packed as bytes."""
        eos, empty = (
            pa.scalar(raw, pa.large_binary())
            for raw in (np.array(eos_id, self.id_type).tobytes(), b"")
        )
        if self._by_word:
            words = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
            dict_encoded = words.flatten().dictionary_encode()
            parts = (
                _split_stems_and_punctuation(dict_encoded.dictionary)
                if self._by_stem
                else [dict_encoded.dictionary]
            )
            word_ids = pc.binary_join_element_wise(*map(self._word_ids, parts), empty)
            ids = pc.binary_join(
                pa.ListArray.from_arrays(
                    words.offsets, word_ids.take(dict_encoded.indices)
                ),
                empty,
            )
        else:
            ids = pa.array(self._encode_each(texts), pa.large_binary())
        return pc.binary_join_element_wise(ids, eos, empty)

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of ids that ``encode`` produces for each text, including the EOS token."""
        return (
            pc.binary_length(self.encode(texts, 0)).to_numpy() // self.id_type.itemsize
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        return self._recall(dict_encoded.dictionary).take(dict_encoded.indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_latin = pc.and_(
            pc.utf8_is_alpha(words), pc.equal(pc.utf8_ltrim(words, _LATIN_LETTERS), "")
        )
        is_other = pc.invert(is_latin)
        other_ids = pa.array(
            self._encode_each(words.filter(is_other).to_pylist()), pa.large_binary()
        )
        ids = pc.replace_with_mask(
            pa.nulls(len(words), other_ids.type), is_other, other_ids
        )
        return pc.replace_with_mask(
            ids, is_latin, self._encode_in_lines(words.filter(is_latin))
        )

    def _encode_in_lines(self, latin_words: pa.Array) -> pa.Array:
        """Encode alphabetic words in joined lines for speed, or one by one if the ids don't mark every word's end."""
        words = latin_words.to_numpy(zero_copy_only=False).tolist()
        if words and self._ends_word.any():
            line_starts = range(0, len(words), _WORDS_PER_LINE)
            lines = (
                " ".join(words[start : start + _WORDS_PER_LINE])
                for start in line_starts
            )
            ids = np.frombuffer(
                b"".join(self._encode_each([line])[0] for line in lines), self.id_type
            )
            word_ends = np.flatnonzero(self._ends_word[ids])
            if len(word_ends) == len(words):
                return to_binary_array(ids, np.diff(word_ends, prepend=-1))
        return pa.array(self._encode_each(words), pa.large_binary())

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        batches = (
            texts[start : start + _ENCODE_BATCH_SIZE]
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
        )
        encoded = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return [
            array(self.id_type.char, encoding.ids).tobytes()
            for batch in encoded
            for encoding in batch
        ]

    def _word_end_flags(self) -> np.ndarray:
        """Return a mask, indexed by token id, of the tokens that have the end-of-word suffix."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        tokens = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self._tokenizer.get_vocab_size())
        )
        return np.array([bool(suffix) and token.endswith(suffix) for token in tokens])

    def _drops_white_space(self) -> bool:
        words = ["One", "small", "probe,", "2", "'s", "é"]
        probe_texts = [
            sep + sep.join(words) + sep
            for sep in (" ", "  ", "\t", "\n", "\v", "\f", "\r")
        ]
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return set(self._encode_each(probe_texts)) == {
            b"".join(self._encode_each(words))
        } and all(len(content.split()) == 1 for content in added_tokens)

    def _ignores_case_and_marks(self) -> bool:
        words = [
            *(f"{letter}a{letter}." for letter in _LATIN_LETTERS),
            *(f"Word{mark}{mark}," for mark in _PUNCTUATION_MARKS),
        ]
        stem_ids, punct_ids = (
            self._encode_each(part.to_pylist())
            for part in _split_stems_and_punctuation(pa.array(words))
        )
        return self._encode_each(words) == [
            stem + punct for stem, punct in zip(stem_ids, punct_ids)
        ]


def _split_stems_and_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split Latin-letter words into lowercase stems and trailing punctuation. Other words are left unchanged."""
    stems = pc.ascii_rtrim(words, _PUNCTUATION_MARKS)
    suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
    is_latin = pc.equal(
        pc.binary_length(pc.ascii_rtrim(suffixes, _PUNCTUATION_MARKS)), 0
    )
    return [
        pc.if_else(is_latin, pc.utf8_lower(stems), words),
        pc.if_else(is_latin, suffixes, pa.scalar("", words.type)),
    ]


@cache
def encoder(path: str) -> Encoder:
    """Return the per-process encoder for a vocabulary, so that its word cache is reused across tasks."""
    return Encoder(path)
