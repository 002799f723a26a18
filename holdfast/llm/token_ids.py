"""Encode texts to token ids with the ``tokenizers`` library, tokenizing each distinct word only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from holdfast.llm.batches import Words, to_list_array, lengths_to_offsets

# Size limit of each worker's word cache. Exceeding it clears the cache, which doesn't affect the results.
MAX_REMEMBERED_WORDS = 1_500_000
# Synthetic text used to detect whether a tokenizer is sensitive to whitespace, case or attached punctuation.
_PROBE = "The  cat's Hat, THE end.\n\nIt is 42!\tWhy? a b; Élan: x#y "


def _joined(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate each group of ``counts[i]`` consecutive lists into a single list."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(lengths_to_offsets(counts)), lists.values
    )


class TextEncoder:
    """Encodes texts without special tokens, truncation or padding.

    If the tokenizer drops whitespace, folds case and splits on punctuation, a word's token ids don't depend on its
    context, so they are cached per word. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()
        probe = pa.array(
            [
                _PROBE,
                *(
                    token.content
                    for token in self.tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        self.goes_by_word = self._by_word(probe) == self._by_text(probe)

    @property
    def encode(self) -> Callable[[pa.Array], pa.ListArray]:
        """The encoding function. Storing it as an attribute would keep the encoder alive through a reference cycle."""
        return self._by_word if self.goes_by_word else self._by_text

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _by_text(self, texts: pa.Array) -> pa.ListArray:
        encoded = (
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return pa.array(encoded, pa.list_(pa.uint32()))

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        words = Words.of(texts)
        # Normalize only plain words: combining marks and special tokens may depend on the original case.
        is_plain = pc.match_substring_regex(words.vocabulary, r"^[\pL.,;:!?#*$%&]*$")
        normalized = pc.replace_substring_regex(
            pc.ascii_lower(words.vocabulary), r"([a-z])([.,;:!?#*$%&])", r"\1 \2"
        )
        parts = Words.of(pc.if_else(is_plain, normalized, words.vocabulary))
        ids_per_word = _joined(
            self._remembered(parts.vocabulary).take(parts.codes), parts.counts
        )
        return _joined(ids_per_word.take(words.codes), words.counts)

    def _remembered(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding and caching any misses. ``words`` must be distinct."""
        if len(self.words) > MAX_REMEMBERED_WORDS:
            self._forget()
        words = words.cast(pa.large_string())
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[pc.index_in(self.words, words).fill_null(-1).to_numpy()] = (
            np.arange(len(self.words))
        )
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        new_words = words.take(misses)
        new_ids = [
            self._ask(new_words[start : start + 256].to_pylist())
            for start in range(0, len(new_words), 256)
        ]
        self.words, self.ids = pa.concat_arrays(
            [self.words, new_words]
        ), pa.concat_arrays([self.ids, *new_ids])
        return self.ids.take(cache_indices[:-1])

    def _ask(self, words: list[str]) -> pa.ListArray:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(np.array(encoding.ids, np.uint32), lengths)
