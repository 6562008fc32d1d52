"""Tokenization of Arrow batches, with caching so that each distinct word is encoded only once."""

import os
from collections.abc import Callable, Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from donorkeep.llm.arrays import list_array, sizes_to_offsets

# Bytes of text per encoder call: large enough for most words to repeat, small enough to fit in task memory.
SLICE_BYTES = 2**22

_MAX_CACHE_BYTES = 2**24
_TEXTS_PER_CALL = 1024
_PROBE_TEXT = "It's 12 o'clock,\n\tisn't it?  Ünï-code ́ ... end"
# Latin letters followed by optional clause-ending punctuation.
_PLAIN_WORD_PATTERN = "^([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?;:]*)$"
_PLAIN_WORD_PROBES = ("Word", "WORD,", "Déjà.", "the?!", "end;:")


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


class WordCache:
    """Caches token ids for the first few megabytes of distinct words, which cover nearly all frequent words."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words_per_text: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token ids of each text's words."""
        dict_encoded = words_per_text.flatten().dictionary_encode()
        batch_indices = pc.index_in(self._words, dict_encoded.dictionary)
        hit_indices = batch_indices.drop_null().to_numpy()
        is_new = np.ones(len(dict_encoded.dictionary), bool)
        is_new[hit_indices] = False
        new_words = dict_encoded.dictionary.filter(is_new)
        new_ids = self._encode_words(new_words)
        lookup_table = pa.concat_arrays(
            [self._ids.filter(batch_indices.is_valid()), new_ids]
        )
        lookup_indices = np.argsort(
            np.concatenate([hit_indices, np.flatnonzero(is_new)])
        )
        if (
            self._words.nbytes + self._ids.nbytes + new_words.nbytes + new_ids.nbytes
            <= _MAX_CACHE_BYTES
        ):
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        ids_per_word = lookup_table.take(
            lookup_indices[dict_encoded.indices.to_numpy()]
        )
        return list_array(
            ids_per_word.values,
            ids_per_word.offsets.to_numpy()[words_per_text.offsets.to_numpy()],
        )


def _split_plain_words(words: pa.Array) -> pa.ListArray:
    """Split each plain word into its letters (A-Z lower-cased) and trailing punctuation. Other words are unchanged."""
    spaced = pc.replace_substring_regex(
        pc.ascii_lower(words), _PLAIN_WORD_PATTERN, r"\1 \2"
    )
    return pc.split_pattern(
        pc.if_else(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), spaced, words),
        " ",
    )


class JsonTokenizer:
    """Wraps a ``tokenizers`` tokenizer. It is pickled as its JSON definition, so executors do not need the file.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes words independently, so it is run word by
    word. If it is also case-insensitive and splits off punctuation, the variants of a word share one cached encoding.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        is_cacheable = (
            word_suffix
            and self._ids_of([_PROBE_TEXT]).values
            == self._ids_of(_PROBE_TEXT.split()).values
        )
        self._memo = self._word_memo() if is_cacheable else None

    @classmethod
    def load(cls, path: str) -> "JsonTokenizer":
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self):
        return type(self), (self._definition,)

    def _word_memo(self) -> WordCache:
        cache = WordCache(lambda words: self._ids_of(words.to_pylist()))
        if cache.encode(
            _split_plain_words(pa.array(_PLAIN_WORD_PROBES))
        ) != self._ids_of(_PLAIN_WORD_PROBES):
            return cache
        return WordCache(lambda words: cache.encode(_split_plain_words(words)))

    def _ids_of(self, texts: Sequence[str]) -> pa.ListArray:
        encoded = (
            self._tokenizer.encode_batch_fast(batch, False, False)
            for batch in batched(texts, _TEXTS_PER_CALL)
        )
        ids = [encoding.ids for encoding in chain.from_iterable(encoded)]
        return list_array(
            np.fromiter(chain.from_iterable(ids), np.int32),
            sizes_to_offsets(list(map(len, ids))),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, without truncation or added special tokens. Null texts give an empty list."""
        texts = texts.cast(pa.string()).fill_null("")
        return (
            self._memo.encode(pc.ascii_split_whitespace(texts))
            if self._memo
            else self._ids_of(texts.to_pylist())
        )
