"""Vectorised byte-pair encoding of Arrow batches, split into independent fragments.

A merge combines two tokens into another vocabulary token. Two bytes that are never adjacent in any token can therefore
never be merged, regardless of context: the text can be split between them and each fragment encoded independently.
"""

import heapq
import json
import re
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from donorkeep.llm.arrays import list_array, sizes_to_offsets
from donorkeep.llm.tokenizing import WordCache

# Byte-level vocabularies map these bytes to the same code points, and all others to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = np.array(
    [*range(256), *sorted(set(range(256)) - set(_PRINTABLE_BYTES))]
)
_BYTE_TO_CHAR = {
    int(byte): chr(code_point) for code_point, byte in enumerate(_CODE_POINT_TO_BYTE)
}
_BYTE_TO_CODE_POINT = np.array(
    [ord(_BYTE_TO_CHAR[byte]) for byte in range(256)], np.uint32
)

# Non-ASCII Unicode whitespace.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(space).encode()[-2:]) for space in _UNICODE_SPACES
]

_PROBE_TEXT = "It's  12 o'clock,\n\n\tisn't it?\r\n Ünï-code ́    ... 梦 end. "
# A plain word consists of Latin letters (only the first may be uppercase) and an optional trailing punctuation mark.
_SMALL_LETTERS, _MARKS = "a-zß-öø-ÿ", ".,!?;:"
_PLAIN_WORD_PATTERN = f"^ [A-Z]?[{_SMALL_LETTERS}]+[{_MARKS}]?$"
_PLAIN_WORD_PROBES = (
    " Word",
    " déjà",
    " Straße",
    *[f" naïve{mark}" for mark in _MARKS],
)
_GAP = -1
_NO_MERGE = 2**30
_MAX_VECTORISED_FRAGMENT_LENGTH = 64


def _flatten_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of non-empty texts and a mask marking the last one of each text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    is_last = np.zeros(len(code_points), bool)
    is_last[sizes_to_offsets(np.fromiter(map(len, texts), np.int64))[1:] - 1] = True
    return code_points, is_last


def _content(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _identity(words: pa.Array) -> pa.Array:
    return words


def _normalise_words(words: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.ascii_ltrim_whitespace(words))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text before every whitespace run that starts with ASCII whitespace. Null texts produce no words."""
    data, offsets = _content(texts.cast(pa.string()).fill_null(""))
    is_space = (data == ord(" ")) | (
        data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    suffixes = data[after_multibyte - 2].astype(int) << 8 | data[after_multibyte - 1]
    is_boundary[after_multibyte[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.string(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return list_array(words, np.searchsorted(boundaries, offsets))


class _MergeTable:
    """Ranked BPE merge rules. Within a fragment, the lowest-ranked pair is merged first; ties go to the leftmost."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        self._pairs = pd.Index(list(self._rank_of), np.int64)
        self._ranks = np.array([*self._rank_of.values(), _NO_MERGE])
        self._results = np.array([merged for *_, merged in rules], np.int64)

    def apply(self, ids: np.ndarray) -> None:
        """Apply merges in place. Each fragment must be surrounded by ``_GAP``, which also fills vacated positions."""
        gaps = np.flatnonzero(ids == _GAP)
        bounds = np.column_stack([gaps[:-1] + 1, gaps[1:]])
        sizes = np.diff(gaps) - 1
        self._merge_side_by_side(
            ids, bounds[(sizes > 1) & (sizes <= _MAX_VECTORISED_FRAGMENT_LENGTH)]
        )
        for start, stop in bounds[sizes > _MAX_VECTORISED_FRAGMENT_LENGTH]:
            ids[start - 1 : stop + 1] = self._merged_by_heap(
                ids[start - 1 : stop + 1].tolist()
            )

    def _merge_side_by_side(self, ids: np.ndarray, bounds: np.ndarray) -> None:
        """Run vectorised rounds of one merge per fragment until no merge applies."""

        def merge_priorities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (
                self._ranks.take(self._pairs.get_indexer(ids[left] << 32 | ids[right]))
                << 32
                | left
            )

        positions = np.arange(len(ids))
        prev_pos = positions - 1
        next_pos = np.roll(positions, -1)
        queue = merge_priorities(positions, next_pos)
        while len(bounds):
            best = np.minimum.reduceat(queue, bounds.ravel())[::2]
            bounds = bounds[best >> 32 < _NO_MERGE]
            best = best[best >> 32 < _NO_MERGE]
            left = best & (2**32 - 1)
            right = next_pos[left]
            ids[left], ids[right], queue[right] = (
                self._results[best >> 32],
                _GAP,
                _NO_MERGE << 32,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            queue[left], queue[prev_pos[left]] = merge_priorities(
                left, next_pos[left]
            ), merge_priorities(prev_pos[left], left)

    def _merged_by_heap(self, ids: list[int]) -> list[int]:
        """Merge one long ``_GAP``-delimited fragment using a heap, as a scan per merge would take quadratic time."""
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def merge_priority(left: int) -> int:
            return (
                self._rank_of.get(ids[left] << 32 | ids[next_pos[left]], _NO_MERGE)
                << 32
                | left
            )

        heap = sorted(map(merge_priority, range(len(ids) - 1)))
        while (best := heapq.heappop(heap)) >> 32 < _NO_MERGE:
            if best == merge_priority(left := best & (2**32 - 1)):
                right = next_pos[left]
                ids[left], ids[right] = int(self._results[best >> 32]), _GAP
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                heapq.heappush(heap, merge_priority(left))
                heapq.heappush(heap, merge_priority(prev_pos[left]))
        return ids


class BpeModel:
    """A byte-level BPE tokenizer, loaded from and pickled as the JSON format of the ``tokenizers`` library.

    The library is used only for normalisation and pre-tokenisation, once per distinct non-plain word. Splitting,
    merging and decoding are implemented here.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        _check_supported(config)
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        preprocessor = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalise = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._pre_tokenise = preprocessor.pre_tokenizer.pre_tokenize_str

        # Each added token gets its own code point after the byte-level alphabet and is never merged.
        self._added_letters = {
            token: chr(len(_CODE_POINT_TO_BYTE) + i)
            for i, token in enumerate(added_tokens)
        }
        self._added = re.compile(
            f"({'|'.join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
        )
        byte_token_ids = [
            [vocab[_BYTE_TO_CHAR[byte] + end] for byte in _CODE_POINT_TO_BYTE]
            for end in ("", suffix)
        ]
        self._letter_ids = np.array(
            [[*ids, *added_tokens.values()] for ids in byte_token_ids]
        )
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._merges = _MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )

        code_points, is_last = _flatten_code_points(
            [
                token.removesuffix(suffix) or token
                for token in vocab.keys() - added_tokens.keys()
            ]
        )
        self._joinable = np.zeros((self._letter_ids.shape[1],) * 2, bool)
        self._joinable[code_points[~is_last], code_points[1:][~is_last[:-1]]] = True

        self._joins_bytes = config["decoder"] is not None
        id_to_token = {i: token for token, i in (vocab | added_tokens).items()}
        self._token_bytes = pa.array(
            [self._bytes_of(id_to_token.get(i)) for i in range(max(id_to_token) + 2)],
            pa.large_binary(),
        )
        self._spell_plain = self._plain_spelling()
        self._memo = WordCache(
            self._encode_words if self._spell_plain else self._encode_any
        )
        probe_words = split_words(pa.array([_PROBE_TEXT])).values.to_pylist()
        if self._pieces(_PROBE_TEXT) != list(
            chain.from_iterable(map(self._pieces, probe_words))
        ):
            raise ValueError(
                "The tokenizer's pieces must not reach from a word into the white space after it"
            )

    @classmethod
    def load(cls, path: str) -> "BpeModel":
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self):
        return type(self), (self._definition,)

    def _bytes_of(self, token: str | None) -> bytes | None:
        if token and self._joins_bytes and token not in self._added_letters:
            return bytes(_CODE_POINT_TO_BYTE[list(map(ord, token))].tolist())
        return token and token.encode()

    def _pieces(self, word: str) -> list[str]:
        """Normalise and pre-tokenise a word into pieces with one character per byte."""
        if word in self._added_letters:
            return [self._added_letters[word]]
        if self._added.search(word):
            return [
                piece
                for part in self._added.split(word)
                for piece in self._pieces(part)
            ]
        return [piece for piece, _ in self._pre_tokenise(self._normalise(word))]

    def _ends_fragment(
        self, code_points: np.ndarray, is_piece_end: np.ndarray
    ) -> np.ndarray:
        return is_piece_end | ~self._joinable[code_points, np.roll(code_points, -1)]

    def fragments(self, text: str) -> list[str]:
        """Split a text into independently encoded fragments, written in the vocabulary's byte-level alphabet."""
        code_points, is_piece_end = _flatten_code_points(self._pieces(text))
        boundaries = np.flatnonzero(self._ends_fragment(code_points, is_piece_end)) + 1
        return [
            "".join(map(chr, fragment))
            for fragment in np.split(code_points, boundaries)[:-1]
        ]

    def _encode_letters(
        self,
        code_points: np.ndarray,
        is_piece_end: np.ndarray,
        word_offsets: np.ndarray,
    ) -> pa.ListArray:
        """Return the token ids of each word, given the concatenated code points and the word offsets."""
        boundaries = np.append(
            0, np.flatnonzero(self._ends_fragment(code_points, is_piece_end)) + 1
        )
        ids = np.insert(
            self._letter_ids[is_piece_end.view(np.uint8), code_points], boundaries, _GAP
        )
        self._merges.apply(ids)
        token_offsets = sizes_to_offsets(ids != _GAP)[
            word_offsets + np.searchsorted(boundaries, word_offsets)
        ]
        return list_array(ids[ids != _GAP].astype(np.int32), token_offsets)

    def _encode_any(self, words: pa.Array) -> pa.ListArray:
        pieces = list(map(self._pieces, words.to_pylist()))
        code_points, is_piece_end = _flatten_code_points(
            list(chain.from_iterable(pieces))
        )
        word_offsets = np.append(0, np.flatnonzero(is_piece_end) + 1)[
            sizes_to_offsets(np.fromiter(map(len, pieces), np.int64))
        ]
        return self._encode_letters(code_points, is_piece_end, word_offsets)

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode normalised plain words, treating the letters as one piece and any punctuation mark as another."""
        data, offsets = _content(words)
        is_piece_end = np.roll(np.isin(data, list(_MARKS.encode())), -1)
        is_piece_end[offsets[1:] - 1] = True
        return self._encode_letters(
            _BYTE_TO_CODE_POINT.take(data), is_piece_end, offsets
        )

    def _plain_spelling(self) -> Callable[[pa.Array], pa.Array] | None:
        """Return the normaliser for plain words, or None if ``_encode_plain`` cannot match the tokenizer's output."""
        if any(
            re.fullmatch(f"[A-Z{_SMALL_LETTERS}{_MARKS}]+", token)
            for token in self._added_letters
        ):
            return None
        probes = pa.array(_PLAIN_WORD_PROBES)
        expected = self._encode_any(probes)
        return next(
            (
                normalise
                for normalise in (_identity, _normalise_words)
                if self._encode_plain(normalise(probes)) == expected
            ),
            None,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_ids = self._encode_plain(self._spell_plain(words.filter(is_plain)))
        ids = pa.concat_arrays([plain_ids, self._encode_any(words.filter(~is_plain))])
        return ids.take(
            np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum())
            - 1
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text in full, without adding special tokens. Null texts produce no ids."""
        return self._memo.encode(split_words(texts))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, including special tokens. Null and unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._token_bytes) - 1
        tokens = self._token_bytes.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        joined = pc.binary_join(
            list_array(tokens, offsets),
            pa.scalar(b"" if self._joins_bytes else b" ", tokens.type),
        )
        if self._joins_bytes:
            joined = pa.array(
                [data.decode(errors="replace") for data in joined.to_pylist()],
                pa.string(),
            )
        return pc.if_else(ids.is_valid(), joined.cast(pa.string()), None)


def _check_supported(config: dict) -> None:
    model = config["model"]
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    requirements = {
        "a byte-level BPE model": model["type"] == "BPE"
        and "ByteLevel" in json.dumps(config["pre_tokenizer"]),
        "plain merges": not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "no decoder or the byte-level one": (
            config["decoder"] or {"type": "ByteLevel"}
        )["type"]
        == "ByteLevel",
        "added tokens that are matched as they stand and hold no white space": not any(
            any(map(token.get, flags)) or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The tokenizer needs {' and '.join(unmet)}")
