"""Load a SentencePiece model as a lattice, and encode and decode Arrow batches with it.

The ``sentencepiece`` package supplies the vocabulary and the normaliser; segmentation is done by the lattice.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from donorkeep.llm.arrays import (
    binary_array,
    list_array,
    sizes_to_offsets,
    slices_by_budget,
)
from donorkeep.llm.piece_lattice import Lattice, MergeRule
from donorkeep.llm.tokenizing import WordCache

SPACE_MARKER = "▁"

_LATTICE_CHARACTERS = 2**17
_DECODE_BATCH_IDS = 2**17
# Field numbers and enum values from the model's protobuf schema.
_PIECES, _TRAINER_SPEC, _NORMALISER_SPEC = 1, 2, 3
_PIECE_TYPE, _USER_DEFINED = 3, 4
_MODEL_TYPE, _UNIGRAM, _BPE = 3, 1, 2
_ADD_DUMMY_PREFIX = 3


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        byte, offset = message[offset], offset + 1
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += size
            yield field_number, message[offset - size : offset]


class PieceModel:
    """A unigram or BPE model without user-defined symbols. Pickled as raw bytes, so executors need no model file."""

    def __init__(self, content: bytes):
        self._content = content
        self._processor = SentencePieceProcessor(model_proto=content)
        self._pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        specs = {_TRAINER_SPEC: {}, _NORMALISER_SPEC: {}}
        for field_number, value in _fields(content):
            if field_number in specs:
                specs[field_number].update(_fields(value))
        self._kind = specs[_TRAINER_SPEC].get(_MODEL_TYPE, _UNIGRAM)
        self._adds_space = specs[_NORMALISER_SPEC].get(_ADD_DUMMY_PREFIX, True)
        self._memo = WordCache(self._encode_words)

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        model = cls(Path(path).read_bytes())
        pieces = (
            piece
            for field_number, piece in _fields(model._content)
            if field_number == _PIECES
        )
        piece_types = {dict(_fields(piece)).get(_PIECE_TYPE) for piece in pieces}
        if model._kind not in (_UNIGRAM, _BPE) or _USER_DEFINED in piece_types:
            raise ValueError(
                f"{path} is no unigram or BPE model without user-defined symbols"
            )
        return model

    def __reduce__(self):
        return type(self), (self._content,)

    @cached_property
    def _ordinary(self) -> dict[str, int]:
        processor = self._processor
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self._pieces)
            if not any(check(piece_id) for check in special_checks)
        }

    @cached_property
    def splits_words(self) -> bool:
        """True if no piece extends from a word into the following space, so every path splits at word boundaries."""
        return not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self._ordinary
        )

    @cached_property
    def longest_piece(self) -> int:
        return max(map(len, self._ordinary))

    @cached_property
    def lattice(self) -> Lattice:
        scores = self._processor.get_score(list(range(len(self._pieces))))
        unknown_id = self._processor.unk_id()
        if self._kind == _BPE:
            rule = MergeRule(self._ordinary, scores)
            buildable = {
                piece: piece_id
                for piece, piece_id in self._ordinary.items()
                if rule.buildable[piece_id]
            }
            return Lattice(buildable, np.zeros(len(scores)), unknown_id, rule)
        weights = np.array(scores)
        # Apply SentencePiece's penalty so that an unknown character scores lower than any piece.
        weights[unknown_id] = weights[list(self._ordinary.values())].min() - 10
        return Lattice(self._ordinary, weights, unknown_id, None)

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array(
            self._processor.piece_to_id([f"<0x{value:02X}>" for value in range(256)])
        )

    @cached_property
    def unknown_run_id(self) -> int | None:
        """The id emitted for a run of consecutive unknown characters, or None if the model uses byte fallback."""
        return (
            None
            if self._processor.is_byte(int(self._byte_ids[0]))
            else self._processor.unk_id()
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The surface form of each id, as bytes."""
        surfaces = [
            self._processor.decode([piece_id]).encode()
            for piece_id in range(len(self._pieces))
        ]
        for piece, piece_id in self._ordinary.items():
            surfaces[piece_id] = piece.replace(SPACE_MARKER, " ").encode()
        for value, piece_id in enumerate(self._byte_ids.tolist()):
            if self._processor.is_byte(piece_id):
                surfaces[piece_id] = bytes([value])
        return pa.array(surfaces, pa.large_binary())

    def normalise(self, texts: pa.Array) -> pa.StringArray:
        """Apply the model's normaliser, which replaces spaces with ``SPACE_MARKER``. Nulls are treated as empty."""
        encoded = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array(
            [self._processor.normalize(text) for text in encoded], pa.binary()
        ).view(pa.string())

    def _spell_unknown(
        self, pieces: np.ndarray, characters: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Encode unknown characters with byte fallback if available, or else collapse each run into one unknown id."""
        is_unknown = pieces == self._processor.unk_id()
        if self.unknown_run_id is None:
            unknown_bytes = [
                chr(character).encode() for character in characters[is_unknown].tolist()
            ]
            id_counts = np.ones(len(pieces), np.int64)
            id_counts[is_unknown] = list(map(len, unknown_bytes))
            ids = np.repeat(pieces, id_counts)
            ids[np.repeat(is_unknown, id_counts)] = self._byte_ids[
                np.frombuffer(b"".join(unknown_bytes), np.uint8)
            ]
        else:
            id_counts = np.append(1, ~(is_unknown[1:] & is_unknown[:-1]))[: len(pieces)]
            id_counts[offsets[offsets < len(pieces)]] = 1
            ids = np.repeat(pieces, id_counts)
        return list_array(ids.astype(np.int32), sizes_to_offsets(id_counts)[offsets])

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        batches = slices_by_budget(
            pc.binary_length(words).to_numpy() + 1, _LATTICE_CHARACTERS
        )
        encoded = [
            self._spell_unknown(*self.lattice.segment(words[batch].to_pylist()))
            for batch in batches
        ]
        return pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()

    def encode_normalised(self, texts: Sequence[str] | pa.StringArray) -> pa.ListArray:
        """Return each text's best-path ids. Texts are split at boundaries shared by all paths, and words are cached."""
        encoded = pa.array(texts, pa.string()).view(pa.binary()).to_pylist()
        content = np.frombuffer(b"".join(encoded), np.uint8)
        offsets = sizes_to_offsets(list(map(len, encoded)))
        is_boundary = np.zeros(len(content) + 1, bool)
        if self.splits_words:
            first, second, third = SPACE_MARKER.encode()
            spaces = np.flatnonzero(
                (content[:-2] == first)
                & (content[1:-1] == second)
                & (content[2:] == third)
            )
            is_boundary[spaces] = True
            is_boundary[spaces + 3] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(content, boundaries).cast(pa.binary()).view(pa.string())
        return self._memo.encode(
            list_array(words, np.searchsorted(boundaries, offsets))
        )

    def _spell(self, ids: pa.Array) -> pa.Array:
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(self._pieces))
        _, piece_offsets, content = self._surfaces.take(
            np.where(is_valid, flat_ids, self._processor.unk_id())
        ).buffers()
        offsets = np.frombuffer(piece_offsets, np.int64)[
            sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        prefix = " " if self._adds_space else ""
        text_bytes = binary_array(content, offsets).to_pylist()
        texts = [
            text.decode(errors="replace").removeprefix(prefix) for text in text_bytes
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. See ``piece_codec.decode``."""
        batches = slices_by_budget(
            pc.list_value_length(ids).fill_null(0).to_numpy() + 1, _DECODE_BATCH_IDS
        )
        return pa.chunked_array(
            [self._spell(ids[batch]) for batch in batches], pa.string()
        ).combine_chunks()
