import random
import re
from collections import Counter
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from donorkeep.llm import piece_codec
from donorkeep.llm.piece_lattice import best_states
from donorkeep.llm.queries import PIECE_MODEL
from donorkeep.llm.tokenizing import vocabulary_path
from tests.llm.corpus import documents, with_edge_case_rows
from tests.support import make_dataframe

MODEL_PATH = vocabulary_path(PIECE_MODEL)
FRAGMENTS = ["the", "ing", "inter", "national", "a", "é", "ß", "12", *"😀𐍈梦.=-\n   "]


def _generate_texts(count: int) -> list[str]:
    rng = random.Random(1)
    fragment_lists = [
        [rng.choice(FRAGMENTS) * rng.choice([1, 1, 1, 2, 19]) for _ in range(size)]
        for size in range(count)
    ]
    return ["".join(fragments) for fragments in fragment_lists]


@pytest.mark.parametrize("count", range(1, 8))
def test_best_states_returns_highest_scoring_path(count):
    rng = np.random.default_rng(count)
    sizes = [1, *rng.integers(1, 4, count)]
    matrices = [rng.normal(size=shape) for shape in pairwise(sizes)]
    best_path = max(
        product(*map(range, sizes)),
        key=lambda path: sum(map(np.ndarray.item, matrices, pairwise(path))),
    )
    assert tuple(best_states(matrices)) == best_path


@pytest.mark.parametrize("chunk_characters", [32, 101, piece_codec.CHUNK_CHARACTERS])
def test_token_ids_match_sentencepiece_regardless_of_chunk_size(
    spark, chunk_characters
):
    rows = with_edge_case_rows(
        [*_generate_texts(90), " " * 700, "<s> </s> <0x41> <unk>"]
    )
    processor = SentencePieceProcessor(model_file=MODEL_PATH)
    encoded_df = piece_codec.encode(
        documents(spark, rows), MODEL_PATH, chunk_characters
    )
    actual = piece_codec.decode(encoded_df, MODEL_PATH).collect()
    expected = Counter(
        (doc_id, tuple(processor.encode(text or "")), text or "")
        for doc_id, text in rows
    )
    assert Counter((row.doc_id, tuple(row.ids), row.text) for row in actual) == expected
    assert max(row.n_chunks for row in actual) == 100_001 // chunk_characters
    assert {row.row_id for row in actual} == {"extra"}


def test_unigram_model_finds_optimal_segmentation(spark, tmp_path):
    # Reuse the pieces and scores as a unigram model by appending a trainer field that overrides the model type.
    path = tmp_path / "unigram.model"
    path.write_bytes(Path(MODEL_PATH).read_bytes() + bytes([0x12, 2, 0x18, 1]))
    processor = SentencePieceProcessor(model_file=str(path))
    rng = random.Random(2)
    texts = [
        "the" + "".join(rng.choices(["the", "ing", " inter", "national", " a"], k=60))
        for _ in range(20)
    ]
    piece_scores = {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in range(259, len(processor))
    }
    for row in piece_codec.encode(
        documents(spark, enumerate(texts)), str(path), 50
    ).collect():
        text, best_scores = processor.normalize(texts[row.doc_id]), [0.0]
        for end in range(1, len(text) + 1):
            best_scores.append(
                max(
                    best_scores[start] + piece_scores.get(text[start:end], -np.inf)
                    for start in range(end)
                )
            )
        assert row.n_chunks > 1 and processor.decode(row.ids) == texts[row.doc_id]
        assert sum(processor.get_score(row.ids)) == best_scores[-1]


def test_decode_handles_null_special_and_invalid_ids(spark):
    hello_ids = SentencePieceProcessor(model_file=MODEL_PATH).encode("Hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None],
        [*hello_ids, 10**6],
        [3 + 0xFF],
    ]
    decoded_df = piece_codec.decode(
        make_dataframe(spark, [(ids,) for ids in id_lists], "ids array<int>"),
        MODEL_PATH,
    )
    assert [row.text for row in decoded_df.collect()] == [
        None,
        "",
        "Hello",
        "Hello ⁇ ",
        "Hello ⁇ ",
        "�",
    ]


def test_consecutive_unknowns_merge_across_chunks_without_byte_fallback(
    spark, tmp_path
):
    # Mark the byte pieces as unused and append a trainer field that disables byte fallback.
    model_bytes = re.sub(
        rb"(?s)(?<=<0x[0-9A-F]{2}>\x15....\x18)\x06",
        b"\x05",
        Path(MODEL_PATH).read_bytes(),
    )
    path = tmp_path / "plain.model"
    path.write_bytes(model_bytes + bytes([0x12, 3, 0x98, 0x02, 0]))
    processor = SentencePieceProcessor(model_file=str(path))
    text = "the " + "𐍈" * 150 + " a 𐍈"
    (row,) = piece_codec.encode(documents(spark, [(1, text)]), str(path), 32).collect()
    assert (
        row.n_chunks > 3
        and row.ids == processor.encode(text)
        and row.ids.count(processor.unk_id()) == 2
    )
