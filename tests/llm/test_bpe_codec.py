import json
import random
import string
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from donorkeep.llm import bpe_codec
from donorkeep.llm.bpe_model import BpeModel
from donorkeep.llm.tokenizing import vocabulary_path
from tests.llm.corpus import documents, with_edge_case_rows
from tests.support import make_dataframe

FRAGMENTS = [
    *"the ing inter national A É é ́ ß İ ΟΔΟΣ 12 's 'll ' 😀 梦 . = - </w> <| qzxj".split(),
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
    *"    \n\t\r\x0b\x0c\x1c\x00\x85\xa0 ᠎ ​ 　à",
]


def _generate_texts(count: int) -> list[str]:
    rng = random.Random(1)

    def sample_fragment() -> str:
        if rng.random() < 0.1:
            return chr(
                rng.randrange(
                    *rng.choice([(0, 0x800), (0, 0xD800), (0x10000, 0x20000)])
                )
            )
        return rng.choice(FRAGMENTS) * rng.choice([1] * 12 + [2, 3, 40])

    return [
        "".join(sample_fragment() for _ in range(size % 60)) for size in range(count)
    ]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return vocabulary_path(request.param)


@pytest.fixture(scope="module")
def package(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def model(path):
    return BpeModel.load(path)


def test_encode_and_decode_match_reference_on_fuzzed_texts(model, package):
    texts = _generate_texts(3000)
    expected = [
        encoding.ids
        for encoding in package.encode_batch(texts, add_special_tokens=False)
    ]
    for row_slice in (slice(0, 0), slice(0, 1), slice(7, 1500), slice(None)):
        ids = model.encode(pa.array(texts)[row_slice])
        assert ids.to_pylist() == expected[row_slice]
        assert model.decode(ids).to_pylist() == package.decode_batch(
            expected[row_slice], skip_special_tokens=False
        )


def test_plain_words_skip_pre_tokenizer_and_match_reference(
    model, package, monkeypatch
):
    rng = random.Random(2)
    letters = (
        "etaoinsh" * 6 + string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
    )

    def generate_word() -> str:
        lowercase = "".join(rng.choices(letters, k=rng.choice([1, 2, 3, 5, 8, 80])))
        return f" {rng.choice(['', rng.choice(string.ascii_uppercase)])}{lowercase}{rng.choice(['', *'.,!?;:'])}"

    texts = ["".join(generate_word() for _ in range(size)) for size in range(80)]
    monkeypatch.setattr(model, "_pre_tokenise", None)
    expected = [
        encoding.ids
        for encoding in package.encode_batch(texts, add_special_tokens=False)
    ]
    assert model.encode(pa.array(texts)).to_pylist() == expected


def test_splits_word_exactly_at_bigrams_absent_from_all_tokens(model, package):
    word = "theqzxjingvqkxzqjwq"
    tokens = [token.removesuffix("</w>") for token in package.get_vocab()]
    boundary_mask = [
        not any(word[index : index + 2] in token for token in tokens)
        for index in range(len(word))
    ]
    expected = "".join(
        letter + " " * is_boundary for letter, is_boundary in zip(word, boundary_mask)
    ).split()
    assert model.fragments(word) == expected and len(expected) > 1


@pytest.mark.parametrize("chunk_bytes", [50, bpe_codec.CHUNK_BYTES])
def test_ids_match_reference_regardless_of_chunk_boundaries(
    spark, path, package, chunk_bytes
):
    rows = with_edge_case_rows([*_generate_texts(90), " " * 700])
    expected = Counter()
    for doc_id, text in rows:
        ids = package.encode(text or "", add_special_tokens=False).ids
        expected[
            doc_id, tuple(ids), package.decode(ids, skip_special_tokens=False)
        ] += 1
    actual = bpe_codec.encode(
        documents(spark, rows), path, chunk_bytes, with_decoded=True
    ).collect()
    assert Counter((row.doc_id, tuple(row.ids), row.text) for row in actual) == expected
    assert {(row.row_id, row["a.b"]) for row in actual} == {("extra", "extra")}


def test_byte_level_vocabulary_round_trips_all_texts(spark):
    path = vocabulary_path("byte_bpe_50k.json")
    texts = _generate_texts(60)
    encoded_df = bpe_codec.encode(
        make_dataframe(spark, zip(texts), "text string"), path, chunk_bytes=200
    )
    assert encoded_df.columns == ["ids"]
    assert sorted(
        row.text for row in bpe_codec.decode(encoded_df, path).collect()
    ) == sorted(texts)


def test_decode_skips_invalid_token_ids(spark, path, package):
    id_lists = [None, [], [500, None, -7, 10**12, 600], [127, 64, 172, 253, 64]]
    df = make_dataframe(
        spark,
        [(*row, "old") for row in enumerate(id_lists)],
        "place int, ids array<long>, text string",
    )
    decoded = [row.text for row in sorted(bpe_codec.decode(df, path).collect())]
    assert decoded == [
        None,
        "",
        package.decode([500, 600]),
        package.decode(id_lists[3]),
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"decoder": {"type": "Fuse"}},
        {"pre_tokenizer": {"type": "Whitespace"}},
        {
            "pre_tokenizer": {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            }
        },
    ],
)
def test_rejects_unsupported_tokenizer_config(change):
    config = json.loads(
        Path(vocabulary_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="The tokenizer"):
        BpeModel(json.dumps(config | change))
