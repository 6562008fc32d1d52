import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from donorkeep.llm.tokenizing import JsonTokenizer, vocabulary_path

_FRAGMENTS = [
    *"aBzÉéßÿ×İΣ7.,!?;:'-   \ń\xa0",
    "Word",
    "word",
    "'S",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_case_and_punctuation_variants_match_reference_tokenizer(file_name):
    rng = random.Random(1)
    path = vocabulary_path(file_name)
    tokenizer = JsonTokenizer.load(path)
    reference_tokenizer = Tokenizer.from_file(path)
    texts = [
        None,
        *["".join(rng.choices(_FRAGMENTS, k=size % 25)) for size in range(4000)],
    ]
    for batch in (texts[:1], texts[:2000], texts, texts):
        expected = [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in batch
        ]
        assert tokenizer.encode(pa.array(batch, pa.string())).to_pylist() == expected
