import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closebook.llm import bpe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    "\u3000",
    "\x1c",
    "\x85",
    "'s",
    "'LL",
    "e\u0301",
    "Σ",
    "12",
]
EDGE_CASE_FRAGMENTS += [
    " Word",
    "\nÞÿß",
    "ÀÉ×",
    ".",
    ",",
    "?\N{COMBINING LONG SOLIDUS OVERLAY}",
]
EDGE_CASE_FRAGMENTS += [
    "aaaaa",
    "!!!",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "the",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def both(path) -> tuple[bpe.Vocabulary, Tokenizer]:
    return bpe.Vocabulary(path), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encode_and_decode_match_tokenizers_library(both, texts):
    vocabulary, tokenizer = both
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == tokenizer.decode_batch(expected, False)


@pytest.mark.parametrize("packed", [False, True])
def test_encodes_and_decodes_dataframe_without_truncation(spark, path, both, packed):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        generate_text(1, 100_000),
        "ab" * 20_001,
        "z" * 4097,
    ]
    tokenizer = both[1]
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    encoded_df = bpe.encode(
        make_documents_df(spark, texts), path, packed=packed, with_decoded=True
    )
    rows = collect_sorted_by_id(encoded_df)
    assert [
        np.frombuffer(r.ids, "<u4").tolist() if packed else r.ids for r in rows
    ] == expected
    assert [row.n_tokens for row in rows] == list(map(len, expected))
    decoded = [
        row.decoded for row in collect_sorted_by_id(bpe.decode(encoded_df, path))
    ]
    assert (
        decoded
        == [row.decoded for row in rows]
        == tokenizer.decode_batch(expected, False)
    )
    if tokenizer.decoder:
        assert decoded == [text or "" for text in texts]


def test_null_and_unknown_ids_are_skipped(both):
    vocabulary, tokenizer = both
    ids = pa.array([None, [], [300, None, 10**6, -1, 172]], pa.list_(pa.int32()))
    assert vocabulary.decode(ids).to_pylist() == ["", "", tokenizer.decode([300, 172])]


def test_rejects_unsupported_tokenizer_config(path, tmp_path):
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    spec["model"]["dropout"] = 0.1
    (modified_path := tmp_path / "tokenizer.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        bpe.Vocabulary(str(modified_path))
    with pytest.raises(ValueError, match="later merge"):
        bpe.MergeTable([(2, 0, 3), (0, 1, 2)])
