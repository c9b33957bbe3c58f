"""Test BPE encoding and decoding against the tokenizers library as a reference."""

import json
import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfworks.llm import queries
from shelfworks.llm.bpe.files import load_codec
from shelfworks.llm.bpe.tokens import decode_documents, encode_documents
from shelfworks.llm.ragged import from_list_array, to_list_array
from tests.llm.texts import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import (
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    sample_folder,
)

FRAGMENTS = st.sampled_from(
    [
        "<|endoftext|>",
        "<|",
        "'s",
        "'LL",
        "'",
        " ",
        "\n",
        "\x1c",
        "\x85",
        "\u00a0",
        "İ",
        "Σ",
        "ß",
    ]
    + [
        "e\u0301",
        "the",
        "ing",
        "aaa",
        "!!",
        "12",
        "²",
        "日本",
        "📕",
        "  ",
        "\t",
        "\r\n",
        "\u3000",
    ]
)
ANY_TEXT = st.lists(FRAGMENTS | st.text(max_size=3), max_size=12).map("".join)


@pytest.fixture(scope="module")
def lossless_file():
    return Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def lossless(lossless_file):
    return load_codec(lossless_file)


@pytest.fixture(scope="module", params=["folded", "lossless"])
def either(request, codec, tokenizer, lossless, lossless_file):
    """Return each codec paired with the reference tokenizer loaded from the same file."""
    if request.param == "folded":
        return codec, tokenizer
    return lossless, Tokenizer.from_file(str(lossless_file))


def assert_matches_reference_tokenizer(codec, tokenizer, texts):
    expected = [
        enc.ids for enc in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    ids = to_list_array(*codec.encode(pa.array(texts, pa.string())))
    assert ids.to_pylist() == expected
    decoded = tokenizer.decode_batch(expected, skip_special_tokens=False)
    assert codec.decode(ids).to_pylist() == decoded


def test_sample_corpus_matches_reference(spark, tokenizer, sample_documents):
    expected = []
    for doc_id, row in sorted(sample_documents.items()):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), *(sha256(text.encode()).hexdigest() for text in texts))
        )
    assert (
        collect_sorted_rows(queries.bpe_round_trip(spark, sample_folder("sf0.01")))
        == expected
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(ANY_TEXT, min_size=1))
def test_arbitrary_text_matches_reference(either, texts):
    assert_matches_reference_tokenizer(*either, texts)


def test_latin_characters_and_long_words_match_reference(either):
    characters = [f"a{char}b {char} 1{char}!" for char in map(chr, range(0x400))]
    runs = [
        char * length for char in "a!é" for length in (*range(1, 40), 128, 129, 5_000)
    ]
    noise = "".join(random.Random(0).choices("etaoinshr", k=30_000))
    assert_matches_reference_tokenizer(
        *either, [*characters, *runs, noise, "", " " * 300 + "a\n\n"]
    )


def test_lossless_codec_round_trips_text(spark, lossless, sample_documents):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, row["text"]) for doc_id, row in sample_documents.items()),
    ]
    result = decode_documents(
        encode_documents(documents(spark, rows), lossless), lossless
    )
    assert result.filter("decoded = coalesce(text, '')").count() == len(rows)


def test_verify_distinguishes_correct_and_incorrect_tokenizations(codec, tokenizer):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("etaoinshr", k=rng.randint(1, 12))) for _ in range(5_000)
    ]
    proposed = codec.words.propose(*from_list_array(codec.spell(pa.array(words))))
    expected = tokenizer.encode_batch(words, add_special_tokens=False)
    matches = [
        ids == enc.ids
        for ids, enc in zip(to_list_array(*proposed).to_pylist(), expected)
    ]
    assert codec.words.verify(*proposed).tolist() == matches
    assert 500 < sum(matches) < 4_500


def test_edge_case_rows(spark, codec, tokenizer):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    result = decode_documents(encode_documents(docs, codec), codec)
    assert result.columns == docs.columns
    assert "Exchange" not in get_physical_plan(result)
    rows = result.toArrow().to_pylist()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert (
            row["ids"]
            == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == tokenizer.decode(row["ids"], skip_special_tokens=False)


def test_readable_decoding_skips_invalid_token_ids(spark, codec, tokenizer):
    ids = tokenizer.encode("Héllo, 日本語<|endoftext|>x", add_special_tokens=False).ids
    df = make_dataframe(
        spark, "n int, ids array<int>", enumerate([[None, -1, *ids, 10**6], [], None])
    )
    decoded = decode_documents(df, codec, readable=True).drop("ids")
    assert collect_sorted_rows(decoded) == [
        (0, "héllo , 日本語 <|endoftext|> x"),
        (1, ""),
        (2, ""),
    ]


def test_empty_input(spark, codec):
    assert (
        decode_documents(encode_documents(documents(spark, []), codec), codec).collect()
        == []
    )


def test_partial_utf8_decoding_matches_reference(either):
    codec, tokenizer = either
    ids = tokenizer.encode("a 📕 日本語", add_special_tokens=False).ids
    slices = [ids[start:stop] for stop in range(len(ids) + 1) for start in range(stop)]
    expected = tokenizer.decode_batch(slices, skip_special_tokens=False)
    assert codec.decode(pa.array(slices, pa.list_(pa.int32()))).to_pylist() == expected


@pytest.mark.parametrize(
    ("step", "rule"),
    [
        ("normalizer", {"type": "NFKC"}),
        ("pre_tokenizer", {"add_prefix_space": True}),
        ("model", {"dropout": 0.1}),
        ("model", {"type": "Unigram"}),
    ],
)
def test_rejects_unsupported_tokenizer_config(lossless_file, tmp_path, step, rule):
    spec = json.loads(lossless_file.read_text(encoding="utf-8"))
    spec[step] = (spec[step] or {}) | rule
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="Only byte-level BPE"):
        load_codec(tmp_path / "other.json")
