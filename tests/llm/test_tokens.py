"""Check token encoding and decoding against the SentencePiece library."""

from __future__ import annotations

import random
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_same_rows, create_df
from tripmart.llm.inputs import get_default_tokenizer_path
from tripmart.llm.tokens import Codec, decode, encode
from tripmart.llm.vocabulary import read_vocabulary

TEXTS = [
    *EDGE_CASE_TEXTS,
    "  two  spaces " + " " * 70,
    "<s> <unk> <0x41>",
    "日本語のテキスト, русский текст, ｆｕｌｌ",
    "def f(x):\n\treturn x**2  # =====================",
    "a" * 300_001,
    "日本語" * 50_000,
    generate_text("unspaced", 20_000).replace(" ", ""),
    generate_text("long", 60_000),
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(get_default_tokenizer_path()))


def write_unigram_model(
    path, byte_fallback: bool, remove_extra_whitespaces: bool, extra_pieces=()
) -> str:
    """Write a synthetic unigram model whose random scores sum without rounding error."""
    model = model_format.ModelProto()
    rng = random.Random(1)
    model.trainer_spec.byte_fallback = byte_fallback
    model.normalizer_spec.remove_extra_whitespaces = remove_extra_whitespaces
    model.pieces.add(piece="<unk>", type=model.SentencePiece.UNKNOWN)
    for byte in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=model.SentencePiece.BYTE)
    stems = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abé", repeat=size)
    ]
    for piece in ["▁", "xy", *stems, *(f"▁{stem}" for stem in stems), *extra_pieces]:
        model.pieces.add(piece=piece, score=-rng.randint(4096, 40_000) / 4096)
    path.write_bytes(model.SerializeToString())
    return str(path)


def test_token_ids_match_sentencepiece_and_round_trip(spark, sample, library):
    texts = [*TEXTS, *pq.read_table(f"{sample}/documents.parquet")["text"].to_pylist()]
    encoded_df = encode(
        create_documents_df(spark, enumerate(texts)),
        get_default_tokenizer_path(),
        verify=True,
    )
    assert_same_rows(
        decode(encoded_df.drop("text"), get_default_tokenizer_path()),
        [
            (n, library.encode(text or ""), True, text or "")
            for n, text in enumerate(texts)
        ],
    )


def test_merges_match_sentencepiece_on_random_piece_sequences(library):
    rng = random.Random(0)
    pieces = [library.id_to_piece(id_) for id_ in range(259, library.vocab_size())]
    texts = [
        "".join(rng.choices(pieces[:limit], k=6))
        for limit in (300, None)
        for _ in range(4000)
    ]
    texts += [
        "".join(rng.choices(chars, k=40))
        for chars in (" a", "-=", "sel", ".*/")
        for _ in range(300)
    ]
    codec = Codec(read_vocabulary(get_default_tokenizer_path()))
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize(
    ("byte_fallback", "trims_spaces", "more_pieces"),
    [(True, False, []), (False, True, []), (False, False, ["a▁b"])],
)
def test_unigram_segmentation_matches_sentencepiece(
    tmp_path, byte_fallback, trims_spaces, more_pieces
):
    path = write_unigram_model(
        tmp_path / "unigram.model", byte_fallback, trims_spaces, more_pieces
    )
    reference = SentencePieceProcessor(model_file=path)
    codec = Codec(read_vocabulary(path))
    rng = random.Random(2)
    texts = ["".join(rng.choices("aabbé  xy€", k=size % 25)) for size in range(500)]
    texts.append("".join(rng.choices("abé", k=400)))
    actual_ids = codec.encode(pa.array(texts))
    expected_ids = reference.encode(texts)
    assert actual_ids.to_pylist() == expected_ids
    assert codec.decode(actual_ids).to_pylist() == [
        reference.decode(ids) for ids in expected_ids
    ]


def test_decode_handles_null_invalid_and_special_ids(spark, library):
    truncated_utf8 = [3 + 0xC3]
    with_bos_eos = [1, *library.encode("hi there"), 2]
    rows = [
        (0, None),
        (1, []),
        (2, [None, -1, 10**6]),
        (3, truncated_utf8),
        (4, with_bos_eos),
        (5, [35]),
    ]
    decoded_df = decode(
        create_df(spark, "n int, token_ids array<int>", rows),
        get_default_tokenizer_path(),
    )
    expected = ["", "", library.decode([0, 0, 0]), "�", "hi there", " "]
    assert_same_rows(decoded_df.select("n", "text"), enumerate(expected))


def test_lossy_encoding_fails_round_trip_check(spark):
    assert (
        not encode(
            create_documents_df(spark, [(1, "a▁b")]), get_default_tokenizer_path(), True
        )
        .first()
        .round_trip
    )
