"""Test encoding, byte spans and decoding against the sentencepiece library."""

import random

import pytest
from sentencepiece import (
    SentencePieceNormalizer,
    SentencePieceProcessor,
    sentencepiece_model_pb2,
)

from carrel.llm.pieces import decode, encode
from carrel.llm.queries import load_tokenizer_model
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_tuples


def generate_edge_case_texts():
    rng = random.Random(8)
    fragments = [
        "the",
        "Été",
        "e\u0301",
        "ﬁ",
        "①",
        "ｶﾞ",
        "㍿",
        "😀",
        "𠜎",
        "▁",
        "<s>",
        "<ﬁx>",
        "12",
    ]
    fragments += ["\u200b", "¨", "\x00", " ", " ", "  ", "\n", "\t", "\u3000", "\ufffd"]
    return [
        "",
        " ",
        "\x01",
        " " * 40,
        *("".join(rng.choices(fragments, k=rng.randint(1, 20))) for _ in range(600)),
    ]


def build_model_variant(
    *,
    rules=None,
    trims=False,
    prefix=True,
    suffix=False,
    byte_fallback=True,
    symbol=None,
):
    """Return a serialized model with the production vocabulary and the given normalisation settings."""
    model = sentencepiece_model_pb2.ModelProto.FromString(load_tokenizer_model())
    spec = model.normalizer_spec
    if rules:
        serialized_spec = SentencePieceNormalizer(
            rule_name=rules
        ).serialized_normalizer_spec()
        spec.precompiled_charsmap = sentencepiece_model_pb2.NormalizerSpec.FromString(
            serialized_spec
        ).precompiled_charsmap
    spec.remove_extra_whitespaces, spec.add_dummy_prefix = trims, prefix
    model.trainer_spec.treat_whitespace_as_suffix, model.trainer_spec.byte_fallback = (
        suffix,
        byte_fallback,
    )
    for piece in model.pieces:
        if piece.type == piece.BYTE and not byte_fallback:
            piece.type = piece.CONTROL
    if symbol:
        model.pieces.add(piece=symbol, type=model.SentencePiece.USER_DEFINED)
    return model.SerializeToString()


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"rules": "nmt_nfkc", "trims": True},
        {"rules": "nfkc_cf", "prefix": False, "symbol": "<ﬁx>"},
        {"rules": "nmt_nfkc", "byte_fallback": False},
        {"rules": "nmt_nfkc", "trims": True, "suffix": True},
    ],
)
def test_ids_spans_and_decoded_text_match_sentencepiece(spark, changes):
    model = build_model_variant(**changes)
    texts = generate_edge_case_texts()
    processor = SentencePieceProcessor(model_proto=model)
    encoded_df = encode(
        create_documents_df(spark, list(enumerate(texts))), model, round_trip=True
    )
    for text, ids, starts, ends, decoded in collect_tuples(
        encoded_df, "text", "ids", "starts", "ends", "decoded"
    ):
        expected = [
            (piece.id, piece.begin, piece.end)
            for piece in processor.encode_as_proto(text).pieces
        ]
        assert list(zip(ids, starts, ends)) == expected, repr(text)
        assert decoded == (processor.decode(ids) if ids else "")


def test_long_text_has_contiguous_spans_and_round_trips(spark):
    model = load_tokenizer_model()
    text = "Ünï 😀\n" + generate_prose(1, 400_000)
    round_trip_df = decode(
        encode(
            create_documents_df(spark, [(1, text)]), model, add_start=True, add_end=True
        ),
        model,
    )
    [(ids, starts, ends, decoded)] = collect_tuples(
        round_trip_df, "ids", "starts", "ends", "decoded"
    )
    assert ids == SentencePieceProcessor(model_proto=model).encode(
        text, add_bos=True, add_eos=True
    )
    assert starts == [0, *ends[:-1]] and ends[-1] == len(text.encode())
    assert decoded == text


def test_handles_nulls_duplicates_empty_input_and_conflicting_columns(spark):
    model = load_tokenizer_model()
    blank_df = encode(
        create_documents_df(spark, [(None, None), (1, ""), (1, "")]),
        model,
        add_end=True,
        round_trip=True,
    )
    assert (
        collect_tuples(blank_df, "ids", "starts", "ends", "decoded")
        == [([2], [0], [0], "")] * 3
    )
    assert (
        collect_tuples(
            decode(
                create_df(spark, "ids array<int>", [(None,), ([],), ([None],)]), model
            ),
            "decoded",
        )
        == [("",)] * 3
    )
    assert encode(create_documents_df(spark, []), model).isEmpty()
    assert_columns_preserved(
        encode(
            with_conflicting_columns(
                create_documents_df(spark, [(1, "a")]), "encoded", "ids"
            ),
            model,
        )
    )
