"""SentencePiece encoding with offsets into the original text, and decoding. Requires no shuffle.

Each text is normalised with the model's precompiled character map, recording the source offset of every byte.
The sentencepiece library tokenizes the result with its own normalisation disabled. The pieces' byte lengths then
give their offsets in the normalised text, which are mapped back to offsets in the original text.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from carrel.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    with_arrow_column,
)
from carrel.llm.charmap import SPACE_SYMBOL, Normaliser
from carrel.llm.columns import TEXT_OR_EMPTY, restore_columns, stash_columns

_ENCODED_FIELD_TYPES = {
    "ids": "array<int>",
    "starts": "array<int>",
    "ends": "array<int>",
}


def encode(
    docs: DataFrame,
    model: bytes,
    *,
    add_start: bool = False,
    add_end: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add token ``ids``, identical to the sentencepiece library's, and their byte offsets ``starts`` and ``ends``.

    ``model`` is the content of a model file. It is serialized with the tasks, so executors do not need the file.

    Piece ``i`` covers the UTF-8 byte range ``[starts[i], ends[i])`` of the original text. If a character or
    normalisation rule yields several pieces, the last one gets the span and the others get an empty span, as do
    the BOS and EOS tokens. ``round_trip`` also adds ``decoded``, the text decoded from the ids, in the same pass.

    A null or empty text yields only the requested BOS and EOS tokens. Long texts are not truncated. Rows are
    encoded independently of document ids, duplicates and other columns. Output columns overwrite existing
    columns of the same name.
    """
    fields = _ENCODED_FIELD_TYPES | ({"decoded": "string"} if round_trip else {})
    # Validate the model on the driver to fail fast instead of in every task.
    _PieceEncoder(model, add_start, add_end)

    def make_encode_fn():
        encoder = _PieceEncoder(model, add_start, add_end)
        decoder = SentencePieceProcessor(model_proto=model)

        def encode_chunk(texts: pa.Array) -> pa.Array:
            ids, *spans = encoder(texts)
            decoded = [_decode_chunk(decoder, ids)] if round_trip else []
            return pa.StructArray.from_arrays([ids, *spans, *decoded], list(fields))

        return encode_chunk

    result_type = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in fields.items())}>"
    encoded_df = with_arrow_column(
        stash_columns(docs, text=TEXT_OR_EMPTY), "encoded", result_type, make_encode_fn
    )
    return restore_columns(
        encoded_df, docs, **{name: f"encoded.{name}" for name in fields}
    )


def decode(encoded_df: DataFrame, model: bytes) -> DataFrame:
    """Decode the ``ids`` column into ``decoded``. Null ids are skipped; an out-of-vocabulary id raises an error."""

    def make_decode_fn():
        decoder = SentencePieceProcessor(model_proto=model)
        return lambda ids: _decode_chunk(decoder, ids)

    ids_df = stash_columns(
        encoded_df, ids="CAST(coalesce(array_compact(ids), array()) AS array<int>)"
    )
    return restore_columns(
        with_arrow_column(ids_df, "decoded", "string", make_decode_fn, source="ids"),
        encoded_df,
        "decoded",
    )


def _decode_chunk(decoder: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    ids_per_text = np.split(ids.values.to_numpy(), ids.offsets.to_numpy())[1:-1]
    return pa.array(
        [
            decoder.decode(text_ids.tolist()) if len(text_ids) else ""
            for text_ids in ids_per_text
        ],
        pa.string(),
    )


class _PieceEncoder:
    """Encodes a chunk of texts into lists of ids, start offsets and end offsets. The constructor validates the model."""

    def __init__(self, serialized_model: bytes, add_start: bool, add_end: bool):
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized_model)
        self._normalise = Normaliser(model)
        spec = model.normalizer_spec
        (
            spec.precompiled_charsmap,
            spec.add_dummy_prefix,
            spec.remove_extra_whitespaces,
        ) = (b"", False, False)
        self._segmenter = SentencePieceProcessor(model_proto=model.SerializeToString())
        self._opening, self._closing = [self._segmenter.bos_id()] * add_start, [
            self._segmenter.eos_id()
        ] * add_end
        if -1 in self._opening + self._closing:
            raise ValueError("the model lacks the start or end id that was asked for")

        piece_texts = [piece.piece.replace(SPACE_SYMBOL, " ") for piece in model.pieces]
        if " " not in piece_texts or not spec.escape_whitespaces:
            raise ValueError(
                f"the model must have the piece {SPACE_SYMBOL} and write spaces as it"
            )
        is_byte = [piece.type == piece.BYTE for piece in model.pieces]
        self._widths = np.where(
            is_byte, 1, [len(piece_text.encode()) for piece_text in piece_texts]
        )
        # If no piece spans a word and the following space, no BPE merge does, so words can be tokenized independently.
        self._by_word = (
            model.trainer_spec.model_type == model.trainer_spec.BPE
            and not any(" " in piece_text.lstrip(" ") for piece_text in piece_texts)
        )

    def __call__(self, texts: pa.Array) -> list[pa.ListArray]:
        normalised, source_offsets = zip(
            *map(self._normalise, texts.cast(pa.large_binary()).to_pylist())
        )
        text_offsets = lengths_to_offsets(np.array([len(text) for text in normalised]))
        ids, byte_lengths = self._segment(b"".join(normalised), text_offsets)

        piece_offsets = lengths_to_offsets(byte_lengths)
        list_offsets = np.searchsorted(piece_offsets, text_offsets)
        # Each text has one more source offset than it has bytes, so indices shift by one per preceding text.
        source_offsets = np.concatenate(source_offsets)
        shift = offsets_to_parent_indices(list_offsets)
        text_bounds = text_offsets + np.arange(len(text_offsets))
        text_starts = source_offsets[text_bounds[:-1]]
        text_ends = source_offsets[text_bounds[1:] - 1]
        return [
            self._framed(list_offsets, ids, self._opening, self._closing),
            self._framed(
                list_offsets,
                source_offsets[piece_offsets[:-1] + shift],
                text_starts,
                text_ends,
            ),
            self._framed(
                list_offsets,
                source_offsets[piece_offsets[1:] + shift],
                text_starts,
                text_ends,
            ),
        ]

    def _segment(
        self, text_buffer: bytes, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids and byte lengths for concatenated texts. Each distinct word is tokenized once."""
        is_boundary = np.zeros(len(text_buffer) + 1, bool)
        if self._by_word:
            is_space = np.frombuffer(text_buffer, np.uint8) == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(text_buffer)
        )
        dict_encoded = segments.dictionary_encode()
        unique_segments = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()

        ids_per_segment = (
            self._segmenter.encode(unique_segments, num_threads=1)
            if unique_segments
            else []
        )
        counts = np.fromiter(map(len, ids_per_segment), np.int64, len(ids_per_segment))
        offsets = lengths_to_offsets(counts)
        ids = np.fromiter(chain.from_iterable(ids_per_segment), np.int32, offsets[-1])
        byte_lengths = self._widths[ids]
        for i in np.unique(
            offsets_to_parent_indices(offsets)[ids == self._segmenter.unk_id()]
        ):
            piece_texts = [
                piece.replace(SPACE_SYMBOL, " ")
                for piece in self._segmenter.encode_as_pieces(unique_segments[i])
            ]
            byte_lengths[offsets[i] : offsets[i + 1]] = [
                len(piece.encode()) for piece in piece_texts
            ]

        segment_indices = dict_encoded.indices.to_numpy()
        piece_indices = concat_ranges(offsets[segment_indices], counts[segment_indices])
        return ids[piece_indices], byte_lengths[piece_indices]

    def _framed(
        self, offsets: np.ndarray, values: np.ndarray, bos_values, eos_values
    ) -> pa.ListArray:
        """Build one list per text, prepending ``bos_values`` and appending ``eos_values`` if those tokens were requested."""
        if self._opening:
            values = np.insert(values, offsets[:-1], bos_values)
            offsets = offsets + np.arange(len(offsets))
        if self._closing:
            values = np.insert(values, offsets[1:], eos_values)
            offsets = offsets + np.arange(len(offsets))
        return to_list_array(offsets, values)
