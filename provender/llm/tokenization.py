"""SentencePiece encoding and decoding using the ``tokenizers`` library, with parity checks.

The model file is parsed and converted once (see ``piece_model``). Each task encodes batches on
multiple threads. If the model allows it, each distinct word in a batch is encoded only once, which
also makes it cheap enough to verify every result against the ``sentencepiece`` library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from provender.llm.piece_model import CONTROL, SPACE_MARKER, SentencePieceModel

_ENCODED_FIELDS = ["token_ids", "parity", "round_trip"]
_TEXT_BYTES_PER_BATCH = 1 << 21
# Both libraries use a few hundred bytes of memory per input byte or token id.
_SENTENCEPIECE_BYTES_PER_CALL = 1 << 17
_WORDS_PER_CHUNK = 64
# Matches the first space after a word, unless it ends the text. The next word's dummy prefix
# restores that space.
_WORD_BREAK_PATTERN = re.compile(f" (?<=[^ {SPACE_MARKER}] )(?=.)", re.DOTALL)


class SentencePieceCodec:
    """A picklable SentencePiece encoder and decoder that runs on Arrow arrays in Spark tasks."""

    def __init__(self, model_file: bytes, threads: int = 2):
        model = SentencePieceModel.parse(model_file)
        self._model_file = model_file
        self._threads = threads
        self._definition = model.tokenizer().to_str()
        self._by_word = model.words_are_independent
        # Normalisation can remove a word entirely, including its space marker.
        normalises = model.character_map or model.squeeze_spaces
        self._bundle = _WORDS_PER_CHUNK if self._by_word and not normalises else 1
        self._begins_word = np.array(
            [piece.text[:1] == SPACE_MARKER for piece in model.pieces]
        )
        self._spoken = np.ones(len(model.pieces), bool)
        self._spoken[model.ids_of(CONTROL)] = False

    def __getstate__(self) -> dict:
        return {
            k: v for k, v in vars(self).items() if k not in ("_tokenizer", "_original")
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("RAYON_NUM_THREADS", str(self._threads))
        tokenizer = Tokenizer.from_str(self._definition)
        # Disable the per-model word cache: the library's threads never free it, which leaks about
        # 10 MB per task.
        tokenizer.model._resize_cache(0)
        return tokenizer

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model_file)

    def encode(self, texts: pa.Array, verify: bool = True) -> Iterator[pa.StructArray]:
        """Yield each text's ``token_ids``, ``parity`` and ``round_trip``, in batches."""
        batches = list(_parts(texts, pc.binary_length, _TEXT_BYTES_PER_BATCH))
        segments, offsets = zip(*map(self._split, batches))
        segments = pa.chunked_array(segments).unify_dictionaries().chunks
        pa.default_memory_pool().release_unused()
        segment_ids, is_mismatch = self._encode_distinct(segments[0].dictionary, verify)
        for batch, batch_segments, text_offsets in zip(batches, segments, offsets):
            batch_ids = segment_ids.take(batch_segments.indices)
            ids = pa.ListArray.from_arrays(
                batch_ids.offsets.take(text_offsets), batch_ids.values
            )
            parity = round_trip = pa.nulls(len(batch), pa.bool_())
            if verify:
                mismatch_indices = np.flatnonzero(
                    is_mismatch[batch_segments.indices.to_numpy()]
                )
                parity = np.diff(np.searchsorted(mismatch_indices, text_offsets)) == 0
                round_trip = pc.equal(self.decode(ids), batch)
            yield pa.StructArray.from_arrays(
                [ids, parity, round_trip], _ENCODED_FIELDS, mask=batch.is_null()
            )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        texts = []
        for batch in _parts(ids, pc.list_value_length, _SENTENCEPIECE_BYTES_PER_CALL):
            rows = [
                self._spoken_ids(row.values) if row.is_valid else [] for row in batch
            ]
            decoded = self._tokenizer.decode_batch(rows, skip_special_tokens=False)
            texts.append(pa.array(decoded, pa.string()))
        return pc.if_else(ids.is_valid(), pa.concat_arrays(texts), None)

    def _spoken_ids(self, row: pa.Array) -> list[int]:
        ids = row.drop_null().to_numpy()
        ids = ids[(ids >= 0) & (ids < len(self._spoken))]
        return ids[self._spoken[ids]].tolist()

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded segments of all texts and each text's start offset."""
        segments = [pa.array(self._units(text.as_py()), pa.string()) for text in texts]
        dict_encoded = (
            pa.chunked_array(segments, pa.string()).combine_chunks().dictionary_encode()
        )
        return dict_encoded, np.cumsum([0, *map(len, segments)])

    def _encode_distinct(
        self, segments: pa.Array, verify: bool
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each segment's ids and, with ``verify``, a mask of ``sentencepiece`` mismatches."""
        ids, mismatch_masks = [], [np.zeros(0, bool)]
        for chunk in _parts(segments, pc.binary_length, _SENTENCEPIECE_BYTES_PER_CALL):
            batch = chunk.to_numpy(zero_copy_only=False).tolist()
            ids.append(self._encode_units(batch))
            if verify:
                mismatch_masks.append(self._differences(batch, ids[-1]))
        return pa.concat_arrays(ids), np.concatenate(mismatch_masks)

    def _units(self, text: str | None) -> list[str]:
        """Split a text into non-empty segments that can be encoded independently."""
        if not text or not self._by_word:
            return [text] if text else []
        words = text.split(" ")
        return (
            _WORD_BREAK_PATTERN.split(text)
            if SPACE_MARKER in text or not all(words)
            else words
        )

    def _encode_units(self, segments: list[str]) -> pa.Array:
        """Encode segments, in chunks where possible to amortise the high per-sequence overhead.

        Every word starts with a space marker, so the markers give the word boundaries as long as
        no other piece starts with one.
        """
        encode_batch = partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        chunks = [
            segments[i : i + self._bundle]
            for i in range(0, len(segments), self._bundle)
        ]
        ids, offsets = [], []
        for chunk, encoding in zip(chunks, encode_batch(chunks, is_pretokenized=True)):
            chunk_ids = encoding.ids
            word_starts = (
                np.flatnonzero(self._begins_word[chunk_ids]).tolist()
                if len(chunk) > 1
                else [0]
            )
            if len(word_starts) != len(chunk):
                word_starts = accumulate(
                    (len(word) for word in encode_batch(chunk[:-1])), initial=0
                )
            offsets += [len(ids) + start for start in word_starts]
            ids += chunk_ids
        return pa.ListArray.from_arrays([*offsets, len(ids)], pa.array(ids, pa.int32()))

    def _differences(self, segments: list[str], actual_ids: pa.Array) -> np.ndarray:
        expected_ids = self._original.encode(segments, num_threads=self._threads)
        if actual_ids.equals(pa.array(expected_ids, actual_ids.type)):
            return np.zeros(len(segments), bool)
        return np.array(
            [
                actual != expected
                for actual, expected in zip(actual_ids.to_pylist(), expected_ids)
            ]
        )


def encode(
    docs: DataFrame,
    codec: SentencePieceCodec,
    verify: bool = True,
    text_column: str = "text",
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each text, without truncation or BOS/EOS tokens.

    With ``verify``, ``parity`` is whether the ``sentencepiece`` library produces the same ids, and
    ``round_trip`` is whether they decode to the original text, which can fail with a normalising
    model or a literal ``▁``. Without ``verify``, both are null. Null text produces nulls, and
    empty text produces no ids. Rows are encoded independently, so duplicates are preserved.
    Existing columns are preserved unless they share a name with one of the four output columns.
    """

    @F.arrow_udf("token_ids array<int>, parity boolean, round_trip boolean")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from codec.encode(texts, verify)
            # Spark reuses Python workers, which would otherwise retain this memory in later jobs.
            pa.default_memory_pool().release_unused()

    result = encode_udf(text_column)
    return docs.withColumns(
        {
            "token_ids": result["token_ids"],
            "n_tokens": F.array_size(result["token_ids"]).cast("long"),
            "parity": result["parity"],
            "round_trip": result["round_trip"],
        }
    )


def decode(
    df: DataFrame,
    codec: SentencePieceCodec,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode token ids into ``text_column``. A null array gives null, and an empty one empty text.

    Control, null and out-of-vocabulary ids are skipped. All rows and other columns are preserved.
    """
    decode_udf = F.arrow_udf(lambda ids: codec.decode(ids), "string")
    return df.withColumn(text_column, decode_udf(ids_column))


def _parts(values: pa.Array, size_fn: Callable, limit: int) -> Iterator[pa.Array]:
    """Split an array into one or more slices, each with a total size of about ``limit``."""
    slice_ids = np.cumsum(size_fn(values).fill_null(0).to_numpy()) // limit
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(values)]
    return (values[start:stop] for start, stop in zip(boundaries, boundaries[1:]))
