"""Parse a SentencePiece model file and convert it for the ``tokenizers`` library."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Enum values and field numbers from the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_VARINT = 0
_LENGTH_DELIMITED = 2
_FIXED_WIDTHS = {1: 8, 5: 4}


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the vocabulary is its token id."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class SentencePieceModel:
    """The vocabulary and settings from a model file that determine how text is encoded."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, data: bytes) -> SentencePieceModel:
        """Parse a serialised unigram or BPE model. Raise ``ValueError`` for anything else."""
        pieces = []
        settings = {_TRAINER: {}, _NORMALISER: {}}
        for field_number, message in _fields(data):
            if field_number == _PIECES:
                piece = dict(_fields(message))
                (score,) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
                pieces.append(
                    Piece(piece[_TEXT].decode(), score, piece.get(_KIND, NORMAL))
                )
            elif field_number in settings:
                settings[field_number].update(_fields(message))
        trainer = settings[_TRAINER]
        normaliser = settings[_NORMALISER]
        if not pieces or trainer.get(_ALGORITHM, UNIGRAM) not in (UNIGRAM, BPE):
            raise ValueError("Not a SentencePiece unigram or BPE model")
        if trainer.get(_MARKER_AS_SUFFIX) or not normaliser.get(_ESCAPE_SPACES, True):
            raise ValueError(
                "Only models that mark the space before a word are supported"
            )
        return cls(
            pieces,
            trainer.get(_ALGORITHM, UNIGRAM),
            bool(trainer.get(_BYTE_FALLBACK)),
            trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            normaliser.get(_CHARACTER_MAP, b""),
            bool(normaliser.get(_DUMMY_PREFIX, True)),
            bool(normaliser.get(_SQUEEZE_SPACES, True)),
        )

    def ids_of(self, kind: int) -> list[int]:
        """Return the ids of all pieces of the given kind."""
        return [
            piece_id for piece_id, piece in enumerate(self.pieces) if piece.kind == kind
        ]

    @property
    def words_are_independent(self) -> bool:
        """Whether encoding each word separately gives the same ids as encoding the whole text."""
        spans_words = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        may_insert_spaces = bool(self.character_map) and not self.squeeze_spaces
        return self.dummy_prefix and not spans_words and not may_insert_spaces

    def tokenizer(self) -> Tokenizer:
        """Build a ``Tokenizer`` with the same normaliser, space marker, scores and byte fallback."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = normalizers.Sequence(list(self._normalisers()))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(list(self._boundaries()))
        steps = [decoders.ByteFallback(), decoders.Fuse()]
        if self.dummy_prefix:
            steps.append(decoders.Strip(SPACE_MARKER, left=1))
        tokenizer.decoder = decoders.Sequence(
            [*steps, decoders.Metaspace(SPACE_MARKER, "never")]
        )
        return tokenizer

    def _normalisers(self) -> Iterator[normalizers.Normalizer]:
        if self.character_map:
            yield normalizers.Precompiled(self.character_map)
        if self.squeeze_spaces:
            yield normalizers.Replace(Regex(r"\A +| +\z|(?<= ) +"), "")
        if self.dummy_prefix:
            yield normalizers.Prepend(SPACE_MARKER)
        yield normalizers.Replace(" ", SPACE_MARKER)

    def _boundaries(self) -> Iterator[pre_tokenizers.PreTokenizer]:
        """Isolate user-defined symbols and stop a literal ``<0x41>`` from matching a byte piece."""
        if symbols := [
            self.pieces[piece_id].text for piece_id in self.ids_of(USER_DEFINED)
        ]:
            longest_first = sorted(symbols, key=len, reverse=True)
            escaped = (
                "".join(rf"\x{{{ord(c):x}}}" for c in symbol)
                for symbol in longest_first
            )
            yield pre_tokenizers.Split(Regex("|".join(escaped)), "isolated")
        if self.byte_fallback and (symbols or self.algorithm == UNIGRAM):
            yield pre_tokenizers.Split(
                Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
            )

    def _spelling(self, piece: Piece) -> str:
        """Return the vocabulary string for a piece.

        Control and unused pieces get a leading space. Normalised text has no spaces, so a literal
        ``<s>`` in the input cannot match them.
        """
        if piece.kind == UNKNOWN:
            return self.unknown_surface
        return f" {piece.text}" if piece.kind in (CONTROL, UNUSED) else piece.text

    def _unigram(self) -> models.Unigram:
        vocab = [(self._spelling(piece), piece.score) for piece in self.pieces]
        return models.Unigram(vocab, self.ids_of(UNKNOWN)[0], self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build the BPE model, inferring the merges because the model file does not store them.

        Any two pieces that concatenate to a third form a merge, ranked by that piece's score.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        merges = [
            (text[:split_at], text[split_at:])
            for text in scores
            for split_at in range(1, len(text))
            if text[:split_at] in scores and text[split_at:] in scores
        ]
        # SentencePiece merges ties left to right; emulate that by preferring the longer left piece.
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        return models.BPE(
            {
                self._spelling(piece): piece_id
                for piece_id, piece in enumerate(self.pieces)
            },
            merges,
            unk_token=self.unknown_surface,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            ignore_merges=bool(self.ids_of(USER_DEFINED)),
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, position = _read_varint(message, position)
        else:
            size = _FIXED_WIDTHS.get(wire_type)
            if wire_type == _LENGTH_DELIMITED:
                size, position = _read_varint(message, position)
            if size is None or position + size > len(message):
                raise ValueError("The model file is damaged")
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for position in range(start, len(message)):
        value |= (message[position] & 0x7F) << 7 * (position - start)
        if message[position] < 0x80:
            return value, position + 1
    raise ValueError("The model file is damaged")
