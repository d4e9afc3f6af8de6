"""SentencePiece BPE encoding (by dynamic programming over prefixes) and decoding.

Two tokens are compatible if applying BPE merges to their concatenation yields the same two tokens.
A token sequence is the BPE encoding of its text if and only if all adjacent pairs are compatible.
Each prefix therefore has a unique last token: the one ending at that position that is compatible
with the last token of the preceding text. An Aho-Corasick automaton finds the tokens ending at each
position, and the IDs are recovered by backtracking through the table of last tokens.
"""

import codecs
from array import array
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, transform
from sentencepiece import SentencePieceProcessor

from hazeline.functions.sql_text import identifier
from hazeline.llm.arrays import CachedChunkEncoder, Ragged
from hazeline.llm.batches import with_arrow_columns
from hazeline.llm.expressions import text_or_empty
from hazeline.llm.vocabularies import BroadcastTokenizer

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Control tokens decode to nothing but separate adjacent bytes. Mark them with an invalid UTF-8 byte.
_EMPTY_PIECE_MARKER = b"\xff"

# SentencePiece emits U+FFFD per byte of a malformed character; Python's handler emits only one.
codecs.register_error("replace_each_byte", lambda error: ("\ufffd", error.start + 1))


def encode_pieces(
    docs: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Add an `ids` column with each full text's token IDs, without BOS/EOS tokens or sampling.

    Null or empty text yields an empty array. Rows are encoded independently, so duplicates are
    preserved and empty input yields empty output. Any existing `ids` column is replaced.
    """
    codec = BroadcastTokenizer(docs.sparkSession, model_path, PieceCodec)

    def encode(texts: pa.Array) -> list:
        return [codec.get().encode(texts).to_lists()]

    return with_arrow_columns(docs, text_or_empty(text_col), encode, "ids array<int>")


def decode_pieces(docs: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Decode token IDs into a `decoded` column, replacing any existing column of that name.

    A null array decodes to an empty string. Null or out-of-vocabulary IDs map to the unknown token.
    """
    codec = BroadcastTokenizer(docs.sparkSession, model_path, PieceCodec)

    def decode(id_lists: pa.Array) -> list:
        return [codec.get().decode(Ragged.of_lists(id_lists))]

    filled_ids = transform(
        identifier(ids_col), lambda token_id: coalesce(token_id, lit(-1))
    )
    return with_arrow_columns(docs, filled_ids, decode, "decoded string")


def round_trip_pieces(
    docs: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Combine `encode_pieces` and `decode_pieces` in a single JVM-to-Python round trip."""
    codec = BroadcastTokenizer(docs.sparkSession, model_path, PieceCodec)

    def round_trip(texts: pa.Array) -> list:
        ids = codec.get().encode(texts)
        return [ids.to_lists(), codec.get().decode(ids)]

    return with_arrow_columns(
        docs, text_or_empty(text_col), round_trip, "ids array<int>, decoded string"
    )


class PieceCodec:
    """Encoder and decoder for a byte-fallback BPE model whose pieces do not cross word boundaries.

    The `sentencepiece` library is used only to load the model and normalise text.
    """

    def __init__(self, model_proto: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=model_proto)
        pieces = model.id_to_piece(list(range(model.get_piece_size())))
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        self._ids = {
            p: i
            for i, p in enumerate(pieces)
            if not any(check(i) for check in reserved_checks)
        }
        self._scores = {
            piece: model.get_score(token_id) for piece, token_id in self._ids.items()
        }
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        has_multiword_pieces = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self._ids
        )
        if has_multiword_pieces or not all(map(model.is_byte, self._byte_ids)):
            raise ValueError(
                "Expected a BPE model with byte fallback that splits at white space."
            )

        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._compatible = lru_cache(1 << 18)(self._merges_into)
        self._memo = CachedChunkEncoder(
            lambda words: list(map(self._encode_word, words))
        )

        surfaces = [_EMPTY_PIECE_MARKER] * len(pieces)
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        for piece, token_id in self._ids.items():
            surfaces[token_id] = piece.replace(SPACE_MARK, " ").encode()
        for byte, token_id in enumerate(self._byte_ids):
            surfaces[token_id] = bytes([byte]).replace(
                _EMPTY_PIECE_MARKER, "\ufffd".encode()
            )
        self._is_silent = np.array(
            [surface == _EMPTY_PIECE_MARKER for surface in surfaces]
        )
        self._surfaces = Ragged.of_buffers(surfaces, np.uint8)
        adds_dummy_prefix = model.normalize("a").startswith(SPACE_MARK)
        self._opens_text = [
            adds_dummy_prefix and piece.startswith(SPACE_MARK) for piece in pieces
        ]

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode texts to token IDs. Pieces never span words, so words are encoded separately."""
        normalised = [self._model.normalize(text) for text in texts.to_pylist()]
        text_bytes = Ragged.of_texts(pa.array(normalised, pa.large_string()))
        padded = np.pad(text_bytes.values, (3, 2))
        first, second, third = SPACE_MARK.encode()
        is_space_mark = (
            (padded[:-2] == first) & (padded[1:-1] == second) & (padded[2:] == third)
        )
        return self._memo.encode(text_bytes, is_space_mark[3:] & ~is_space_mark[:-3])

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of token IDs, stripping the leading space added during encoding."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self._surfaces))
        ids = Ragged(np.where(in_vocab, ids.values, self._model.unk_id()), ids.bounds)
        texts = (
            self._surfaces.take(ids.values).merge(ids.bounds).to_binary().to_pylist()
        )
        visible_ids = ids.keep(~self._is_silent[ids.values])
        decoded = []
        for row, text in enumerate(texts):
            full_text = "".join(
                part.decode(errors="replace_each_byte")
                for part in text.split(_EMPTY_PIECE_MARKER)
            )
            decoded.append(
                full_text[self._opens_text[visible_ids[row][0]] :] if full_text else ""
            )
        return decoded

    def _encode_word(self, word: str) -> bytes:
        # Out-of-vocabulary characters remain single-character tokens and use byte fallback below.
        last_token = ["", *word]
        is_compatible, resolved_pos = self._compatible, -1
        for pos, piece in self._automaton.iter(word):
            if pos > resolved_pos and is_compatible(
                last_token[pos + 1 - len(piece)], piece
            ):
                last_token[pos + 1], resolved_pos = piece, pos

        token_ids, end = array("i"), len(word)
        while end:
            token = last_token[end]
            if token in self._ids:
                token_ids.append(self._ids[token])
            else:
                token_ids.extend(
                    self._byte_ids[byte] for byte in reversed(token.encode())
                )
            end -= len(token)
        token_ids.reverse()
        return token_ids.tobytes()

    def _merges_into(self, left: str, right: str) -> bool:
        """Check whether BPE merges (highest score first, leftmost on ties) reproduce this pair."""
        parts = list(left + right)
        get_score = self._scores.get
        while len(parts) > 1:
            scores = [get_score(a + b, -np.inf) for a, b in pairwise(parts)]
            if (best_score := max(scores)) == -np.inf:
                break
            pos = scores.index(best_score)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts == ([left, right] if left else [right])
