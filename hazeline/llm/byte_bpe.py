"""Byte-level BPE using the `tokenizers` library, with caching to avoid re-encoding repeated words."""

import json
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hazeline.llm.arrays import (
    WHITE_SPACE,
    CachedChunkEncoder,
    Ragged,
    lengths_to_offsets,
    build_byte_mask,
)

# Final UTF-8 bytes of Unicode whitespace characters. No other byte can end whitespace.
_MAY_END_SPACE = build_byte_mask(
    chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace()
)
_LETTER = build_byte_mask(c for c in range(128) if chr(c).isalpha())
_PUNCTUATION = build_byte_mask(b".,;:!?")

_CHUNKS_PER_ENCODE_CALL = 64


class ByteBpe:
    """A BPE tokenizer with the standard ByteLevel pre-tokenizer, no normaliser and no prefix space."""

    def __init__(self, tokenizer_json: bytes) -> None:
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        added_tokens = [token["content"] for token in config["added_tokens"]]
        if (
            not is_standard
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or any(map(_has_split_point, added_tokens))
        ):
            raise ValueError(
                "Expected a byte-level BPE tokenizer that keeps texts as they are."
            )
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The byte-level alphabet has one character for each byte.
        self.token_bytes = np.zeros(
            max(self._tokenizer.get_vocab().values()) + 1, np.int64
        )
        for token, token_id in self._tokenizer.get_vocab().items():
            self.token_bytes[token_id] = len(
                token.encode() if token in added_tokens else token
            )
        self._memo = CachedChunkEncoder(self._encode_chunks)

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token IDs of each full text, without adding special tokens."""
        return self._memo.encode(texts, _find_split_points(texts.values))

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Encode chunks in batches, concatenating them only where the tokenizer would split anyway."""
        chunk_bytes = Ragged.of_texts(pa.array(chunks, pa.large_string()))
        can_merge = _find_split_points(chunk_bytes.values)[chunk_bytes.bounds[:-1]]
        can_merge[::_CHUNKS_PER_ENCODE_CALL] = False
        merged_texts = (
            chunk_bytes.merge(np.append(np.flatnonzero(~can_merge), len(chunks)))
            .to_texts()
            .to_pylist()
        )
        encode = self._tokenizer.encode
        ids_by_text = (
            encode(text, add_special_tokens=False).ids for text in merged_texts
        )
        ids = np.fromiter(chain.from_iterable(ids_by_text), np.int32)
        offsets = (
            np.searchsorted(
                lengths_to_offsets(self.token_bytes[ids]), chunk_bytes.bounds
            )
            * ids.itemsize
        )
        buffer = ids.tobytes()
        return [buffer[start:end] for start, end in pairwise(offsets.tolist())]


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Mark guaranteed split points: before whitespace runs and between a letter and punctuation."""
    split_mask = np.zeros(len(data), bool)
    prev_bytes, next_bytes = data[:-1], data[1:]
    split_mask[1:] = (
        WHITE_SPACE[next_bytes] & ~_MAY_END_SPACE[prev_bytes]
        | _PUNCTUATION[next_bytes] & _LETTER[prev_bytes]
    )
    return split_mask


def _has_split_point(token: str) -> bool:
    return bool(_find_split_points(np.frombuffer(token.encode(), np.uint8)).any())
