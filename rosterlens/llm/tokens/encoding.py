"""Batch-encode texts to token IDs with a ``tokenizers`` file, encoding each distinct word once."""

import json
import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rosterlens.llm.common.buffers import to_utf8_buffers

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_PARTS = 600_000
_MAX_CACHED_PART_BYTES = 48

# Config of tokenizers that drop whitespace, as serialized by the tokenizers library.
_SPLIT_WITHOUT_SPACES = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. It is serialized with each task, so executors do not need the file."""

    version: str
    definition: str = field(repr=False)

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Load a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        return cls(path.stem, path.read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each text's offset. No special tokens are added."""
        return _get_encoder(self.definition).encode(texts)


class _Encoder:
    """Splits texts at guaranteed token boundaries and looks up the parts in a bounded cache.

    These boundaries are known for the two common BPE pre-tokenization patterns. Texts are encoded
    unsplit for any other tokenizer, or if they contain one of the added tokens.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._can_cut = _splits_by_word(config) and not config["model"].get("dropout")
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_utf8_buffers(texts)
        boundaries = self._cuts(texts, data, text_offsets)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        parts = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        distinct_parts = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(self._encode_parts(distinct_parts), pa.large_binary()).take(
            parts.indices
        )
        id_bytes, part_offsets = to_utf8_buffers(encoded)
        id_byte_offsets = part_offsets[np.searchsorted(boundaries, text_offsets)]
        return id_bytes.view(ID_TYPE), id_byte_offsets // ID_TYPE.itemsize

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._can_cut:
            is_boundary[1:-2] = _is_token_boundary(data[:-2], data[1:-1], data[2:])
            for token in self._added_tokens:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_boundary[text_offsets[row] : text_offsets[row + 1]] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_parts(self, parts: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, parts))
        if len(self._known) > _MAX_CACHED_PARTS:
            self._known.clear()
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            ids = self._tokenizer.encode(
                parts[index].decode(), add_special_tokens=False
            ).ids
            encoded[index] = np.array(ids, ID_TYPE).tobytes()
            if len(parts[index]) <= _MAX_CACHED_PART_BYTES:
                self._known[parts[index]] = encoded[index]
        return encoded


_get_encoder = lru_cache(maxsize=4)(_Encoder)


def _splits_by_word(config: dict) -> bool:
    """Check for byte-level pre-tokenization, plain or with lowercasing and whitespace removal."""
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    *earlier_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
        return False
    if not earlier_steps:
        return last_step.get("use_regex", True) and not normalizer
    return (
        earlier_steps == [_SPLIT_WITHOUT_SPACES]
        and normalizer.get("normalizers") == _LOWERCASE_NORMALIZERS
        and not any(token["normalized"] for token in config["added_tokens"])
    )


def _is_token_boundary(
    prev_byte: np.ndarray, curr_byte: np.ndarray, next_byte: np.ndarray
) -> np.ndarray:
    """Flag positions where these three bytes alone guarantee a boundary in both split patterns."""

    def is_letter(byte: np.ndarray) -> np.ndarray:
        return (byte | np.uint8(0x20)) - np.uint8(ord("a")) < 26

    # C2, E1, E2 and E3 are the UTF-8 lead bytes of all non-ASCII whitespace.
    starts_word = (
        (next_byte > 0x20) & (next_byte != 0xC2) & (next_byte - np.uint8(0xE1) > 2)
    )
    return (
        (is_letter(prev_byte) & (curr_byte < 0x80) & ~is_letter(curr_byte))
        | ((prev_byte > 0x20) & (prev_byte < 0x7F) & (curr_byte == ord("\n")))
        | ((curr_byte == ord(" ")) & starts_word)
    )
