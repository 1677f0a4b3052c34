"""Split texts into pre-tokens: fragments that encode to the same ids on their own as within the full text.

Fragments repeat often in natural text, so each distinct one only needs to be encoded once. Skipping a split point is
always safe, so texts are left unsplit when the tokenizer's configuration is not recognized.
"""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from modelmill.llm.batches import build_binary_array, byte_view

SPACE = ord(" ")
MAX_CACHED_BYTES = 64
ENCODE_BATCH_SIZE = 512

# Configurations of the two tokenizer families with known safe split points.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
BYTE_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}


@dataclass(frozen=True)
class PreTokens:
    """The flattened, dictionary-encoded pre-tokens of a batch of texts."""

    distinct: pa.BinaryArray
    codes: np.ndarray  # Index of each pre-token in ``distinct``.
    bounds: np.ndarray  # Offsets: text i spans pre-tokens bounds[i]:bounds[i + 1].


class Codec(ABC):
    """A tokenizer wrapper that defines where its input can be split safely."""

    def split(self, texts: pa.Array) -> PreTokens:
        data, text_offsets = byte_view(texts)
        split_mask = np.append(self._may_cut_before(data, text_offsets), True)
        split_mask[text_offsets] = True
        offsets = np.flatnonzero(split_mask)
        fragments = build_binary_array(data, offsets).dictionary_encode()
        return PreTokens(
            fragments.dictionary,
            fragments.indices.to_numpy(),
            np.searchsorted(offsets, text_offsets),
        )

    def encode(self, pre_tokens: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each pre-token and the flattened token ids."""
        strings = pre_tokens.cast(pa.string()).to_numpy(zero_copy_only=False)
        starts = range(0, len(strings), ENCODE_BATCH_SIZE)
        encoded_batches = [
            self._encode(strings[start : start + ENCODE_BATCH_SIZE].tolist())
            for start in starts
        ]
        lengths, ids = zip(_flatten_with_lengths([]), *encoded_batches)
        return np.concatenate(lengths), np.concatenate(ids)

    @abstractmethod
    def _may_cut_before(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray: ...

    @abstractmethod
    def _encode(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]: ...


class SentencePieceCodec(Codec):
    """SentencePiece codec. Splits before spaces if normalization preserves the text and no piece spans a split."""

    def __init__(self, content: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=content)
        pieces = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        preserves_text = (
            self.model.normalize(" a  \t\u00a0\ufb01 ") == "▁▁a▁▁\t\u00a0\ufb01▁"
        )
        self.can_cut = preserves_text and not any(
            "▁" in piece.lstrip("▁") for piece in pieces
        )

    def split(self, texts: pa.Array) -> PreTokens:
        # The model prepends a space to every input. Prefix the text too, so that every pre-token starts with one.
        return super().split(pc.binary_replace_slice(texts, 0, 0, " "))

    def _may_cut_before(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        split_mask = _find_spaces_after_words(data) & self.can_cut
        split_mask[text_offsets[1:] - 1] = False
        return split_mask

    def _encode(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_with_lengths(
            self.model.encode(
                [pre_token[1:] for pre_token in pre_tokens], num_threads=1
            )
        )


class HuggingFaceCodec(Codec):
    """Hugging Face ``tokenizers`` codec. Special tokens in the text map to their ids, which is the library default."""

    def __init__(self, content: bytes) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(content)
        normalizer = config["normalizer"] or {}
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens_safe = not any(
            token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,0")
            for token in config["added_tokens"]
        )
        self.keeps_spaces = (
            added_tokens_safe and not normalizer and pre_tokenizer == BYTE_PRE_TOKENIZER
        )
        self.drops_spaces = (
            added_tokens_safe
            and normalizer.get("normalizers") == WORD_NORMALIZERS
            and pre_tokenizer.get("pretokenizers") == WORD_PRE_TOKENIZERS
        )

    def _may_cut_before(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        if not self.drops_spaces:
            return _find_spaces_after_words(data) & self.keeps_spaces
        split_mask = (data == ord(".")) | (data == ord(","))
        prev_lower = data[:-1] | 0x20
        split_mask[1:] &= (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
        return split_mask | (data == SPACE) | (data == ord("\n"))

    def _encode(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not self.drops_spaces:
            return self._encode_each(pre_tokens)
        # Encoding one long text is twice as fast as encoding many short ones. This family emits one token per digit,
        # so "0" works as a delimiter after each pre-token, provided zeros inside the pre-tokens are skipped.
        _, ids = self._encode_each([" 0 ".join([*pre_tokens, ""])])
        cumulative_zeros = np.cumsum(
            [pre_token.count("0") + 1 for pre_token in pre_tokens]
        )
        delimiter_indices = np.flatnonzero(ids == ids[-1])[cumulative_zeros - 1]
        return np.diff(delimiter_indices, prepend=-1) - 1, np.delete(
            ids, delimiter_indices
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_with_lengths(
            [
                enc.ids
                for enc in self.tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        )


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``.json`` or ``.model`` file, serialized with each task so executors need no local copy."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Read a tokenizer file, resolving a relative path against ``TOKENIZER_DIR`` if it is set."""
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"Expected a .json or .model tokenizer file, not {path}")
        return cls(file.suffix, file.read_bytes())


@lru_cache(maxsize=2)
def load_codec(file: TokenizerFile) -> Codec:
    """Return the codec for a tokenizer file, cached per process."""
    return (
        SentencePieceCodec(file.content)
        if file.suffix == ".model"
        else HuggingFaceCodec(file.content)
    )


def is_cacheable(pre_tokens: pa.BinaryArray) -> np.ndarray:
    """Flag pre-tokens short enough to cache. Long ones rarely repeat, and excluding them bounds the entry size."""
    return pc.binary_length(pre_tokens).to_numpy() <= MAX_CACHED_BYTES


def _flatten_with_lengths(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(map(len, id_lists), np.int64), np.fromiter(
        chain.from_iterable(id_lists), np.uint32
    )


def _find_spaces_after_words(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces guaranteed not to follow whitespace or U+2581, the SentencePiece space marker."""
    mask = data == SPACE
    mask[1:] &= data[:-1] > SPACE
    # In UTF-8, U+2581 and all non-ASCII whitespace have the lead byte C2, E1, E2 or E3.
    mask[2:] &= data[:-2] != 0xC2
    mask[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return mask
