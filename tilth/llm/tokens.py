"""Encode text as token ids using a tokenizer file in the Hugging Face ``tokenizers`` format.

Special-token strings are encoded as ordinary text, so a document cannot inject a special token.
"""

import json
import os
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tilth.llm.batches import build_binary_array, flatten_to_bytes

# Number of bytes of text a task encodes at a time.
SLICE_BYTES = 8 * 2**20

# Byte-level BPE pre-tokenisation pattern. Merges never cross match boundaries.
_PRETOKENISER_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Unicode noncharacter that delimits words encoded in a single call.
_SEPARATOR = "\uffff"


def _get_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Return merge ranks for plain byte-level BPE with ids in merge order, otherwise None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    split_options = [
        pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")
    ]
    affixes = [
        model.get(key) for key in ("continuing_subword_prefix", "end_of_word_suffix")
    ]
    if model["type"] != "BPE" or split_options != ["ByteLevel", True, False]:
        return None
    if config["normalizer"] or model.get("dropout") or any(affixes):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if any(
        model["vocab"][left] >= model["vocab"][right]
        for left, right in pairwise(merged_tokens)
    ):
        return None
    non_printable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(non_printable_bytes)}
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return the words with each text's offset into them.

    Splits occur before any space adjacent to a visible ASCII character, a boundary no token spans.
    """
    data, offsets = flatten_to_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class Encoder:
    """A tokenizer and its end-of-document token id. Broadcast it for use on executors."""

    def __init__(self, path: str, end_id: int):
        self.name = Path(path).name
        self.end_id = end_id
        self._definition = Path(path).read_text(encoding="utf-8")
        self._n_ids = (
            max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )
        self.id_type = np.dtype("<u2" if self._n_ids <= 2**16 else "<u4")

    @classmethod
    def named(cls, name: str, end_id: int, folder: str | None = None) -> "Encoder":
        """Load the named tokenizer file from ``folder``, which defaults to ``TOKENIZER_DIR``."""
        return cls(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), end_id)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _by_ranks(self) -> tiktoken.Encoding | None:
        """The equivalent tiktoken encoding (several times faster), or None if unsupported."""
        ranks = _get_merge_ranks(json.loads(self._definition))
        special_tokens = {_SEPARATOR: self._n_ids}
        return ranks and tiktoken.Encoding(
            self.name,
            pat_str=_PRETOKENISER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def _encode_each(self, texts: list[str]) -> pa.Array:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encoding.ids, self.id_type)
            for batch in batched(texts, 64)
            for encoding in encode(list(batch), add_special_tokens=False)
        ]
        return pa.array(ids, pa.large_list(pa.from_numpy_dtype(self.id_type)))

    def _encode_words(self, words: list[str]) -> pa.Array:
        joined = _SEPARATOR.join([*words, ""])
        if joined.count(_SEPARATOR) > len(words):
            return self._encode_each(words)
        try:
            ids = self._by_ranks.encode_to_numpy(joined, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on whitespace runs of a million characters.
            return self._encode_each(words)
        is_separator = ids == self._n_ids
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        values = ids[~is_separator].astype(self.id_type)
        return pa.LargeListArray.from_arrays(np.concatenate([[0], ends]), values)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts as a flat id array and offsets, appending ``end_id`` to each text."""
        if self._by_ranks:
            words, word_offsets = _split_words(texts)
            words = words.dictionary_encode()
            unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
            encoded = self._encode_words(unique_words).take(words.indices)
            offsets = encoded.offsets.to_numpy()[word_offsets]
        else:
            encoded = self._encode_each(texts.to_pylist())
            offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], self.end_id)
        return ids, offsets + np.arange(len(offsets))
