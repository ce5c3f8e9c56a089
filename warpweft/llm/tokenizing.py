"""A common interface for tokenizer formats, and text splitting that preserves tokenization."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from warpweft.llm.batches import (
    sizes_to_offsets,
    iter_byte_batches,
    flatten_strings,
    lists_from_offsets,
    strings_from_offsets,
)
from warpweft.llm.words import SPACE

# Penultimate UTF-8 byte of each non-ASCII whitespace character and SentencePiece's space marker.
_WHITESPACE_PENULTIMATE_BYTES = [0x80, 0x81, 0x96, 0x9A, 0xA0, 0xC2]

# Prepended to continuation pieces so they are not tokenized as the start of a text.
_DUMMY_PREFIX = "a"

# Probe string that any of SentencePiece's normalisation rules would modify.
_NORMALISATION_PROBE = "x  \u00a0\ufb01\u200b\x7f\nY"

# Batch words to amortise tokenizer call overhead, which costs about as much as encoding one word.
_PIECES_PER_CALL = 128

_SPLIT_BATCH_BYTES = 2**19


def find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets where a space or line feed follows a visible character."""
    splits = np.flatnonzero((data[2:] == SPACE) | (data[2:] == ord("\n"))) + 2
    maybe_space = np.zeros(256, bool)
    maybe_space[_WHITESPACE_PENULTIMATE_BYTES] = True
    prev_byte = data[splits - 1]
    return splits[
        (prev_byte > SPACE) & ~((prev_byte > 0x7F) & maybe_space[data[splits - 2]])
    ]


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a ``.json`` (tokenizers) or ``.model`` (SentencePiece) file.

    The content is serialised with the tasks, so the file only needs to exist on the driver.
    """

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> TokenizerFile:
        """Read an absolute path, or one relative to ``folder`` (default: ``$TOKENIZER_DIR``)."""
        path = Path(name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{name} is neither a .json nor a .model tokenizer file")
        if not path.is_absolute():
            path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.suffix, path.read_bytes())

    def load(self) -> Encoder:
        """Return the encoder, cached per process to avoid memory growth in reused workers."""
        return _load_encoder(self)


@lru_cache(maxsize=1)
def _load_encoder(file: TokenizerFile) -> Encoder:
    return (_SentencePieceEncoder if file.suffix == ".model" else _JsonEncoder)(
        file.content
    )


class Encoder:
    """Single-threaded encoder with no BOS/EOS tokens, padding or truncation.

    ``can_cut`` is true if splitting at :func:`find_safe_split_points` is known to produce the
    same ids as encoding the full text. Otherwise, texts are encoded without splitting.
    """

    can_cut: bool

    def ids(self, texts: list[str]) -> list[list[int]]:
        """Return each text's token ids from the underlying tokenizer library."""
        raise NotImplementedError

    def lengths(self, texts: list[str]) -> list[int]:
        """Return the token count of each text."""
        return list(map(len, self.ids(texts)))

    def count(self, pieces: pa.Array, is_continuation: np.ndarray) -> np.ndarray:
        """Count the tokens in each piece. ``is_continuation`` flags pieces that start mid-text."""
        pairs = zip(pieces.tolist(), is_continuation)
        inputs = [
            _DUMMY_PREFIX + piece if needs_prefix else piece
            for piece, needs_prefix in pairs
        ]
        *counts, n_prefix_tokens = self.lengths([*inputs, _DUMMY_PREFIX])
        return np.array(counts, np.int64) - n_prefix_tokens * is_continuation

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the uint32 token ids of each text, in small batches."""
        for batch in iter_byte_batches(texts):
            ids = self.ids(batch.tolist())
            flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
            yield lists_from_offsets(flat_ids, sizes_to_offsets(list(map(len, ids))))


class _SentencePieceEncoder(Encoder):
    """SentencePiece encoder. Splitting is safe only if no token can span a split point."""

    def __init__(self, content: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=content)
        vocab = self._model.id_to_piece(list(range(self._model.vocab_size())))
        spans_split = re.compile("[^▁\n][▁\n]").search
        preserves_text = self._model.normalize(_NORMALISATION_PROBE).endswith(
            _NORMALISATION_PROBE.replace(" ", "▁")
        )
        has_byte_fallback = "<0x0A>" in vocab
        self.can_cut = (
            preserves_text and has_byte_fallback and not any(map(spans_split, vocab))
        )

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


class _JsonEncoder(Encoder):
    """Hugging Face ``tokenizers`` encoder.

    Splitting is safe for plain byte-level tokenizers, which pre-tokenize at the same points.
    """

    def __init__(self, content: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        pre_tokenizer = self._model.pre_tokenizer
        vocab = self._model.get_vocab()
        added = self._model.get_added_tokens_decoder().values()
        affixes = ("continuing_subword_prefix", "end_of_word_suffix")
        self.can_cut = (
            self._model.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and vocab.keys() >= set(ByteLevel.alphabet())
            and not any(getattr(self._model.model, affix, None) for affix in affixes)
            and all(
                re.fullmatch("[!-~]+", token.content) and not token.rstrip
                for token in added
            )
        )
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int32)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in self._model.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._model.encode_batch_fast(texts, add_special_tokens=False))
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Split at every safe point and deduplicate before encoding, since most words repeat."""
        if not self.can_cut:
            yield from super().encode(texts)
            return
        pieces, bounds = zip(
            *map(_split_at_safe_points, iter_byte_batches(texts, _SPLIT_BATCH_BYTES))
        )
        pieces = pa.chunked_array(pieces).dictionary_encode().chunks
        ids_by_piece = self._encode_pieces(pieces[0].dictionary)
        for chunk, text_bounds in zip(pieces, bounds):
            ids = ids_by_piece.take(chunk.indices)
            yield lists_from_offsets(ids.values, ids.offsets.to_numpy()[text_bounds])

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces joined at safe split points, then separate their ids by byte offset."""
        data, bounds = flatten_strings(pieces)
        is_group_boundary = ~np.isin(bounds, find_safe_split_points(data), kind="table")
        is_group_boundary[::_PIECES_PER_CALL] = True
        groups = strings_from_offsets(data, bounds[is_group_boundary])
        ids = pa.concat_arrays([batch.values for batch in super().encode(groups)])
        token_bounds = sizes_to_offsets(self._token_bytes[ids.to_numpy()])
        return lists_from_offsets(ids, np.searchsorted(token_bounds, bounds))


def _split_at_safe_points(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the split pieces, with an empty one prepended, and each text's offsets into them."""
    data, bounds = flatten_strings(texts)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[bounds] = is_split[find_safe_split_points(data)] = True
    splits = np.flatnonzero(is_split)
    # Arrow drops zero-length chunks, so a batch of empty texts would be lost without the padding.
    return strings_from_offsets(data, np.append(0, splits)), 1 + np.searchsorted(
        splits, bounds
    )
