"""Binary file format for token ids. Every field is a little-endian 64-bit integer.

========  =========================================================================
words     concatenated token ids of all documents, in Simple-8b blocks
escapes   values referenced by the escape words
offsets   first id, word and escape index of each block, plus a final row of totals
doc_ids   one per document; null ids come last and are stored as 0
ends      cumulative token count at the end of each document
trailer   counts of words, escapes, offset rows, documents and null document
          ids, followed by the eight bytes of ``MAGIC``
========  =========================================================================
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from warpweft.llm import simple8b

SUFFIX = ".s8b"
MAGIC = b"S8BIDS01"

_TRAILER = "<5q8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER)
_IDS_PER_PACK_BATCH = 256 * simple8b.BLOCK_SIZE


class TokenFileWriter:
    """Streams packed token ids to ``sink``, buffering only the footer tables in memory."""

    def __init__(self, sink: pa.NativeFile) -> None:
        self._sink = sink
        self._written = np.zeros(3, np.int64)
        self._escapes = []
        self._offsets = []
        self._doc_ids = []
        self._ends = []
        self._n_without_id = 0

    @property
    def n_ids(self) -> int:
        return int(self._written[0])

    @property
    def n_docs(self) -> int:
        return sum(map(len, self._doc_ids))

    @property
    def n_bytes(self) -> int:
        """The current file size, including the pending footer tables and trailer."""
        n_offsets = sum(map(len, self._offsets)) + 1
        return (
            8 * int(self._written[1:].sum() + 3 * n_offsets + 2 * self.n_docs)
            + _TRAILER_BYTES
        )

    def append(self, doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray) -> None:
        """Append documents given their concatenated token ``ids`` and end offsets ``ends``."""
        self._doc_ids.append(doc_ids.fill_null(0).to_numpy().copy())
        self._n_without_id += doc_ids.null_count
        self._ends.append(ends + self.n_ids)
        for start in range(0, len(ids), _IDS_PER_PACK_BATCH):
            batch = ids[start : start + _IDS_PER_PACK_BATCH]
            words, escapes, offsets = simple8b.pack(batch)
            self._write(words)
            self._escapes.append(escapes)
            self._offsets.append(offsets + self._written)
            self._written += len(batch), len(words), len(escapes)

    def finish(self) -> None:
        """Write the footer tables and trailer. The file is unreadable until this is called."""
        offsets = np.vstack([*self._offsets, self._written])
        for table in (*self._escapes, offsets, *self._doc_ids, *self._ends):
            self._write(table)
        sizes = (*self._written[1:], len(offsets), self.n_docs, self._n_without_id)
        self._sink.write(struct.pack(_TRAILER, *sizes, MAGIC))

    def _write(self, values: np.ndarray) -> None:
        self._sink.write(values.astype("<u8").tobytes())


class TokenFileReader:
    """Random-access reader for token ids. Document ``d`` spans ``bounds[d]:bounds[d + 1]``."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        trailer = source.read_at(_TRAILER_BYTES, max(source.size() - _TRAILER_BYTES, 0))
        if len(trailer) < _TRAILER_BYTES or not trailer.endswith(MAGIC):
            raise ValueError("not a finished token file")
        *sizes, _ = struct.unpack(_TRAILER, trailer)
        self._n_words, n_escapes, n_offsets, n_docs, n_null_ids = sizes
        start = self._n_words + n_escapes
        tables = self._read(start, start + 3 * n_offsets + 2 * n_docs).astype(np.int64)
        offsets, doc_ids, ends = np.split(
            tables, [3 * n_offsets, 3 * n_offsets + n_docs]
        )
        self._first_ids, self._first_words, self._first_escapes = offsets.reshape(
            -1, 3
        ).T.copy()
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) >= n_docs - n_null_ids)
        self.bounds = np.concatenate([[0], ends])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, decoding only the overlapping blocks."""
        first_block = np.searchsorted(self._first_ids, start, side="right") - 1
        block_range = [first_block, np.searchsorted(self._first_ids, stop)]
        words = self._read(*self._first_words[block_range])
        escapes = self._read(*(self._n_words + self._first_escapes[block_range]))
        base_offset = self._first_ids[first_block]
        return simple8b.unpack(words, escapes)[start - base_offset : stop - base_offset]

    def _read(self, start: int, stop: int) -> np.ndarray:
        return np.frombuffer(self._source.read_at(8 * (stop - start), 8 * start), "<u8")
