"""Packing documents into training sequences along a space-filling curve.

Each text becomes a hashed vector of its four-byte runs, projected to a few
dimensions. The Hilbert key of that point orders the corpus so that similar
documents are neighbours; packing in this order puts them in one sequence.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dailypanel.llm.common import binary, read

DIMENSIONS, BITS, BUCKETS = 4, 12, 256
#: How the vocabulary's texts are cut into words before the merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 0
#: Text that the vocabulary keeps whole, with its id.
SPECIAL = {"<|endoftext|>": 50256}
LONG_SPACE = 50_000
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def encoder(folder: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary ``byte_bpe_50k`` of a tokenizer folder, with its special token."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=2)
def patient_encoder(folder: str) -> Tokenizer:
    """The same vocabulary in a slower library, whose memory does not follow the length of white space."""
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str, folder: str) -> np.ndarray:
    """The text's ids. White space of ``LONG_SPACE`` characters in a row would exhaust the fast encoder's stack."""
    if len(text) >= LONG_SPACE and re.search(r"\s{%d}" % LONG_SPACE, text):
        return np.array(patient_encoder(folder).encode(text, add_special_tokens=False).ids, np.uint32)
    return encoder(folder).encode_to_numpy(text, allowed_special="all")


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of integer coordinates (Skilling's transform)."""
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i, axis in enumerate(axes):
            inside = (axis >> level) & 1 == 1
            swap = np.where(inside, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(inside, axes[0] ^ low, axes[0] ^ swap)
            axes[i] = axes[0] if i == 0 else axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(points), np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | (((axis ^ turn) >> level) & 1)
    return keys


def hashed_vector(text: bytes | None) -> np.ndarray:
    """Unit vector of signed counts of the text's hashed four-byte runs; zero for shorter texts."""
    if not text or len(text) < 4:
        return np.zeros(BUCKETS, np.float32)
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    runs = (data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24) * np.uint32(2654435761)
    counts = np.bincount(runs >> 23, minlength=2 * BUCKETS)
    vector = (counts[:BUCKETS] - counts[BUCKETS:]).astype(np.float32)
    return vector / max(float(np.linalg.norm(vector)), 1e-9)


def _place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    directions = np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS)).astype(np.float32)
    for batch in batches:
        vectors = np.array([hashed_vector(text) for text in binary(batch, "text")]).reshape(-1, BUCKETS)
        cells = np.clip((vectors @ directions + 4) * (1 << BITS) / 8, 0, (1 << BITS) - 1)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.array(hilbert_keys(cells))],
                                         names=["doc_id", "text", "curve"])


class _Packer:
    """Fills sequences of one task in order; holds only the open sequence and the rows not yet sent."""

    def __init__(self, room: int, first_id: int):
        self.room, self.sequence, self.fill, self.open, self.rows = room, first_id, 0, [], []

    def add(self, doc_id: int | None, start: int, ids: np.ndarray, total: int) -> None:
        while len(ids):
            piece = ids[:self.room - self.fill]
            self.open.append((doc_id, start, piece, total))
            self.fill += len(piece)
            start, ids = start + len(piece), ids[len(piece):]
            if self.fill == self.room:
                self._close()

    def _close(self) -> None:
        offset = 0
        for doc_id, start, piece, total in self.open:
            self.rows.append((doc_id, start, len(piece), piece.astype("<u4").tobytes(), total, self.sequence, offset))
            offset += len(piece)
        self.open, self.fill, self.sequence = [], 0, self.sequence + 1

    def finish(self) -> None:
        """The last, partly filled sequence becomes sequences of falling powers of two, which need no padding."""
        left, rest, room = self.open, self.fill, self.room
        self.open, self.fill = [], 0
        for doc_id, start, piece, total in left:
            while len(piece):
                if not self.fill:
                    self.room = 1 << (rest.bit_length() - 1)
                taken = piece[:self.room - self.fill]
                rest -= len(taken)
                self.add(doc_id, start, taken, total)
                start, piece = start + len(taken), piece[len(taken):]
        self.room = room

    def batch(self) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*self.rows) if self.rows else [()] * len(kinds)
        out = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         names=[c.split()[0] for c in PIECES.split(", ")])
        self.rows = []
        return out


def _pack(room: int, folder: str | None):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = folder or os.environ["TOKENIZER_DIR"]
        packer = _Packer(room, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(token_ids(text or "", vocabulary), np.uint32(END_OF_DOCUMENT))
                packer.add(doc_id, 0, ids, len(ids))
                if len(packer.rows) >= 2000:
                    yield packer.batch()
        packer.finish()
        yield packer.batch()
    return run


def pack_documents(documents: DataFrame, room: int = 1024, tokenizer_dir: str | None = None) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``room`` tokens (a power of two).

    Returns one row per piece: its document, the document's tokens before it,
    its length, its ids (little-endian unsigned 32-bit), the document's tokens
    with the closing id 0, the sequence and the offset there. Every sequence
    holds ``room`` tokens, except that each task's last ones hold smaller
    powers of two; so none needs padding. A null text counts as empty and
    leaves only the closing id; repeated rows are packed as often as they occur.
    ``tokenizer_dir`` is a folder that all machines have; by default the one
    named by the environment variable TOKENIZER_DIR.
    """
    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(_place, "doc_id long, text string, curve long")
            .repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id").select("doc_id", "text")
            .mapInArrow(_pack(room, tokenizer_dir), PIECES))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum for each piece's ids."""
    return pack_documents(read(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
