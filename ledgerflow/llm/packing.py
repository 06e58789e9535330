"""Documents as token ids, packed into sequences of one length.

Pieces are packed best fit, longest first: a segment tree over the room left
in open sequences finds the fullest one that still takes a piece. Documents
longer than a sequence are split without loss. Each task packs its own rows,
a bounded number of pieces at a time, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import ship_package
from ledgerflow.sources.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
SEQUENCE_LENGTH = 2048
#: Tokens that a task gathers before it packs them.
PACKED_AT_ONCE = 1 << 22
TEXT_PART = 1 << 20
#: The pattern can't match very long runs of white space, so those are cut out here.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")

PACKED = ("ids binary, lengths array<int>, resets array<int>, doc_ids array<long>, parts array<int>")


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-pair encoding of a rank file."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a text of any length, cut only where the pattern cuts too."""
    parts, at = [], 0
    for blanks in LONG_BLANKS.finditer(text):
        stop = blanks.end() - (blanks.end() < len(text))  # the last blank goes with the word after it
        parts += [_encode_part(encoding, text[at:blanks.start()]),
                  np.array(encoding._encode_single_piece(text[blanks.start():stop].encode()), dtype=np.uint32)]
        at = stop
    return np.concatenate([*parts, _encode_part(encoding, text[at:])]) if parts else _encode_part(encoding, text)


def _encode_part(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Long texts are cut before a single space between words, where no token spans."""
    if len(text) <= 2 * TEXT_PART:
        return encoding.encode_to_numpy(text, disallowed_special=())
    parts, at = [], 0
    while at < len(text):
        to = text.find(" ", at + TEXT_PART)
        while to != -1 and (text[to - 1].isspace() or text[to + 1:to + 2].isspace() or to + 1 == len(text)):
            to = text.find(" ", to + 1)
        to = len(text) if to == -1 else to
        parts.append(encoding.encode_to_numpy(text[at:to], disallowed_special=()))
        at = to
    return np.concatenate(parts)


class RoomTree:
    """A segment tree over room sizes that finds the smallest room of at least a given size."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.rooms: list[list[int]] = [[] for _ in range(largest + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.rooms[room].append(sequence)
        at = room + self.leaves
        while at:
            self.filled[at] += 1
            at >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """(room, sequence) of the best fit, removed from the tree."""
        at = size + self.leaves
        while not self.filled[at]:
            while at & 1:  # a right child: nothing larger below its parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.filled[2 * at] else 2 * at + 1
        room = at - self.leaves
        while at:
            self.filled[at] -= 1
            at >>= 1
        return room, self.rooms[room].pop()


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Packs pieces into sequences of ``length``, longest piece first; returns the pieces of each sequence."""
    tree, sequences = RoomTree(length), []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        found = tree.take(size)
        if found is None:
            found = length, len(sequences)
            sequences.append([])
        room, sequence = found
        sequences[sequence].append(piece)
        if room > size:
            tree.add(room - size, sequence)
    return sequences


def _rows(pieces: list[tuple[int | None, int, np.ndarray]], length: int, end: int) -> Iterator[pa.RecordBatch]:
    sizes = np.array([len(ids) for _, _, ids in pieces])
    packed = best_fit(sizes, length)
    for at in range(0, len(packed), 1024):
        some = packed[at:at + 1024]
        matrix = np.full((len(some), length), end, dtype="<u2" if end < 1 << 16 else "<u4")
        lengths, resets = [], []
        for row, members in zip(matrix, some):
            ends = np.cumsum([0] + [sizes[m] for m in members])
            for m, start, stop in zip(members, ends, ends[1:]):
                row[start:stop] = pieces[m][2]
            lengths.append(ends)
            resets.append(ends if ends[-1] < length else ends[:-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array([row.tobytes() for row in matrix], pa.binary()), pa.array(lengths, pa.list_(pa.int32())),
             pa.array(resets, pa.list_(pa.int32())),
             pa.array([[pieces[m][0] for m in members] for members in some], pa.list_(pa.int64())),
             pa.array([[pieces[m][1] for m in members] for members in some], pa.list_(pa.int32()))],
            names=["ids", "lengths", "resets", "doc_ids", "parts"])


def _packer(rank_file: str, length: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        end = encoding.n_vocab
        pieces, held = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                if not text.is_valid or not text.as_py():
                    continue
                ids = np.append(encode(encoding, text.as_py()), end)
                for part, at in enumerate(range(0, len(ids), length)):
                    piece = ids[at:at + length].astype(np.uint16 if end < 1 << 16 else np.uint32)
                    pieces.append((doc.as_py(), part, piece))
                    held += len(piece)
                    if held >= PACKED_AT_ONCE:
                        yield from _rows(pieces, length, end)
                        pieces, held = [], 0
        if pieces:
            yield from _rows(pieces, length, end)
    return pack


def pack_documents(docs: DataFrame, rank_file: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Token sequences of ``length`` that hold all documents.

    ``docs`` needs ``doc_id`` and ``text``; ``rank_file`` is a byte-pair rank
    file that every machine can read. Each text is followed by one end token,
    whose id is the size of the vocabulary. Returns one row per sequence:
    ``sequence_id``; ``ids``, one row of the id matrix (little-endian, two bytes
    an id, or four for vocabularies of 65,536 tokens or more), filled up with
    end tokens; ``lengths``, the cumulative lengths of its segments from 0;
    ``resets``, where position numbers start again at 0, the filling included;
    ``doc_ids`` and ``parts``, the document of each segment and which part of it
    that is. Null and empty texts have no segment. Repeated rows are packed as
    often as they occur. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    packed = source.mapInArrow(_packer(rank_file, length), PACKED)
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def id_matrix(rows: list[bytes], length: int = SEQUENCE_LENGTH) -> np.ndarray:
    """The id matrix of some sequences' ``ids``."""
    return np.frombuffer(b"".join(rows), "<u2" if not rows or len(rows[0]) == 2 * length else "<u4").reshape(-1, length)


def packed_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with the tokenizer that TOKENIZER_DIR holds."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return pack_documents(read_table(spark, tables_dir, "documents"), rank_file)
