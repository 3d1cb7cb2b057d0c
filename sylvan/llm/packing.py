"""Packing token ids into training sequences by harmonic classes.

A document's ids are cut into whole sequences and a rest.  The rest is cut into
pieces of a half, a quarter, ... of the capacity and one short tail.  A piece
belongs to the class of the largest k with k such pieces in a sequence, and a
sequence of class k takes exactly k pieces, so every worker fills its own
sequences without knowing the others'.  The last, unfinished sequences of a
worker's classes are joined end to end, so a worker pads one sequence at most.

Defined cases: a null or empty text is a document of the end id alone; rows
that share an id are packed like any other; an empty table gives an empty
result; further columns are ignored.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sylvan.llm.common import text_slices

VOCABULARY = "byte_bpe_50k"
# Rests are cut into halves, quarters, ... down to this share of a sequence.
SMALLEST_SHARE = 16

# The vocabulary's published pre-token pattern.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoder(folder: str):
    """A function from a text to its ids.  The vocabulary's added tokens, such
    as ``<|endoftext|>``, are one id each wherever a text holds them."""
    with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.join(folder, f"{VOCABULARY}.json"), encoding="utf-8") as described:
        added = {token["content"]: token["id"] for token in json.load(described)["added_tokens"]}
    encoding = tiktoken.Encoding(VOCABULARY, pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens=added)
    slower = Tokenizer.from_file(os.path.join(folder, f"{VOCABULARY}.json"))

    def encode(text: str) -> list[int]:
        try:
            return encoding.encode(text, allowed_special="all")
        except ValueError:  # white space too long for the pattern; both libraries give the same ids
            return slower.encode(text, add_special_tokens=False).ids

    return encode


def piece_lengths(rest: int, capacity: int) -> list[int]:
    """Cut a rest shorter than ``capacity`` into shares of it and a tail."""
    out, share = [], 2
    while share <= SMALLEST_SHARE:
        if rest >= capacity // share:
            out.append(capacity // share)
            rest -= capacity // share
        share *= 2
    return out + [rest] * (rest > 0)


class Packer:
    """The open sequences of one worker, one for each class."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next = capacity, first_sequence
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield *piece, self.next, offset
            offset += len(piece[2])
        self.next += 1

    def add(self, doc_id, ids: np.ndarray) -> Iterator[tuple]:
        """Rows (id, start, ids, doc_tokens, sequence, offset) of the sequences
        that this document completes."""
        total, at, whole = len(ids), 0, self.capacity
        for length in [whole] * (total // whole) + piece_lengths(total % whole, whole):
            piece = (doc_id, at, ids[at : at + length], total)
            at += length
            fill = whole // length
            waiting = self.open.setdefault(fill, [])
            waiting.append(piece)
            if len(waiting) == fill:
                del self.open[fill]
                yield from self._close(waiting)

    def finish(self) -> Iterator[tuple]:
        """Join the unfinished sequences end to end."""
        held, room = [], self.capacity
        for fill in sorted(self.open):
            for doc_id, at, ids, total in self.open[fill]:
                while len(ids):
                    part, ids = ids[:room], ids[room:]
                    held.append((doc_id, at, part, total))
                    at, room = at + len(part), room - len(part)
                    if not room:
                        yield from self._close(held)
                        held, room = [], self.capacity
        if held:
            yield from self._close(held)


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack the ids of every document, each followed by ``end_id``.

    ``tokenizer_dir`` holds the vocabulary and defaults to the environment
    variable TOKENIZER_DIR.  Returns one row per piece: id, start (the
    document's ids before it), length, doc_tokens, sequence_id, offset and ids
    (unsigned 32-bit, little-endian).
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def pack(batches):
        encode, packer = load_encoder(folder), Packer(capacity, TaskContext.get().partitionId() << 36)
        id_arrow = None

        def batch(out):
            ids = [x[2] for x in out]
            columns = [
                pa.array([x[0] for x in out], id_arrow), pa.array([x[1] for x in out], pa.int64()),
                pa.array([len(x) for x in ids], pa.int64()), pa.array([x[3] for x in out], pa.int64()),
                pa.array([x[4] for x in out], pa.int64()), pa.array([x[5] for x in out], pa.int64()),
                pa.array([x.tobytes() for x in ids], pa.binary()),
            ]
            return pa.record_batch(columns, names=names)

        for part in text_slices(batches, 1, 2 << 20):
            id_arrow = part.schema.field(0).type
            out = []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                out.extend(packer.add(doc_id, np.array(encode(text or "") + [end_id], "<u4")))
            if out:
                yield batch(out)
        if out := list(packer.finish()):
            yield batch(out)

    schema = f"id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return rows.mapInArrow(pack, schema).withColumnRenamed("id", id_col)
