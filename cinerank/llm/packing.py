"""Packs tokenised documents into fixed windows for training, best-fit decreasing.

Documents are tokenised and packed where they are read: no shuffle, and each task
holds one block of tokens at a time. Overlong documents are first cut into full
windows; what is left goes, longest first, into the open window that it fills best.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinerank.llm.bpe import read_ranks
from cinerank.llm.text import text_or_empty

_CACHED_WORDS = 300_000


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        node = self.leaves + room
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room of at least ``need``; None if none has it."""
        node = self.leaves + need
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        window = self.windows[room].pop()
        if not self.windows[room]:
            self.filled[node] = 0
            while node > 1 and not self.filled[node ^ 1]:
                node >>= 1
                self.filled[node] = 0
        return room, window


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Group items (each of 1 to ``capacity``) into windows; returns the items of each window."""
    is_open, windows = OpenWindows(capacity), []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, window = is_open.take(lengths[item]) or (capacity, len(windows))
        if window == len(windows):
            windows.append([])
        windows[window].append(item)
        if room > lengths[item]:
            is_open.add(room - lengths[item], window)
    return windows


def lay_out(lengths: list[int], capacity: int, slack: int) -> list[list[tuple[int, int, int]]]:
    """Cut and place documents of these lengths: per window its pieces (document, start, length).

    Windows that best fit leaves with more than ``slack`` free tokens are emptied and
    their pieces laid end to end into full windows; the very last one is cut into
    windows whose lengths are powers of two, which need no padding.
    """
    windows, rest = [], []
    for i, n in enumerate(lengths):
        windows += [[(i, start, capacity)] for start in range(0, n - capacity + 1, capacity)]
        if n % capacity:
            rest.append((i, n - n % capacity, n % capacity))
    loose = []
    for items in best_fit([n for _, _, n in rest], capacity):
        pieces = [rest[i] for i in items]
        fill = sum(n for _, _, n in pieces)
        if capacity - fill > slack and fill & (fill - 1):
            loose += pieces
        else:
            windows.append(pieces)
    left = sum(n for _, _, n in loose)
    room = 0
    for i, start, n in loose:
        while n:
            if not room:
                room = capacity if left >= capacity else 1 << (left.bit_length() - 1)
                windows.append([])
            part = min(n, room)
            windows[-1].append((i, start, part))
            start, n, room, left = start + part, n - part, room - part, left - part
    return windows


# A full stop or comma between a letter and white space is a token of its own.
_STOP = re.compile(r"[.,](?<=[^\W\d_][.,])(?=[ \n]|$)")


def _words(text: str) -> list[str]:
    """Pieces of the text that can be tokenised one by one; as few different ones as possible."""
    if "Σ" not in text and "<|" not in text:  # a sigma's lower case depends on its place; special tokens on their case
        text = text.lower()
    return _STOP.sub(r" \g<0>", text).replace("\n", " ").split(" ")


class CachedTokenizer:
    """Token ids as little-endian 32-bit bytes, remembering the ids of words seen before.

    Needs a tokenizer that ignores case, drops spaces and line breaks, marks the end of a
    word in its tokens, and has no tokens across spaces or across a letter and a full stop
    or comma.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer, self.ids = Tokenizer.from_file(path), {"": b""}
        # Words of letters only are most of the new ones; a control character stands for the mark at their end.
        ranks, _ = read_ranks(path, word_end=b"\x01")
        self.letters = tiktoken.Encoding(path, pat_str="[^\x01]+\x01", mergeable_ranks=ranks, special_tokens={})
        self.ends = np.zeros(max(ranks.values()) + 1, bool)
        self.ends[[id_ for token, id_ in ranks.items() if len(token) > 1 and token.endswith(b"\x01")]] = True

    def _add_plain(self, words: list[str]) -> None:
        """Remember lower-case words of letters, all encoded as one text and cut again at the ends of words."""
        found = self.letters.encode_to_numpy("".join(word + "\x01" for word in words)).astype("<u4")
        ends, data, start = np.flatnonzero(self.ends[found]) + 1, found.tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist(), strict=True):
            self.ids[word] = data[start:end]
            start = end

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [_words(text) for text in texts]
        if len(self.ids) > _CACHED_WORDS:  # keep the older half: frequent words come early
            self.ids = dict(islice(self.ids.items(), _CACHED_WORDS // 2))
        new = set().union(*split) - self.ids.keys()
        plain = [word for word in new if word.isalpha() and word.islower() and is_normalized("NFC", word)]
        self._add_plain(plain)
        new = list(new.difference(plain))
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.ids[word] = np.asarray(found.ids, "<u4").tobytes()
        return [b"".join(map(self.ids.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def cached_tokenizer(path: str) -> CachedTokenizer:
    """One tokenizer per Python process, which serves one task after another."""
    return CachedTokenizer(path)


PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack(documents: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 2048, slack: int = 20,
         block_tokens: int = 1_000_000) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens; one row per piece.

    A document is its token ids and ``end_id``; null or empty text is ``end_id`` alone.
    Columns: ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (the piece, little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence, without gaps from 0. Repeated rows are packed as
    often as they occur. A sequence that is neither full nor a power of two long needs
    padding, of at most ``slack`` tokens. A task packs about ``block_tokens`` at a time.
    ``tokenizer_path`` is a file that every executor can read.
    """
    end = np.asarray([end_id], "<u4").tobytes()
    doc_type = documents.schema["doc_id"].dataType.simpleString()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, sequence = cached_tokenizer(tokenizer_path), TaskContext.get().partitionId() << 36
        doc_ids, ids, held = [], [], 0

        def placed() -> pa.RecordBatch:
            nonlocal sequence
            lengths = [len(x) // 4 for x in ids]
            rows = []
            for pieces in lay_out(lengths, capacity, slack):
                offset = 0
                for i, start, n in pieces:
                    rows.append((doc_ids[i], start, n, ids[i][4 * start:4 * (start + n)], lengths[i], sequence, offset))
                    offset += n
                sequence += 1
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays(
                [pa.array(column, type_) for column, type_ in zip(zip(*rows), [id_type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3])], names)

        id_type = None
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                for name, encoded in zip(part.column("doc_id").to_pylist(), tokenizer.encode(part.column("text").to_pylist())):
                    doc_ids.append(name)
                    ids.append(encoded + end)
                    held += len(encoded) // 4 + 1
                if held >= block_tokens:
                    yield placed()
                    doc_ids, ids, held = [], [], 0
        if ids:
            yield placed()

    return documents.select("doc_id", text_or_empty().alias("text")) \
        .mapInArrow(pack_partition, f"doc_id {doc_type}, {PIECES}")
