"""Packing tokenised documents into training sequences of several lengths.

Every document is encoded and closed with an end token. Its tokens go to tiers
of context lengths, each half the one above: a document at least as long as
the longest window first fills whole windows; what is left, or a shorter
document, goes to the smallest tier whose window holds it. Each tier packs its
pieces into its windows by best fit. Gaps of longer windows are then filled
with pieces from shorter tiers, cut where they must be, so that every window
but the last of a task is full. Sequences of a tier are dealt to step groups
of equal token counts, so a training step meets one length only.

A task packs its own documents, a bounded number at a time, and nothing is
shuffled. Sequence numbers carry the task's number and do not repeat.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

TIERS = (1024, 512, 256, 128)
STEP_TOKENS = 1 << 19  # tokens of a step group
HELD_PIECES = 20_000  # pieces packed together
END = 0
HELD_BYTES = 1 << 24  # of their ids
BATCH_BYTES = 1 << 22  # ids returned at a time

# How byte-level BPE cuts a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class WordEncoder:
    """Token ids of a text, by a ``tokenizers`` file, as packed 32-bit numbers.

    With a byte-level BPE file ``tiktoken`` merges with the file's vocabulary,
    which gives the same ids faster. Texts that hold a special token's name (it
    gets that token's id) go to the tokenizer itself, and so does every text
    with any other kind of tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merge = self._merger()

    def _merger(self):
        """A ``tiktoken`` encoder of the same vocabulary, where the file allows one."""
        import json

        import tiktoken

        spec = json.loads(self.tokenizer.to_str())
        split, model = spec["pre_tokenizer"] or {}, spec["model"]
        plain = (split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
                 and spec["normalizer"] is None and model["type"] == "BPE" and not model.get("ignore_merges"))
        if not plain:
            return None
        # Byte-level files write each byte as a printable character: itself, or else one from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        added = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in w): i for w, i in model["vocab"].items() if w not in added}
        merged = [model["vocab"]["".join(m)] for m in model["merges"]]
        if merged != sorted(merged):  # tiktoken merges in the order of ids
            return None
        return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _merged(self, text: str) -> bytes:
        return np.array(self.merge(text), dtype="<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if self.merge is None:
            return self._encode(text)
        # A very long text goes in parts, cut only before a single blank between words.
        parts = re.findall(r"(?s).{1,20000}(?:(?<=\S)(?= \S)|$)|.+?(?:(?<=\S)(?= \S)|$)", text)
        special = any(token in text for token in self.added)
        return b"".join(map(self._encode if special else self._merged, parts))


def pack_pieces(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Pack pieces of tokens into windows.

    Returns (window length, [(piece, start within it, tokens)]) per sequence.
    Every token of every piece lies in exactly one sequence, and all windows
    but one are full.
    """
    shelves: dict[int, list[tuple[int, int, int]]] = {t: [] for t in tiers}
    packed = []
    for piece, length in enumerate(lengths):
        start = 0
        while length - start >= tiers[0]:
            packed.append((tiers[0], [(piece, start, tiers[0])]))
            start += tiers[0]
        if length > start:
            fits = min((t for t in tiers if t >= length - start), default=tiers[0])
            shelves[fits].append((piece, start, length - start))
    for pieces in shelves.values():
        pieces.sort(key=lambda p: p[2])  # the longest is taken first
    for tier in tiers:
        # Best fit: by room left, the windows that still have that much.
        while shelves[tier]:
            window, room = [], tier
            for source in (t for t in tiers if t <= tier):
                pieces = shelves[source]
                while pieces and room:
                    at = _last_fitting(pieces, room)
                    if at < 0:
                        break
                    window.append(pieces.pop(at))
                    room -= window[-1][2]
            source = next((t for t in reversed(tiers) if t <= tier and shelves[t]), None)
            if room and source:  # cut a piece to fill the gap; its rest goes to its tier
                piece, start, length = shelves[source].pop(0)
                window.append((piece, start, room))
                rest = (piece, start + room, length - room)
                home = shelves[min(t for t in tiers if t >= rest[2])]
                home.insert(_last_fitting(home, rest[2]) + 1, rest)
            packed.append((tier, window))
    return packed


def _last_fitting(pieces: list[tuple[int, int, int]], room: int) -> int:
    """Place of the longest piece of at most ``room`` tokens, or -1."""
    low, high = 0, len(pieces)
    while low < high:
        middle = (low + high) // 2
        if pieces[middle][2] <= room:
            low = middle + 1
        else:
            high = middle
    return low - 1


def pack_documents(documents: DataFrame, tokenizer_path: str, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """Pack ``documents`` (doc_id, text; other columns are ignored) with the
    tokenizer file at ``tokenizer_path``, which every executor must have.

    Returns one row per piece: doc_id, ``start`` (tokens of its document before
    it), ``length``, ``ids_crc32`` (of the piece's ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id``, ``offset`` (place in the
    sequence), ``window`` (the sequence's tier), ``step`` (its step group) and
    ``ids``. A null or empty text is the end token alone. Repeated rows are
    packed each on their own. An empty table gives an empty table.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step", "ids"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(tokenizer_path)
        first = TaskContext.get().partitionId() << 40
        end = np.array([END], dtype="<u4").tobytes()
        numbers = dict.fromkeys(tiers, 0)
        sequence = first
        held: list[tuple[int | None, bytes]] = []
        size = 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, zip(*rows))], names=names)

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows, copied = [], 0
            for window, parts in pack_pieces([len(ids) // 4 for _, ids in held], tiers):
                offset = 0
                step = first + (numbers[window] * window // STEP_TOKENS) * len(tiers) + tiers.index(window)
                numbers[window] += 1
                for piece, start, length in parts:
                    doc_id, ids = held[piece]
                    own = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, start, length, zlib.crc32(own), len(ids) // 4, sequence, offset, window, step, own))
                    offset += length
                    copied += len(own)
                sequence += 1
                # The ids are copied for one batch at a time, not for all pieces at once.
                if copied >= BATCH_BYTES:
                    yield batch_of(rows)
                    rows, copied = [], 0
            if rows:
                yield batch_of(rows)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                held.append((doc_id, encode(text.as_py() or "") + end))
                size += len(held[-1][1])
                if len(held) >= HELD_PIECES or size >= HELD_BYTES:
                    yield from close()
                    held, size = [], 0
        if held:
            yield from close()

    schema = ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names)
    return documents.select("doc_id", "text").mapInArrow(pack, schema)
