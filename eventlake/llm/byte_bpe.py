"""Byte-level BPE over whole texts, with a vocabulary of ranked byte strings.

Texts are cut into words, numbers, marks and white space by array operations on classes of code
points instead of a regular expression; the cuts are those of

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.text_batches import slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MARK, LETTER, NUMBER, SPACE = range(4)
# Code points with Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]
CACHED_PIECES = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a .tiktoken file: a base64 byte string and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@cache
def code_point_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or mark."""
    first = [unicodedata.category(chr(c))[0] for c in range(0x110000)]
    table = np.full(0x110000, MARK, np.uint8)
    table[[i for i, c in enumerate(first) if c == "L"]] = LETTER
    table[[i for i, c in enumerate(first) if c == "N"]] = NUMBER
    table[WHITE_SPACE] = SPACE
    return table


def piece_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where pieces start in the code points of several texts; texts start at ``text_starts``.

    Whether a piece starts at a character follows from its neighbours' classes, except after a
    contraction, whose letters start nothing.  Each character either keeps the end of the last
    contraction or sets a new one; composing these transitions is a running maximum.
    """
    n = len(points)
    kinds = code_point_classes()[points]
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    first[n] = True
    space = kinds == SPACE
    before = np.empty(n, np.uint8)
    before[0], before[1:] = MARK, kinds[:-1]
    blank_before = np.zeros(n, bool)
    blank_before[1:] = points[:-1] == 0x20
    starts = (kinds != before) & ~blank_before & ~space
    starts |= space & (before != SPACE)
    # The last white space before a word stands apart from the white space in front of it.
    starts[:-1] |= space[:-1] & ~space[1:] & ~first[1:-1]
    starts |= first[:-1]

    marks = np.flatnonzero((points == 0x27) & starts)
    if len(marks):
        padded = np.append(points, [0, 0])
        one, two = padded[marks + 1], padded[marks + 2]
        same_one = ~first[np.minimum(marks + 1, n)]
        same_two = same_one & ~first[np.minimum(marks + 2, n)]
        length = np.zeros(len(marks), np.int64)
        for letters in CONTRACTIONS:
            if len(letters) == 1:
                length[same_one & (one == ord(letters))] = 2
            else:
                length[same_two & (one == ord(letters[0])) & (two == ord(letters[1]))] = 3
        marks, length = marks[length > 0], length[length > 0]
        ends = np.zeros(n, np.int64)
        ends[marks] = marks + length
        inside = np.arange(n) < np.maximum.accumulate(ends)
        inside[marks] = False
        starts &= ~inside
        starts[(marks + length)[marks + length < n]] = True
    return starts


class PieceEncoder(dict):
    """Token ids of pieces of text, merged once and then remembered up to a fixed number."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= CACHED_PIECES:
            self.clear()
        data = piece.encode()
        whole = self.ranks.get(data)
        ids = self[piece] = (whole,) if whole is not None else self.merge(data)
        return ids

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Merge the pair of lowest rank, the first of equals, until none is left."""
        ranks, none = self.ranks, len(self.ranks)
        cuts = list(range(len(data) + 1))
        pairs = [ranks.get(data[i : i + 2], none) for i in range(len(data) - 1)]
        while pairs:
            lowest = min(pairs)
            if lowest == none:
                break
            i = pairs.index(lowest)
            del cuts[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = ranks.get(data[cuts[i] : cuts[i + 2]], none)
            if i:
                pairs[i - 1] = ranks.get(data[cuts[i - 1] : cuts[i + 1]], none)
        return tuple(ranks[data[a:b]] for a, b in zip(cuts, cuts[1:]))


def _list_array(values: np.ndarray, ends: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``token_offsets`` in place of ``text``.

    ``token_offsets`` holds the byte at which each token starts.  A null text is empty and has
    no tokens.  Special tokens are ordinary text.  Columns of ``docs`` named like the new ones
    are replaced.
    """
    ranks = read_ranks(ranks_path)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary, of fixed size

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceEncoder(shared.value)
        lengths = np.zeros(max(shared.value.values(), default=0) + 1, np.int64)
        for token, rank in shared.value.items():
            lengths[rank] = len(token)
        for batch in slices(batches, text):
            texts = [t or "" for t in batch.column(text).to_pylist()]
            begins = np.cumsum([0, *map(len, texts)])
            ids, ends, offsets = [], [0], []
            if begins[-1]:
                points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
                starts = np.flatnonzero(piece_starts(points, begins[:-1][np.diff(begins) > 0]))
                bounds = np.searchsorted(starts, begins)
            for i, value in enumerate(texts):
                if value:
                    cuts = [*(starts[bounds[i] : bounds[i + 1]] - begins[i]).tolist(), len(value)]
                    found = map(pieces.__getitem__, [value[a:b] for a, b in zip(cuts, cuts[1:])])
                    tokens = np.fromiter(chain.from_iterable(found), np.int32)
                    ids.append(tokens)
                    sizes = lengths[tokens]
                    offsets.append(np.cumsum(sizes) - sizes)
                    ends.append(ends[-1] + len(tokens))
                else:
                    ends.append(ends[-1])
            kept = {name: batch.column(name) for name in batch.schema.names if name != text}
            empty = [np.zeros(0, np.int32)]
            yield pa.RecordBatch.from_pydict(
                kept
                | {
                    "token_ids": _list_array(np.concatenate(ids or empty), ends),
                    "token_offsets": _list_array(np.concatenate(offsets or empty), ends),
                }
            )

    rows = docs.drop("token_ids", "token_offsets")
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != text]
    return rows.mapInArrow(encode, ", ".join([*kept, "token_ids array<int>", "token_offsets array<int>"]))


def decode_tokens(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes of its tokens, each put at its offset."""
    tokens = sorted(read_ranks(ranks_path).items(), key=lambda item: item[1])
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = shared.value[-1][1] + 1 if shared.value else 0
        lengths = np.zeros(size, np.int64)
        for token, rank in shared.value:
            lengths[rank] = len(token)
        begins = np.zeros(size, np.int64)
        begins[1:] = np.cumsum(lengths)[:-1]
        vocabulary = np.frombuffer(b"".join(token for token, _ in shared.value), np.uint8)
        for batch in batches:
            ids, offsets = batch.column("token_ids"), batch.column("token_offsets")
            decoded = []
            for i in range(batch.num_rows):
                found = ids[i].values.to_numpy() if ids[i].is_valid else np.zeros(0, np.int32)
                if not len(found):
                    decoded.append(b"")
                    continue
                shift = begins[found] - offsets[i].values.to_numpy()
                places = np.repeat(shift, lengths[found])
                decoded.append(vocabulary[places + np.arange(len(places))].tobytes())
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    rows = encoded.drop("decoded")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(decode, f"{kept}, decoded binary")


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    decoded = decode_tokens(encode_texts(docs.select("doc_id", "text"), ranks_path), ranks_path)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
