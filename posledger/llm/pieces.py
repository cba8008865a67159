"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A text is cut into units that no piece of the vocabulary can straddle (a run of
spaces with the word behind it; line breaks where the vocabulary never joins
them). All units of a slice that were not seen before are encoded together: their
characters lie in one flat symbol array, every round finds each unit's best-ranked
pair by a segmented minimum, merges its leftmost occurrence in all units at once
and compacts the array, until no unit has a pair left.

NULL text encodes like the empty text, to no ids. Texts are never normalised or cut,
so decoding returns the text (U+2581 comes back as the space it stands for).
"""

from __future__ import annotations

import heapq
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from posledger.llm.batches import map_texts

SPACE = "▁"
NO_PAIR = np.int32(2**31 - 1)
#: Units longer than this are merged with a queue, whose cost does not grow with the square of the length.
LONG_UNIT = 200
#: Encoded units each task remembers; when full, it starts over.
REMEMBERED = 300_000


class PieceTable:
    """The vocabulary of a BPE model with byte fallback: which pairs merge, and in what order."""

    def __init__(self, model: bytes):
        normalizer = sentencepiece_model_pb2.ModelProto.FromString(model).normalizer_spec
        if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces or not normalizer.add_dummy_prefix:
            raise ValueError("only models that leave the text as it is and put a space before it are supported")
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.vocab_size()
        pieces = [processor.id_to_piece(i) for i in range(size)]
        self.size, self.end = size, processor.eos_id()
        self.byte_ids = np.zeros(256, np.int32)
        self.surfaces: list[bytes] = [b""] * size
        normal = {}
        for i, piece in enumerate(pieces):
            if processor.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.surfaces[i] = bytes([int(piece[3:5], 16)])
            elif processor.is_unknown(i):
                self.surfaces[i] = " ⁇ ".encode()
            elif not processor.is_control(i):
                normal[piece] = i
                self.surfaces[i] = piece.replace(SPACE, " ").encode()
        # Characters that only occur inside pieces need an id to merge from, but none to be written as.
        symbols = dict(normal)
        for piece in normal:
            for char in piece:
                symbols.setdefault(char, len(symbols) + size)
        self.char_ids = np.full(0x110000, -1, np.int32)
        for symbol, i in symbols.items():
            if len(symbol) == 1:
                self.char_ids[ord(symbol)] = i
        order = {score: rank for rank, score in
                 enumerate(sorted({processor.get_score(i) for i in normal.values()}, reverse=True))}
        self.base = max(symbols.values()) + 1
        pairs = {}
        for piece, i in normal.items():
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.base + right] = (order[processor.get_score(i)], i)
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k][0] for k in self.keys.tolist()], np.int32)
        self.merged = np.array([pairs[k][1] for k in self.keys.tolist()], np.int32)
        joined = "".join(p for p in normal if len(p) > 1)
        self.units = re.compile("\n| +[^ \n]*|[^ \n]+" if "\n" not in joined else " +[^ ]*|[^ ]+").findall

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; NO_PAIR where the two do not merge."""
        keys = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * self.base + right)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[at] == keys
        return np.where(found, self.ranks[at], NO_PAIR), self.merged[at]


def merge_units(table: PieceTable, units: list[str]) -> list[bytes]:
    """The ids of each unit, as bytes of int32."""
    text = "".join(units).replace(" ", SPACE)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, units), np.int64, len(units))
    symbols = table.char_ids[codes]
    # A character without a piece keeps its code, marked as negative, until it is written as bytes.
    symbols = np.where(symbols < 0, -1 - codes.astype(np.int32), symbols)
    unit = np.repeat(np.arange(len(units)), lengths)
    ranks, merged = _pairs(table, symbols, unit)
    done_symbols, done_units = [], []
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]])
        best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.r_[starts, len(unit)]))
        ended = best == NO_PAIR
        if ended.any():
            done_symbols.append(symbols[ended])
            done_units.append(unit[ended])
            left = ~ended
            symbols, unit, ranks, merged, best = symbols[left], unit[left], ranks[left], merged[left], best[left]
            if not len(symbols):
                break
        at = np.flatnonzero(ranks == best)
        at = at[np.r_[True, unit[at[1:]] != unit[at[:-1]]]]  # the leftmost of each unit
        symbols[at] = merged[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, unit, ranks, merged = symbols[keep], unit[keep], ranks[keep], merged[keep]
        at -= np.arange(len(at))  # one symbol went in each unit before
        changed = np.r_[at, at[at > 0] - 1]
        after = np.minimum(changed + 1, len(symbols) - 1)
        new_ranks, merged[changed] = table.look_up(symbols[changed], symbols[after])
        ranks[changed] = np.where((unit[changed] == unit[after]) & (after > changed), new_ranks, NO_PAIR)
    symbols, unit = np.concatenate(done_symbols), np.concatenate(done_units)
    order = np.argsort(unit, kind="stable")
    return _written(table, symbols[order], unit[order], len(units))


def _pairs(table: PieceTable, symbols: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ranks = np.full(len(symbols), NO_PAIR)
    merged = np.zeros(len(symbols), np.int32)
    if len(symbols) > 1:
        found, merged[:-1] = table.look_up(symbols[:-1], symbols[1:])
        ranks[:-1] = np.where(unit[1:] == unit[:-1], found, NO_PAIR)
    return ranks, merged


def _written(table: PieceTable, symbols: np.ndarray, unit: np.ndarray, n: int) -> list[bytes]:
    """Symbols as ids per unit; characters without a piece become their UTF-8 bytes' ids."""
    odd = np.flatnonzero((symbols < 0) | (symbols >= table.size))
    if len(odd):
        chars = {v: k for k, v in enumerate(table.char_ids.tolist()) if v >= table.size} \
            if (symbols >= table.size).any() else {}
        parts, units, last = [], [], 0
        for i in odd.tolist():
            code = chars[int(symbols[i])] if symbols[i] >= 0 else -1 - int(symbols[i])
            ids = table.byte_ids[np.frombuffer(chr(code).encode("utf-8", "replace"), np.uint8)]
            parts += [symbols[last:i], ids]
            units += [unit[last:i], np.full(len(ids), unit[i])]
            last = i + 1
        symbols = np.concatenate([*parts, symbols[last:]]).astype(np.int32)
        unit = np.concatenate([*units, unit[last:]])
    ends = np.cumsum(np.bincount(unit, minlength=n)) * 4
    data = symbols.astype("<i4").tobytes()
    return [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


def merge_long_unit(table: PieceTable, unit: str) -> bytes:
    """The same merges for one long unit, taken from a queue of pairs by rank and position."""
    codes = np.frombuffer(unit.replace(" ", SPACE).encode("utf-32-le", "surrogatepass"), np.uint32)
    found = table.char_ids[codes]
    symbols = np.where(found < 0, -1 - codes.astype(np.int32), found).tolist()
    n = len(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    queue: list[tuple[int, int, int, int, int]] = []

    def offer(i: int) -> None:
        j = after[i]
        if i >= 0 and j < n and symbols[i] >= 0 and symbols[j] >= 0:
            pair = table.pairs.get(symbols[i] * table.base + symbols[j])
            if pair:
                heapq.heappush(queue, (pair[0], i, pair[1], symbols[i], symbols[j]))

    for i in range(n - 1):
        offer(i)
    gone = [False] * n
    while queue:
        _, i, merged, left, right = heapq.heappop(queue)
        j = after[i]
        if gone[i] or j >= n or symbols[i] != left or symbols[j] != right:
            continue
        symbols[i], gone[j], after[i] = merged, True, after[j]
        if after[j] < n:
            before[after[j]] = i
        offer(i)
        if before[i] >= 0:
            offer(before[i])
    kept = np.array([s for s, out in zip(symbols, gone, strict=True) if not out], np.int32)
    return _written(table, kept, np.zeros(len(kept), np.int64), 1)[0]


class Encoder:
    """Encodes and decodes texts, remembering the units it has met (up to REMEMBERED)."""

    def __init__(self, model: bytes):
        self.table = PieceTable(model)
        self.known: dict[str, bytes] = {}

    def encode_bytes(self, text: str | None) -> bytes:
        """The ids of a text as bytes of int32."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        units = [self.table.units(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list(set().union(*units).difference(self.known))
        short = [u for u in new if len(u) <= LONG_UNIT]
        if short:
            self.known.update(zip(short, merge_units(self.table, short), strict=True))
        self.known.update((u, merge_long_unit(self.table, u)) for u in new if len(u) > LONG_UNIT)
        return [b"".join(map(self.known.__getitem__, u)) for u in units]

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for, without the space put before it."""
        text = b"".join(map(self.table.surfaces.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the piece ids of each whole text in the array column ``ids``."""
    def task():
        encoder = Encoder(model)

        def run(texts: list[str | None]) -> list:
            encoded = encoder.encode_all(texts)
            offsets = np.cumsum([0, *map(len, encoded)]) // 4
            flat = pa.array(np.frombuffer(b"".join(encoded), "<i4"))
            return [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), flat)]
        return run

    return map_texts(docs, [T.StructField(ids, T.ArrayType(T.IntegerType()))], [text], task)


def decode(docs: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids of each row stand for; NULL ids give the empty text."""
    def task():
        encoder = Encoder(model)
        return lambda rows: [[encoder.decode(r or []) for r in rows]]

    return map_texts(docs, [T.StructField(text, T.StringType())], [ids], task)


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``ids`` and, decoded from them in the same pass, ``decoded``."""
    def task():
        encoder = Encoder(model)

        def run(texts: list[str | None]) -> list:
            encoded = [np.frombuffer(b, "<i4") for b in encoder.encode_all(texts)]
            offsets = np.cumsum([0, *map(len, encoded)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(encoded)))
            return [ids, [encoder.decode(e.tolist()) for e in encoded]]
        return run

    return map_texts(docs, [T.StructField("ids", T.ArrayType(T.IntegerType())),
                            T.StructField("decoded", T.StringType())], ["text"], task)


def round_trip_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document the number of ids and digests of its ids and of the decoded text."""
    return round_trip(docs.select("doc_id", "text"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
