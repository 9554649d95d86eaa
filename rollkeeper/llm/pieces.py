"""Encode and decode text with a merge-type SentencePiece vocabulary.

Encoding starts from single characters and keeps an agenda of adjacent symbol
pairs that form a piece, ordered by the piece's score, then from the left.  The
best pair is merged and its new neighbours join the agenda, until none is left.
Characters outside the vocabulary become byte pieces.

No piece of such a vocabulary continues past a word into the next blank, so
each run of blanks with the word behind it is encoded on its own and
remembered.  Every such unit is compared with the sentencepiece library, a
text's new units at once, when it is first met; should they differ, the library's answer is used
and counted.  Decoding is the library's.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollkeeper.llm.batches import id_and_text, kept_by_worker, text_slices

BLANK = "▁"
NO_PIECE = float("inf")
#: Up to this length, searching a list beats keeping a heap.
SHORT_UNIT = 64
_UNIT = re.compile(f"{BLANK}+[^{BLANK}]*")


class PieceEncoder:
    """Encoder for the vocabulary in ``model`` (the bytes of a .model file)."""

    def __init__(self, model: bytes, remembered_units: int = 500_000):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        sp, size = self.library, self.library.get_piece_size()
        normal = [i for i in range(size) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.ids = {sp.id_to_piece(i): i for i in normal}
        if any(BLANK in p.lstrip(BLANK) for p in self.ids):
            raise ValueError("the vocabulary has pieces that run from a word into the next blank")
        self.ranks = {p: -sp.get_score(i) for p, i in self.ids.items()}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.begin, self.end = (np.array([i], dtype="<u4").tobytes() for i in (sp.bos_id(), sp.eos_id()))
        self.known: dict[str, bytes] = {}
        self.remembered_units = remembered_units
        self.corrected = 0

    def merge(self, unit: str) -> list[str]:
        """The pieces (or unknown characters) that merging leaves of ``unit``."""
        if len(unit) > SHORT_UNIT:
            return self._merge_long(unit)
        rank, symbols = self.ranks.get, list(unit)
        agenda = [rank(a + b, NO_PIECE) for a, b in zip(symbols, symbols[1:])]  # by position of the left symbol
        while agenda and (best := min(agenda)) != NO_PIECE:
            i = agenda.index(best)
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = rank(symbols[i - 1] + symbols[i], NO_PIECE)
            if i < len(agenda):
                agenda[i] = rank(symbols[i] + symbols[i + 1], NO_PIECE)
        return symbols

    def _merge_long(self, unit: str) -> list[str]:
        """The same with the agenda in a heap, for units of any length."""
        rank, n = self.ranks.get, len(unit)
        symbols = list(unit)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(r, i, 2) for i in range(n - 1) if (r := rank(unit[i:i + 2])) is not None]
        heapify(agenda)
        while agenda:
            _, left, size = heappop(agenda)
            right = after[left]
            if right >= n or not symbols[left] or len(symbols[left]) + len(symbols[right]) != size:
                continue  # one of the two has been merged since
            merged = symbols[left] = symbols[left] + symbols[right]
            symbols[right] = ""
            following = after[left] = after[right]
            if following < n:
                before[following] = left
                if (r := rank(merged + symbols[following])) is not None:
                    heappush(agenda, (r, left, size + len(symbols[following])))
            previous = before[left]
            if previous >= 0 and (r := rank(symbols[previous] + merged)) is not None:
                heappush(agenda, (r, previous, size + len(symbols[previous])))
        return [s for s in symbols if s]

    def unit_ids(self, unit: str) -> list[int]:
        out: list[int] = []
        for piece in self.merge(unit):
            found = self.ids.get(piece)
            if found is None:
                out.extend(self.bytes[b] for b in piece.encode())
            else:
                out.append(found)
        return out

    def learn(self, units: list[str]) -> None:
        """Encode new units; where the library disagrees, its ids replace this encoder's.

        The library first encodes all units with a word as one text.  Only if that differs is each compared on its own."""
        own = {unit: self.unit_ids(unit) for unit in units}
        words = [u for u in units if u[-1] != BLANK]
        together = self.library.encode("".join(words)[1:].replace(BLANK, " "))
        doubtful = [u for u in units if u[-1] == BLANK and u != BLANK]  # a last blank: alone, the library would take it for no text
        if together != list(chain.from_iterable(map(own.__getitem__, words))):
            doubtful += words
        if doubtful:
            expected = self.library.encode([u[1:].replace(BLANK, " ") for u in doubtful], num_threads=1)
            for unit, theirs in zip(doubtful, expected):
                if own[unit] != theirs:
                    self.corrected += 1
                    own[unit] = theirs
        self.known.update((unit, pack(f"<{len(ids)}I", *ids)) for unit, ids in own.items())

    def encode(self, text: str) -> bytes:
        """All ids of ``text`` with begin and end id, as little-endian unsigned 32-bit integers."""
        if not text:
            return self.begin + self.end
        units = _UNIT.findall(BLANK + text.replace(" ", BLANK))
        if len(self.known) > self.remembered_units:
            self.known.clear()
        if new := [u for u in set(units) if u not in self.known]:
            self.learn(new)
        return b"".join([self.begin, *map(self.known.__getitem__, units), self.end])

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, dtype="<u4").tolist())


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, n_tokens, ids, decoded, corrected).

    ``ids`` are little-endian unsigned 32-bit integers with begin and end id,
    ``decoded`` is their text, ``corrected`` counts units where the library's
    answer replaced this encoder's while the row was encoded (0 is expected).
    Null text counts as empty and has the two outer ids only."""
    source, id_type = id_and_text(docs, id_col, text_col)
    with open(model_file, "rb") as f:  # a vocabulary: well under a megabyte
        shared = docs.sparkSession.sparkContext.broadcast({"model": f.read()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_by_worker(shared, lambda: PieceEncoder(shared.value["model"]))
        for rows, texts in text_slices(batches):
            ids, corrected = [], []
            for text in texts:
                before = encoder.corrected
                ids.append(encoder.encode(text))
                corrected.append(encoder.corrected - before)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(map(encoder.decode, ids), pa.string()), pa.array(corrected, pa.int64())],
                names=["id", "n_tokens", "ids", "decoded", "corrected"])

    return (source.mapInArrow(run, f"id {id_type}, n_tokens long, ids binary, decoded string, corrected long")
            .withColumnRenamed("id", id_col))
