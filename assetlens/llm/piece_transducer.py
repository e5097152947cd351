"""SentencePiece encoding as a shortest path through composed transducers.

Three machines are composed with each input: the normaliser (a space becomes the
mark U+2581 and one is put in front), the pieces of the vocabulary, and a fallback
that spells unknown characters in UTF-8 bytes. A state is a place in the text and
the piece that ends there. Path weights add up and the smallest wins (the tropical
semiring). For unigram models an arc costs the piece's negative log probability. For
BPE models an arc costs nothing if merging its two pieces' characters gives just
these two pieces back, and is closed otherwise: a segmentation is the one that
merging produces exactly when all its neighbours pass, so one open path remains.

Decoding runs the machines backwards. It restores every text exactly, except that a
literal U+2581 comes back as a space, as in the reference library of the format.
NULL texts are empty and encode to no ids. Repeated rows are encoded each.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.llm.common import columns_besides
from assetlens.llm.units import UnitStore, grouped_by_size, kept_by_worker, piece_units

MARK = "▁"
# Pairs of pieces whose arc weight is remembered.
MAX_PAIRS = 900_000


class PieceTransducer:
    """The compiled machines of one model file."""

    def __init__(self, model: str):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(model, "rb") as file:
            proto.ParseFromString(file.read())
        rules, kinds = proto.normalizer_spec, proto.SentencePiece
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (
            rules.add_dummy_prefix and rules.escape_whitespaces
        ):
            raise ValueError("only models that keep texts as they are, with a space put in front, are supported")
        self.ids, self.bytes_of, self.spelled = {}, [], {}
        scores = []
        for number, piece in enumerate(proto.pieces):
            scores.append(piece.score)
            text = piece.piece
            if piece.type == kinds.BYTE:
                self.spelled[int(text[3:5], 16)] = number
                self.bytes_of.append(bytes([int(text[3:5], 16)]))
            else:
                self.bytes_of.append(text.replace(MARK, " ").encode() if piece.type != kinds.CONTROL else b"")
            if piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
                self.ids[text] = number
        if any(MARK in text.lstrip(MARK) for text in self.ids):
            raise ValueError("pieces that hold a space after another character are not supported")
        self.ranks = {text: -scores[number] for text, number in self.ids.items()}
        self.unknown = max(self.ranks.values(), default=0.0) + 10  # as in the reference library
        self.prefixes = {text[:i] for text in self.ids for i in range(1, len(text))}
        # 1 for a piece, 2 for the beginning of a longer one, 3 for both.
        self.uses = {text: (text in self.ids) + 2 * (text in self.prefixes) for text in self.ids.keys() | self.prefixes}
        self.merges = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        self.open: dict[tuple[str, str], float] = {}

    def _merged(self, text: str) -> list[str]:
        """``text`` after merging neighbours, best piece first and leftmost among equals."""
        rank, parts = self.ranks.get, list(text)
        ranks = [rank(a + b, inf) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < inf:
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], inf)
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], inf)
        return parts

    def _weight(self, last: str, piece: str) -> float:
        """Cost of the arc for ``piece`` from a state where ``last`` ends."""
        if not self.merges:
            return self.ranks.get(piece, self.unknown)
        return 0.0 if self._merged(last + piece) == ([last, piece] if last else [piece]) else inf

    def _pieces_at(self, text: str, at: int) -> list[str]:
        """Pieces that begin at a place of the text, shortest first; a single character always counts."""
        uses, found = self.uses.get, [text[at]]
        use, end = uses(found[0], 0), at + 2
        while use > 1 and end <= len(text):
            piece = text[at:end]
            use = uses(piece, 0)
            if use & 1:
                found.append(piece)
            end += 1
        return found

    def _open_path(self, text: str) -> tuple | None:
        """The path whose arcs are all open, longest pieces first; every arc costs nothing or everything."""
        weights, length = self.open, len(text)
        at, last, path, pieces = 0, "", None, self._pieces_at(text, 0)
        behind, closed = [], set()
        while True:
            while not pieces:
                closed.add((at, last))
                at, last, path, pieces = behind.pop()
            piece = pieces.pop()
            weight = weights.get((last, piece))
            if weight is None:
                weight = weights[last, piece] = self._weight(last, piece)
            end = at + len(piece)
            if weight or (closed and (end, piece) in closed):
                continue
            if end == length:
                return piece, path
            behind.append((at, last, path, pieces))
            at, last, path, pieces = end, piece, (piece, path), self._pieces_at(text, end)

    def _cheapest_path(self, text: str) -> tuple | None:
        """The path of least cost; among equals the one that leads furthest goes first."""
        known, prefixes, length = self.ids, self.prefixes, len(text)
        queue, reached = [(0.0, 0, None)], set()
        while True:
            cost, at, path = heappop(queue)
            if -at == length:
                return path
            if at in reached:
                continue
            reached.add(at)
            for end in range(1 - at, length + 1):
                piece = text[-at:end]
                if piece in known or end == 1 - at:
                    heappush(queue, (cost + self._weight("", piece), -end, (piece, path)))
                if piece not in prefixes:
                    break

    def encode_unit(self, unit: str) -> bytes:
        """Ids, as 32-bit integers, of one word with the space before it."""
        text = MARK + unit.replace(" ", MARK)
        path = self._open_path(text) if self.merges else self._cheapest_path(text)
        if len(self.open) > MAX_PAIRS:
            self.open.clear()
        ids, known = [], self.ids.get
        while path:
            piece, path = path
            number = known(piece)
            if number is not None:
                ids.append(number)
            else:
                ids += [self.spelled[b] for b in reversed(piece.encode())]
        return array("i", reversed(ids)).tobytes()

    def encode_and_check(self, unit: str) -> tuple[bytes, bool]:
        """The unit's ids and whether decoding them gives it back; texts are restored if all their units are."""
        ids = self.encode_unit(unit)
        return ids, self.decode(array("i", ids)) == unit.replace(MARK, " ")

    def decode(self, ids: Iterable[int]) -> str:
        text = b"".join(map(self.bytes_of.__getitem__, ids))
        return text.removeprefix(b" ").decode(errors="replace")


def encode_pieces(docs: DataFrame, model: str, text_col: str = "text") -> DataFrame:
    """All columns, then ``token_ids`` and ``restored``: whether decoding the ids gives the text back.

    Input columns of these names are replaced.
    """
    others = columns_besides(docs, "token_ids", "restored")
    columns = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.col(text_col).alias("text"))

    def make_store() -> UnitStore:
        machine = PieceTransducer(model)
        return UnitStore(lambda units: [machine.encode_and_check(unit) for unit in units], lambda found: 60 + len(found[0]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept_by_worker(("pieces", model), make_store)
        for batch in batches:
            at = 0
            for texts in grouped_by_size(batch.column(1)):
                found = known.encoded([piece_units(text) if text else [] for text in texts])
                rows = [b"".join([ids for ids, _ in units]) for units in found]
                restored = [all([kept for _, kept in units]) for units in found]
                offsets = np.concatenate([[0], np.cumsum([len(row) // 4 for row in rows])])
                ids = np.frombuffer(b"".join(rows), "<i4")
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(rows)),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
                        pa.array(restored),
                    ],
                    ["row", "token_ids", "restored"],
                )
                at += len(rows)

    from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructType

    schema = StructType([columns.schema["row"]]).add("token_ids", ArrayType(IntegerType())).add("restored", BooleanType())
    return columns.mapInArrow(encode, schema).select("row.*", "token_ids", "restored")
