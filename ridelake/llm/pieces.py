"""SentencePiece encoding by an Aho-Corasick automaton over the pieces and one Viterbi pass, and its exact inverse."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ridelake.llm.common import ChunkIds, add_text_columns, id_lists

COLUMNS = "n_tokens bigint, piece_ids array<int>"

CHUNKS = re.compile(" *[^ ]+| +")
"""Blanks with the word after them.  No piece has a blank behind another character, so the best path passes every start of a chunk."""


class Pieces:
    """The pieces of one model, ready to encode and decode.

    Merge-based models rank their pieces instead of giving them probabilities;
    the score of rank r is then -log(r + 1), after Zipf's law.
    """

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        ranked = min(source.get_score(i) for i in ids) < -1000
        self.byte_ids = {int(source.id_to_piece(i)[3:5], 16): i for i in ids if source.is_byte(i)}
        self.surfaces = [b""] * len(ids)
        for byte, i in self.byte_ids.items():
            self.surfaces[i] = bytes([byte])
        scores: dict[str, tuple[int, float, int]] = {}
        for i in ids:
            if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i)):
                piece = source.id_to_piece(i).replace("▁", " ")
                self.surfaces[i] = piece.encode()
                scores[piece] = (len(piece), -math.log(i + 1) if ranked else source.get_score(i), i)
        self.automaton = ahocorasick.Automaton()
        for piece, value in scores.items():
            self.automaton.add_word(piece, value)
        self.automaton.make_automaton()
        self.letters = frozenset(p for p in scores if len(p) == 1)
        self.unknown = min(s for _, s, _ in scores.values()) - 10.0
        self.chunks = ChunkIds(self.segment)

    def segment(self, chunk: str) -> list[int]:
        """Ids of the path through ``chunk`` with the best sum of scores; uncovered characters become byte pieces."""
        best = [0.0] + [-math.inf] * len(chunk)
        back = [(0, 0)] * (len(chunk) + 1)
        matches = self.automaton.iter(chunk)
        if not self.letters.issuperset(chunk):
            bare = [(i, (1, self.unknown, -1)) for i, c in enumerate(chunk) if c not in self.letters]
            matches = sorted([*matches, *bare], key=lambda m: m[0])
        for end, (length, score, piece) in matches:
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1] = total
                back[end + 1] = (length, piece)
        ids, at = [], len(chunk)
        while at:
            length, piece = back[at]
            if piece < 0:
                ids.extend(self.byte_ids[b] for b in reversed(chunk[at - 1].encode()))
            else:
                ids.append(piece)
            at -= length
        ids.reverse()
        return ids

    def encode(self, text: str) -> bytes:
        """Piece ids, packed as int32, of a text behind the model's leading blank; no ids for an empty text."""
        return b"".join(map(self.chunks.__getitem__, CHUNKS.findall(" " + text))) if text else b""

    def decode(self, ids: Sequence[int]) -> str:
        """The text that :meth:`encode` turned into ``ids``."""
        return b"".join(map(self.surfaces.__getitem__, ids))[1:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def pieces(model: bytes) -> Pieces:
    """The model's pieces, built once in each worker."""
    return Pieces(model)


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", verify: bool = False) -> DataFrame:
    """Every row of ``docs`` with the piece ids of its whole text.

    The driver reads ``model_file`` (a vocabulary of bounded size) and sends it along
    with the tasks.  The model must have byte pieces, so that every text comes back
    exactly; with ``verify`` the ids of each text are decoded at once and ``exact`` says
    whether they gave the text.  Null and empty texts have no ids; equal texts have equal ids.  Input
    columns called like a result column are replaced.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def measure(texts: list[bytes]) -> list[Sequence]:
        known = pieces(model)
        plain = [t.decode("utf-8", "replace") for t in texts]
        ids = [known.encode(t) for t in plain]
        return [*id_lists(ids), *([[known.decode(memoryview(i).cast("i")) == t for i, t in zip(ids, plain)]] if verify else [])]

    return add_text_columns(docs, text, f"{COLUMNS}, exact boolean" if verify else COLUMNS, measure)


def decode_pieces(encoded: DataFrame, model_file: str, ids: str = "piece_ids") -> DataFrame:
    """Every row of ``encoded`` with the text of its ids in ``decoded``; null and empty lists give an empty text.

    A column that is called ``decoded`` already is replaced; no rows give no rows.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    passed = [c for c in encoded.columns if c.lower() != "decoded"]
    at = passed.index(ids)

    def apply(batches):
        for batch in batches:
            texts = [pieces(model).decode(x or []) for x in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*passed, "decoded"])

    source = encoded.select(*[encoded[f"`{c}`"] for c in passed])
    return source.mapInArrow(apply, StructType([*source.schema.fields]).add("decoded", "string"))
