"""SentencePiece encoding and decoding on the backend of the ``tokenizers`` library.

The model file is a protobuf message. It is parsed here, and its normaliser,
its marker for spaces, its pieces with their scores and its byte fallback are
rebuilt as a ``tokenizers`` pipeline, which encodes batches on several
threads. Both kinds of model are supported: unigram models use the scores
themselves, and for BPE models the scores give the order of the merges. The
SentencePiece library encodes each different word too, and a share of the whole
texts. Where the two differ its ids are taken, and the result says so.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.llm.corpus import in_batches, read_corpus_table

MARKER = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
#: One text in so many is also encoded as a whole by the SentencePiece library.
AUDIT_EVERY = 20
#: A worker forgets the words it has encoded once they are more than this.
KNOWN_UNITS = 500_000
MODEL_FILE = "piece_bpe_32k.model"
#: Added to a model file, turns off its normaliser's fields 3 and 4: a space in front, and the removal of extra spaces.
KEEP_SPACES = bytes([3 << 3 | 2, 4, 3 << 3, 0, 4 << 3, 0])


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The ``(number, value)`` pairs of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
        elif kind in (1, 2, 5):
            size = varint() if kind == 2 else 8 if kind == 1 else 4
            yield key >> 3, message[at : at + size]
            at += size
        else:
            raise ValueError(f"not a SentencePiece model: wire type {kind}")


@dataclass(frozen=True)
class Model:
    """What a model file says, under the names that its schema uses."""

    pieces: tuple[tuple[str, float, int], ...]
    model_type: int
    precompiled_charsmap: bytes
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool
    escape_whitespaces: bool
    treat_whitespace_as_suffix: bool


def parse_model(data: bytes) -> Model:
    pieces, trainer, normalizer = [], {}, {}
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            normalizer = dict(_fields(value))
    return Model(
        tuple(pieces),
        trainer.get(3, UNIGRAM),
        normalizer.get(2, b""),
        bool(normalizer.get(3, 1)),
        bool(normalizer.get(4, 1)),
        bool(normalizer.get(5, 1)),
        bool(trainer.get(24, 0)),
    )


def _merges(model: Model) -> list[tuple[str, str]]:
    """The pairs that make up each piece, best piece first."""
    usable = {p: i for i, (p, _, kind) in enumerate(model.pieces) if kind in (NORMAL, USER_DEFINED)}
    pairs = []
    for piece, i in usable.items():
        halves = [(piece[:k], piece[k:]) for k in range(1, len(piece))]
        pairs += [(-model.pieces[i][1], usable[a], usable[b], a, b) for a, b in halves if a in usable and b in usable]
    return [(a, b) for *_, a, b in sorted(pairs)]


class PieceTokenizer:
    """A SentencePiece model as a tokenizer of the ``tokenizers`` library.

    Where no piece reaches across the start of a word or a line feed, as in
    ordinary models, texts are cut there and each different word is encoded
    once and remembered. The ids are the same either way. With ``library``, a
    SentencePiece processor that puts no space in front of texts, each word is
    checked when it is first encoded, and those that differ get its ids.
    """

    def __init__(self, model: Model, library=None):
        from tokenizers import Regex, Tokenizer, decoders, models, normalizers

        if model.treat_whitespace_as_suffix or not model.escape_whitespaces:
            raise ValueError("models with spaces at the end of pieces, or without a marker for them, are not supported")
        if any(kind == USER_DEFINED for *_, kind in model.pieces):
            raise ValueError("models with user-defined symbols are not supported")
        self.known: dict[str, list[int]] = {}
        self.library = library
        self.differing: set[str] = set()
        self.not_restored: set[str] = set()
        self.prefix = MARKER if model.add_dummy_prefix else ""
        unknown = next(i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN)
        has_bytes = any(kind == BYTE for *_, kind in model.pieces)
        # These pieces never stand for text: with a space in front, which no normalised text has, they can't match.
        self.pieces = names = [f" {p}" if kind in (UNKNOWN, CONTROL, UNUSED) else p for p, _, kind in model.pieces]
        if model.model_type == BPE:
            ids = {p: i for i, p in enumerate(names)}
            core = models.BPE(ids, _merges(model), unk_token=names[unknown], fuse_unk=True, byte_fallback=has_bytes)
        elif model.model_type == UNIGRAM:
            never = -1e5  # far below any score, so that a text like "<0x0A>" is spelled out and not taken for a byte
            scores = [s if kind == NORMAL else never for _, s, kind in model.pieces]
            core = models.Unigram(list(zip(names, scores)), unknown, has_bytes)
        else:
            raise ValueError(f"model type {model.model_type} is neither unigram nor BPE")
        self.backend = Tokenizer(core)
        self.backend.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()])

        steps = [normalizers.Precompiled(model.precompiled_charsmap)] if model.precompiled_charsmap else []
        if model.remove_extra_whitespaces:
            steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
        self.normalizer = normalizers.Sequence(steps) if steps else None
        crossing = any("\n" in p or MARKER in p.lstrip(MARKER) for p, _, kind in model.pieces if kind == NORMAL)
        self.units = re.compile("(?s).+" if crossing else f"{MARKER}+[^{MARKER}\n]*|[^{MARKER}\n]+|\n").findall

    def normalise(self, text: str) -> str:
        if self.normalizer:
            text = self.normalizer.normalize_str(text)
        return self.prefix + text.replace(" ", MARKER) if text else ""

    def _check(self, units: list[str]) -> None:
        """Compare the ids of new words with the library's, and the words with what their ids decode to."""
        words = [unit.replace(MARKER, " ") for unit in units]
        for unit, ids in zip(units, self.library.encode(words, num_threads=1)):
            if self.known[unit] != ids:
                self.known[unit] = ids
                self.differing.add(unit)
        # Pieces that spell the word out restore it; only words with bytes or unknown characters are left to decode.
        spelled = self.pieces.__getitem__
        rest = [(unit, word) for unit, word in zip(units, words) if "".join(map(spelled, self.known[unit])) != unit]
        back = self.backend.decode_batch([self.known[unit] for unit, _ in rest], skip_special_tokens=False)
        self.not_restored.update(unit for (unit, word), text in zip(rest, back) if word != text)

    def checked(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool], list[bool]]:
        """The piece ids of each text, whether the library finds the same, and whether they decode to the text."""
        ids, units = self._encoded(texts)
        same = [not self.differing or self.differing.isdisjoint(x) for x in units]
        kept = [self._keeps(text) and (not self.not_restored or self.not_restored.isdisjoint(x)) for text, x in zip(texts, units)]
        return ids, same, kept

    def _keeps(self, text: str) -> bool:
        """Whether the normaliser changes nothing but spaces into markers."""
        return MARKER not in text and (not self.normalizer or self.normalizer.normalize_str(text) == text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The piece ids of each text."""
        return self._encoded(texts)[0]

    def _encoded(self, texts: list[str]) -> tuple[list[np.ndarray], list[list[str]]]:
        units = [self.units(self.normalise(text)) for text in texts]
        if len(self.known) > KNOWN_UNITS:
            for remembered in (self.known, self.differing, self.not_restored):
                remembered.clear()
        new = list(set(chain.from_iterable(units)) - self.known.keys())
        encoded = self.backend.encode_batch_fast(new, add_special_tokens=False)
        self.known.update((unit, e.ids) for unit, e in zip(new, encoded))
        if self.library:
            self._check(new)
        return [np.fromiter(chain.from_iterable(map(self.known.__getitem__, x)), np.int32) for x in units], units

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each list of piece ids, without the space that encoding puts in front."""
        texts = self.backend.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)
        return [t[1:] if self.prefix and t.startswith(" ") else t for t in texts]


@lru_cache(maxsize=4)
def tokenizers_of(data: bytes):
    """The rebuilt tokenizer of a model file and the SentencePiece library's own; a worker builds them once."""
    import sentencepiece

    words = sentencepiece.SentencePieceProcessor(model_proto=data + KEEP_SPACES)
    return PieceTokenizer(parse_model(data), words), sentencepiece.SentencePieceProcessor(model_proto=data)


def _encode_batch(texts: list[str | None], data: bytes, audit_every: int) -> pa.Array:
    """Piece ids of each text, whether both libraries agree on them, and whether decoding restores the text."""
    own, library = tokenizers_of(data)
    filled = [t or "" for t in texts]
    ids, same, restored = own.checked(filled)
    audited = [i for i, t in enumerate(filled) if zlib.crc32(t.encode()) % audit_every == 0]
    for i, other in zip(audited, library.encode([filled[i] for i in audited], num_threads=-1)):
        if ids[i].tolist() != other:
            ids[i], same[i] = np.array(other, np.int32), False
    # Built from whole arrays, as a Python object for each id would take many times the memory.
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    lists = pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *ids]))
    return pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_()), pa.array(restored, pa.bool_())], ["ids", "same_ids", "restored"])


def encoded_documents(docs: DataFrame, model_path: str, audit_every: int = AUDIT_EVERY) -> DataFrame:
    """``(row, pieces)`` for every row of ``docs``: its own columns, and the piece ids of its whole text.

    ``pieces.same_ids`` says whether the SentencePiece library finds the same
    ids for each word, and for the whole text if a checksum selects it. If not,
    the ids are the library's. ``pieces.restored`` says whether decoding gives
    the text back, which it can't if the text holds the space marker itself.
    A null text has no ids. The model file is read where the job is started
    and sent along; such files have a few megabytes at most.
    """
    with open(model_path, "rb") as file:
        data = file.read()

    @F.arrow_udf("ids array<int>, same_ids boolean, restored boolean")
    def pieces(texts: pa.Array) -> pa.Array:
        parts = [_encode_batch(part, data, audit_every) for part in in_batches(texts.to_pylist())]
        return pa.concat_arrays(parts) if parts else _encode_batch([], data, audit_every)

    return docs.select(F.struct("*").alias("row"), pieces(F.col("text")).alias("pieces"))


def decoded(ids: Column, model_path: str) -> Column:
    """The text of a column of piece ids; null where the ids are null."""
    with open(model_path, "rb") as file:
        data = file.read()

    @F.pandas_udf("string")
    def texts(batch: pd.Series) -> pd.Series:
        known = batch.dropna()
        return pd.Series(tokenizers_of(data)[0].decode(list(known)), known.index, dtype=object).reindex(batch.index)

    return texts(ids)


def sentence_piece_documents(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document its piece ids, their number, and the outcome of the audit.

    Without a path the model is ``piece_bpe_32k.model`` in the folder named by
    the environment variable ``TOKENIZER_DIR``.
    """
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encoded_documents(docs, model_path or default_model())
    return encoded.select("row.doc_id", F.size("pieces.ids").cast("long").alias("n_pieces"), "pieces.*")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
