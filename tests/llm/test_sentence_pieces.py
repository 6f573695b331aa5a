import os
import struct
from dataclasses import replace

import pytest

from trigon.llm.sentence_pieces import BYTE, CONTROL, KEEP_SPACES, NORMAL, UNKNOWN, PieceTokenizer, decoded, default_model, encoded_documents, parse_model

TEXTS = ["", " ", "  two  spaces ", "a\n\n b\t", "<s> <unk> <0x0A>", "日本 🎉 é", "x" * 300, "the cat and the hat\nthe end", "a\x00b"]


def own_model():
    """A small unigram model, made up for the test, in the format of model files."""

    def field(number, value):
        if isinstance(value, int):
            return bytes([number << 3, value])
        if isinstance(value, float):
            return bytes([number << 3 | 5]) + struct.pack("<f", value)
        return bytes([number << 3 | 2]) + (bytes([len(value)]) if len(value) < 128 else bytes([len(value) & 127 | 128, len(value) >> 7])) + value

    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{i:02X}>", 0.0, BYTE) for i in range(256)]
    words = ["▁", "▁the", "▁th", "e", "▁cat", "at", "▁c", "h", "t", "a", "c", "n", "d", "▁and", "▁a", "nd", "s", "x", "xx", *"<>0Auk"]
    pieces += [(w, -1.5 - 0.37 * i, NORMAL) for i, w in enumerate(words)]
    body = b"".join(field(1, field(1, p.encode()) + field(2, s) + field(3, k)) for p, s, k in pieces)
    return body + field(2, field(3, 1) + bytes([35 << 3 & 127 | 128, 35 << 3 >> 7, 1])) + field(3, field(1, b"identity") + field(3, 1) + field(4, 0))


@pytest.mark.parametrize("data", [own_model(), open(default_model(), "rb").read()], ids=["unigram", "bpe"])
def test_same_ids_as_the_library_and_exact_round_trip(data):
    import sentencepiece

    own, library = PieceTokenizer(parse_model(data)), sentencepiece.SentencePieceProcessor(model_proto=data)
    ids = own.encode(TEXTS)
    assert [x.tolist() for x in ids] == library.encode(TEXTS)
    assert own.decode(ids) == TEXTS


def test_documents_round_trip(make_docs):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(1, " "), (None, "no id"), (99, None), (100, "long text " * 50_000)]
    docs = make_docs(rows)
    out = encoded_documents(docs, default_model(), audit_every=1)
    got = out.select("row.text", "pieces.*", decoded(out["pieces.ids"], default_model()).alias("back")).collect()
    assert len(got) == len(rows)
    assert all(r["same_ids"] and r["restored"] and r["back"] == (r["text"] or "") for r in got)
    assert encoded_documents(docs.limit(0), default_model()).collect() == []
    assert os.path.exists(default_model())


def test_words_that_differ_get_the_ids_of_the_library():
    import sentencepiece

    data = open(default_model(), "rb").read()
    model = parse_model(data)
    # A model with two pieces swapped, made up for the test, stands for a fault in the rebuilt tokenizer.
    at = {p: i for i, (p, *_) in enumerate(model.pieces)}
    swapped = list(model.pieces)
    swapped[at["▁the"]], swapped[at["▁and"]] = swapped[at["▁and"]], swapped[at["▁the"]]
    library = sentencepiece.SentencePieceProcessor(model_proto=data)
    own = PieceTokenizer(replace(model, pieces=tuple(swapped)), sentencepiece.SentencePieceProcessor(model_proto=data + KEEP_SPACES))
    texts = ["see the hat", "see a hat", "a ▁ marker"]
    ids, same, restored = own.checked(texts)
    assert [x.tolist() for x in ids] == library.encode(texts)
    assert same == [False, True, True] and restored == [False, True, False]


def test_every_text_is_checked_without_whole_text_audits(make_docs):
    docs = make_docs([(i, t) for i, t in enumerate(TEXTS)] + [(50, None)])
    got = encoded_documents(docs, default_model(), audit_every=1 << 40).select("pieces.*").collect()
    assert all(r["same_ids"] and r["restored"] for r in got)
