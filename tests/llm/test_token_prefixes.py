import random

import pytest
import sentencepiece

from trigon.llm.sentence_pieces import default_model
from trigon.llm.token_prefixes import counter_of, fitting_chars, with_prefix_counts, with_token_counts

PARTS = ["the", "  ", "\n", " ", "ing", "▁", "<s>", "<0x0A>", "é", "漢字", "😀", "\x00", "\t", " " * 21, "int", "tion", "aaaa", "==", "́"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


def made_up_text(seed):
    rng = random.Random(seed)
    letter = lambda: chr(rng.choice([rng.randrange(32, 127), rng.randrange(97, 123), rng.randrange(160, 1000)]))
    return "".join(rng.choice(PARTS) if rng.random() < 0.4 else letter() for _ in range(rng.randrange(60)))


def test_every_prefix_has_the_count_of_the_library(library):
    with open(default_model(), "rb") as file:
        counter = counter_of(file.read())
    for text in ["", " ", "a", *map(made_up_text, range(60))]:
        want = [len(library.encode(text[:i])) for i in range(len(text) + 1)]
        assert counter.prefix_counts(text).tolist() == want
        for limit in (0, 1, 7, 1000):
            ((units, sizes),) = counter.unit_counts([text])
            assert counter.fitting(units, sizes, limit) == max(i for i, n in enumerate(want) if n <= limit)


def test_counts_and_cuts_of_odd_documents(make_docs, library):
    texts = {1: None, 2: "", 3: "Ein Wort. " * 9000, 4: "x" * 30_000, 5: "Ein Wort. " * 3, 6: made_up_text(7)}
    docs = make_docs([*texts.items(), (5, texts[5])])
    got = sorted((r.row.doc_id, r.tokens.n_tokens, r.tokens.fitting_chars) for r in with_token_counts(docs, limit=20).collect())
    assert [r[0] for r in got] == [1, 2, 3, 4, 5, 5, 6]
    for doc_id, n_tokens, fitting in got:
        text = texts[doc_id] or ""
        assert n_tokens == len(library.encode(text))
        assert len(library.encode(text[:fitting])) <= 20
        assert fitting == len(text) or len(library.encode(text[: fitting + 1])) > 20
    assert with_token_counts(docs.limit(0)).collect() == []


def test_stored_counts_answer_budgets(make_docs, library):
    docs = make_docs([(1, "The rest of the text is cut off."), (2, None)])
    cuts = with_prefix_counts(docs).select("row.doc_id", "row.text", "prefix_tokens", fitting_chars("prefix_tokens", 5).alias("cut"))
    first, second = cuts.orderBy("doc_id").collect()
    assert (second.prefix_tokens, second.cut) == ([0], 0)
    assert len(first.prefix_tokens) == len(first.text) + 1
    assert len(library.encode(first.text[: first.cut])) == 5
    assert len(library.encode(first.text[: first.cut + 1])) > 5
