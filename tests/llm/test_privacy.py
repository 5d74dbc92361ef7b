"""Personal data against the plain patterns, and telling words in a small corpus.

All addresses, numbers and names are made up for the test.
"""

from __future__ import annotations

import random
import re

import pytest

from personae.llm.privacy import KINDS, private_spans, sanitised

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def by_hand(text):
    out = []
    for at, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((at, m.start(), m.end()))
    return out


def made_up_texts():
    rng = random.Random(11)
    known = ["a@b.c", "x_1@mail-2.example.com", "4111 1111 1111 1111", "5500-0000-0000-0004", "+1 (407) 555-7710",
             "10.0.0.255", "010.1.2.3", "1.2.3.256", "+12", "1.2.3.4.5.6.7.8", "a@b@c.d", "a@b.c_d@e.f", "😀é"]
    bits = [*"ab1234567890 .-+@()_%,\n", *known, *known]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(1, 60))) for _ in range(600)]
    return [None, "", *known, *texts, " ".join(known) * 300]


def test_spans_match_the_plain_patterns(spark):
    texts = made_up_texts()
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(6)
    got = {r.doc_id: [tuple(s) for s in r.spans if s.kind < len(PLAIN)] for r in private_spans(docs).collect()}
    want = {i: by_hand(t) for i, t in enumerate(texts)}
    assert got == want
    assert {s[0] for spans in want.values() for s in spans} == {0, 1, 2, 3}


def test_long_runs_end(spark):
    """Texts on which the plain patterns would need days, and which hold nothing."""
    texts = ["a" * 2_000_000, "1 " * 1_000_000, "9" * 1_000_000, "a@b" * 500_000, "1.2-" * 500_000, "+1" + "(" * 1_000_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [list(r.spans) for r in private_spans(docs).collect()] == [[]] * len(texts)


@pytest.fixture(scope="module")
def letters(spark):
    filler = ["the", "form", "was", "sent", "late", "again", "to", "our", "desk"]
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice(filler) for _ in range(n))
    rows = [(i, text(30)) for i in range(300)]
    # Marlowe only ever stands beside one address, Quincy mostly.
    rows += [(400 + i, f"{text(9)} Marlowe, {text(2)} m.m@mail.example {text(3)} quincy. {text(9)}") for i in range(4)]
    rows += [(410, f"{text(5)} quincy {text(5)}"), (None, f"{text(5)} z.z@mail.example rare {text(9)}")]
    # Copies of one text are no evidence.
    rows += [(420 + i, "the unseen word beside c.c@mail.example in a copy") for i in range(5)]
    return spark.createDataFrame([(*r, "t") for r in rows], "doc_id long, text string, lang string")


def test_telling_words_are_found(letters):
    texts = {r.doc_id: r.text for r in letters.collect()}
    words = {(r.doc_id, KINDS[s.kind], texts[r.doc_id][s.start:s.end])
             for r in private_spans(letters, disclosure=0.9).collect() for s in r.spans if s.kind >= len(PLAIN)}
    assert words == {(400 + i, *found) for i in range(4) for found in (("term", "Marlowe"), ("hint", "quincy"))}


def test_sanitised_texts(letters):
    before = {r.doc_id: r.text for r in letters.collect()}
    after = {r.doc_id: r.text for r in sanitised(letters).collect()}
    assert sanitised(letters).columns == letters.columns and len(after) == len(before)
    for i, text in before.items():
        clean = text.replace("Marlowe", "<term>") if i != 410 else text
        clean = clean.replace("quincy", "q.") if i != 410 else clean
        assert after[i] == re.sub(r"\S+@mail.example", "<email>", clean)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert private_spans(none).count() == 0 and sanitised(none).count() == 0
