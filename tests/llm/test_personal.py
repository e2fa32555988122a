"""Personal data: spans of fixed form against plain regular expressions, and identifiers told by their context."""

import random
import re

from pyspark.sql import functions as F

from airpanel.llm.personal import KINDS, identifiers, known_forms

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SCHEMA = "row long, doc_id long, text string, spans string"


def valid(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "card":
        twice = [d if i % 2 == 0 else (2 * d) // 10 + (2 * d) % 10 for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(twice) % 10 == 0
    return {"email": True, "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else True, "phone": 9 <= len(digits) <= 15}[kind]


def plain_search(text):
    spans = [(m.start(), KINDS.index(kind), m.end()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if valid(kind, m.group())]
    return sorted(spans)


def number(rng, digits):
    return "".join(rng.choices("0123456789", k=digits))


def card(rng):
    """A made-up number with a right check digit."""
    start = number(rng, 15)
    return next(start + d for d in "0123456789" if valid("card", start + d))


def test_known_forms_match_plain_patterns():
    rng = random.Random(3)
    bits = ["a", "b.c", "@", ".", "-", "_", " ", "+1", "+", "(", ")", "é", "255", "256", "001", "7", "12.", "10.0.0.1", "x@y.zz", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(bits) if rng.random() < 0.9 else card(rng) for _ in range(rng.randrange(30)))
        assert known_forms(text) == plain_search(text), text


def test_long_runs_take_linear_time():
    for run in ("a", "@", "a@", "1", "1.", "1 ", "+1", "+1(", "-", "a@b."):
        known_forms(run * (600_000 // len(run)))


def test_contexts_reveal_identifiers_of_no_known_form(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(["some", "plain", "Wörter", "of", "text", "in 2024", "page 7"]) for _ in range(n))
    texts, hidden = [], {}
    # All names and numbers are made up for the test.
    for i in range(400):
        text = prose(rng.randrange(1, 60)) + " "
        if i % 4 == 0:
            text += f"reach me at: +49 {number(rng, 3)} {number(rng, 7)} {prose(3)}"
        elif i % 4 == 1 and i < 100:
            value = f"0{number(rng, 3)} {number(rng, 6)}"
            hidden[i] = (len(text) + 13, 4, len(text) + 13 + len(value))
            text += f"reach me at: {value}, {prose(3)}"
        elif i % 4 == 2:
            text += f"parts in stock {number(rng, 8)} {prose(2)}"
        texts.append(text)
    # A number that its context revealed is known wherever else it stands.
    again = texts[1][hidden[1][0] : hidden[1][2]]
    texts += ["Ü " + again, None, "", " ", prose(400_000) + " reach me at: 0171 555666"]
    hidden |= {400: (2, 4, 2 + len(again)), 404: (len(texts[404]) - 11, 4, len(texts[404]))}
    df = spark.createDataFrame([(7, i, t, "x") for i, t in enumerate(texts)] + [(7, 1, texts[1], "x"), (7, None, texts[1], "x")], SCHEMA)
    found = identifiers(df)
    assert found.columns == ["doc_id", "spans"]
    rows = [(r.doc_id, [tuple(s) for s in r.spans]) for r in found.collect()]
    assert len(rows) == len(texts) + 2
    for i, spans in rows:
        i = 1 if i is None else i
        assert spans == sorted(plain_search(texts[i] or "") + [hidden[i] for i in {i} & hidden.keys()]), i
    assert identifiers(df.where(F.lit(False))).count() == 0
