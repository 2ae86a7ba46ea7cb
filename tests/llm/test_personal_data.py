"""Personal data against patterns in plain Python, and how well keys are told from other runs. All data are made up for the test."""

import random
import re

import pytest

from tributary.llm import personal_data

# What the fixed patterns mean, in their plainest form.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_card(value):
    digits = [int(c) for c in value if c.isdigit()]
    return 16 <= len(digits) <= 19 and sum(sum(divmod(d * 2, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))) % 10 == 0


VALID = {
    "email": lambda v: True,
    "ip": lambda v: all(int(p) <= 255 for p in v.split(".")),
    "card": is_card,
    "phone": lambda v: 8 <= sum(c.isdigit() for c in v) <= 15,
}


def plain_spans(text):
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, p in PLAIN.items() for m in re.finditer(p, text or "") if VALID[kind](m[0]))


def test_fixed_patterns_find_what_plain_ones_do(documents):
    rng = random.Random(5)
    pieces = ["a.b@c.de_f@g.h.i", "é😀", "4111 1111 1111 1111", "4111111111111112", "1.2.3.4.5.6.7.8", "256.1.1.1", "0000255.1.01.1", "+1 (830) 555-5433", "+", "@", ".", "-", " ", "x@y", "7", "\n", "+49 30 1", "a@b@c.d", "%_@a-.b", "999999999999999999999.1.1.1"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 12))) for _ in range(600)] + [None, "", "7" * 2000, "a" * 2000 + "@", "1 " * 2000, "a.1@" * 2000]
    rows = personal_data.listed_spans(personal_data.personal_spans(documents([(i, t) for i, t in enumerate(texts)]).repartition(4))).collect()
    assert {r.doc_id: r.fixed for r in rows} == {i: plain_spans(t) for i, t in enumerate(texts)}
    assert all(r.n_email == r.fixed.count("email:") and r.n_phone == r.fixed.count("phone:") for r in rows)


def test_long_runs_take_one_pass(documents):
    texts = ["7" * 1_000_000, "a" * 1_000_000 + "@", "+" * 1_000_000, "a.1@" * 50_000]
    rows = personal_data.listed_spans(personal_data.personal_spans(documents(list(enumerate(texts))))).collect()
    assert sorted((r.doc_id, r.n_email + r.n_ip + r.n_card + r.n_phone) for r in rows) == [(0, 0), (1, 0), (2, 0), (3, 25_000)]


def made_up_corpus(rng):
    """Texts with made-up keys, most of them announced, and harmless runs; and which texts have a key."""
    key = lambda: "".join(rng.choices("0123456789abcdefABCDEF", k=40))
    harmless = [lambda: "commit " + key(), lambda: "on 2024-05-06-1200 we", lambda: f"number {rng.randrange(10**15, 10**16)} of", lambda: "see covid-19-vaccination-plans for"]
    private = [lambda: f'token = "{key()}"', lambda: f"password: {key()[:22]}", lambda: f'api_key="{key()}"', lambda: f'zugang = "{key()}"']
    texts = [(f"some words {rng.choice(private if i % 4 == 0 else harmless)()} and more", i % 4 == 0) for i in range(800)]
    return [(i, t) for i, (t, _) in enumerate(texts)], {i for i, (_, k) in enumerate(texts) if k}


def test_keys_are_found_without_labels_and_other_runs_left_alone(documents):
    rows, keys = made_up_corpus(random.Random(2))
    found = {r.doc_id for r in personal_data.personal_spans(documents(rows)).where("kind IN ('secret', 'number')").collect()}
    assert len(found & keys) >= 0.97 * len(keys)
    assert len(found - keys) <= 0.01 * len(rows)


@pytest.mark.parametrize("texts", [[], [None, ""], ["plain words only"], ["one run-of-letters-2020 alone"]])
def test_texts_without_personal_data_have_a_row_each(documents, texts):
    rows = personal_data.listed_spans(personal_data.personal_spans(documents([(7, t) for t in texts]))).collect()
    assert [tuple(r) for r in rows] == [(7, 0, 0, 0, 0, "", "")] * len(texts)


def test_reliable_labelers_get_more_weight():
    rng = random.Random(1)
    counts = {}
    for _ in range(5000):
        truth = 1 if rng.random() < 0.3 else -1
        said = tuple(truth if rng.random() < right else -truth for right in (0.95, 0.9, 0.6))
        counts[said] = counts.get(said, 0) + 1
    _, weights = personal_data.labeler_weights(counts.items())
    gains = [w[1] - w[-1] for w in weights]
    assert gains[0] > gains[1] > gains[2] > 0
