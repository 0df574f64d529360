"""Secret spans against plain pattern matching, all tag sequences tried, and held-out secrets.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np

from corpusflow.llm.secrets import RandomField, best_tags, example, pattern_spans, with_secrets

PLAIN = {
    "assign": (re.compile(r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]+"), 0, 32),
}


def by_hand(text):
    found = {k: [m for m in p.finditer(text or "") if len(m[group]) >= least] for k, (p, group, least) in PLAIN.items()}
    spans = sorted((m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, kind in enumerate(PLAIN) for m in found[kind])
    return (*(len(found[k]) for k in PLAIN), hashlib.sha256(",".join(s for *_, s in spans).encode()).hexdigest())


def key(rng, digits="0123456789abcdef", n=40):
    return "".join(rng.choice(digits) for _ in range(n))


def prose(rng, n=30):
    return " ".join("".join(rng.choice("aeioustrnl") for _ in range(rng.randrange(1, 9))) for _ in range(n))


def test_patterns_match_plain_ones():
    rng = random.Random(1)
    parts = ["password", "Token", "api_key", "apikey", "ſecret", "secret", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH2345", "é", "abcdefgh", "0123456789abcdef", "-", "\n"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 14)))
        spans = pattern_spans(text)
        counts = [sum(k == kind for _, kind, _, _ in spans) for k in range(3)]
        listed = ",".join(f"{['assign', 'access', 'hex'][kind]}:{start}:{end}" for start, kind, end, _ in spans)
        assert (*counts, hashlib.sha256(listed.encode()).hexdigest()) == by_hand(text)


def test_best_tags_are_the_best_of_all():
    rng = np.random.default_rng(5)
    for _ in range(30):
        scores, steps = rng.normal(0, 2, (5, 3)), rng.normal(0, 2, (3, 3))
        steps[0, 2] = -1e9
        total = lambda tags: sum(scores[k, t] for k, t in enumerate(tags)) + sum(steps[a, b] for a, b in zip((0, *tags), tags, strict=False))
        assert total(best_tags(scores, steps)) == max(map(total, itertools.product(range(3), repeat=5)))


def test_expected_tags_match_all_sequences():
    rng = np.random.default_rng(6)
    scores, steps = rng.normal(0, 1, (2, 4, 3)), np.exp(rng.normal(0, 1, (3, 3)))
    single, pairs = RandomField._expected(scores, steps)
    expected, followed = np.zeros((2, 4, 3)), np.zeros((3, 3))
    for text in range(2):
        ways = list(itertools.product(range(3), repeat=4))
        chance = np.array([np.prod([np.exp(scores[text, k, t]) * steps[a, t] for k, (a, t) in enumerate(zip((0, *w), w, strict=False))]) for w in ways])
        for way, p in zip(ways, chance / chance.sum(), strict=True):
            expected[text, range(4), way] += p
            for a, b in itertools.pairwise(way):
                followed[a, b] += p
    assert np.allclose(single, expected) and np.allclose(pairs, followed)


def test_finds_held_out_secrets_and_leaves_prose_alone(spark):
    rng = random.Random(8)
    texts = [f"{prose(rng)} {rng.choice(['token', 'password', 'api_key'])} = \"{key(rng)}\" {prose(rng)}" for _ in range(150)]
    texts += [prose(rng, 80) + f" mail a{k}@mail.example.com or call {rng.randrange(10**9)}." for k in range(150)]
    # No pattern knows these. They are rare among the words, as secrets are.
    held_out = [f"{prose(rng, 300)} credential = \"{key(rng, n=30)}\" {prose(rng, 300)}" for _ in range(40)]
    odd = [None, "", " ", "token = short", "x" * 300000, f"{prose(rng, 60000)} token: {key(rng)}", texts[0], texts[0]]
    rows = [(k, t, "own") for k, t in enumerate(texts + held_out + odd)]
    found = {r.doc_id: r for r in with_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(3)).collect()}
    assert len(found) == len(rows)
    for k, text, _ in rows:
        assert (found[k].n_assign, found[k].n_access, found[k].n_hex, found[k].base_sha256) == by_hand(text)
    added = [[s for s in found[k].spans.split(",") if s.startswith("model")] for k, _, _ in rows]
    caught = 0
    for k, text in enumerate(held_out, 300):
        start = text.index('"') + 1
        caught += added[k] == [f"model:{start}:{start + 30}"]
    assert caught >= 36
    assert not any(added[:300])


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "plain words"), (2, None)], "doc_id long, text string")
    for some in (docs, docs.limit(0)):
        assert all((r.n_assign, r.spans) == (0, "") for r in with_secrets(some).collect())


def test_examples_are_as_long_near_edges():
    for near, secrets in (("", []), ("a b", []), ("key9 = x", [[0, 4]])):
        features, tags = example(near, secrets, "settings 0")
        assert len(features) == len(tags) == 25 and len({len(f) for f in features}) == 1
        assert sum(tags) == len(secrets)
