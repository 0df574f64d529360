"""Best trees against every choice of heads."""

from __future__ import annotations

import itertools
import random

from corpusflow.functions.trees import best_heads


def leads_to_root(heads):
    for node in heads:
        for _ in heads:
            node = heads.get(node, 0)
        if node:
            return False
    return True


def test_best_of_all_trees():
    rng = random.Random(3)
    for _ in range(400):
        size = rng.randrange(1, 6)
        options = {n: {h: rng.randrange(20) for h in rng.sample(range(size + 1), rng.randrange(1, size + 1)) if h != n} | {0: -50.0} for n in range(1, size + 1)}
        heads = best_heads(options)
        total = lambda chosen: sum(options[n][h] for n, h in chosen.items())
        every = (dict(zip(options, choice, strict=True)) for choice in itertools.product(*options.values()))
        assert leads_to_root(heads) and total(heads) == max(total(c) for c in every if leads_to_root(c))


def test_given_cycles_stay_and_long_sentences_work():
    assert best_heads({1: {2: 0.0}, 2: {1: 0.0}, 3: {2: 1.0, 0: 0.0}}) == {1: 2, 2: 1, 3: 2}
    size = 20000
    pairs = {n: {n + 1 if n % 2 else n - 1: 5.0, 0: -1.0, max(0, n - 2): 1.0} for n in range(1, size + 1)}
    assert leads_up(best_heads(pairs))
    assert best_heads({}) == {}


def leads_up(heads):
    done = {0}
    for node in heads:
        path = []
        while node not in done:
            path.append(node)
            node = heads[node]
            if len(path) > len(heads):
                return False
        done.update(path)
    return True
