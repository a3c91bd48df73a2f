import itertools
import math

import pytest

from tablekit.plans import baskets as B


def _brute(spark, root):
    rows = [set(r.items) for r in B.transactions(spark, root).collect()]
    n = len(rows)
    need = math.ceil(0.2 * n - 1e-9)
    items = sorted({i for r in rows for i in r})
    freq = {}
    level = [frozenset([i]) for i in items]
    while level:
        nxt = []
        for s in level:
            c = sum(1 for r in rows if s <= r)
            if c >= need:
                freq[s] = c
                nxt.append(s)
        cand = set()
        for a, b in itertools.combinations(nxt, 2):
            u = a | b
            if len(u) == len(a) + 1:
                cand.add(u)
        level = sorted(cand, key=sorted)
    return rows, freq


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_itemsets_rules_suggestions(spark, request, which):
    root = request.getfixturevalue(which)
    rows, freq = _brute(spark, root)
    got = {tuple(r.items): r.freq for r in B.basket_itemsets(spark, root).collect()}
    assert got == {tuple(sorted(s)): c for s, c in freq.items()}
    rules = {}
    for s, c in freq.items():
        if len(s) < 2:
            continue
        for x in s:
            conf = c / freq[s - {x}]
            if conf >= 0.8:
                rules[(tuple(sorted(s - {x})), (x,))] = conf
    got_rules = {(tuple(r.antecedent), tuple(r.consequent)): r.confidence for r in B.basket_rules(spark, root).collect()}
    assert got_rules.keys() == rules.keys()
    assert all(math.isclose(got_rules[k], v) for k, v in rules.items())
    sug = {r.basket_id: list(r.suggestions) for r in B.basket_suggestions(spark, root).collect()}
    ids = [r.basket_id for r in B.transactions(spark, root).collect()]
    assert set(sug) == set(ids)
    for bid, basket in zip(ids, rows):
        exp = sorted({c[0] for (a, c) in rules if set(a) <= basket and c[0] not in basket})
        assert sug[bid] == exp
