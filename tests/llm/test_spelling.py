"""Near words, forms and roots equal a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from strata.llm.spelling import spelling_variants


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, factor=2):
    runs = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in runs.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f is not None and n[f] >= factor * n[w] else None for w, f in form.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {w: (form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def misspelled(rng, word, letters):
    i = rng.randrange(len(word) + 1)
    return rng.choice([word[:i] + word[i + 1:], word[:i] + rng.choice(letters) + word[i + 1:], word[:i] + rng.choice(letters) + word[i:]])


@pytest.mark.parametrize("letters", ["ab", "abcdefghéÿ×"])
def test_variants_equal_a_comparison_of_all_pairs(documents, letters):
    rng = random.Random(len(letters))
    words = ["".join(rng.choice(letters) for _ in range(rng.randrange(4, 10))) for _ in range(60)]
    for _ in range(3):
        words += [misspelled(rng, w, letters) for w in words]
    words += ["a" * k for k in (5, 6, 7, 300, 301, 3000)] * 3
    texts = [" ".join(rng.choice(words[:rng.choice([20, 100, len(words)])]) for _ in range(60)) for _ in range(120)]
    texts += [None, "", "--", " ".join(words[-18:]), "ABCDE abcde Abcde Àbcde àbcde"] + texts[:5]
    rows = spelling_variants(documents(list(enumerate(texts)))).collect()
    assert len(rows) > 50
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == expected(texts)


def test_no_words(documents):
    assert spelling_variants(documents([])).collect() == []
    assert spelling_variants(documents([(1, None), (2, "one two")])).collect() == []
