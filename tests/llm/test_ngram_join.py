"""Groups of near copies equal those of a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from strata.llm.ngram_join import _cross_pairs, _pivot_pairs, near_copy_groups, one_of_each_group


def shingles(text, size=5):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def by_brute_force(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(sets):
        if doc is not None:
            least[find(i)] = min(least.get(find(i), doc), doc)
    return sorted(((doc, len(s), least.get(find(i))) for i, (doc, s) in enumerate(sets)), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_all_pairs(documents, seed):
    rng = random.Random(seed)
    make = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    shared = make(40)
    rows = []
    for base in (make(60), make(200), shared + make(12), make(6)):
        for _ in range(25):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 18)):
                words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
            if rng.random() < 0.3:
                words = words[rng.randrange(0, 1 + len(words) // 8):]
            rows.append(" ".join(words))
    rows += [" ".join(make(60)) for _ in range(30)] + [" ".join(shared + make(k)) for k in (5, 9, 14, 30, 90)]
    rows += [None, "", " \n ", "one two", "ONE  two", "one two three", "two", "É é", "é é", rows[0], rows[0].upper()]
    rng.shuffle(rows)
    rows = [(i, t) for i, t in enumerate(rows)] + [(3, rows[3]), (None, rows[5])]
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in near_copy_groups(documents(rows), log2_cells=18).collect()), key=str)
    assert got == by_brute_force(rows)


def test_one_link_joins_two_groups_of_copies(documents):
    """The linked pair shares ten rare tokens: five are mainly held by one group, five by the other."""
    rows = []
    for case in range(6):
        words = lambda name, n: [f"{name}{case}x{i}" for i in range(n)]
        common = words("c", 90)
        for side, other_word in (("a", 25), ("b", 65)):
            tail = words(side, 14)
            changed = [*common[:other_word], f"{side}{case}", *common[other_word + 1:]]
            rows += [" ".join(changed + tail)] + [" ".join(changed + tail + [f"{side}{case}n{i}"]) for i in range(9)]
            rows.append(" ".join(common + tail[:-2] + [f"{side}{case}end", tail[-1]]))
    rows = list(enumerate(rows))
    expected = by_brute_force(rows)
    assert len({component for _, _, component in expected}) == 6
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in near_copy_groups(documents(rows), log2_cells=18).collect()), key=str)
    assert got == expected


def test_one_document_of_each_group_stays(documents):
    text = " ".join(f"w{i}" for i in range(80))
    docs = documents([(5, text), (2, text + " more"), (2, text + " more"), (9, "other words here"), (7, None), (8, "")])
    assert sorted(r.doc_id for r in one_of_each_group(docs, log2_cells=16).collect()) == [2, 7, 8, 9]
    assert one_of_each_group(docs.limit(0), log2_cells=16).count() == 0


def test_unrelated_texts_with_one_id_both_stay(documents):
    text, other, third = (" ".join(f"{w}{i}" for i in range(80)) for w in "abc")
    rows = [(1, text), (2, text + " more"), (2, other), (3, third), (3, third + " and more"), (3, other + " more")]
    kept = one_of_each_group(documents(rows), log2_cells=16).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, text), (2, other), (3, third + " and more")]


def joined_rows(plan):
    """Most rows that a join of an executed plan gave."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return joined_rows(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return joined_rows(plan.plan())
    own = plan.metrics().apply("numOutputRows").value() if name.endswith("JoinExec") else 0
    children = plan.children()
    return max([own, *(joined_rows(children.apply(i)) for i in range(children.size()))])


def test_documents_at_the_edge_of_a_group_do_not_meet_all_its_members(spark):
    """Both sides hold the group's frequent tokens, the edge only behind the place where similar sets first share one."""
    def postings(node, alone, first, tokens):
        return [(t, (node, 146, 8, alone, first + i)) for i, t in enumerate(tokens)]

    members = [f"m{i}".encode() for i in range(200)]
    rows = [p for m in members for p in postings(m, 8, 10, range(20))]
    rows += [p for i in range(30) for p in postings(f"e{i}".encode(), 13, 21, range(7))]
    frame = spark.createDataFrame(rows, "token long, x struct<set_id:binary,n:long,matches:int,alone:int,place:int>")
    roots = spark.createDataFrame([(m, members[0]) for m in members], "node binary, root binary")
    pairs = _cross_pairs(frame, roots, 75)
    assert pairs.collect() == []
    assert joined_rows(pairs._jdf.queryExecution().executedPlan()) <= len(rows)


def test_copies_meet_the_one_that_holds_what_most_copies_hold(spark):
    """It has more tokens of its own than the others, which share their changes with a few copies each."""
    others = [f"m{i}".encode() for i in range(30)]
    rows = [(t, (m, 100, 1, 0, 900, t)) for m in others for t in range(10)]
    rows += [(t, (b"centre", 100, 1, 5, 1100, t + 5)) for t in range(10)]
    frame = spark.createDataFrame(rows, "token long, x struct<set_id:binary,n:long,matches:int,alone:int,common:int,place:int>")
    pairs = {(bytes(r.a), bytes(r.b)) for r in _pivot_pairs(frame, 75).collect()}
    assert {(b"centre", m) for m in others} <= pairs
