"""Text of made-up pages, by markup and by what their hosts repeat."""

from __future__ import annotations

import random

import pytest

from strata.llm import page_text
from strata.llm.page_text import ARTICLE, FURNITURE, OTHER, extract_text, page_blocks

PAGES = "page_id long, url string, html string, text string, places string"


@pytest.mark.parametrize("page, blocks", [
    ("", []),
    ("plain  text\n&amp; more<br>here", [(OTHER, "plain text & more here")]),
    ("<article><h1>T&eacute;</h1><p>one <b>two<br><p>three</article>after", [(ARTICLE, "Té"), (ARTICLE, "one two"), (ARTICLE, "three"), (OTHER, "after")]),
    ("<script>var a='</p><article>no';</script><SCRIPT>x</SCRIPT ><title>t</title><p>yes", [(OTHER, "yes")]),
    ("<nav><ul><li>a<li>b</ul></nav><main>m<aside>s</aside><form>f</form></main>", [(FURNITURE, "a"), (FURNITURE, "b"), (ARTICLE, "m"), (FURNITURE, "s"), (FURNITURE, "f")]),
    ("<article><header><h1>head</h1></header><div class='post-comments'><article>said</article></div><p>x</p></article>", [(ARTICLE, "head"), (FURNITURE, "said"), (ARTICLE, "x")]),
    ("<div class='content has-sidebar'>a</div><div id=cookie-banner>b</div><div role='main'>c</div>", [(OTHER, "a"), (FURNITURE, "b"), (ARTICLE, "c")]),
    ("a < b <!-- no <p> --> c <p title='1 > 0' >d</i></p ><broken", [(OTHER, "a < b c"), (OTHER, "d")]),
    ("<table><tr><td>1<td>2<tr><td>3</table>x<span class=ad>buy</span>y", [(OTHER, "1"), (OTHER, "2"), (OTHER, "3"), (OTHER, "x"), (FURNITURE, "buy"), (OTHER, "y")]),
])
def test_blocks(page, blocks):
    assert [(b.kind, " ".join(b.words)) for b in page_blocks(page)] == blocks


@pytest.mark.parametrize("held", [1_000_000, 50])
def test_runs_that_a_host_repeats_are_cut(spark, monkeypatch, held):
    monkeypatch.setattr(page_text, "HELD_WORDS", held)  # small: runs are mostly matched across comparisons
    size, rng = 4, random.Random(6)
    phrases = [[rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))] for _ in range(25)]
    made = []
    for i in range(60):
        blocks = [[*rng.choice(phrases), *(f"own{i}" for _ in range(rng.randrange(2)))] for _ in range(rng.randrange(1, 5))]
        made.append((i, f"http://H{i % 3}.example:80/{i}", blocks))
    rows = [(i, url, "".join(f"<div>{' '.join(b)}</div>" for b in blocks), "extra", None) for i, url, blocks in made]
    rows += [(100 + i, url, page, "copy", None) for i, url, page, *_ in rows[:7]]
    rows += [(200, None, "<p>nobody has this text but one page alone", None, None), (201, None, None, None, None), (202, "http://h0.example/", "", None, None)]
    found = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, PAGES).repartition(5), size).collect()}
    assert len(found) == len(rows)

    streams = {i: ["|", *(w for b in blocks for w in [*b, "|"])] for i, _, blocks in made}
    for i, _, blocks in made:
        others = {tuple(s[k:k + size]) for j, s in streams.items() if j % 3 == i % 3 and s != streams[i] for k in range(len(s) - size + 1)}
        cut = set()
        for k in range(len(streams[i]) - size + 1):
            if tuple(streams[i][k:k + size]) in others:
                cut |= set(range(k, k + size))
        text = " ".join("|" if w == "|" else w for k, w in enumerate(streams[i]) if w == "|" or k not in cut)
        expected = "\n".join(b.strip() for b in text.split("|") if b.strip())
        for page in (i, 100 + i) if i < 7 else (i,):
            assert found[page].text == expected and found[page].n_chars == len(expected)
            assert found[page].n_repeated == sum(streams[i][k] != "|" for k in cut)
    assert found[200].text == "nobody has this text but one page alone"
    assert found[201].text == found[202].text == "" and found[201].url is None


def test_articles_keep_what_copies_share(spark):
    story = "<nav><a>Home</a> <a>News</a> and all the other parts of this site</nav><article><p>a story that two pages of the host tell in just the same words</article>"
    rows = [(1, "http://x/1", story, None, None), (2, "http://x/2", story + "<footer>page two</footer>", None, None)]
    assert {r.text for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()} == {"a story that two pages of the host tell in just the same words"}
    assert extract_text(spark.createDataFrame([], PAGES)).collect() == []
