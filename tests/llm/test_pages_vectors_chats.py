"""Main texts, whitening and prefix trees against brute force, on small rows with odd cases."""

import hashlib
import random
import re

import numpy as np
import pytest

from clumps.llm import prefix_trie as trie
from clumps.llm.prefix_trie import prefix_trie
from clumps.llm.site_style import PageTree, extract_main_text, unimportant_nodes
from clumps.llm.whitening import fit_whitening, identity_error, products, whiten

PAGES = "page_id long, url string, html string, text string, host int, removed int"


def words(n, seed):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(5000)}" for _ in range(n))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<nav>Home</nav><div>a <b>b</b>old<p>c\n\t d<br>e&nbsp;f</div><footer>us", "a bold c d e f"),
        ("<head><title>T</title><body><header>Site</header><main><p>one<p>two</main><aside>x</aside>", "one two"),
        ("<div class='page with-sidebar'><article><h1>H</h1><p>t</p><div id=comments><p>me too</p></div></article><p>more</p></div>", "H t"),
        ("<p>a<script>var t='</p>';</script><!-- no --><style>p{}</style>b<![endif]>c", "abc"),
        ("<p>shown</p><div hidden>not</div><form><p>your name</p></form><p>end</p", "shown end"),
        ("<p>1 < 2</p></div></p><li>x<li>y</ul>z<a href='cut", "1 < 2 x y z"),
    ],
)
def test_page_text(html, text):
    assert PageTree(html).main_text(set()) == text


def test_branches_that_all_pages_share_are_removed(spark):
    """A made-up site whose menu and notice don't declare themselves, pages without a host, and a site of copies."""
    page = "<div><ul><li>Home<li>News</ul></div><section><p>{}</p><p>Same end.</p></section><div class=x><p>All rights reserved</p></div>"
    rows = [(k, f"HTTPS://u@site.example:80/{k}", page.format(words(9, k)), "old", 1, 2) for k in range(40)]
    rows += [(100 + k, "http://copies.example/", page.format("copy"), None, 1, 2) for k in range(40)]
    rows += [(200, None, page.format("alone"), None, 1, 2), (201, "mailto:a", None, None, 1, 2), (202, "", "", None, None, None), rows[0]]
    pages = spark.createDataFrame(rows, PAGES)
    found = extract_main_text(pages).collect()
    assert len(found) == len(rows) and found[0].asDict().keys() == set(pages.columns)
    text = {r["page_id"]: r["text"] for r in found}
    whole = "Home News {} Same end. All rights reserved"
    assert all(text[k] == f"{words(9, k)} Same end." for k in range(40))
    assert text[100] == whole.format("copy") and text[200] == whole.format("alone") and text[201] == text[202] == ""
    assert {r["host"] for r in unimportant_nodes(pages).collect()} == {"site.example", "copies.example"}
    assert extract_main_text(pages.limit(0)).count() == 0


def test_popcounts_give_exact_products():
    r = np.random.default_rng(3)
    for high in (1, 2, 1 << 11, 1 << 63):
        values = r.integers(0, high, (130, 5), dtype=np.uint64)
        exact = values.astype(object)
        assert (products(values) == exact.T @ exact).all()


def test_whitening_matches_numpy(spark):
    r = np.random.default_rng(5)
    matrix = r.normal(size=(300, 6)) @ r.normal(size=(6, 6)) + 3
    matrix[:, 5] = 0.5
    rows = [(k, v.tolist(), 1.5) for k, v in enumerate(matrix)]
    odd = [(900, None, 0.0), (901, [1.0, None], 0.0), (902, [float("nan")], 0.0), (903, [float("-inf")], 0.0)]
    short = [(950, [1.0, 2.0], 0.0), (951, [], 0.0), rows[0]]
    vectors = spark.createDataFrame([*rows, *odd, *short], "vec_id long, embedding array<double>, whitened double").repartition(5)
    model = fit_whitening(vectors, components=8)
    x = np.floor(np.vstack([matrix, [1, 2, 0, 0, 0, 0], np.zeros(6), matrix[0]]) * 1024)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.n == 303 and model.sums == x.sum(axis=0).astype(int).tolist()
    np.testing.assert_allclose(model.variances, values[::-1], rtol=1e-9)
    white = whiten(vectors, model)
    got = {r["vec_id"]: r for r in white.collect()}
    assert len(got) == 302 and white.columns == ["vec_id", "embedding", "whitened", "deviation"]
    expected = np.abs((x - x.mean(axis=0)) @ directions[:, ::-1] / np.sqrt(values[::-1]))
    np.testing.assert_allclose(np.abs([got[k]["whitened"] for k in range(300)]), expected[:300], atol=1e-8)
    exact = ((303 * x.astype(int) - np.array(model.sums)) ** 2).sum(axis=1)
    assert [int(got[k]["deviation"]) for k in (0, 299, 950, 951)] == exact[[0, 299, 300, 301]].tolist()
    assert identity_error(white, 6) < 1e-9


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 3e38]), (2, [1.0, 3e38])], "vec_id long, embedding array<double>")
    model = fit_whitening(same, components=8)
    assert [r["whitened"] for r in whiten(same, model).collect()] == [[None, None]] * 2 and model.explained.tolist() == [0, 0]
    none = same.limit(0)
    assert whiten(none, fit_whitening(none, components=8)).count() == 0


def tree_by_hand(conversations):
    """All nodes of the prefix tree, from dictionaries."""
    members = {}
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append((conv_id, len(turns) == depth))
    found, leaves, saved, children = [], {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        last = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = leaves.get(node, 0) or 1
        saved[node] = saved.get(node, 0) + (len(members[node]) - 1) * last
        ends = ",".join(str(c) for c, end in sorted(members[node]) if end)
        parent = node[:-1] if node else None
        row = [min(members[node])[0], len(node), min(members[parent])[0] if node else None, len(members[node]), children.get(node, 0)]
        found.append((*row, leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
        if node:
            for total, value in ((leaves, leaves[node]), (saved, saved[node]), (children, 1)):
                total[parent] = total.get(parent, 0) + value
    return sorted(found, key=str)


@pytest.mark.parametrize(("shard_turns", "splitter_turns"), [(25_000, 128), (40, 128), (7, 2)])
def test_prefix_tree_matches_brute_force(spark, monkeypatch, shard_turns, splitter_turns):
    """Made-up chats that often share openings; a third are copies of one."""
    monkeypatch.setattr(trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(trie, "SPLITTER_TURNS", splitter_turns)
    r = random.Random(1)
    chat = lambda n: [(("user", "assistant")[k % 2], r.choice(["hi", "so\tbe it", "", "é 1 2 3"])) for k in range(n)]
    chats = [(k, chat(r.randrange(6))) for k in range(60)] + [(k, [("user", "copy"), ("", "of it")] * 2) for k in range(100, 130)]
    chats += [(-5, []), (1 << 40, chat(40)), chats[3]]
    rows = [(c, [(role or None, text or None) for role, text in turns], "x") for c, turns in chats] + [(None, [("user", "no id")], "x"), (7000, None, "x")]
    conversations = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>, path string")
    assert sorted(map(tuple, prefix_trie(conversations).collect()), key=str) == tree_by_hand([*chats, (7000, [])])
    assert prefix_trie(conversations.limit(0)).count() == 0
