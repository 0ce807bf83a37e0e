"""Main text of pages: blocks, the network's gradients and what it finds in pages made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaxlake.llm import layouts, main_text

ODD = {
    "": [],
    "plain &amp; bare": ["plain & bare"],
    "<p>a\n <b>b</b>&nbsp;c<br>d<p>e</div></p>f": ["a b c d", "e", "f"],
    "<script>var t='<p>no</p>';</script><style>p{}</style><title>t</title>x<!-- <p>no -->y": ["xy"],
    "<ul><li>1<li>2</ul><table><tr><td>3<td>4<tr><td>5</table>": ["1", "2", "3", "4", "5"],
    "<![if !IE]>seen<![endif]><![CDATA[x]]><p <p>q</p><a href='": ["seen", "q"],
    "<p>&#x41;&#0;&lt;b&gt;": ["A�<b>"],
}


def test_blocks_of_odd_pages():
    for html, texts in ODD.items():
        assert [block.text for block in main_text.read_blocks(html)] == texts, html
    deep = main_text.read_blocks("<div class=a>" * 50_000 + "deep" + "</div>" * 10 + "</p>" * 50_000)
    assert [block.text for block in deep] == ["deep"]


def test_network_sees_whole_blocks():
    start = "word " * 1000
    plain, words, digits = (main_text._inputs(main_text.read_blocks(f"<p>{start}{end}</p>"))[0] for end in ("word " * 500, "other " * 500, "1234 " * 500))
    kinds = slice(main_text._PATH, main_text._PATH + main_text._WORDS)
    assert not np.allclose(plain[kinds], words[kinds]) and plain[-1] == 0 and digits[-1] > 0.2


def test_gradients_match_small_steps():
    rng = np.random.default_rng(1)
    network, sizes = main_text.Network(seed=3), np.array([5, 3, 3, 1])
    x = rng.normal(size=(12, network.weights["in"].shape[0])).astype(np.float32) / 10
    wanted = rng.integers(0, 2, 12)

    def loss():
        likely = network._forward(x.astype(float) @ network.weights["in"], sizes)[0]
        return -np.mean(np.log(np.where(wanted, likely, 1 - likely)))

    network.weights = {name: w.astype(float) for name, w in network.weights.items()}
    found = network.gradients(x, sizes, wanted)
    for name, weights in network.weights.items():
        for at in zip(*(rng.integers(0, n, 5) for n in weights.shape)):
            old, losses = weights[at], []
            for step in (1e-2, -1e-2):
                weights[at] = old + step
                losses.append(loss())
            weights[at] = old
            assert found[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-2, abs=2e-4), name


def sentences(rng, n):
    words = "the of storm harbour council people river old town said year report water school new found small light".split()
    return " ".join(rng.choice(words, n)).capitalize() + "."


def pages(rng, n):
    """Pages of sites that the layouts don't copy, with their main text."""
    out = []
    for i in range(n):
        title, body = sentences(rng, 7), [sentences(rng, int(rng.integers(12, 60))) for _ in range(rng.integers(2, 7))]
        text = "".join(f"<p>{p}</p>\n" for p in body)
        menu = "".join(f'<li class="menu-item"><a href="/{k}">{sentences(rng, 1)}</a></li>' for k in range(6))
        said = "".join(f'<li class="comment"><p>{sentences(rng, 25)}</p><a href="#r">Reply</a></li>' for _ in range(3))
        out.append(((
            f'<html><head><title>x</title></head><body class="single"><header id="masthead"><a href="/">My site</a><ul>{menu}</ul></header>'
            f'<div class="cookie-banner"><p>We use cookies.</p><button>OK</button></div><article class="post"><h1 class="entry-title">{title}</h1>'
            f'<div class="entry-content">{text}</div></article><section id="comments"><h2>3 comments</h2><ol>{said}</ol></section>'
            f'<aside class="widget-area"><h3>Recent posts</h3><ul>{menu}</ul></aside><footer>© 2024 My site</footer></body></html>',
            f'<body><div id="nav"><ul>{menu}</ul></div><div class="article-body"><h1>{title}</h1>{text}<div class="advertisement">'
            f'{sentences(rng, 9)}</div></div><div class="sidebar"><p>{sentences(rng, 20)}</p></div><form class="newsletter">'
            f'<label>Your email</label><input><button>Subscribe</button></form><div class="footer">All rights reserved</div>',
        )[i % 2], "\n".join([title, *body])))
    return out


def test_main_text_of_unseen_sites(spark):
    rng = np.random.default_rng(5)
    known = pages(rng, 60)
    rows = [(i, html) for i, (html, _) in enumerate(known)] + [(100, None), (101, ""), (102, "<nav><a href=/>Home</a></nav>")]
    table = spark.createDataFrame(rows, "page_id long, html string")
    found = table.select("page_id", main_text.extract(main_text.train(table), F.col("html")).alias("text"))
    found = dict(map(tuple, found.collect()))
    assert [found[i] for i in (100, 101, 102)] == ["", "", ""]
    right = sum(found[i] == text for i, (_, text) in enumerate(known))
    assert right >= 0.9 * len(known)


def test_empty_table_and_pages_without_text(spark):
    table = spark.createDataFrame([(1, None), (2, "<p></p>")], "page_id long, html string")
    for rows in (table, table.limit(0)):
        network = main_text.train(rows)
        assert {r[0] for r in rows.select(main_text.extract(network, F.col("html"))).collect()} <= {""}


def test_layouts_mark_only_main_text():
    rng = np.random.default_rng(0)
    seen = [any(layouts.MARK in b.text for b in main_text.read_blocks(layouts.made_up_page(rng, ["some words"]))) for _ in range(200)]
    assert sum(seen) > 190
