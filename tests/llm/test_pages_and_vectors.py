"""Web pages and embeddings: exact round trips, held-out accuracy and recall against brute force."""

import base64
import hashlib
import re
import time

import numpy as np

from echolens.llm import main_text, nearest, web_archive
from echolens.llm.labelled_pages import labelled_pages


def test_archive_gives_back_every_record(spark, scratch_dir):
    pages = [(1, "http://a.example/x y", "same ü"), (2, None, "same ü"), (3, "http://b.example", None), (4, "http://c.example", ""), (5, "http://d.example", "z" * 100_000)]
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch_dir + "/archive")
    found = {r.page_id: r for r in web_archive.read_archive(spark, scratch_dir + "/archive").withColumn("record", web_archive.record_bytes()).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    for i, url, html in pages:
        body, r = (html or "").encode(), found[i]
        assert bytes(r.payload) == body and r.payload_bytes == len(body) and r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(rest) - 4 and (b"WARC-Target-URI" in head) == (url is not None)


def test_main_text_of_unseen_layouts(spark):
    model = main_text.train(labelled_pages())
    right = total = 0
    for page in labelled_pages(150, seed=7):
        parsed = main_text.parse(page)
        f = main_text.forest([parsed], main_text.Memo())
        inside = main_text.marginals(f, np.stack([np.zeros(len(f.parent)), f.features @ model.weights], 1), model.edge)[0] >= 0.5
        for element, _, text in parsed.texts:
            if mark := re.search(r'data-main="([01])"', parsed.kinds[element][1]):
                right += len(text) * (inside[element] == int(mark[1]))
                total += len(text)
    assert right / total > 0.95

    article = "".join(f"<p>Part {i} of <b>an</b> article &amp; more&nbsp;of it,  in whole sentences. They go on." for i in range(4))
    html = f"<html><head><title>t</title><script>var a = '</p>';</script></head><body><nav><a href='/'>Home</a></nav><article><h1>Head</h1>{article}</article><footer>Foot"
    pages = spark.createDataFrame([(1, html, "x"), (2, None, "x"), (3, "", "x"), (4, "<div>" * 2000, "x")], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert found == {1: "Head " + " ".join(f"Part {i} of an article & more of it, in whole sentences. They go on." for i in range(4)), 2: "", 3: "", 4: ""}


def test_articles_in_plain_layouts():
    text = "".join(f"<p>Part {i} of an article with words. They go on and on, in whole sentences, for a while.</p>" for i in range(4))
    links = '<nav><ul><li><a href="/">Home</a></li><li><a href="/b">About us</a></li></ul></nav>'
    layouts = [
        f"<body>{links}{text}<footer>Copyright by us</footer></body>", f"<body><div>{text}</div></body>", f"<body><table><tr><td>{text}</td></tr></table></body>",
        f'<body><table><tr><td><a href="/">Home</a><br><a href="/x">News</a></td><td>{text}</td></tr></table></body>', f'<body><main><nav><a href="/">Home</a></nav>{text}</main></body>',
        f"<body><article>{text}<form><p>Enter your mail</p></form></article></body>", f"<body><article>{text}<footer>Posted by Ann</footer></article></body>",
        "<body><p>Two short paragraphs. Nothing else.</p><p>This is the second one.</p></body>",
    ]
    found = main_text.main_texts(layouts, main_text.train(labelled_pages()), main_text.Memo())
    article = re.sub("<[^>]+>", " ", text)
    assert found == [" ".join(article.split())] * 7 + ["Two short paragraphs. Nothing else. This is the second one."]


def test_long_broken_pages_are_read_in_linear_time():
    for page in ("<div></x>" * 100_000, "<font>" * 50_000 + "<ul>" * 50_000, "<a " * 400_000, "<div>" * 100_000 + "</p>" * 100_000):
        began = time.process_time()
        main_text.parse(page)
        assert time.process_time() - began < 20


def test_repeated_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "<p>Same text. Again.</p>")] * 3, "page_id long, html string")
    assert [tuple(r) for r in main_text.extract_main_text(pages).collect()] == [(1, "Same text. Again.")] * 3
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_messages_give_exact_marginals():
    f = main_text.Forest(np.array([-1, 0, 0, 1]), [np.array([0]), np.array([1, 2]), np.array([3])], np.zeros((4, 1)))
    rng = np.random.default_rng(1)
    node, edge = rng.normal(size=(4, 2)), rng.normal(size=(2, 2))
    weight = np.zeros((2,) * 4)
    for s in np.ndindex(*weight.shape):
        weight[s] = np.exp(sum(node[i, s[i]] for i in range(4)) + edge[s[0], s[1]] + edge[s[0], s[2]] + edge[s[1], s[3]])
    want = [weight.take(1, i).sum() / weight.sum() for i in range(4)]
    assert np.allclose(main_text.marginals(f, node, edge)[0], want)


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 32)) + 2 * rng.normal(size=(8, 32))[rng.integers(0, 8, 3000)]
    x[7] = x[5] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(3000, None), (3001, [0.0] * 32), (3002, [float("nan")] * 32), (3003, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), block_rows=700, block_queries=20).collect()
    hits = 0
    for q in range(0, 3000, 100):
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        best = [int(i) for i in np.argsort(distance, kind="stable") if i != q][:10]
        got = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == list(range(1, 11)) and all(abs(r.score - distance[r.vec_id]) < 1e-9 for r in got)
        hits += len({r.vec_id for r in got} & set(best))
    assert hits / 300 >= 0.9 and [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0][:2] == [5, 7]
    assert nearest.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_text_after_an_open_head_and_formulas_are_read():
    shown = lambda html: "".join(text for _, _, text in main_text.parse(html).texts)
    assert shown("<html><head><meta charset=utf-8><title>T</title><p>Article") == "Article"
    assert shown("<head><title>T</title>Article<style>p {}</style>") == "Article"
    page = main_text.parse("<p>If <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math> holds</p>")
    assert "".join(text for _, _, text in page.texts) == "If x=2 holds" and len({block for _, block, _ in page.texts}) == 1
