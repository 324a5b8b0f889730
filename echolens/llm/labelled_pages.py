"""Labelled example pages from which the main-text model learns.

Elements carry ``data-main="1"`` where they are part of the article and
``data-main="0"`` where they aren't; one without it is like all that it holds.  The pages are made up: common layouts
and naming habits of web pages, put together at random and filled with
invented words, so that structure is all there is to learn.
"""

from __future__ import annotations

import random

SYLLABLES = "ba der lo mi ten sor ka vel in pre tu gan os ril".split()

# What surrounds an article; {t} is a phrase, {s} a sentence or more, {l} a list of links, {n} links alone.
AROUND = [
    "<nav{c}>{l}</nav>", '<div class="nav menu">{l}</div>', '<div id="main-menu">{l}</div>', '<ul class="menu" data-main="0">{l}</ul>',
    '<header><div class="logo" data-main="0">{t}</div>{l}</header>', '<header data-main="0"><h1 data-main="0">{t}</h1><p data-main="0">{s}</p></header>', '<div id="header" data-main="0">{t}{l}</div>',
    '<div class="site-header"><p data-main="0">{s}</p></div>', '<div class="breadcrumbs" data-main="0">{l}</div>',
    '<footer data-main="0">{s}</footer>', '<footer><p data-main="0">{s}</p>{l}</footer>', '<div id="footer"><p data-main="0">{s}</p></div>', '<div class="page-footer copyright" data-main="0">{t}</div>',
    '<aside><h3 data-main="0">{t}</h3><p data-main="0">{s}</p></aside>', '<aside class="sidebar">{l}<p data-main="0">{s}</p></aside>', '<div class="sidebar"><h2 data-main="0">{t}</h2><p data-main="0">{s}</p>{l}</div>',
    '<div id="sidebar"><div class="widget" data-main="0">{s}</div></div>', '<div class="col-right"><div class="widget"><p data-main="0">{s}</p></div></div>',
    '<div class="cookie-notice" data-main="0">{s}</div>', '<div class="notice"><p data-main="0">{s}</p></div>', '<div id="consent-banner"><p data-main="0">{s}</p><button>{t}</button></div>', '<div role="alert" class="alert" data-main="0">{s}</div>',
    '<div class="popup modal"><p data-main="0">{s}</p></div>', '<p class="notice" data-main="0">{s}</p>',
    '<form class="search"><label>{t}</label><p data-main="0">{t}</p></form>', '<form action="/subscribe"><p data-main="0">{s}</p><input type="text"><button>{t}</button></form>',
    '<div class="newsletter subscribe"><h3 data-main="0">{t}</h3><p data-main="0">{s}</p></div>', '<div class="login"><p data-main="0">{t}</p></div>',
]
# What stands around an article or in the midst of it.
AMONG = [
    '<div class="ad" data-main="0">{s}</div>', '<div class="ads"><p data-main="0">{s}</p></div>', '<div class="advert" data-main="0">{s}</div>', '<div class="advertisement"><p data-main="0">{s}</p></div>',
    '<div id="ad-3" data-main="0">{t}</div>', '<div class="sponsored promo"><h4 data-main="0">{t}</h4><p data-main="0">{s}</p></div>', '<p class="ad" data-main="0">{s}</p>', '<aside data-main="0">{s}</aside>',
    '<div class="banner" data-main="0">{t}</div>', '<div class="share social" data-main="0">{l}</div>', '<div class="related"><h3 data-main="0">{t}</h3>{l}</div>', '<div class="recommended"><p data-main="0">{s}</p></div>',
    '<div class="tags" data-main="0">{l}</div>', '<aside class="pullout"><p data-main="0">{s}</p></aside>', '<section class="promo"><p data-main="0">{s}</p></section>',
]
# Parts that stand within the article's own element but do not belong to its text.
WITHIN = [
    "<nav{c}>{l}</nav>", '<nav><a href="/" data-main="0">{t}</a></nav>', '<form><p data-main="0">{t}</p></form>', '<form action="/join"><p data-main="0">{s}</p><input type="text"><button>{t}</button></form>', '<form data-main="0">{t}</form>',
    '<footer data-main="0">{t}</footer>', '<footer data-main="0">{s}</footer>', '<footer><p data-main="0">{t}</p></footer>',
]
COMMENTS = [
    '<section class="comments"><h2 data-main="0">{t}</h2>{r}</section>', '<div id="comments">{r}</div>', '<ol class="comment-list">{r}</ol>', '<div class="discussion replies">{r}</div>', '<section id="comments">{r}<form><p data-main="0">{t}</p></form></section>',
]
REPLIES = ['<div class="comment"><b>{t}</b><p data-main="0">{s}</p></div>', '<li class="comment" data-main="0">{s}</li>', '<p data-main="0">{s}</p>', '<article class="comment"><p data-main="0">{s}</p></article>', '<div class="reply" data-main="0">{s}</div>']
ARTICLES = ["<article{m}>{a}</article>", "<main{m}><article{m}>{a}</article></main>", "<main{m}>{a}</main>"] * 4 + [
    '<div class="content"{m}>{a}</div>', '<div id="content"{m}><div class="post"{m}>{a}</div></div>', '<div class="entry-content"{m}>{a}</div>',
    '<section class="article-body"{m}>{a}</section>', '<div class="story text"{m}>{a}</div>', "<div{m}>{a}</div>", '<div role="main"{m}>{a}</div>', '<td class="main"{m}>{a}</td>', '<article class="post"{m}>{a}</article>',
] + [
    # Pages that do not mark their article: it stands in the body, in plain elements or in a layout table.
    "{a}", "{a}", "{a}", "{a}", "<div>{a}</div>", "<div>{a}</div>", "<div><div>{a}</div></div>", "<center>{a}</center>",
    "<table><tr><td>{a}</td></tr></table>", '<table><tr><td data-main="0">{n}</td><td>{a}</td></tr></table>', '<table><tr><td data-main="0">{n}</td><td>{a}</td><td data-main="0">{n}</td></tr></table>', "<table><tr><td>{l}</td><td>{a}</td></tr></table>",
]
PARTS = ['<p data-main="1">{s}</p>'] * 12 + [
    '<p data-main="1">{t}</p>', '<h2 data-main="1">{t}</h2>', '<h3 data-main="1">{t}</h3>', '<ul><li data-main="1">{t}</li><li data-main="1">{s}</li></ul>', '<ol><li data-main="1">{s}</li></ol>', '<blockquote data-main="1">{s}</blockquote>',
    '<blockquote><p data-main="1">{s}</p></blockquote>', '<pre data-main="1">{s}</pre>', '<table><tr><th data-main="1">{t}</th></tr><tr><td data-main="1">{t}</td></tr></table>', '<figure><img src="a.png"><figcaption data-main="1">{t}</figcaption></figure>',
    '<section><h2 data-main="1">{t}</h2><p data-main="1">{s}</p></section>', '<div data-main="1">{s}</div>', '<p data-main="1"><a href="#">{t}</a> {s}</p>', '<dl><dt data-main="1">{t}</dt><dd data-main="1">{s}</dd></dl>', '<header><h1 data-main="1">{t}</h1></header>',
]


def labelled_pages(n: int = 400, seed: int = 1) -> list[str]:
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high)))

    def sentences() -> str:
        return " ".join(words(2, 14).capitalize() + "." for _ in range(rng.choice((1, 1, 2, 3, 6))))

    def fill(form: str, **more: str) -> str:
        links = "".join(f'<li data-main="0"><a href="/{words(1, 1)}">{words(1, 3)}</a></li>' for _ in range(rng.randint(1, 6)))
        plain = "<br>".join(f'<a href="/{words(1, 1)}">{words(1, 2)}</a>' for _ in range(rng.randint(1, 6)))
        more = {"l": f"<ul>{links}</ul>", "n": plain, "r": "", "a": "", "c": rng.choice(("", ' class="top"')), "m": ' data-main="1"', **more}
        while "{t}" in form or "{s}" in form:
            form = form.replace("{t}", words(1, 6), 1).replace("{s}", sentences(), 1)
        return form.format(**more)

    def page() -> str:
        if rng.random() < 0.15:  # a short page of nothing but its text
            return "<html><body>" + "".join(fill(PARTS[0]) for _ in range(rng.randint(1, 3))) + "</body></html>"
        body = [fill(rng.choice(PARTS)) for _ in range(rng.randint(1, 12))]
        if rng.random() < 0.8:
            body.insert(0, fill('<h1 data-main="1">{t}</h1>'))
        for _ in range(rng.choice((0, 0, 1, 2))):
            body.insert(rng.randint(1, len(body)), fill(rng.choice(AMONG)))
        for _ in range(rng.choice((0, 0, 0, 1, 2))):
            body.insert(rng.choice((0, len(body), rng.randint(0, len(body)))), fill(rng.choice(WITHIN)))
        remarks = fill(rng.choice(COMMENTS), r="".join(fill(rng.choice(REPLIES)) for _ in range(rng.randint(1, 5)))) if rng.random() < 0.5 else ""
        inside = rng.random() < 0.4
        article = fill(rng.choice(ARTICLES), a="".join(body) + remarks * inside)
        before = "".join(fill(f) for f in rng.sample(AROUND + AMONG, rng.randint(0, 4)))
        after = "".join(fill(f) for f in rng.sample(AROUND + AMONG, rng.randint(0, 4)))
        whole = before + article + remarks * (not inside) + after
        for _ in range(rng.choice((0, 0, 1, 2))):
            whole = f"<div{rng.choice(('', ' class=\"container\"', ' id=\"page\"', ' class=\"wrapper\"'))}>{whole}</div>"
        return f"<html><body>{whole}</body></html>"

    return [page() for _ in range(n)]
