"""The main text of web pages, found with a graphical model over the page's tree.

Every element of a page is either part of the article or not.  An element's tag,
names and own text speak for one or the other; so does its parent, through a
potential on each edge.  Because the elements form a tree, one sweep of messages
up and one down gives the exact probability of every element.  The weights are
learned from labelled pages; elements without a label are summed over.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from echolens.llm.labelled_pages import labelled_pages

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>""", re.S)
OPEN_COMMENT = re.compile(r"<!--.*\Z", re.S)
# Elements whose content is never shown as running text.
UNREAD = frozenset("script style noscript template iframe object svg annotation annotation-xml mphantom canvas audio video head title textarea select option button label datalist".split())
RAW = frozenset("script style textarea title iframe noscript".split())
HEAD_PARTS = frozenset("html head base basefont bgsound link meta title style script noscript noframes template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img
math semantics annotation annotation-xml mphantom mrow mi mn mo ms mtext mspace mfrac msqrt mroot mstyle merror mpadded menclose msub msup msubsup munder mover munderover mmultiscripts mprescripts mtable mtr mtd""".split())
# An opening tag ends these open elements of its own kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}}

TAGS = "body div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr td th blockquote pre figure figcaption article main section aside nav header footer form fieldset span address details center".split()
# Beginnings of the words by which pages name their parts.
NAMES = """article content main post entry story text body page
nav menu header head footer foot copyright sidebar side aside widget ad ads adv banner promo sponsor cookie consent notice alert popup modal overlay
subscribe newsletter signup login search form share social related recommend more breadcrumb pagination tag comment reply replies discuss respond disqus feedback toolbar skip legal privacy""".split()
WHOLE_NAMES = frozenset(["ad", "ads", "side", "head", "foot", "more", "tag", "form", "page", "main", "text", "body"])


@dataclass
class Page:
    """A page's elements, parents first, and its text in order."""

    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    kinds: list[tuple[str, str]] = field(default_factory=list)  # tag and attributes
    texts: list[tuple[int, int, str]] = field(default_factory=list)  # element, block, text
    linked: dict[int, int] = field(default_factory=dict)  # characters in links by element


def parse(html: str) -> Page:
    """Read a page as browsers do in the main: unclosed, misplaced and truncated tags are put up with."""
    page = Page([-1], [0], [("", "")])
    stack: list[tuple[str, int]] = [("", 0)]  # tag and the element that its text belongs to
    at = block = hidden = links = 0
    opened: Counter[str] = Counter()  # how many elements of each kind are open
    last_end = html.rfind(">")

    def add(text: str) -> None:
        if stack[-1][0] == "head" and text.strip():
            leave(len(stack) - 1)
        if text and not hidden:
            element = stack[-1][1]
            page.texts.append((element, block, unescape(text)))
            if links:
                page.linked[element] = page.linked.get(element, 0) + len(text)

    def leave(to: int) -> None:
        nonlocal hidden, links, block
        while len(stack) > to:
            tag = stack.pop()[0]
            opened[tag] -= 1
            hidden -= tag in UNREAD
            links -= tag == "a"
            block += tag not in INLINE

    # Behind the last ">" no tag is complete, and only a comment can begin.
    while found := (MARKUP if at <= last_end else OPEN_COMMENT).search(html, at):
        add(html[at: found.start()])
        at = found.end()
        if at > last_end and found.re is OPEN_COMMENT:
            break
        closing, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            for i in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[i][0] == tag:
                    leave(i)
                    break
            continue
        if stack[-1][0] == "head" and tag not in HEAD_PARTS:  # the head's end tag may be left out
            leave(len(stack) - 1)
        if tag in VOID:
            if tag in ("br", "hr"):
                add(" ")
                block += tag == "hr"
            continue
        if tag not in INLINE:
            block += 1
            closes, holds = ENDS.get(tag, {"p"}), HOLDS.get(tag, {"td", "th", "li", "div", "body", "article", "section"})
            for i in range(len(stack) - 1, 0, -1) if any(opened[c] for c in closes) else ():
                if stack[i][0] in closes:
                    leave(i)
                    break
                if stack[i][0] in holds:
                    break
            if tag == "body":  # whatever the head left open ends here
                leave(1 + (len(stack) > 1 and stack[1][0] == "html"))
        element = stack[-1][1]
        if tag not in INLINE or re.search(r"\b(?:class|id|data-main)\s*=", attributes):
            page.parents.append(element)
            page.depths.append(page.depths[element] + 1)
            page.kinds.append((tag, attributes))
            element = len(page.parents) - 1
        if attributes.endswith("/") and tag in ("svg", "path", "g"):
            continue
        stack.append((tag, element))
        opened[tag] += 1
        hidden += tag in UNREAD
        links += tag == "a"
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(html, at)
            at = end.start() if end else len(html)
    add(html[at:])
    return page


def static_features(tag: str, attributes: str) -> np.ndarray:
    """What an element's tag and its class, id and role say."""
    names = " ".join(a or b or c for a, b, c in re.findall(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", attributes))
    words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
    found = [tag == t for t in TAGS] + [any(w == n if n in WHOLE_NAMES else w.startswith(n) for w in words) for n in NAMES]
    return np.array([1, *found], float)


@dataclass
class Forest:
    """Several pages' elements in one: a row for each, with its features; roots have parent -1."""

    parent: np.ndarray
    levels: list[np.ndarray]
    features: np.ndarray


class Memo(dict):
    """Rows of static features by tag and attributes; forgotten when they become many."""

    def __missing__(self, kind: tuple[str, str]) -> np.ndarray:
        if len(self) > 50_000:
            self.clear()
        self[kind] = static_features(*kind)
        return self[kind]


def forest(pages: list[Page], memo: Memo) -> Forest:
    sizes = [len(p.parents) for p in pages]
    starts = np.cumsum([0, *sizes])
    parent = np.concatenate([np.array(p.parents) + np.where(np.array(p.parents) < 0, 0, s) for p, s in zip(pages, starts, strict=False)])
    depth = np.concatenate([p.depths for p in pages])
    own, linked, stops = np.zeros(len(parent)), np.zeros(len(parent)), np.zeros(len(parent))
    for page, start in zip(pages, starts.tolist(), strict=False):
        for element, _, text in page.texts:
            own[start + element] += len(text.strip())
            stops[start + element] += text.count(".")
        for element, n in page.linked.items():
            linked[start + element] += n
    features = np.concatenate([np.stack([memo[k] for p in pages for k in p.kinds]), np.stack([
        own > 0, np.log1p(own) / 5, np.minimum(1, linked / np.maximum(own, 1)), np.minimum(stops, 3) / 3, (own > 0) * np.minimum(depth, 10) / 10], 1)], 1)
    held = np.zeros(len(parent) + 1)
    np.add.at(held, parent, own)  # roots add to the last place
    features = np.concatenate([features, np.log1p(held[:-1, None]) / 5], 1)
    order = np.argsort(depth, kind="stable")
    return Forest(parent, np.split(order, np.flatnonzero(np.diff(depth[order])) + 1), features)


@dataclass
class TreeModel:
    weights: np.ndarray  # of each feature, for being main text
    edge: np.ndarray  # edge[parent, child]


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp(x.take(0, axis), x.take(1, axis))


def marginals(f: Forest, node: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum-product over trees: each element's probability of being main text, and the expected count of each edge state."""
    inside, up = node.copy(), np.zeros_like(node)
    for rows in reversed(f.levels[1:]):
        up[rows] = log_sum(edge + inside[rows, None, :], 2)
        np.add.at(inside, f.parent[rows], up[rows])
    whole, pairs = inside.copy(), np.zeros((2, 2))
    for rows in f.levels[1:]:
        above = whole[f.parent[rows]] - up[rows]
        both = above[:, :, None] + edge + inside[rows, None, :]
        whole[rows] = log_sum(both, 1)
        both -= log_sum(log_sum(both, 2), 1)[:, None, None]
        pairs += np.exp(both).sum(0)
    return 1 / (1 + np.exp(np.clip(whole[:, 0] - whole[:, 1], -50, 50))), pairs


def train(pages: list[str], steps: int = 250) -> TreeModel:
    """Maximise the probability of the labels in ``pages`` (attribute ``data-main``)."""
    parsed = [parse(p) for p in pages]
    marks = [re.search(r'data-main="([01])"', a) for p in parsed for _, a in p.kinds]
    f = forest(parsed, Memo())
    label = np.array([-1 if m is None else int(m[1]) for m in marks])
    least, most = np.where(label < 0, 1, label), np.where(label < 0, 0, label)
    for rows in reversed(f.levels[1:]):  # an element without a label is like all that it holds
        np.minimum.at(least, f.parent[rows], least[rows])
        np.maximum.at(most, f.parent[rows], most[rows])
    label = np.where((label < 0) & (least == most), least, label)
    known = np.zeros((len(label), 2))
    known[label == 0, 1] = known[label == 1, 0] = -1e4  # rules out the other state
    model = TreeModel(np.zeros(f.features.shape[1]), np.array([[0.5, -0.5], [-0.5, 0.5]]))
    moments = [(np.zeros_like(a), np.zeros_like(a)) for a in (model.weights, model.edge)]
    for i in range(1, steps + 1):
        node = np.stack([np.zeros(len(label)), f.features @ model.weights], 1)
        free, free_pairs = marginals(f, node, model.edge)
        held, held_pairs = marginals(f, node + known, model.edge)
        slopes = (f.features.T @ (held - free) / len(pages) - 0.002 * model.weights, (held_pairs - free_pairs) / len(pages) - 0.002 * model.edge)
        for a, g, (m, v) in zip((model.weights, model.edge), slopes, moments, strict=True):  # Adam
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            a += 0.1 * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.99**i)) + 1e-8)
    return model


def main_texts(pages: list[str], model: TreeModel, memo: Memo) -> list[str]:
    """The main text of each page: its blocks in order, parted by one space."""
    parsed = [parse(p) for p in pages]
    f = forest(parsed, memo)
    inside = marginals(f, np.stack([np.zeros(len(f.parent)), f.features @ model.weights], 1), model.edge)[0] >= 0.5
    out, start = [], 0
    for page in parsed:
        parts, last = [], 0
        for element, block, text in page.texts:
            if inside[start + element]:
                parts.append(text if block == last else " " + text)
                last = block
        out.append(" ".join("".join(parts).split()))
        start += len(page.parents)
    return out


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text", labelled: list[str] | None = None) -> DataFrame:
    """``pages`` with column ``html`` replaced by ``into``, the main text.

    The model is trained on ``labelled`` pages, by default on made-up ones of
    many layouts.  A null or empty page has an empty text.  Any number of
    elements and any length are read whole.
    """
    others = [c for c in pages.columns if c != html]
    sent = pages.sparkSession.sparkContext.broadcast(train(labelled or labelled_pages()))
    out = StructType([*(StructField(c, pages.schema[c].dataType) for c in others if c != into), StructField(into, StringType())])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = Memo()
        for b in batches:
            for at in range(0, len(b), 200):
                part = b.slice(at, 200)
                found = main_texts([x or "" for x in part.column(len(out) - 1).to_pylist()], sent.value, memo)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found, pa.string())], names=out.names)

    return pages.select(*[F.col(f"`{c}`") for c in others if c != into], F.col(html)).mapInArrow(each, out)
