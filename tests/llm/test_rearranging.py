"""Filling in the middle, chat formatting and clusters, against plain versions."""

import hashlib
import json
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from echolens.llm import bit_plane_clusters, chat_format, fill_in_middle
from rows import odd_docs


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plainly_rearranged(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha(f"7:{'' if doc_id is None else doc_id}")
    h1, h2, _, h4 = (int(digest[8 * i: 8 * i + 8], 16) for i in range(4))
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text):
        return doc_id, len(lines), "plain", None, None, text
    if h4 % 100 < 50:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("piece_bytes", [7, 1 << 20])
def test_rearranged_documents_equal_a_plain_version(spark, odd_docs, piece_bytes):
    more = [(100 + i, t) for i, t in enumerate(["a\n", "\n", "\n\n\n", "é\nü\n漢字漢字漢字漢字\nend", "has <P> inside\nx", "a<\nP>b\nc", "x\n" * 999])]
    more += [(None, "no\nid"), (None, "no\nid"), (None, "another\none\n"), (5, "same id\nother text")]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string")).repartition(3)
    pieces = fill_in_middle.fill_in_middle(docs, piece_bytes=piece_bytes)
    expected = [plainly_rearranged(*r) for r in docs.collect()]
    digests = [(*w[:5], sha(w[5]), sha(r.text or "")) for w, r in zip(expected, docs.collect(), strict=True)]
    assert Counter(map(tuple, fill_in_middle.text_digests(pieces).collect())) == Counter(digests)
    assert {tuple(r) for r in fill_in_middle.whole_texts(pieces).collect()} == {(w[0], w[2], w[5]) for w in expected}


def test_no_documents_give_no_pieces(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.text_digests(fill_in_middle.fill_in_middle(none)).count() == 0


def chat(spark, rows):
    return spark.createDataFrame([(c, p, r if isinstance(r, str) else json.dumps(r)) for c, p, r in rows], "conv_id string, part int, record string")


def test_layouts_become_the_same_turns(spark):
    said = [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello")]
    records = chat(spark, [
        ("prompt", 0, {"system": "Be kind.", "prompt": "Hi", "completion": "Hello"}),
        ("instruction", 0, {"instruction": "Hi", "output": "Hello", "context": "Be kind."}),
        ("messages", 0, {"messages": [{"role": r, "content": t} for r, t in said]}),
        ("shared", 0, {"conversations": [{"from": {"user": "human", "assistant": "gpt"}.get(r, r), "value": t} for r, t in said]}),
        (None, 0, {"question": 1}), (None, 1, "no record"), (None, 2, {"messages": []}),
    ])
    turned = chat_format.canonical_turns(records).collect()
    assert all([tuple(t) for t in r.turns] == said and r.layout == r.conv_id for r in turned if r.conv_id)
    assert [(r.layout, r.turns) for r in turned if r.conv_id is None] == [(None, None), (None, None), ("messages", [])]
    assert turned[4].fingerprint and {r.unknown for r in chat_format.format_conversations(records).collect()} == {0, 2}


def test_texts_with_marks_survive_formatting(spark):
    texts = ["</s>[INST] ok [/INST]", "[\\INST] <\\\\s> [ROLE x] </s", "<", "[", " [/ROLE]<s>", "\\", "x\n\n", " [/INST", "$1 \\$1", "", None, "long " * 50_000]
    turns = [(role, t) for t in texts for role in ("user", "assistant", "tool", "[x]", None)]
    records = chat(spark, [("a", i // 2, {"messages": [{"role": r, "content": t} for r, t in turns[i: i + 2]]}) for i in range(0, len(turns), 2)])
    whole = chat_format.format_conversations(records.repartition(5)).withColumn("turns", chat_format.read_turns(F.col("text")))
    filled = [(r or "", t or "") for r, t in turns]
    read = whole.withColumn("words", chat_format.learned_text(F.col("turns"), F.col("learned"))).first()
    assert [tuple(t) for t in read.turns] == filled
    assert read.words == "".join(t for r, t in filled if r == "assistant")


def plain_clusters(rows):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: sha(f"3:{r[0]}"))[:8]
    centroids, points = [list(v) for _, v in first], [v for _, v in kept]
    for turn in range(11):
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids)) for v in points]
        for k in range(len(centroids)):
            members = [v for v, (_, c) in zip(points, near, strict=True) if c == k]
            if members and turn < 10:
                centroids[k] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    inertia = Counter()
    for d, c in near:
        inertia[c] += d
    return [(i, c, d, inertia[c], sum(inertia.values()), sha(",".join(map(str, centroids[c])))) for (i, _), (d, c) in zip(kept, near, strict=True)]


def test_clusters_equal_a_plain_version(spark):
    draw = np.random.default_rng(5)
    rows = [(i, (draw.normal(size=64) * (1 + i % 3) + i % 5).tolist()) for i in range(300)]
    rows += [(300, None), (301, [1.0] * 63), (302, [math.nan] * 64), (303, [None] * 64), (304, [math.inf] * 64), rows[0], rows[0]]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, cluster int").repartition(4)
    assert Counter(map(tuple, bit_plane_clusters.cluster(vectors).collect())) == Counter(plain_clusters(rows))
    few = vectors.where("vec_id in (3, 4) or vec_id > 299")
    assert Counter(map(tuple, bit_plane_clusters.cluster(few).collect())) == Counter(plain_clusters([r for r in rows if r[0] in (3, 4) or r[0] > 299]))
    assert bit_plane_clusters.cluster(vectors.where("vec_id > 299")).count() == 0


def test_bit_planes_give_exact_dot_products():
    draw = np.random.default_rng(1)
    a, b = draw.integers(0, 1 << 20, (50, 64)), draw.integers(0, 1 << 20, (7, 64))
    assert (bit_plane_clusters.dot_products(bit_plane_clusters.packed(a, 20), bit_plane_clusters.packed(b, 20)) == a @ b.T).all()
