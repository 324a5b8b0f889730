"""Token encoding against the tokenizers library, and packing by an exact round trip."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from echolens.llm.encoding import TextEncoder, decode_texts, encode_texts, text_pieces
from echolens.llm.packing import close_gaps, first_fit_decreasing, pack_documents

from rows import odd_docs, tokenizer


def test_joined_pieces_equal_direct_encoding(tokenizer):
    encoder, plain, rng = TextEncoder(tokenizer), Tokenizer.from_file(tokenizer), random.Random(3)
    parts = ["ab", "aaaa", "the", "ing", "é", "é", "Σ", "😀", " ", "\x1c", "'s", "!'", "12", "<|endoftext|>", "<|endo", "\n", "漢字", "qzj"]
    for _ in range(600):
        text = "".join(rng.choice(parts[: rng.choice((3, 18))]) for _ in range(rng.choice((3, 60, 200))))
        found = encoder.join_pieces(encoder.encode_pieces(text_pieces(text, rng.choice((5, 40, 300)))))
        assert np.frombuffer(found, np.uint32).tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_odd_documents_round_trip(spark, odd_docs, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    found = decode_texts(encode_texts(odd_docs, tokenizer, piece_chars=500), tokenizer).collect()
    assert len(found) == odd_docs.count() and set(found[0].asDict()) == {"doc_id", "lang", "source", "row", "length", "token_ids", "decoded"}
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for r in found:
        ids = plain.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, np.uint32).tolist() == ids and r.decoded == plain.decode(ids, skip_special_tokens=False)
    assert encode_texts(odd_docs.limit(0), tokenizer).count() == 0


def test_first_fit_decreasing_equals_a_plain_search():
    rng = random.Random(1)
    sizes = sorted((rng.randint(1, 100) for _ in range(300)), reverse=True)
    room, want = [], []
    for s in sizes:
        at = next((i for i, r in enumerate(room) if r >= s), len(room))
        if at == len(room):
            room.append(100)
        room[at] -= s
        want.append(at)
    assert first_fit_decreasing(sizes, 100) == want
    sequences = defaultdict(list)
    for piece, at in enumerate(want):
        sequences[at].append((piece, 0, sizes[piece]))
    packed = close_gaps(list(sequences.values()), 100)
    lengths = [sum(p[2] for p in s) for s in packed]
    assert sum(lengths) == sum(sizes) and all(n == 100 or not n & (n - 1) for n in lengths)


def test_packing_holds_every_token_once(spark, odd_docs, tokenizer):
    docs = odd_docs.dropDuplicates(["doc_id"])
    ids = {r.doc_id: bytes(r.token_ids) + (2).to_bytes(4, "little") for r in encode_texts(docs, tokenizer).collect()}
    rows = pack_documents(docs, tokenizer, 2, sequence_tokens=64, group_chars=20_000).collect()
    got, ends = defaultdict(bytes), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start * 4 == len(got[r.doc_id]) and r.doc_tokens * 4 == len(ids[r.doc_id])
        got[r.doc_id] += r.token_ids
    assert got == ids
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64
    assert pack_documents(docs.limit(0), tokenizer, 2).count() == 0
