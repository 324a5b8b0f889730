"""Packing documents into training sequences of a fixed number of tokens.

Documents are dealt at random into groups of bounded size, and each group is
packed by itself, first-fit decreasing: the largest piece first, each into the
first sequence that still has room.  A tournament tree over the sequences' room
finds that sequence in logarithmic time.  What room is left is then filled by
taking the emptiest sequences apart, so a few documents are cut.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolens.llm.encoding import encode_texts

SEQUENCE_TOKENS = 4096
GROUP_CHARS = 8_000_000

Part = tuple[int, int, int]  # piece, first token in it, tokens


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The sequence of each piece; ``sizes`` fall and are at most ``capacity``.

    ``room[1]`` is the root; ``room[n]`` is the most room in the sequences below node n.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room, found = [capacity] * (2 * leaves), []
    for size in sizes:
        node = 1
        while node < leaves:
            node *= 2
            node += room[node] < size
        room[node] -= size
        found.append(node - leaves)
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return found


def close_gaps(sequences: list[list[Part]], capacity: int) -> list[list[Part]]:
    """Fill the room in full sequences with cut pieces of the emptiest; no part is lost.

    At most one sequence is left unfilled.  It is cut into sequences whose
    lengths are powers of two, which training batches hold without padding.
    """
    load = [sum(p[2] for p in s) for s in sequences]
    order = sorted(range(len(sequences)), key=lambda i: -load[i])
    sequences, load = [list(sequences[i]) for i in order], [load[i] for i in order]
    to, last = 0, len(sequences) - 1
    while to < last:
        if load[to] == capacity:
            to += 1
            continue
        piece, start, n = sequences[last].pop()
        moved = min(n, capacity - load[to])
        sequences[to].append((piece, start, moved))
        load[to] += moved
        load[last] -= moved
        if moved < n:
            sequences[last].append((piece, start + moved, n - moved))
        if not load[last]:
            last -= 1
    full, rest = sequences[:last], sequences[last] if last >= 0 else []
    left = sum(p[2] for p in rest)
    if left == capacity:
        return [*full, rest]
    for size in (1 << b for b in reversed(range(left.bit_length())) if left >> b & 1):
        full.append([])
        while size:
            piece, start, n = rest.pop()
            moved = min(n, size)
            full[-1].append((piece, start, moved))
            size -= moved
            if moved < n:
                rest.append((piece, start + moved, n - moved))
    return full


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS, group_chars: int = GROUP_CHARS) -> DataFrame:
    """Pack every document's token ids, followed by ``end_id``, into sequences.

    Returns a row for each piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``token_ids`` (binary), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence.  Null and empty texts have
    only the end id; an empty table gives no rows; repeated rows are packed as
    often as they stand there.  Other columns are left out.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    chars = rows.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    groups = max(1, ceil(chars / group_chars))
    ids = encode_texts(rows, tokenizer_path).select("doc_id", F.concat("token_ids", F.lit(int(end_id).to_bytes(4, "little"))).alias("ids"))
    start = F.explode(F.sequence(F.lit(0), (F.length("ids") / 4 - 1).cast("int"), F.lit(sequence_tokens)))
    pieces = ids.select("doc_id", "ids", start.alias("start")).select(
        "doc_id", F.col("start").cast("long"), F.col("ids").substr(F.col("start") * 4 + 1, F.lit(sequence_tokens * 4)).alias("token_ids"),
        (F.length("ids") / 4).cast("long").alias("doc_tokens"))
    group = F.pmod(F.xxhash64("doc_id", "start", "token_ids"), F.lit(groups)).alias("group")

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        # The same order on every run, so that a repeated task gives the same sequences.
        ids = table["token_ids"].to_pylist()
        names, starts = table["doc_id"].to_pylist(), table["start"].to_pylist()
        order = sorted(range(len(ids)), key=lambda i: (-len(ids[i]), names[i] is None, names[i] or 0, starts[i], ids[i]))
        sizes = [len(ids[i]) // 4 for i in order]
        sequences: dict[int, list[Part]] = {}
        for piece, size, at in zip(order, sizes, first_fit_decreasing(sizes, sequence_tokens), strict=True):
            sequences.setdefault(at, []).append((piece, 0, size))
        packed = close_gaps(list(sequences.values()), sequence_tokens)
        parts = [(*p, s) for s, sequence in enumerate(packed) for p in sequence]
        piece, first, length, sequence = np.array(parts, np.int64).T
        ends = np.cumsum(length)
        opens = np.concatenate([[True], sequence[1:] != sequence[:-1]])
        offset = ends - length - np.repeat((ends - length)[opens], np.diff(np.append(np.flatnonzero(opens), len(parts))))
        at = pa.array(piece)
        return pa.table({
            "doc_id": table["doc_id"].take(at), "start": np.array(starts, np.int64)[piece] + first, "length": length,
            "token_ids": pa.array([ids[p][f * 4: (f + n) * 4] for p, f, n, _ in parts], pa.binary()),
            "doc_tokens": table["doc_tokens"].take(at), "sequence_id": (key[0].as_py() << 32) + sequence, "offset": offset})

    kind = rows.schema["doc_id"].dataType.simpleString()
    return pieces.withColumn("group", group).groupBy("group").applyInArrow(
        pack, f"doc_id {kind}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long")
