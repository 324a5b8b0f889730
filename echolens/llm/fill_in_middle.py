"""Rearranging documents so that a model learns to fill in their middle.

A document is cut at two line ends into prefix, middle and suffix, and written
with the middle last.  The cut documents travel as pieces of whole lines, keyed
by document and output position.  One shuffle brings a document's pieces together
and sorts them, so that each task streams the rearranged texts, one piece at a
time, however long a document is.  To check the result, the same tasks read the
sections off the rearranged pieces, sort them back and stream the texts again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolens.llm.encoding import by_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FORMS = ("plain", "psm", "spm")
SECTIONS = {PREFIX.encode(): 0, MIDDLE.encode(): 1, SUFFIX.encode(): 2}  # in the order of the original text
PIECE_BYTES = 1 << 20
KEY = ["doc_id", "text_digest"]
FACTS = ["n", "form", "prefix_chars", "middle_chars"]


def section_ends(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many lines each text has, and the bytes at which its three sections begin.

    ``first`` and ``second`` are the numbers by which the two cuts are drawn.
    """
    offsets, data = offsets_and_bytes(texts)
    starts, ends = offsets[:-1], offsets[1:]
    breaks = np.flatnonzero(data == ord("\n"))
    before, upto = np.searchsorted(breaks, starts), np.searchsorted(breaks, ends)
    open_end = (ends > starts) & (data[np.maximum(ends, 1) - 1] != ord("\n")) if len(data) else np.zeros(len(texts), bool)
    lines = upto - before + open_end
    drawn = np.sort(np.stack([first % (lines + 1), second % (lines + 1)]), 0)

    def behind(count: np.ndarray) -> np.ndarray:
        at = np.where(count > upto - before, ends, starts)
        inside = (count > 0) & (count <= upto - before)
        at[inside] = breaks[(before + count - 1)[inside]] + 1
        return at

    return lines, np.stack([starts, behind(drawn[0]), behind(drawn[1])], 1)


def offsets_and_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text of an array begins in its bytes, with the end of the last one, and the bytes."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    inside = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return offsets - offsets[0], inside


def chunk_ends(data: np.ndarray, start: int, end: int, most: int) -> list[int]:
    """Where to end the pieces of a section: behind a line, or inside one that is longer than a piece may be."""
    found = []
    while end - start > most:
        lines = np.flatnonzero(data[start: start + most] == ord("\n"))
        cut = start + (int(lines[-1]) + 1 if len(lines) else most)
        while cut < end and data[cut] & 0xC0 == 0x80:  # not inside a character
            cut += 1
        found.append(cut)
        start = cut
    return [*found, end]


def rearranged(batch: pa.RecordBatch, piece_bytes: int) -> Iterator[pa.RecordBatch]:
    """The pieces of all texts of a batch in output order; a text's first piece carries its facts."""
    doc, digest, text, *draws, form = batch.columns
    h1, h2 = (d.to_numpy() for d in draws)
    lines, starts = section_ends(text, h1, h2)
    offsets, data = offsets_and_bytes(text)
    form = form.to_numpy().copy()
    marked = np.zeros(len(text), bool)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= pc.match_substring(text, mark).to_numpy(zero_copy_only=False)
    form[marked | (lines == 0)] = 0

    bounds = np.append(starts.ravel(), offsets[-1])
    sections = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
    chars = pc.utf8_length(sections).to_numpy().reshape(-1, 3)
    owner, position, begin, end, mark = [], [], [], [], []
    for i, kind in enumerate(form.tolist()):
        p, m, s = (int(x) for x in starts[i])
        parts = {
            0: [("", p, int(offsets[i + 1]))],
            1: [(PREFIX, p, m), (SUFFIX, s, int(offsets[i + 1])), (MIDDLE, m, s)],
            2: [(SUFFIX, s, int(offsets[i + 1])), (PREFIX, p, m), (MIDDLE, m, s)],
        }[kind]
        at = 0
        for sign, a, b in parts:
            for cut in chunk_ends(data, a, b, piece_bytes):
                owner.append(i)
                position.append(at)
                begin.append(a)
                end.append(cut)
                mark.append(sign)
                at, a, sign = at + 1, cut, ""
    owner, first = np.array(owner, np.int64), np.array(position) == 0
    raw = data.tobytes()
    pieces = pa.array([m.encode() + raw[a:b] for m, a, b in zip(mark, begin, end, strict=True)], pa.binary())
    facts = [pa.array(lines), pa.array(np.array(FORMS)[form]), *(pa.array(chars[:, c], pa.int64(), mask=form == 0) for c in (0, 1))]
    only_first = pa.array(np.where(first, owner, -1), mask=~first)
    yield pa.RecordBatch.from_arrays([doc.take(pa.array(owner)), digest.take(pa.array(owner)), pa.array(position, pa.int64()), pieces, *(f.take(only_first) for f in facts)], names=[*KEY, "position", "piece", *FACTS])


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 7, percent: int = 100, suffix_first: int = 50, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """All documents rearranged, as pieces that each partition holds whole and in order.

    Of the documents, ``percent`` in a hundred are rearranged, and ``suffix_first`` in
    a hundred of these begin with their suffix (form ``spm``, else ``psm``).
    Both, and the cuts, depend on ``seed`` and the document's id alone.  Joined by
    ``position``, a document's ``piece`` values (UTF-8) are its new text; the first also
    carries its number of lines ``n``, ``form``, ``prefix_chars`` and ``middle_chars``.

    A null text counts as empty.  Texts that are empty or hold one of the marks
    stay ``plain``.  A null id counts as an empty one.  Rows that repeat id and text
    keep a copy of each piece each.  Columns other than these two are not used.
    """
    code = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    h1, h2, h3, h4 = (F.conv(F.substring(code, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    form = F.when(h3 % 100 >= percent, 0).when(h4 % 100 < suffix_first, 2).otherwise(1)
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.substring(F.sha2(content, 256), 1, 32).alias("text_digest"), content.alias("text"), h1.alias("h1"), h2.alias("h2"), form.alias("form"))

    def cutting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = 0
            for part in by_bytes(b.column(2)):
                yield from rearranged(b.slice(at, len(part)), piece_bytes)
                at += len(part)

    kind = rows.schema["doc_id"].dataType.simpleString()
    pieces = rows.mapInArrow(cutting, f"doc_id {kind}, text_digest string, position long, piece binary, n long, form string, prefix_chars long, middle_chars long")
    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "position")


def whole_texts(pieces: DataFrame) -> DataFrame:
    """``doc_id``, ``form`` and the whole rearranged ``text`` of each document; repeated rows give one."""
    each = pieces.groupBy(*KEY).agg(F.max("form").alias("form"), F.array_sort(F.collect_set(F.struct("position", F.col("piece").cast("string").alias("piece")))).alias("all"))
    return each.select("doc_id", "form", F.array_join("all.piece", "").alias("text"))


def streamed(batches: Iterator[pa.RecordBatch], order: list[str]) -> Iterator[tuple[bool, int, bool, dict, memoryview | None]]:
    """Walk over sorted pieces: whether a document begins, the copy's number, whether a batch ends, the row's values and its piece."""
    last, place = None, None
    for b in batches:
        _, offsets, data = b.column("piece").buffers()
        at = np.frombuffer(offsets, np.int32)[b.column("piece").offset:].tolist()
        view = memoryview(data) if data else memoryview(b"")
        columns = {c: b.column(c).to_pylist() for c in b.schema.names if c != "piece"}
        for i in range(len(b)):
            row = {c: v[i] for c, v in columns.items()}
            key, here = tuple(row[k] for k in KEY), tuple(row[c] for c in order)
            copy = copy + 1 if (key, here) == (last, place) else 0
            yield key != last, copy, i + 1 == len(b), row, view[at[i]: at[i + 1]]
            last, place = key, here


def text_digests(pieces: DataFrame) -> DataFrame:
    """Each document's facts with the digests of its new text and of the text restored from it.

    Takes the result of ``fill_in_middle`` as it is sorted.  The restored text uses the
    rearranged pieces and the form alone: the marks in them tell the sections.
    A row that was repeated is returned as often.
    """
    facts = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output_sha256": pa.string()}
    sectioned = pa.schema({"doc_id": pa.string(), "text_digest": pa.string(), "section": pa.int32(), "position": pa.int64(), "piece": pa.binary(), **facts})
    restored = pa.schema({"doc_id": pa.string(), **facts, "restored_sha256": pa.string()})

    def writing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digest the new texts, and say of each piece where it stood.  A row of section -1 has the document's facts and number of copies."""
        out, head, digest, copies, section = [], None, None, 0, 0

        def closing() -> dict:
            return {**head, "section": -1, "position": copies, "piece": b"", "output_sha256": digest.hexdigest()}

        for new, copy, batch_ends, row, piece in streamed(batches, ["position"]):
            if new:
                out += [closing()] if head else []
                head, digest, copies, section = row, hashlib.sha256(), 0, 0
            copies += row["position"] == 0
            if not copy:
                digest.update(piece)
                if head["form"] != "plain" and bytes(piece[:3]) in SECTIONS:
                    section, piece = SECTIONS[bytes(piece[:3])], piece[3:]
                out.append({**{k: row[k] for k in KEY}, "section": section, "position": row["position"], "piece": bytes(piece)})
            if batch_ends:
                yield pa.RecordBatch.from_pylist(out, schema=sectioned)
                out = []
        if head:
            yield pa.RecordBatch.from_pylist([closing()], schema=sectioned)

    def restoring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digest the restored texts."""
        out, head, digest = [], None, None

        def closing() -> list[dict]:
            return [{**head, "restored_sha256": digest.hexdigest()}] * head["position"]

        for new, _, batch_ends, row, piece in streamed(batches, ["section", "position"]):
            if new:
                out += closing() if head else []
                head, digest = row, hashlib.sha256()
            digest.update(piece)
            if batch_ends:
                yield pa.RecordBatch.from_pylist(out, schema=restored)
                out = []
        if head:
            yield pa.RecordBatch.from_pylist(closing(), schema=restored)

    said = "n long, form string, prefix_chars long, middle_chars long, output_sha256 string"
    streams = pieces.withColumn("doc_id", F.col("doc_id").cast("string"))
    back = streams.mapInArrow(writing, f"doc_id string, text_digest string, section int, position long, piece binary, {said}")
    found = back.sortWithinPartitions(*KEY, "section", "position").mapInArrow(restoring, f"doc_id string, {said}, restored_sha256 string")
    return found.withColumn("doc_id", F.col("doc_id").cast(pieces.schema["doc_id"].dataType))
