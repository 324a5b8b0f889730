"""Token ids of whole texts, and texts of token ids, exactly as ``tokenizers`` gives them.

Short texts are encoded through a memo of their words: no token crosses white
space, so a text's ids are those of its words in order.  Long texts are cut at
fixed places without looking for word ends.  The pieces are encoded in
parallel on the cluster and put together as a tree: at each join a growing
window of text is encoded again until it shares a token with the pieces on
both sides.  A sequence of tokens is a text's encoding exactly if every two
neighbours are that of their own text, so the shared tokens make the joined
sequence exact however long the text runs without a break.

Ids are kept as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

PIECE_CHARS = 16_384
FIRST_WINDOW = 48
EDGE_CHARS = 96
BREAKS = " \n\t"
BREAK = re.compile(f"[{BREAKS}]")
MEMO_WORDS = 250_000
SLICE_BYTES = 6_000_000
WORDS_A_CALL, CALLS_AT_ONCE = 256, 200


class TextEncoder:
    """Encodes and decodes columns of texts with one tokenizer file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        size = max(self.tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        self.tokens = pa.array([self.tokenizer.id_to_token(i) or "" for i in range(size)])
        self.longest_special = max((len(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()), default=0)
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ends = np.zeros(1, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words without white space in a row, and how many each word has; many words share one call."""
        groups = [words[i: i + WORDS_A_CALL] for i in range(0, len(words), WORDS_A_CALL)]
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for i in range(0, len(groups), CALLS_AT_ONCE):  # a call's results take a hundred times the room of its words
            some = groups[i: i + CALLS_AT_ONCE]
            for group, e in zip(some, self.tokenizer.encode_batch([" ".join(g) for g in some], add_special_tokens=False), strict=True):
                begins = np.cumsum([0, *(len(w) + 1 for w in group)])
                at = np.fromiter((a for a, _ in e.offsets), np.int64, len(e.ids))
                ids.append(np.array(e.ids, np.uint32))
                counts.append(np.bincount(np.searchsorted(begins, at, "right") - 1, minlength=len(group)))
        return np.concatenate(ids), np.concatenate(counts)

    def _word_ids(self, words: list[str], often: np.ndarray) -> pa.ListArray:
        """Ids of each of these distinct words; those that occur often are remembered."""
        if len(self.places) > MEMO_WORDS:
            self._forget()
        known = self.places.get
        place = np.fromiter((known(w, -1) for w in words), np.int64, len(words))
        new = np.flatnonzero(place < 0)
        ids, counts = self._encode_words([words[i] for i in new])
        place[new] = len(self.places) + np.arange(len(new))
        pool, ends = np.concatenate([self.pool, ids]), np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
        found = ragged(pool, ends, place)
        keep = new[often[new]]
        self.pool, added = ragged(pool, ends, np.concatenate([np.arange(len(self.places)), place[keep]]))
        self.ends = added
        self.places.update(zip([words[i] for i in keep], range(len(self.places), len(added) - 1), strict=True))
        return pa.ListArray.from_arrays(pa.array(found[1], pa.int32()), pa.array(found[0]))

    def encode_column(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as a binary value."""
        words = pc.utf8_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        each = coded.indices.to_numpy(zero_copy_only=False)
        ids = self._word_ids(coded.dictionary.to_pylist(), np.bincount(each, minlength=len(coded.dictionary)) > 1).take(coded.indices)
        ends = ids.offsets.to_numpy()[words.offsets.to_numpy() - words.offsets[0].as_py()] if len(each) else np.zeros(len(texts) + 1, np.int64)
        return binary_array(ids.flatten().to_numpy(zero_copy_only=False), ends)

    def encode(self, texts: pa.Array) -> pa.Array:
        """A binary array with each text's ids."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        # These four separators count as white space when words are split here, but not in the tokenizer.
        odd = pc.match_substring_regex(texts, "[\x1c-\x1f]")
        if pc.any(odd).as_py():
            return pa.array([self.pieces(t, 0)[0].tobytes() if o else self.encode(pa.array([t]))[0].as_py() for t, o in zip(texts.to_pylist(), odd.to_pylist(), strict=True)], pa.binary())
        return pa.concat_arrays([pa.array([], pa.binary()), *map(self.encode_column, by_bytes(texts))])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Each text that the ids stand for: the tokens, parted by one space."""
        ids = pc.fill_null(ids.cast(pa.binary()), b"")
        each = [np.frombuffer(x, np.uint32) for x in ids.to_pylist()]
        ends = np.concatenate([[0], np.cumsum([len(x) for x in each], dtype=np.int64)])
        flat = self.tokens.take(pa.array(np.concatenate([np.zeros(0, np.uint32), *each])))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat), " ")

    def pieces(self, text: str, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of ``text`` with the characters at which each begins and ends, counted from ``at``."""
        e = self.tokenizer.encode(text, add_special_tokens=False)
        spans = np.array(e.offsets, np.int64).reshape(-1, 2) + at
        return np.array(e.ids, np.uint32), spans[:, 0], spans[:, 1]

    def join(self, left: tuple, right: tuple, text: str, cut: int, begin: int = 0) -> tuple:
        """The exact encoding of two neighbouring pieces of ``text``, which starts at character ``begin``, cut at ``cut``."""
        first, last, width = begin, begin + len(text), FIRST_WINDOW
        while True:
            low, high = self._left_edge(left, cut - width, first), self._right_edge(right, cut + width, last)
            window = self.pieces(text[low - begin: high - begin], low)
            a = (0, 0) if low == first else self._shared(left, window, low, cut - self.longest_special)
            b = (len(right[0]), len(window[0])) if high == last else self._shared(right, window, cut + self.longest_special, high)
            if a and b and a[1] <= b[1]:
                return tuple(np.concatenate([x[: a[0]], w[a[1]: b[1]], y[b[0]:]]) for x, w, y in zip(left, window, right, strict=True))
            width *= 2

    @staticmethod
    def _left_edge(piece: tuple, near: int, first: int) -> int:
        """The last border between two tokens up to character ``near``, or else ``first``."""
        _, starts, ends = piece
        i = int(np.searchsorted(starts, near, "right")) - 1
        while i > 0 and ends[i - 1] > starts[i]:
            i -= 1
        return int(starts[i]) if i > 0 else first

    @staticmethod
    def _right_edge(piece: tuple, near: int, last: int) -> int:
        """The first border between two tokens from character ``near`` on, or else ``last``."""
        _, starts, ends = piece
        i = int(np.searchsorted(ends, near, "left"))
        while i < len(ends) - 1 and starts[i + 1] < ends[i]:
            i += 1
        return int(ends[i]) if i < len(ends) - 1 else last

    @staticmethod
    def _shared(piece: tuple, window: tuple, low: int, high: int) -> tuple[int, int] | None:
        """Places just behind a token that piece and window share between two characters.

        Tokens at the window's own ends and parts of one character don't count.
        """
        ids, starts, ends = piece
        i = int(np.searchsorted(starts, low))
        there = {}
        while i < len(ids) and ends[i] <= high:
            whole = (i == 0 or ends[i - 1] <= starts[i]) and (i + 1 == len(ids) or starts[i + 1] >= ends[i])
            if whole:
                there[int(ids[i]), int(starts[i]), int(ends[i])] = i
            i += 1
        for k in range(1, len(window[0]) - 1):
            i = there.get((int(window[0][k]), int(window[1][k]), int(window[2][k])))
            if i is not None:
                return i + 1, k + 1
        return None

    def join_all(self, pieces: list[tuple], texts: list[str]) -> np.ndarray:
        """Ids of a text cut into ``texts``: neighbouring pieces are joined two by two until one is left."""
        begins = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).tolist()
        level = [((ids, starts + b, ends + b), t, b) for (ids, starts, ends), t, b in zip(pieces, texts, begins, strict=False)]
        while len(level) > 1:
            above = []
            for (a, s, at), (b, t, cut) in zip(level[::2], level[1::2], strict=False):
                above.append((self.join(a, b, s + t, cut, at), s + t, at))
            level = above + level[len(level) - len(level) % 2:]
        return level[0][0][0]

    def encode_pieces(self, texts: list[str]) -> list[dict]:
        """Encode pieces of long texts by themselves.

        A piece with white space has exact ids between two of its breaks; its
        ``head`` and ``tail`` are left as text for its neighbours to join.  A
        piece without has all its ids with the characters where they begin and end.
        """
        out, inner = [], []
        for text in texts:
            found = BREAK.search(text, EDGE_CHARS)
            first = found.start() if found else len(text)
            last = max(text.rfind(c, first, max(first, len(text) - EDGE_CHARS)) for c in BREAKS)
            if last < 0:
                ids, starts, ends = self.pieces(text, 0)
                out.append({"head": text, "ids": ids.tobytes(), "tail": None, "starts": starts.tobytes(), "ends": ends.tobytes()})
            else:
                out.append({"head": text[:first], "ids": None, "tail": text[last:], "starts": None, "ends": None})
                inner.append(text[first:last])
        whole = iter(self.encode(pa.array(inner, pa.string())).to_pylist())
        return [x if x["ids"] is not None else x | {"ids": next(whole)} for x in out]

    def join_pieces(self, pieces: list[dict]) -> bytes:
        """Ids of a whole text from its encoded pieces in order."""
        out, texts, open_pieces = [], [], []

        def close() -> None:
            if texts:
                out.append(self.join_all(open_pieces, texts).tobytes())
                texts.clear()
                open_pieces.clear()

        for x in pieces:
            texts.append(x["head"])
            if x["tail"] is None:
                open_pieces.append((np.frombuffer(x["ids"], np.uint32), np.frombuffer(x["starts"], np.int64), np.frombuffer(x["ends"], np.int64)))
                continue
            open_pieces.append(self.pieces(x["head"], 0))
            close()
            out.append(x["ids"])
            texts.append(x["tail"])
            open_pieces.append(self.pieces(x["tail"], 0))
        close()
        return b"".join(out)


def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All batches; behind each one, Arrow gives back the memory that it would keep for as long as the worker lives."""
    for b in batches:
        yield b
        pa.default_memory_pool().release_unused()


def by_bytes(texts: pa.Array) -> Iterator[pa.Array]:
    """The array in slices of bounded size; one text is never cut."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) if len(texts) else np.zeros(0)
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        yield texts.slice(at, to - at)
        at = to


def ragged(pool: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of these rows of a ragged array, and where each row's values end."""
    start, length = ends[rows], ends[rows + 1] - ends[rows]
    to = np.concatenate([[0], np.cumsum(length)])
    return pool[np.repeat(start - to[:-1], length) + np.arange(to[-1])], to


def binary_array(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value for each range of ids."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each Python worker, so that its memo of words serves many tasks."""
    return TextEncoder(path)


def text_pieces(text: str, size: int) -> list[str]:
    """``text`` cut at every ``size`` characters, but never before a mark that composes with the character in front."""
    cuts = [0]
    while len(text) - cuts[-1] > size:
        at = cuts[-1] + size
        while at < len(text) and (unicodedata.combining(text[at]) or "\u1160" <= text[at] <= "\u11ff"):
            at += 1
        cuts.append(at)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True) if a < b or a == 0]


def encode_texts(docs: DataFrame, tokenizer_path: str, text: str = "text", piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Replace column ``text`` by binary ``token_ids``; the other columns stay.

    A null text counts as empty and has no ids.  Equal rows stay as many as they were.
    ``tokenizer_path`` must be readable on every executor.
    """
    others = [c for c in docs.columns if c != text]
    row = F.struct(F.struct(*others).alias("others") if others else F.lit(0).alias("others"), F.coalesce(text, F.lit("")).alias("content"))
    rows = docs.select(row.alias("row")).select("row.*")
    kept = StructField("others", rows.schema["others"].dataType)
    long = F.length("content") > piece_chars
    with_ids = StructType([kept, StructField("token_ids", BinaryType())])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in tidied(batches):
            yield pa.RecordBatch.from_arrays([b.column(0), text_encoder(tokenizer_path).encode(b.column(1))], names=with_ids.names)

    short = rows.where(~long).mapInArrow(whole, with_ids)

    # The pieces of a row meet again by the digest of all its columns; rows that are equal in all of them share one.
    key = F.sha2(F.concat_ws("\n", F.to_json(F.struct("others")), F.sha2("content", 256)), 256)
    cut = "others {0}, key string, number long, piece string".format(kept.dataType.simpleString())
    encoded = StructType([kept, *(StructField(n, k()) for n, k in (
        ("key", StringType), ("number", LongType), ("head", StringType), ("ids", BinaryType), ("tail", StringType), ("starts", BinaryType), ("ends", BinaryType)))])

    def cutting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in tidied(batches):
            for i in range(len(b)):
                pieces = text_pieces(b.column(2)[i].as_py(), piece_chars)
                n = len(pieces)
                first = pa.concat_arrays([b.column(0).slice(i, 1), pa.nulls(n - 1, b.column(0).type)])
                yield pa.RecordBatch.from_arrays([first, pa.array([b.column(1)[i].as_py()] * n), pa.array(range(n), pa.int64()), pa.array(pieces)], names=["others", "key", "number", "piece"])

    def encoding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in tidied(batches):
            for at in range(0, len(b), 200):
                part = b.slice(at, 200)
                found = text_encoder(tokenizer_path).encode_pieces(part.column(3).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *(pa.array([x[f.name] for x in found], pa.string() if f.dataType == StringType() else pa.binary()) for f in encoded[3:])], names=encoded.names)

    def joining(table: pa.Table) -> pa.Table:
        rows = {r["number"]: r for r in table.drop_columns(["others", "key"]).to_pylist()}
        ids = text_encoder(tokenizer_path).join_pieces([rows[i] for i in range(len(rows))])
        others = table["others"].filter(pc.equal(table["number"], 0))
        return pa.table([others, pa.array([ids] * len(others), pa.binary())], names=with_ids.names)

    parts = rows.where(long).select("others", key.alias("key"), "content").mapInArrow(cutting, cut).repartition("key", "number").mapInArrow(encoding, encoded)
    whole_long = parts.groupBy("key").applyInArrow(joining, with_ids)
    both = short.unionByName(whole_long)
    return both.select(*[F.col("others")[c].alias(c) for c in others], "token_ids")


def decode_texts(encoded: DataFrame, tokenizer_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add column ``into``: the text that binary column ``ids`` stands for.  Null ids give an empty text."""
    out = StructType([*encoded.schema, StructField(into, StringType())])
    where = encoded.columns.index(ids)

    def decoding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in tidied(batches):
            for at in range(0, len(b), 1000):
                part = b.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([*part.columns, text_encoder(tokenizer_path).decode(part.column(where))], names=out.names)

    return encoded.mapInArrow(decoding, out)
