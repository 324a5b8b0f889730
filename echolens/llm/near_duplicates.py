"""Grouping near-duplicate texts with ProbMinHash signatures.

A text is its runs of five words, weighted by how often they occur.  Two texts'
similarity is the probability Jaccard index, which for runs that occur once is
the plain Jaccard index.  Every run sends out a Poisson process of arrivals
whose rate is its weight; each register of the signature keeps the run that
arrives first, and a run is dropped as soon as its next arrival comes too late
for all registers.  Registers of two texts agree with the probability that is
their similarity.

Texts that agree in a band of registers are candidates.  Within such a bucket
each text is first compared with one leader: the text that has most company in
all its buckets, which is the one that most copies are close to, and then a
random one.  This merges large groups with few comparisons.  Where a bucket still
holds several groups, every text is then compared with all texts of the other
groups, however many there are.  Every link is verified on all runs of both texts.
Equal texts are merged beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echolens.llm.encoding import by_bytes
from echolens.llm.storage import stored

WORDS = 5
BANDS, ROWS = 30, 5  # misses one in 150,000 pairs of similarity 0.8
THRESHOLD = 0.8
RUNS_AT_ONCE = 500_000
TEXTS_AT_ONCE = 1024
COLUMNS_AT_ONCE = 4096
LEADER_ROUNDS = 2


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct runs of words in a row: the text's number, the run's hash and how often it occurs.

    A text with fewer words has one run of all of them; one without words has none.
    """
    lists = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    coded = lists.flatten().dictionary_encode()
    at, kinds = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    filled = pc.greater(pc.binary_length(kinds), 0).to_numpy(zero_copy_only=False)[at]
    doc = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))[filled]
    if not len(doc):
        return doc, np.zeros(0, np.uint64), doc
    word = pd.util.hash_array(kinds.to_numpy(zero_copy_only=False))[at[filled]]
    counts = np.bincount(doc, minlength=len(texts))
    first = np.cumsum(counts) - counts
    runs = np.maximum(counts - words + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(texts)), runs)
    start = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    found = np.zeros(len(owner), np.uint64)
    for i in range(words):
        inside = start + i < (first + counts)[owner]
        found = np.where(inside, mix(found * np.uint64(3) + word[np.minimum(start + i, len(word) - 1)]), found)
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])]))
    return owner[new], found[new], np.diff(np.append(new, len(owner)))


def signatures(doc: np.ndarray, run: np.ndarray, weight: np.ndarray, texts: int, registers: int = BANDS * ROWS) -> np.ndarray:
    """The run that arrives first at each register of each text; 0 in all registers of a text without runs."""
    first, winner = np.full(texts * registers, np.inf), np.zeros(texts * registers, np.uint64)
    time, latest, step = np.zeros(len(run)), np.full(texts, np.inf), 0
    while len(run):
        step += 1
        draw = mix(run + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / weight
        early = time < latest[doc]
        doc, run, weight, time = doc[early], run[early], weight[early], time[early]
        place = doc * registers + (mix(draw[early]) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = time == first[place]
        winner[place[won]] = run[won]
        live = np.unique(doc)
        latest[live] = first.reshape(texts, registers)[live].max(1)
    return winner.reshape(texts, registers)


def similarities(pair_a: np.ndarray, run_a: np.ndarray, pair_b: np.ndarray, run_b: np.ndarray, pairs: int) -> np.ndarray:
    """The probability Jaccard index of each pair of weighted sets.

    Each side lists the pair's number and the hash of every run, a run as often as it occurs.
    """
    pair = np.concatenate([pair_a, pair_b])
    _, first, at = np.unique(mix(np.concatenate([run_a, run_b]) + mix(pair.astype(np.uint64))), return_index=True, return_inverse=True)
    pair, x, y = pair[first], np.bincount(at[: len(pair_a)], minlength=len(first)), np.bincount(at[len(pair_a):], minlength=len(first))
    # Within a pair by x / y, so that x counts for the runs from here on and y for those before.
    order = np.argsort(pair + (x - y) / (x + y) / 4)
    pair, x, y = pair[order], x[order], y[order]
    before_x, before_y = (np.concatenate([[0], np.cumsum(w)]) for w in (x, y))
    both = np.flatnonzero((x > 0) & (y > 0))
    start, end = (np.searchsorted(pair, pair[both], side) for side in ("left", "right"))
    above, below = before_x[end] - before_x[both], before_y[both] - before_y[start]
    return np.bincount(pair[both], 1 / (above / x[both] + below / y[both]), minlength=pairs)


def signed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``node`` (a digest of the text) and the hash of each band; a text without a word has no node."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = 0
            for texts in by_bytes(pc.fill_null(b.column(2), "")):
                doc, run, weight = shingles(texts)
                bands = signatures(doc, run, weight.astype(float), len(texts)).reshape(len(texts), BANDS, ROWS)
                found = np.zeros((len(texts), BANDS), np.uint64)
                for r in range(ROWS):
                    found = mix(found * np.uint64(3) + bands[:, :, r])
                none = np.bincount(doc, minlength=len(texts)) == 0
                node = pa.array(b.column(1).slice(at, len(texts)).to_pylist(), pa.string(), mask=none)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS), pa.array(found.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays([b.column(0).slice(at, len(texts)), node, lists], names=["doc_id", "node", "bands"])
                at += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.substring(F.sha2("text", 256), 1, 32).alias("node"), "text").mapInArrow(sign, f"doc_id {kind}, node string, bands array<long>")


def all_runs(texts: DataFrame) -> DataFrame:
    """``node`` and the hashes of all ``runs`` of its ``text``, each as often as it occurs."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = 0
            for part in by_bytes(b.column(1)):
                doc, run, weight = shingles(part)
                ends = np.concatenate([[0], np.cumsum(np.bincount(doc, weight, len(part)))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.repeat(run, weight).view(np.int64)))
                yield pa.RecordBatch.from_arrays([b.column(0).slice(at, len(part)), lists], names=["node", "runs"])
                at += len(part)

    return texts.select("node", "text").mapInArrow(each, "node string, runs array<long>")


def verified(pairs: DataFrame, runs: DataFrame, threshold: float) -> DataFrame:
    """Links between the groups ``group_a`` and ``group_b`` of nodes ``a`` and ``b`` whose texts are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lengths = [pc.list_value_length(b.column(c)).to_numpy(zero_copy_only=False) for c in (2, 3)]
            slices = np.cumsum(lengths[0] + lengths[1], dtype=np.int64) // RUNS_AT_ONCE
            for rows in np.split(np.arange(len(b)), np.flatnonzero(np.diff(slices)) + 1):
                if not len(rows):
                    continue
                part, sides = b.slice(rows[0], len(rows)), []
                for c, length in zip((2, 3), lengths, strict=True):
                    sides += [np.repeat(np.arange(len(rows)), length[rows]), part.column(c).flatten().to_numpy().view(np.uint64)]
                alike = similarities(*sides, len(rows)) >= threshold - 1e-12  # sums of fractions may fall just short
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], names=["a", "b"]).filter(pa.array(alike))

    with_runs = pairs.join(runs.toDF("a", "runs_a"), "a").join(runs.toDF("b", "runs_b"), "b")
    return with_runs.select("group_a", "group_b", "runs_a", "runs_b").mapInArrow(compare, "a string, b string").distinct()


def roots(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is linked with over any number of ``a``-``b`` links, as ``root``.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest of them.  The links become stars after a few rounds, and no node
    ever gathers its neighbours in one place.
    """
    def hung(links: DataFrame, larger: bool) -> DataFrame:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        joined = both.join(least, "a")
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")) if larger else joined.select("b", "least").union(
            least.select(F.col("a").alias("b"), "least")).where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved if larger else moved.distinct()

    mark = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    links = stored(links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = mark(links)
    while before[0]:
        links = stored(hung(hung(links, larger=True), larger=False), "links")
        after = mark(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def leader_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Each node of a bucket with the bucket's leader of this ``turn``, unless both are known to belong together.

    ``members`` has ``band``, ``bucket``, ``node``, ``root`` and ``company``, how
    many texts the node meets in all its buckets.  In the first turn those with
    most company lead, so that a group's texts meet the same, central leader.
    The pairs ``a`` and ``b`` come with their roots, ``group_a`` and ``group_b``.
    """
    order = F.xxhash64("node", "band", F.lit(turn)) if turn else F.struct(-F.col("company"), "node")
    leaders = members.groupBy("band", "bucket").agg(F.min_by(F.struct("node", "root"), order).alias("first"), F.min("root").alias("low"), F.max("root").alias("high"))
    leaders = leaders.where(F.col("low") != F.col("high")).select("band", "bucket", F.col("first.node").alias("leader"), F.col("first.root").alias("leading"))
    found = members.join(leaders, ["band", "bucket"]).where(F.col("root") != F.col("leading"))
    first = F.col("node") < F.col("leader")
    either = lambda x, y: F.when(first, F.col(x)).otherwise(F.col(y))
    return found.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"), either("root", "leading").alias("group_a"), either("leading", "root").alias("group_b")).distinct()


def shared_weights(text: np.ndarray, run: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """For all pairs of texts, the weight in the row's text of the runs that the column's text has too."""
    kinds, at, times = np.unique(run, return_inverse=True, return_counts=True)
    common = times > 1
    inside, column = common[at], (np.cumsum(common) - 1)[at]
    text, column, weight = text[inside], column[inside], weight[inside]
    order = np.argsort(column, kind="stable")
    text, column, weight = text[order], column[order], weight[order]
    found = np.zeros((texts, texts), np.float32)
    for start in range(0, int(common.sum()), COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(column, (start, start + COLUMNS_AT_ONCE)))
        table = np.zeros((texts, min(COLUMNS_AT_ONCE, int(common.sum()) - start)), np.float32)
        table[text[part], column[part] - start] = weight[part]
        found += table @ (table > 0).astype(np.float32).T
    return found


def linked_groups(group: np.ndarray, across: np.ndarray, length: np.ndarray, runs: np.ndarray, threshold: float) -> np.ndarray:
    """Pairs of groups that hold similar texts, judged by all pairs of texts that differ in ``group`` and in ``across``.

    ``runs`` lists the texts' runs one text after the other, equal ones of a text in a row.
    Let two texts have the shares u and v of their runs in common with the other.  Their
    similarity is at most 1 / (1/u + 1/v - 1), so only pairs that reach this are verified.
    """
    text, first = np.repeat(np.arange(len(length)), length), np.cumsum(length) - length
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (runs[1:] != runs[:-1])]))
    shared = shared_weights(text[new], runs[new], np.diff(np.append(new, len(runs))), len(length))
    with np.errstate(divide="ignore"):
        inverse = length[:, None] / shared
    inverse += inverse.T
    a, b = np.nonzero(np.triu((inverse <= 1 + 1 / threshold + 1e-5) & (group[:, None] != group) & (across[:, None] != across), 1))
    order = np.argsort(inverse[a, b])
    a, b, found = a[order], b[order], []
    while len(a):  # the closest first, and none of groups that are linked already
        some = max(1, int(np.searchsorted(np.cumsum(length[a] + length[b]), RUNS_AT_ONCE)))
        sides = []
        for side in (a[:some], b[:some]):
            pair = np.repeat(np.arange(len(side)), length[side])
            sides += [pair, runs[first[side][pair] + np.arange(len(pair)) - (np.cumsum(length[side]) - length[side])[pair]]]
        alike = similarities(*sides, len(a[:some])) >= threshold - 1e-12
        pairs = np.sort(np.stack([group[a], group[b]], 1), 1)
        links = np.unique(pairs[:some][alike], axis=0)
        found.append(links)
        names = pairs[:, 0] * (group.max() + 1) + pairs[:, 1]
        rest = ~np.isin(names, links[:, 0] * (group.max() + 1) + links[:, 1])
        rest[:some] = False
        a, b = a[rest], b[rest]
    return np.concatenate(found) if found else np.zeros((0, 2), np.int64)


def links_left(members: DataFrame, runs: DataFrame, threshold: float) -> DataFrame:
    """Links ``a`` and ``b`` between all groups with similar texts in a common bucket.

    A large bucket's texts are dealt into slices, and any two slices meet on their own, so
    that memory is bounded and the work is shared.  Texts of the bucket's largest group
    are linked already and only meet the others.
    """
    lengths = runs.select("node", F.size("runs").alias("length"))
    groups = members.join(lengths, "node").groupBy("band", "bucket", "root").agg(F.count("*").alias("texts"), F.sum("length").alias("length"))
    sums = groups.groupBy("band", "bucket").agg(F.max(F.struct("texts", "length", "root")).alias("main"), F.sum("texts").alias("texts"), F.sum("length").alias("length"), F.count("*").alias("groups"))
    slices = lambda texts, length: F.ceil(F.greatest(2 * texts / TEXTS_AT_ONCE, 2 * length / RUNS_AT_ONCE)).cast("int")
    small = (F.col("texts") <= TEXTS_AT_ONCE) & (F.col("length") <= RUNS_AT_ONCE)
    mixed = sums.where("groups > 1").select(
        "band", "bucket", F.col("main.root").alias("main"), F.when(small, 0).otherwise(slices(F.col("main.texts"), F.col("main.length"))).alias("of_main"),
        F.when(small, 1).otherwise(slices(F.col("texts") - F.col("main.texts"), F.col("length") - F.col("main.length"))).alias("of_others"))

    in_main = (F.col("root") == F.col("main")) & (F.col("of_main") > 0)
    deal = lambda n: F.pmod(F.xxhash64("node"), F.greatest(F.col(n), F.lit(1))).cast("int")
    dealt = members.join(mixed, ["band", "bucket"]).select(
        "band", "bucket", "node", "root", F.when(in_main, F.col("of_others") + deal("of_main")).otherwise(deal("of_others")).alias("slice"),
        F.explode(F.sequence(F.lit(0), F.when(in_main, F.col("of_others")).otherwise(F.col("of_others") + F.col("of_main")) - 1)).alias("met"))
    meeting = dealt.select("band", "bucket", F.least("slice", "met").alias("low"), F.greatest("slice", "met").alias("high"), "node", "root", "slice")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        roots, lists = table["root"].combine_chunks().dictionary_encode(), table["runs"].combine_chunks()
        group = roots.indices.to_numpy().astype(np.int64)
        # Texts of one slice meet where it is alone.
        across = np.arange(len(table)) if key[2] == key[3] else table["slice"].to_numpy()
        found = linked_groups(group, across, pc.list_value_length(lists).to_numpy().astype(np.int64), lists.flatten().to_numpy().view(np.uint64), threshold)
        return pa.table({name: roots.dictionary.take(pa.array(found[:, i])) for i, name in enumerate("ab")})

    return meeting.join(runs, "node").groupBy("band", "bucket", "low", "high").applyInArrow(compare, "a string, b string").distinct()


def text_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``node`` and the ``root`` that near duplicates share; both are null for a text without a word."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    every = stored(signed(rows), "signatures")
    nodes = every.where(F.col("node").isNotNull()).groupBy("node").agg(F.first("bands").alias("bands"), F.min("doc_id").alias("doc_id"))
    band = nodes.select("node", "doc_id", F.posexplode("bands").alias("band", "bucket"))
    # Only buckets with company matter from here on.
    shared = band.groupBy("band", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    placed = band.join(shared, ["band", "bucket"]).groupBy("node", "doc_id").agg(F.sum("n").alias("company"), F.collect_list(F.struct("band", "bucket")).alias("places"))
    placed = stored(placed, "places")
    members = placed.select("node", "company", F.inline("places"))
    wanted = placed.select("node", F.col("doc_id").alias("wanted"))
    texts = rows.join(wanted, F.col("doc_id") == F.col("wanted")).where(F.substring(F.sha2("text", 256), 1, 32) == F.col("node")).select("node", "text").dropDuplicates(["node"])
    runs = stored(all_runs(texts), "runs")

    links, grouped = None, members.withColumn("root", F.col("node"))
    for turn in range(LEADER_ROUNDS + 1):
        found = verified(stored(leader_pairs(grouped, turn), "pairs"), runs, threshold) if turn < LEADER_ROUNDS else links_left(grouped, runs, threshold)
        joined = roots(stored(found, "verified"))
        if links is not None:  # groups found before hang on the root that their own root has now
            moved = joined.toDF("root", "above")
            joined = stored(links.join(moved, "root", "left").select("node", F.coalesce("above", "root").alias("root")).union(joined), "links")
        links = joined
        grouped = members.join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))

    return every.select("doc_id", "node").join(links, "node", "left").select("doc_id", "node", F.coalesce("root", "node").alias("root"))


def duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Each document's class of near duplicates: ``doc_id``, ``class_id`` and ``class_size``.

    ``class_id`` is the smallest id in the class.  A text that is null or has
    no word is a class of its own.  Texts shorter than five words match only
    texts with the same words.
    """
    placed = text_groups(docs, doc_id, text, threshold).select("doc_id", "root")
    classes = placed.where(F.col("root").isNotNull()).groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    alone: Column = F.col("root").isNull()
    return placed.join(classes, "root", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.when(alone, F.lit(1)).otherwise(F.col("class_size")).cast("long").alias("class_size"))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest id of each class, with its columns as they were; documents without an id stay.

    Unlike texts under the same id are different documents; only a row that
    repeats both id and text counts as the same.
    """
    placed = text_groups(docs, doc_id, text).where(F.col("doc_id").isNotNull() & F.col("root").isNotNull())
    document = F.struct("doc_id", "node")
    first = placed.groupBy("root").agg(F.min(document).alias("first"))
    dropped = placed.join(first, "root").where(document != F.col("first")).select(F.col("doc_id").alias("_dropped"), F.col("node").alias("_node"))
    rows = docs.where(F.col(doc_id).isNotNull()).withColumn("_digest", F.substring(F.sha2(text, 256), 1, 32))
    kept = rows.join(dropped, (F.col(doc_id) == F.col("_dropped")) & (F.col("_digest") == F.col("_node")), "left_anti").dropDuplicates([doc_id, "_digest"])
    return kept.drop("_digest").unionByName(docs.where(F.col(doc_id).isNull()))
