"""Quality rules for documents, judged host by host.

Each document is measured and held against a few rules.  Failures are summed
for each host.  A host's failure rate is pulled towards the rate of all hosts by
a beta prior whose two parameters are fitted to the hosts themselves, so a host
with few documents is not condemned for one of them.  The verdicts are joined
back: on a condemned host every document goes, elsewhere only those that
fail a rule themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from echolens.llm.encoding import by_bytes
from echolens.llm.storage import stored

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_loud_words")
SYMBOLS = "[#*$%&|<>]"
MAX_HOST_RATE = 0.6


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of each text.  Words are parted by ASCII white space; a null text has none.

    ``n_repeat_words``: words in a 3-word window that the text holds twice or
    more.  ``n_dup_lines``: lines with a word that equal an earlier line.
    ``n_loud_words``: words with two capital letters and no small one.
    """
    n, texts = len(texts), pc.fill_null(texts, "")
    doc, word = flat_parts(pc.ascii_split_whitespace(texts))
    coded = word.dictionary_encode()
    each, kinds = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary
    chars, loud = pc.utf8_length(kinds).to_numpy(zero_copy_only=False), pc.match_substring_regex(kinds, r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$").to_numpy(zero_copy_only=False)
    total = lambda values: np.bincount(doc, values, n).astype(np.int64)

    repeated = np.zeros(len(each), bool)
    if len(each) > 2:
        at = np.flatnonzero(doc[2:] == doc[:-2])
        window = each[at]
        for step in (each[at + 1], each[at + 2], doc[at]):  # numbers stay below rows squared, so no two windows share one
            _, window = np.unique(window * (int(step.max(initial=0)) + 1) + step, return_inverse=True)
        twice = at[np.bincount(window)[window] > 1] if len(at) else at
        for i in range(3):
            repeated[twice + i] = True

    line_doc, line = flat_parts(pc.split_pattern(texts, "\n"), r"[^\x20\x09-\x0D]")
    codes = line.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.unique(codes * n + line_doc) % n if len(codes) else codes
    return {
        "n_words": np.bincount(doc, minlength=n), "word_chars": total(chars[each]),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS).to_numpy(zero_copy_only=False).astype(np.int64),
        "n_dup_lines": np.bincount(line_doc, minlength=n) - np.bincount(first, minlength=n),
        "n_repeat_words": total(repeated), "n_loud_words": total(loud[each])}


def flat_parts(lists: pa.ListArray, pattern: str = ".") -> tuple[np.ndarray, pa.Array]:
    """The parts of all texts in a row that hold ``pattern``, each with its text's number."""
    parts = lists.flatten()
    doc = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    keep = pc.greater(pc.binary_length(parts), 0) if pattern == "." else pc.match_substring_regex(parts, pattern)
    return doc[keep.to_numpy(zero_copy_only=False)], parts.filter(keep)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as a struct ``row``, with a column for each measure of its text."""
    out = StructType([StructField("row", docs.schema), *(StructField(m, LongType()) for m in MEASURES)])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = 0
            for texts in by_bytes(pc.fill_null(b.column(1), "")):
                found = measure(texts)
                yield pa.RecordBatch.from_arrays([b.column(0).slice(at, len(texts)), *(pa.array(found[m], pa.int64()) for m in MEASURES)], names=out.names)
                at += len(texts)

    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(whole.alias("row"), F.col(text).alias("text")).mapInArrow(each, out)


def failed_rules() -> dict:
    """Each rule's name with the condition under which a measured document fails it."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "short": F.col("n_words") < 50,
        "repetitive": 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
        "symbols": F.col("n_symbols") > 0.2 * words,
        "loud": F.col("n_loud_words") > 0.5 * words,
        "long_words": ~(F.col("word_chars") / words).between(2, 20),
    }


def host_verdicts(failures: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row for each ``host``: documents, failures, the shrunken rate and whether the host is condemned.

    ``failures`` has ``host`` and boolean ``failed``.  The prior is fitted by
    the moments of the hosts' own rates; if they differ no more than chance
    makes them, it is as heavy as all documents together.
    """
    hosts = stored(failures.groupBy("host").agg(F.count("*").alias("docs"), F.sum(F.col("failed").cast("long")).alias("failures")), "host-failures")
    rate = F.col("failures") / F.col("docs")
    n, docs, failed, squares, many = hosts.agg(
        F.count("*"), F.sum("docs"), F.sum("failures"), F.sum(F.col("docs") * rate * rate), F.sum(F.col("docs") * F.col("docs"))).first()
    if not n:
        return hosts.withColumns({"rate": F.lit(0.0), "condemned": F.lit(False)})
    mean = failed / docs
    chance = mean * (1 - mean)
    # Variance among hosts, weighted by documents, less what sampling alone gives.
    spread = (squares - docs * mean**2 - (n - 1) * chance) / max(docs - many / docs, 1e-9)
    weight = min(max(chance / spread - 1, 1.0), float(docs)) if spread > 0 else float(docs)
    shrunken = (F.col("failures") + mean * weight) / (F.col("docs") + weight)
    return hosts.withColumns({"rate": shrunken, "condemned": shrunken > max_rate})


def judge_documents(docs: DataFrame, host: str = "source", text: str = "text", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Each document as a struct ``row``, with its measures, ``base_failed`` and ``kept``.

    A null text has no words and fails.  Documents without a host form a host
    of their own.  Rows are neither lost nor merged.
    """
    rules = failed_rules()
    failed = F.lit(False)
    for rule in rules.values():
        failed = failed | rule
    name = F.coalesce(F.col("row")[host].cast("string"), F.lit(""))
    base = measured(docs.select(host, text), text).select(name.alias("host"), failed.alias("failed"))
    verdicts = host_verdicts(base, max_rate).select(F.col("host").alias("judged"), "condemned")
    rows = measured(docs, text).withColumns({"base_failed": rules["short"] | rules["repetitive"], "failed": failed})
    # A small table of hosts is broadcast; a larger one is joined by key, where Spark splits hot hosts.
    joined = rows.join(verdicts, name == F.col("judged"), "left")
    return joined.select("row", *MEASURES, "base_failed", (~F.col("failed") & ~F.coalesce("condemned", F.lit(False))).alias("kept"))


def keep_good_documents(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """The documents that their own rules and their host's verdict let pass, with their columns as they were."""
    return judge_documents(docs, host, text).where("kept").select("row.*")
