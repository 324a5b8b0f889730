"""Finding credentials in text, with a random forest against false alarms.

A wide pattern picks candidates: long tokens with digits, values assigned to
password-like names, passwords in addresses, and private key blocks.  Each candidate is described by its
length, the changes between kinds of characters in it, how much of it
dictionary words cover, whether it is part of a path, and the words next to it.
A random forest trained on labelled findings decides which are real.  The
trained trees are written out as one SQL expression, so scanning is a plain
projection: no shuffle, no join and nothing but SQL functions.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TREES, DEPTH = 20, 8
MASK = "[secret]"

NAMES = "password|passwd|passphrase|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credentials?|auth[a-z]*|bearer"
# Cheap looks at the characters in front come first, as they are taken at every place of every text.
CANDIDATE = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:\s*+[A-Z][A-Za-z0-9-]*+:[^\n]*+){0,8}[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]*PRIVATE KEY-----)?"
    r"|(?<=:)(?<=://[^\s:/@]{0,60}:)[^\s:/@\"'<>]++(?=@)"
    r"|(?<=[\s=:\"'])(?<=[=:][\"']|[=:]|[=:]\s|[=:]\s[\"'])"
    rf"(?<=(?i:{NAMES.replace('?', '{0,1}').replace('*', '{0,10}')})[\"']{{0,1}}\s{{0,2}}[=:]\s{{0,1}}[\"']{{0,1}})[^\s\"',;<>|]{{6,}}(?:,(?!\w*[=:])[^\s\"',;<>|]+){{0,20}}"
    r"|(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+={0,2}")
KNOWN = "^(AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk[-_]|AIza|eyJ|-----BEGIN)"
# Words that people put into names, paths and placeholders.
DICTIONARY = """access account action active address admin agent apache archive article asset auth author backup base batch block book branch browser build button
cache call change chapter check class client cloud cluster code color column command comment commit common company config connect content copy core count create custom
data date debug default demo deploy design detail device dist document domain download driver dummy editor email engine enter entry error event example export
field file filter final first folder font form format frame function general global graph green group guide handler header hello helper home host http icon image import index
info input install item join label language layout letter level library light line link list local login main manager manual market master media member memory menu message method
model module monitor name network number object office option order output package page panel parent pass password path phone photo place please plugin process product profile
project public python random readme release remote report request""".split() + """sample script search secret section server service session setting source standard start static string
system table test text thumb time title token total type update user value version video welcome with world your""".split()

FEATURES = {
    "length": lambda c, before, after: F.length(c),
    "changes": lambda c, before, after: F.regexp_count(c, F.lit("(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])")) / F.length(c),
    "digits": lambda c, before, after: F.regexp_count(c, F.lit("[0-9]")) / F.length(c),
    "capitals": lambda c, before, after: F.regexp_count(c, F.lit("[A-Z]")) / F.length(c),
    "vowels": lambda c, before, after: F.regexp_count(c, F.lit("[aeiou]")) / F.length(c),
    "words": lambda c, before, after: 1 - F.length(F.regexp_replace(F.lower(c), "|".join(DICTIONARY), "")) / F.length(c),
    "breaks": lambda c, before, after: F.regexp_count(c, F.lit("[_/+-]")) / F.length(c),
    "hexadecimal": lambda c, before, after: c.rlike("^[0-9a-fA-F]+$").cast("int"),
    "known_form": lambda c, before, after: c.rlike(KNOWN).cast("int"),
    "path": lambda c, before, after: (before.rlike(r"[/\\.@?&#]$") | after.rlike(r"^[/\\.@]\w")).cast("int"),
    "address_login": lambda c, before, after: (before.rlike(r"://[^\s:/@]*:$") & after.startswith("@")).cast("int"),
    "named_secret": lambda c, before, after: before.rlike(rf"(?i)({NAMES})\W{{0,5}}$").cast("int"),
    "named_else": lambda c, before, after: before.rlike(r"(?i)\b(commit|revision|sha-?\d*|md5|checksum|hash|digest|integrity|uuid|guid|build|version|order|invoice|card|phone|isbn|doi|id|ref|base64)\W{0,5}$").cast("int"),
}


def labelled_findings(spark: SparkSession, copies: int = 120) -> DataFrame:
    """Made-up findings with ``before``, ``candidate``, ``after`` and ``label`` (1 for a credential).

    The values are drawn from digests of row numbers.  None is a real credential.
    """
    digest, more = F.sha2(F.concat_ws("-", "form", "id"), 256), F.sha2(F.concat_ws("+", "form", "id"), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(F.concat(digest, more))), "[+/=]", "x")
    capitals = F.upper(F.translate(digest, "0123456789abcdef", "QWERTYUIOP23456789ABCDEF"[:16]))
    word = F.element_at(F.array(*map(F.lit, DICTIONARY)), (F.pmod(F.hash("id", "form"), F.lit(len(DICTIONARY))) + 1).cast("int"))
    other = F.element_at(F.array(*map(F.lit, DICTIONARY)), (F.pmod(F.hash("form", "id"), F.lit(len(DICTIONARY))) + 1).cast("int"))
    number = F.conv(F.substring(digest, 1, 13), 16, 10)
    cut = lambda c, n, spread=1: F.substring(c, F.lit(1), (F.pmod(F.hash("id"), F.lit(spread)) + n).cast("int"))
    join = lambda *parts: F.concat(*(F.lit(p) if isinstance(p, str) else p for p in parts))
    some = F.substring(F.regexp_replace(mixed, "[0-9]", ""), 1, 6)
    spoken = F.translate(F.substring(digest, 3, 6), "0123456789abcdef", "aeioulnrstmhdgpk")  # like a word, but in no dictionary
    forms = [  # before, candidate, label, and what comes after if it isn't a space
        ("postgres://app:", join(some, "!", cut(mixed, 1, 3)), 1, "@db.example"), ("https://bot:", cut(mixed, 8, 12), 1, "@git.exam"), ("redis://:", cut(digest, 16, 17), 1, "@10.0.0.5"), ("mongodb://reader:", join(word, cut(number, 4), "%", some), 1, "@host.exa"),
        ("postgres://user:", word, 0, "@localhost"), ("https://name:", join("your-", word), 0, "@example.o"), ("amqp://guest:", F.lit("guest"), 0, "@localhost"), ("mysql://user:", F.lit("password"), 0, "@localhost"), ("ftp://user:", F.lit("xxxxxx"), 0, "@host.exa"),
        ("postgres://app:", join(spoken, "!", F.lower(some)), 1, "@db.example"), ("https://deploy:", join(spoken, cut(number, 1, 3)), 1, "@git.exam"), ("mysql://root:", join(spoken, "-", spoken), 1, "@db.exampl"), ("redis://:", join(cut(digest, 4, 4), word), 1, "@10.0.0.5"), ("amqp://app:", join(spoken, "!x"), 1, "@mq.exampl"),
        ("password = ", join(spoken, cut(number, 1, 2), "!x"), 1), ("my password: ", join(spoken, "-", F.lower(some), "-", cut(number, 1)), 1), ("pwd: ", join(spoken, cut(number, 2)), 1),
        ("password=", join(some, cut(number, 2), ",", cut(mixed, 2, 4), "!"), 1), ("passphrase: ", join(some, "-", cut(mixed, 6), "-", cut(digest, 6)), 1), ("secret: '", join("$", cut(mixed, 12, 12), "#"), 1),
        ("password=", join("${", F.upper(word), "_PASSWORD}"), 0), ("token=", join("process.env.", F.upper(word), "_TOKEN"), 0), ("password: ", join("get_", word, "(", other, ")"), 0), ("secret = ", join(word, ".", other, ".read()"), 0),
        ("\n", join("-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,", cut(capitals, 16), "\n\n", mixed), 1),
        ("password=", cut(digest, 12, 20), 1), ("passwd: ", cut(mixed, 10, 14), 1), ('token = "', cut(digest, 32, 9), 1), ("secret=", cut(mixed, 20, 30), 1),
        ("api_key: ", cut(digest, 32), 1), ('"access_key": "', cut(mixed, 40), 1), ("Authorization: Bearer ", cut(mixed, 40, 40), 1), ("pwd=", join(cut(mixed, 7, 5), "!9"), 1),
        ("found here ", join("AKIA", cut(capitals, 16)), 1), ("of the ", join("AKIA", cut(capitals, 16)), 1), (". ", join("ghp_", cut(mixed, 36)), 1), ("with ", join("xoxb-", cut(number, 11), "-", cut(mixed, 24)), 1),
        ("key ", join("sk_live_", cut(mixed, 24)), 1), ("is ", join("eyJ", cut(mixed, 60)), 1), ("\n", join("-----BEGIN PRIVATE KEY-----", mixed), 1), ("aws ", cut(mixed, 40), 1),
        ("commit ", cut(digest, 40), 0), ("md5: ", cut(digest, 32), 0), ("sha256 ", digest, 0), ('integrity="', join("sha384-", cut(mixed, 64)), 0), ("uuid ", join(cut(digest, 8), "-", cut(more, 4), "-4a11-9b7c-", cut(more, 12)), 0),
        ("checksum=", cut(digest, 40), 0), ("revision ", cut(digest, 12, 28), 0), ("base64,", join(mixed, mixed), 0),
        ("password=", join("your_", word, "_here1"), 0), ("token: ", join("example-", word, "-", other), 0), ("secret=", join(word, "123"), 0), ("password: ", join("<", word, ">"), 0), ("api_key=", F.lit("xxxxxxxxxxxxxxxx"), 0), ("password=", join("changeme", cut(number, 1)), 0),
        ("https://www.example.org/", join(word, "/", other, "-", cut(number, 3)), 0), ("/usr/lib/", join("python3/", word, "-", other), 0), ("see ", join(word, "_", other, "_", cut(number, 4)), 0), ("file ", join(word, "-2024-01-", other), 0),
        ("and ", cut(number, 13, 4), 0), ("card ", cut(number, 14, 3), 0), ("order ", cut(number, 12), 0), ("of ", join("4", cut(number, 15)), 0), ("call ", join("555-0", cut(number, 9)), 0), ("the ", join(word, other, "2"), 0), ("id=", cut(number, 12, 4), 0),
        ("images/", join(cut(digest, 32), ""), 0), ("static.", join(word, "-", cut(digest, 8)), 0),
    ]
    rows = spark.range(copies * len(forms)).withColumn("form", F.col("id") % len(forms))
    choose = lambda i: F.element_at(F.array(*(f[i] if isinstance(f[i], Column) else F.lit(f[i]) for f in forms)), (F.col("form") + 1).cast("int"))
    forms = [(*f, " ")[:4] for f in forms]
    return rows.select(choose(0).alias("before"), choose(1).alias("candidate"), choose(3).alias("after"), choose(2).cast("double").alias("label"))


def described(candidate: Column, before: Column, after: Column) -> list[Column]:
    return [f(candidate, before, after).cast("double").alias(name) for name, f in FEATURES.items()]


def train_forest(findings: DataFrame, trees: int = TREES, depth: int = DEPTH) -> str:
    """A random forest as a SQL expression over ``f``, a struct of the features: the share of trees that vote for a credential."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    rows = findings.select(*described(F.col("candidate"), F.col("before"), F.col("after")), "label").coalesce(1)
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, featureSubsetStrategy="onethird").fit(rows)
    return forest_expression(model.toDebugString, list(FEATURES))


def forest_expression(printed: str, names: list[str]) -> str:
    """SQL for a forest that Spark has printed as nested ``If (feature N <= x)`` and ``Predict: y`` lines."""
    lines = iter([x.strip() for x in printed.splitlines() if re.match(r"\s*(If|Else|Predict|Tree)", x)])

    def node() -> str:
        line = next(lines)
        if found := re.match(r"Predict: ([\d.]+)", line):
            return found[1]
        feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = node()
        next(lines)  # the Else line
        return f"CASE WHEN f.{names[int(feature)]} <= {limit} THEN {low} ELSE {node()} END"

    votes = [node() for line in lines if line.startswith("Tree")]
    return f"({' + '.join(votes)}) / {len(votes)}"


def scan(docs: DataFrame, text: str = "text", findings: DataFrame | None = None, into: str = "scan") -> DataFrame:
    """Add struct ``into``: ``candidates`` (their number), ``secrets`` (array of ``start``, from 0, and ``length``) and ``masked``.

    ``masked`` is the text with a mark in place of each credential; a text
    without any stays as it is, and a null text stays null and has none.
    ``findings`` are labelled findings to train on, by default made-up ones.
    """
    forest = train_forest(labelled_findings(docs.sparkSession) if findings is None else findings)
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    # The text around the candidates: one part more than there are candidates.
    cut = F.when(body.rlike(CANDIDATE), F.struct(F.split(body, CANDIDATE, -1).alias("parts"), F.regexp_extract_all(body, F.lit(CANDIDATE), F.lit(0)).alias("found")))
    near = lambda s, left: F.right(s, F.lit(40)) if left else F.left(s, F.lit(10))
    features = F.transform(F.col("cut.found"), lambda c, i: F.struct(
        c.alias("candidate"), F.struct(*described(c, near(F.get(F.col("cut.parts"), i), True), near(F.get(F.col("cut.parts"), i + 1), False))).alias("f")))
    judged = F.expr(f"transform(features, x -> named_struct('candidate', x.candidate, 'secret', element_at(transform(array(x.f), f -> {forest}), 1) > 0.5))")

    pieces = F.zip_with("cut.parts", F.col("judged"), lambda part, j: F.struct(part.alias("part"), j.alias("found")))
    place = F.aggregate(
        pieces, F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("spans")),
        lambda a, p: F.struct(
            (a["at"] + F.length(p["part"]) + F.coalesce(F.length(p["found"]["candidate"]), F.lit(0))).alias("at"),
            F.when(p["found"]["secret"], F.concat(a["spans"], F.array(F.struct((a["at"] + F.length(p["part"])).alias("start"), F.length(p["found"]["candidate"]).alias("length"))))).otherwise(a["spans"]).alias("spans")),
        lambda a: a["spans"])
    masked = F.array_join(F.transform(pieces, lambda p: F.concat(p["part"], F.when(p["found"]["secret"], F.lit(MASK)).otherwise(F.coalesce(p["found"]["candidate"], F.lit(""))))), "")
    none = F.expr("cast(array() as array<struct<start: int, length: int>>)")
    result = F.struct(
        F.coalesce(F.size("cut.found"), F.lit(0)).alias("candidates"), F.coalesce(place, none).alias("secrets"),
        F.coalesce(masked, F.col("row")[text]).alias("masked"))
    # The documents' own columns travel in a struct, so none of their names can clash.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != into]).alias("row"), cut.alias("cut"))
    rows = rows.withColumn("features", features).withColumn("judged", judged).withColumn("result", result)
    return rows.select("row.*", F.col("result").alias(into))
