"""Chat records of many layouts brought into one form for training.

Sources store conversations as prompts with completions, as instructions with
outputs, or as lists of messages.  A record's layout shows in the paths of its
fields: their hash selects a declared mapping, which says where roles and texts
are.  All records then become turns, and a template writes these as one text.

Everything here is made of SQL functions, so no Python runs in the tasks.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class Layout:
    """Where a kind of record keeps its turns: in ``fields`` of known roles, or in a list of ``messages``.

    ``optional`` fields may be absent.  ``names`` translates roles.
    """

    name: str
    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()
    messages: str = ""
    role: str = ""
    text: str = ""
    names: dict[str, str] = field(default_factory=dict)

    def shapes(self) -> list[str]:
        """The field paths of all records of this layout, as ``field_paths`` writes them."""
        if self.messages:
            inner = ", ".join(sorted((self.role, self.text)))
            return [f"OBJECT<{self.messages}: ARRAY<OBJECT<{inner}>>>", f"OBJECT<{self.messages}: ARRAY<>>"]
        kept = [[f for _, f in self.fields if f not in self.optional]]
        for extra in self.optional:
            kept += [[*k, extra] for k in kept]
        return [f"OBJECT<{', '.join(sorted(k))}>" for k in kept]

    def turns(self, record: Column) -> Column:
        """The turns of a parsed record of this layout."""
        if self.messages:
            told = F.try_variant_get(record, F.lit(f"$.{self.messages}"), f"array<struct<{self.role} string, {self.text} string>>")
            role = lambda m: F.coalesce(F.element_at(F.create_map(*(F.lit(x) for pair in self.names.items() for x in pair)), m[self.role]), m[self.role]) if self.names else m[self.role]
            return F.transform(told, lambda m: F.struct(role(m).alias("role"), m[self.text].alias("text"))).cast(TURNS)
        each = [F.when(F.try_variant_get(record, F.lit(f"$.{path}"), "variant").isNotNull(), F.struct(F.lit(role).alias("role"), F.try_variant_get(record, F.lit(f"$.{path}"), "string").alias("text")))
                for role, path in self.fields]
        return F.filter(F.array(*each), lambda t: t.isNotNull()).cast(TURNS)


LAYOUTS = (
    Layout("prompt", fields=(("system", "system"), ("user", "prompt"), ("assistant", "completion")), optional=("system", "prompt", "completion")),
    Layout("instruction", fields=(("system", "context"), ("user", "instruction"), ("assistant", "output")), optional=("context", "output")),
    Layout("messages", messages="messages", role="role", text="content"),
    Layout("shared", messages="conversations", role="from", text="value", names={"human": "user", "gpt": "assistant"}),
)


def field_paths(record: Column) -> Column:
    """The names of all fields of a parsed record with their nesting, but without the types of their values."""
    shape = F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT<|ARRAY<)[A-Z_]+(\([0-9, ]+\))?", "")
    return F.regexp_replace(shape, r"ARRAY<(?!OBJECT<|ARRAY<)[A-Z_]+(\([0-9, ]+\))?>", "ARRAY<>")


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (role and text) to records of JSON text.

    The fingerprint is the hash of the record's field paths.  A record that fits
    no layout, or isn't JSON, stays with null ``layout`` and ``turns``; its fingerprint
    tells which mapping is missing.  Null roles and texts become empty.  A record may
    hold up to 128 MB, the most that Spark parses as one variant.
    """
    parsed = records.withColumn("_parsed", F.try_parse_json(record)).withColumn("fingerprint", F.md5(field_paths(F.col("_parsed"))))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in reversed(layouts):
        fits = F.col("fingerprint").isin([hashlib.md5(s.encode()).hexdigest() for s in layout.shapes()])
        name, turns = F.when(fits, F.lit(layout.name)).otherwise(name), F.when(fits, layout.turns(F.col("_parsed"))).otherwise(turns)
    filled = F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    return parsed.withColumn("layout", name).withColumn("turns", filled).drop("_parsed")


# A turn of the user reads "<s>[INST] ... [/INST]" and one of the assistant "<s>...</s>".  Any other role is named:
# "<s>[ROLE system] ... [/ROLE]", in hexadecimal digits behind a # if it is more than a plain word.
ENDS = r"( \[/INST\]| \[/ROLE\]|</s>)"
CONTROL = r"(/?INST\]|/?ROLE[ \]]|/?s>)"


def escaped(text: Column) -> Column:
    """``text`` with a backslash put into everything that reads like a mark of the template."""
    return F.regexp_replace(text, r"([\[<])(\\*)" + CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + CONTROL, r"$1$2$3")


def written_turn(turn: Column) -> Column:
    """One turn as the template writes it."""
    text, role = escaped(turn["text"]), turn["role"]
    name = F.when(role.rlike(r"^\w+$"), role).otherwise(F.concat(F.lit("#"), F.hex(role)))
    return (F.when(role == "assistant", F.concat(F.lit("<s>"), text, F.lit("</s>")))
            .when(role == "user", F.concat(F.lit("<s>[INST] "), text, F.lit(" [/INST]")))
            .otherwise(F.concat(F.lit("<s>[ROLE "), name, F.lit("] "), text, F.lit(" [/ROLE]"))))


def format_conversations(records: DataFrame, conversation: str = "conv_id", part: str = "part", record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Each conversation's training ``text``, and ``learned``: for every turn, whether a model learns its words.

    A conversation's records are put in the order of ``part``; equal rows stay as
    many as they are.  Records without an id form one conversation.  ``unknown`` counts records of
    no known layout; they are not in the text.  A conversation becomes one value, so its
    turns meet in one task.
    """
    turned = canonical_turns(records.select(F.col(conversation).alias("conv_id"), F.col(part).alias("part"), F.col(record).alias("record")), layouts=layouts)
    lines = F.transform("turns", written_turn)
    said = turned.select("conv_id", "part", F.array_join(lines, "").alias("text"), F.transform("turns", lambda t: t["role"] == "assistant").alias("learned"))
    whole = said.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "text", "learned"))).alias("parts"), F.count_if(F.col("text").isNull()).alias("unknown"))
    return whole.select("conv_id", F.array_join("parts.text", "").alias("text"), F.flatten(F.filter("parts.learned", lambda x: x.isNotNull())).alias("learned"), "unknown")


def read_turns(text: Column) -> Column:
    """The turns (role and text) that a formatted text holds."""
    parts = F.filter(F.split(text, ENDS), lambda p: p != "")  # the last one is empty
    of_user, role = r"^<s>\[INST\] ", r"^<s>\[ROLE ([#\w]*)\] "

    def turn(part: Column) -> Column:
        name = F.regexp_extract(part, role, 1)
        named = F.when(name.startswith("#"), F.unhex(F.substring(name, 2, 1 << 30)).cast("string")).otherwise(name)
        who = F.when(part.rlike(of_user), "user").when(part.rlike(role), named).otherwise("assistant")
        return F.struct(who.alias("role"), unescaped(F.regexp_replace(part, f"{of_user}|{role}|^<s>", "")).alias("text"))

    return F.transform(parts, turn)


def learned_text(turns: Column, learned: Column) -> Column:
    """All words that a model learns, one turn after the other."""
    return F.array_join(F.transform(F.filter(F.arrays_zip(turns.alias("turn"), learned.alias("learned")), lambda x: x["learned"]), lambda x: x["turn"]["text"]), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Figures and digests of each conversation, read back from its formatted text."""
    read = formatted.withColumn("turns", read_turns(F.col("text")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = read.withColumn("said", said).withColumn("words", learned_text(F.col("turns"), F.col("learned")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2("said", 256).alias("turns_sha256"), F.length("words").cast("long").alias("loss_chars"),
                       F.sha2("words", 256).alias("loss_sha256"), F.length("text").cast("long").alias("formatted_chars"))
