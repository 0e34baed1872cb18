"""Formatting of chat records from many layouts into one template with a loss mask.

Chat data arrives as JSON records with a prompt and completion, an instruction
and output, or a list of messages, under various field names. The nested field
paths of a record are hashed into a fingerprint, which selects a declared mapping
to canonical turns; a new layout needs one more entry and no code.

The template writes each turn as ``### role: text</turn>`` and a line break. Control
characters inside roles and texts are escaped with a backslash, so no text can
open or close a turn, and the original can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.text import bound

# A list of messages: field of the list, of the role and of the text.
MESSAGE_LAYOUTS = [("messages", "role", "content"), ("conversations", "from", "value"), ("dialog", "speaker", "text")]
# Single fields: role and field of each turn, in order.
FIELD_LAYOUTS = [
    [("user", "prompt"), ("assistant", "completion")],
    [("user", "prompt"), ("assistant", "response")],
    [("user", "question"), ("assistant", "answer")],
    [("user", "instruction"), ("assistant", "output")],
    [("system", "system"), ("user", "instruction"), ("assistant", "output")],
    [("user", "instruction"), ("user", "input"), ("assistant", "output")],
]
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
END = "</turn>\n"


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(F.array_distinct(paths)), "\n"))


def _message_paths(name: str, role: str, text: str) -> list[str]:
    return [name, f"{name}[].{role}", f"{name}[].{text}"]


def _known_paths() -> list[str]:
    paths = {p for layout in MESSAGE_LAYOUTS for p in _message_paths(*layout)}
    return sorted(paths | {field for layout in FIELD_LAYOUTS for _, field in layout})


def fingerprint(record: Column) -> Column:
    """Hash of the field paths of a VARIANT record that any layout mentions; other fields do not matter."""
    keys = lambda value: F.coalesce(F.map_keys(value), F.array().cast("array<string>"))
    top = F.try_variant_get(record, "$", "map<string,variant>")

    def below(name: Column, value: Column) -> Column:
        items = F.try_variant_get(value, "$", "array<map<string,variant>>")
        inner = F.flatten(F.transform(items, keys))
        return F.concat(F.array(name), F.coalesce(
            F.transform(inner, lambda key: F.concat(name, F.lit("[]."), key)), F.array().cast("array<string>")))

    nested = F.flatten(F.transform(F.map_entries(top), lambda e: below(e["key"], e["value"])))
    return _fingerprint(F.array_intersect(nested, F.lit(_known_paths())))


def _turn(role: Column, text: Column) -> Column:
    role = F.coalesce(role, F.lit(""))
    for name, canonical in ROLE_NAMES.items():
        role = F.when(role == name, canonical).otherwise(role)
    return F.struct(role.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def canonical_turns(record: Column) -> Column:
    """``array<struct<role, text>>`` of a VARIANT record; NULL when its layout is not declared.

    NULL roles and texts become empty strings.
    """
    turns = F.lit(None)
    text_of = lambda value, name: F.try_variant_get(value, f"$.{name}", "string")

    def listed(name: str, role: str, text: str) -> Column:
        return F.transform(F.try_variant_get(record, f"$.{name}", "array<variant>"),
                           lambda message: _turn(text_of(message, role), text_of(message, text)))

    options = [(F.array(*map(F.lit, _message_paths(*layout))), listed(*layout)) for layout in MESSAGE_LAYOUTS]
    options += [(F.array(*(F.lit(field) for _, field in layout)),
                 F.array(*(_turn(F.lit(role), text_of(record, field)) for role, field in layout)))
                for layout in FIELD_LAYOUTS]

    def select(found: Column) -> Column:
        chosen = turns
        for paths, value in options:
            chosen = F.when(found == _fingerprint(paths), value).otherwise(chosen)
        return chosen

    return bound(fingerprint(record), select)


def escape(text: Column) -> Column:
    """A backslash before every backslash, every ``#`` and every ``/`` that follows ``<``."""
    return F.regexp_replace(text, r"[\\#]|(?<=<)/", r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render(turns: Column, learn: str = "assistant") -> Column:
    """``formatted`` text of canonical turns and its loss mask: ``loss`` lists the spans to learn from.

    A span covers one text of role ``learn`` without its markers, as code points from
    ``start`` up to ``end``. No turns give an empty text.
    """
    def parts(turn: Column) -> Column:
        role = F.regexp_replace(escape(turn["role"]), ":", r"\\:")
        return F.struct(F.concat(F.lit("### "), role, F.lit(": ")).alias("head"), escape(turn["text"]).alias("body"),
                        (turn["role"] == learn).alias("learn"))

    def layout(pieces: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

        def place(done: Column, p: Column) -> Column:
            begin = done["at"] + F.length(p["head"])
            end = begin + F.length(p["body"])
            span = F.array(F.struct(begin.alias("start"), end.alias("end")))
            return F.struct((end + len(END)).alias("at"),
                            F.when(p["learn"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

        text = F.array_join(F.transform(pieces, lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
        return F.struct(text.alias("formatted"), F.aggregate(pieces, start, place)["spans"].alias("loss"))

    return bound(F.transform(turns, parts), layout)


def parse(formatted: Column) -> Column:
    """The canonical turns read back from formatted text."""
    field = lambda piece, n: unescape(F.regexp_extract(piece, r"(?s)^### ((?:[^\\:]|\\.)*+): (.*)$", n))
    pieces = F.filter(F.split(formatted, END), lambda piece: piece != "")
    return F.transform(pieces, lambda p: F.struct(field(p, 1).alias("role"), field(p, 2).alias("text")))


def learned_texts(formatted: Column, loss: Column) -> Column:
    """The original texts under the loss mask, in order."""
    return F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))


def records_of_turns(rows: DataFrame) -> DataFrame:
    """One VARIANT ``record`` in the messages layout per ``conv_id`` from rows ``conv_id, turn, role, text``.

    Turns are ordered by ``turn``, NULL first, then role and text; repeated rows stay repeated.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    messages = F.transform(F.sort_array(F.collect_list(message)),
                           lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    return rows.groupBy("conv_id").agg(messages.alias("messages")).select(
        "conv_id", F.to_variant_object(F.struct("messages")).alias("record"))


def format_chats(records: DataFrame) -> DataFrame:
    """Add ``formatted`` and ``loss`` to rows with a VARIANT ``record``; both NULL for layouts not declared."""
    return records.withColumn("chat", render(canonical_turns(F.col("record")))).select(
        *records.columns, "chat.formatted", "chat.loss")


def digest(chats: DataFrame) -> DataFrame:
    """Per conversation, counts and hashes of what is read back from its formatted text and loss mask."""
    turns = parse(F.col("formatted"))
    learned = F.array_join(learned_texts(F.col("formatted"), F.col("loss")), "")
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", "formatted", turns.alias("turns"), learned.alias("learned")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
