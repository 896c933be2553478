"""Turn chat records of different layouts into one training format, and read it back."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Layouts by their nested field paths, as Spark names the shape of a variant without its scalar types. A list
#: gives (role, path) for each turn; a tuple gives the path of an array or of the record itself, and the fields
#: of role and text in it.
LAYOUTS: dict[str, list[tuple[str, str]] | tuple[str, str, str]] = {
    "OBJECT<prompt>": [("user", "$.prompt")],
    "OBJECT<completion>": [("assistant", "$.completion")],
    "OBJECT<completion, prompt>": [("user", "$.prompt"), ("assistant", "$.completion")],
    "OBJECT<prompt, response>": [("user", "$.prompt"), ("assistant", "$.response")],
    "OBJECT<instruction, output>": [("user", "$.instruction"), ("assistant", "$.output")],
    "OBJECT<input, instruction, output>": [("system", "$.instruction"), ("user", "$.input"), ("assistant", "$.output")],
    "OBJECT<content, role>": ("$", "role", "content"),
    "OBJECT<from, value>": ("$", "from", "value"),
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>": ("$.messages", "role", "content"),
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>": ("$.conversations", "from", "value"),
}

#: Longer records do not go through Spark's JSON parser, which takes strings of up to 20 million characters.
PARSED_CHARS = 10_000_000

#: Other names of the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

START, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: What chat templates give a meaning: an opening bracket and the rest of the control string.
CONTROL_REST = r"\||/?s>|/?INST\]|/?SYS>>"


def fingerprint(record: Column) -> Column:
    """A hash of the nested field paths of a JSON record; null if it is no valid JSON."""
    shape = F.schema_of_variant(F.try_parse_json(record))
    return F.xxhash64(F.regexp_replace(shape, r": (?!ARRAY|OBJECT)[A-Z]+(\([0-9, ]*\))?", ""))


def _turns(variant: Column, layout: list[tuple[str, str]] | tuple[str, str, str]) -> Column:
    if isinstance(layout, list):
        return F.array(*(F.struct(F.lit(role).alias("role"), F.try_variant_get(variant, path, "string").alias("text"))
                         for role, path in layout))
    path, role, text = layout
    one = f"struct<{role}: string, {text}: string>"
    found = F.array(F.try_variant_get(variant, path, one)) if path == "$" else F.try_variant_get(variant, path, f"array<{one}>")
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return F.transform(found, lambda t: F.struct(
        F.coalesce(F.try_element_at(names, F.coalesce(t[role], F.lit(""))), t[role]).alias("role"), t[text].alias("text")))


def _shape(values: list) -> str:
    """The nested field paths of parsed values that share a place, as :data:`LAYOUTS` names them."""
    values = [value for value in values if value is not None]
    if values and all(isinstance(value, dict) for value in values):
        inner = {name: _shape([value.get(name) for value in values]) for name in sorted(set().union(*values))}
        return f"OBJECT<{', '.join(f'{name}: {shape}' if shape else name for name, shape in inner.items())}>"
    if values and all(isinstance(value, list) for value in values):
        return f"ARRAY<{_shape([one for value in values for one in value])}>"
    return ""


def parsed_turns(record: str) -> list[tuple[str | None, str | None]] | None:
    """Role and text of each turn of one JSON record; None for unknown layouts and invalid JSON."""
    try:
        record = json.loads(record)
    except ValueError:
        return None
    layout = LAYOUTS.get(_shape([record]))
    if layout is None:
        return None
    if isinstance(layout, list):
        found = [(role, record[path.removeprefix("$.")]) for role, path in layout]
    else:
        path, role, text = layout
        turns = [record] if path == "$" else record[path.removeprefix("$.")]
        found = [(None, None) if turn is None else (ROLES.get(turn.get(role), turn.get(role)), turn.get(text)) for turn in turns]
    return [tuple(x if x is None or isinstance(x, str) else json.dumps(x) for x in turn) for turn in found]


def _long_turns(record: Column) -> Column:
    """Turns of long records, read by Python; null for null."""

    @F.pandas_udf("array<struct<role: string, text: string>>")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = (parsed_turns(record) if record is not None else None for record in batch)
            yield pd.Series([turns and [{"role": role, "text": text} for role, text in turns] for turns in found], dtype=object)

    return read(record)


def canonical_turns(records: DataFrame) -> DataFrame:
    """The turns of JSON ``record`` strings: all other columns, then ``position`` in the record, ``role`` and ``text``.

    The fingerprint of a record selects the layout. Records of unknown layouts
    and invalid JSON give one row with null ``position``, ``role`` and ``text``,
    so that nothing gets lost unseen. A missing text or role is null. An empty
    message list has no known layout. Other columns of those names are replaced.

    Records may be of any length. Spark's parser refuses very long strings, so
    records beyond ``PARSED_CHARS`` are read by Python instead, one at a time.
    """
    is_long = F.length("record") > PARSED_CHARS
    short = F.when(~is_long, F.col("record"))
    mark, variant = fingerprint(short), F.try_parse_json(short)
    turns = F.lit(None)
    for shape, layout in LAYOUTS.items():
        turns = F.when(F.col("mark") == F.xxhash64(F.lit(shape)), _turns(variant, layout)).otherwise(turns)
    others = [c for c in records.columns if c not in ("record", "position", "role", "text")]
    marked = records.select(F.struct(*others).alias("row"), "record", mark.alias("mark"), _long_turns(F.when(is_long, F.col("record"))).alias("long"))
    return marked.select("row", F.posexplode_outer(F.coalesce("long", turns)).alias("position", "found")).select(
        "row.*", "position", "found.role", "found.text")


def escape(text: Column) -> Column:
    """``text`` with one more backslash in every control string, after its opening bracket; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"([<\[])(\\*)(?={CONTROL_REST})", r"$1$2\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape` exactly."""
    return F.regexp_replace(text, rf"([<\[])(\\*)\\(?={CONTROL_REST})", "$1$2")


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (``role``, ``text``) as marked pieces of a training text, with the loss mask.

    Replaces both by ``formatted`` and by ``loss_start`` and ``loss_end``: the
    code points of the piece that the loss covers, null for all but the
    assistant. A conversation's training text is its pieces in order. They stay
    separate rows, so that no conversation has to fit into one.
    """
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(BETWEEN))
    body = escape(F.col("text"))
    trained = F.col("role") == "assistant"
    others = [c for c in turns.columns if c not in ("role", "text")]
    return turns.select(
        *others, F.concat(head, body, F.lit(END)).alias("formatted"), F.when(trained, F.length(head)).alias("loss_start"),
        F.when(trained, F.length(head) + F.length(body)).alias("loss_end"))


def read_turns(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``role``, ``text`` and ``loss_text`` (the text under the loss mask) read back from ``formatted``."""
    parts = F.split("formatted", r"<\|im_(?:start|sep|end)\|>")
    under = F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return pieces.withColumns({"role": unescape(parts[1]), "text": unescape(parts[2]), "loss_text": unescape(under)})


def conversation_digests(pieces: DataFrame) -> DataFrame:
    """Digests of each conversation, read back from ``pieces`` (``conv_id``, ``turn``, and the columns of :func:`format_turns`).

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text,
    line feed per turn), ``loss_chars``, ``loss_sha256`` (all text under the loss
    mask) and ``formatted_chars``. Rows of the same turn are taken in the order of
    their pieces.

    A digest depends on all turns in order, so one task reads a conversation. It
    does so batch by batch and keeps only the state of the digests.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for batch in batches:
            done = []
            for conv, role, text, loss, size in batch.itertuples(index=False):
                conv = None if pd.isna(conv) else conv
                if state is None or conv != key:
                    if state:
                        done.append(result(key, state))
                    key, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                if loss is not None:
                    state[2] += len(loss)
                    state[3].update(loss.encode())
                state[4] += size
            yield pd.DataFrame(done, columns=columns)
        if state:
            yield pd.DataFrame([result(key, state)], columns=columns)

    def result(key: str | None, state: list) -> tuple:
        return key, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = pieces.schema["conv_id"].dataType
    ordered = read_turns(pieces).withColumn("conv_id", F.col("conv_id").cast("string")).repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "position", "formatted").select(
        "conv_id", "role", "text", "loss_text", F.length("formatted").alias("size"))
    found = ordered.mapInPandas(digest, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")
    return found.withColumn("conv_id", F.col("conv_id").cast(kind))
