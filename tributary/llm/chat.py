"""Chat records of many layouts as canonical turns, and turns as training text with a loss mask.

Each JSON record is reduced to a fingerprint: a hash of its nested field
paths. The fingerprint selects a declared layout, which says where the turns
are. Turns are then written with markers around them. Control strings inside
texts are escaped so that no text can end its turn or open another one, and
the original texts can be read back.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_SCHEMA = "conv_id long, turn long, role string, text string, layout string"


@dataclass(frozen=True)
class Layout:
    """Where the turns of a record are.

    ``turns``: pairs of a role and the path of its text, or, where ``items``
    names a list, the paths of role and text in each of its members. A role
    that starts with ``=`` is taken as it stands. ``optional`` paths may be
    missing.
    """

    name: str
    turns: tuple[tuple[str, str], ...]
    items: str = ""
    optional: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        prefix = f"{self.items}[]." if self.items else ""
        return {prefix + p for pair in self.turns for p in pair if not p.startswith("=")}


LAYOUTS = (
    Layout("turn row", (("role", "text"),)),
    Layout("messages", (("role", "content"),), items="messages"),
    Layout("conversations", (("from", "value"),), items="conversations"),
    Layout("instruction", (("=system", "system"), ("=user", "instruction"), ("=user", "input"), ("=assistant", "output")), optional=("system", "input")),
    Layout("prompt and completion", (("=user", "prompt"), ("=assistant", "completion"))),
    Layout("prompt and response", (("=system", "system"), ("=user", "prompt"), ("=assistant", "response")), optional=("system",)),
    Layout("question and answer", (("=user", "question"), ("=assistant", "answer"))),
)
#: Other names of the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(value: object, prefix: str = "") -> set[str]:
    """Paths of all nested fields; members of lists share the path of their list with ``[]``."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in field_paths(v, f"{prefix}.{k}" if prefix else k)}
    if isinstance(value, list) and value:
        return {p for v in value for p in field_paths(v, f"{prefix}[]")}
    return {prefix}


def fingerprint(paths: set[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(sorted(paths)))


def _by_fingerprint(layouts: tuple[Layout, ...]) -> dict[int, Layout]:
    found = {}
    for layout in layouts:
        for n in range(len(layout.optional) + 1):
            for left_out in combinations(layout.optional, n):
                found[fingerprint(layout.paths() - set(left_out))] = layout
    return found


def _valid(text: str) -> str:
    """``text`` with unpaired surrogates, which JSON can spell but UTF-8 cannot, as replacement characters."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def record_turns(record: dict, layout: Layout) -> list[tuple[str, str]]:
    """Role and text of every turn; null becomes empty, and turns of one role that come from one record's parts are joined.

    Raises ``ValueError`` if a member of the record's list isn't laid out like the others.
    """
    as_text = lambda v: _valid(v if isinstance(v, str) else "" if v is None else json.dumps(v, ensure_ascii=False))
    turns: list[tuple[str, str]] = []
    for item in record[layout.items] if layout.items else [record]:
        if layout.items and not (isinstance(item, dict) and all(p in item for pair in layout.turns for p in pair)):
            raise ValueError(f"a member of {layout.items!r} has another layout")
        for role, path in layout.turns:
            if path not in item:
                continue
            name = role[1:] if role[0] == "=" else as_text(item[role])
            text = as_text(item[path])
            if role[0] == "=" and turns and turns[-1][0] == name:
                turns[-1] = (name, f"{turns[-1][1]}\n{text}" if text else turns[-1][1])
            else:
                turns.append((ROLES.get(name, name) if layout.items else name, text))
    return turns


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``(conv_id, turn, role, text, layout)`` for the turns of ``records(conv_id, turn, record)``.

    ``record`` is a JSON object. ``turn`` is the number of its first turn.
    Fields that no layout names are ignored. A record of an unknown or mixed
    layout, or one that is no JSON object, gives one turn that holds the record
    itself, with a null ``role`` and ``layout``.
    """
    known = _by_fingerprint(layouts)
    named = {p for layout in layouts for p in layout.paths()}

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv_id, first, text in zip(*(c.to_pylist() for c in batch.columns)):
                try:
                    record = json.loads(text or "")
                    layout = known.get(fingerprint(field_paths(record) & named))
                    found = record_turns(record, layout) if layout else []
                except (ValueError, RecursionError):
                    layout = None
                if layout is None:
                    out.append((conv_id, first, None, text, None))
                else:
                    out += [(conv_id, None if first is None else first + i, role, said, layout.name) for i, (role, said) in enumerate(found)]
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()))], names=["conv_id", "turn", "role", "text", "layout"])

    return records.select("conv_id", "turn", "record").mapInArrow(turns, TURN_SCHEMA)


START, BODY, END = "<|im_start|>", "\n", "<|im_end|>\n"
# Control strings of common chat templates, without their first character.
_CONTROL = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|s>|/s>|INST\]|/INST\]|<SYS>>|</SYS>>"
_ESCAPE = re.compile(rf"([<\[])(?=\\*(?:{_CONTROL}))")
_UNESCAPE = re.compile(rf"([<\[])\\(?=\\*(?:{_CONTROL}))")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` with a backslash after the first character of every control string."""
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def _in_order(turns: DataFrame, *then: str) -> DataFrame:
    """All turns of a conversation in one partition, in order, so that tasks can read them as a stream."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", *then)


def formatted_turns(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``(conv_id, turn, formatted, loss_start, loss_end)``: training text of each of ``turns(conv_id, turn, role, text)``.

    The texts of a conversation, joined in order, are its training text.
    The loss covers the code points of ``formatted`` from ``loss_start`` up to
    ``loss_end``: the text of turns of ``trained_role``, without markers. Turns are
    numbered anew from 0; equal numbers are ordered by role and text. A null
    role or text is empty.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, turn = object(), 0
        for batch in batches:
            out = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                conversation, turn = conv_id, turn + 1 if conv_id == conversation else 0
                head = START + _role_line(role or "") + BODY
                body = escape(text or "")
                start, end = (len(head), len(head) + len(body)) if role == trained_role else (0, 0)
                out.append({"conv_id": conv_id, "turn": turn, "formatted": head + body + END, "loss_start": start, "loss_end": end})
            if out:
                yield pa.RecordBatch.from_pylist(out, pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())]))

    ordered = _in_order(turns.select("conv_id", "turn", "role", "text"), "role", "text").select("conv_id", "role", "text")
    return ordered.mapInArrow(write, "conv_id long, turn long, formatted string, loss_start long, loss_end long")


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a training text."""
    return [(_role_of(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def conversation_checksums(formatted: DataFrame) -> DataFrame:
    """What training texts say, read back from them: one row per conversation.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn, and
    ``loss_sha256`` all text under the loss mask, both without escapes;
    ``n_turns``, ``loss_chars`` and ``formatted_chars`` count turns and code points.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = None, None

        def row() -> dict:
            n, turns, loss_chars, loss, chars = state
            return {"conv_id": conversation, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        for batch in batches:
            out = []
            for conv_id, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv_id != conversation:
                    if state is not None:
                        out.append(row())
                    conversation, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse_turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                trained = unescape(text[start:end])
                state[2] += len(trained)
                state[3].update(trained.encode())
                state[4] += len(text)
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)
        if state is not None:
            yield pa.RecordBatch.from_pylist([row()], schema)

    ordered = _in_order(formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end")).select("conv_id", "formatted", "loss_start", "loss_end")
    return ordered.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def format_turn_rows(rows: DataFrame) -> DataFrame:
    """Training texts of conversations that are stored one turn per row: ``rows(conv_id, turn, role, text)``."""
    record = F.to_json(F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    return formatted_turns(canonical_turns(rows.select("conv_id", "turn", record.alias("record"))))
