"""Chat transcripts from records of many layouts.

Every record is a JSON object. The set of its nested field paths is hashed; the
hash selects a declarative mapping that turns the layout into canonical turns of
a role and a text. Fields that no mapping needs, such as an id, are ignored; of
several mappings that fit, the one that uses most fields counts. Records that fit
no mapping give null.

Turns are written between control strings. Where a text or role holds the first
characters of a control string, a backslash is put between them, so the output
can be read back exactly. A null text counts as empty.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role:string,text:string>>"

_ESCAPE = re.compile(r"<(\\*)\|")
_UNESCAPE = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


@dataclass(frozen=True)
class Mapping:
    """Where a layout keeps its turns.

    Either ``turns`` names a list with a role and a text field, or ``flat`` lists
    roles with the fields that hold their texts, joined by a blank line.
    """

    turns: tuple[str, str, str] | None = None
    flat: tuple[tuple[str, tuple[str, ...]], ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> frozenset[str]:
        if self.turns:
            name, role, text = self.turns
            return frozenset({f"{name}[].{role}", f"{name}[].{text}"})
        return frozenset(field for _, fields in self.flat for field in fields)


LAYOUTS = (
    Mapping(turns=("messages", "role", "content")),
    Mapping(turns=("conversations", "from", "value"), roles=(("human", "user"), ("gpt", "assistant"))),
    Mapping(flat=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Mapping(flat=(("user", ("prompt",)), ("assistant", ("response",)))),
    Mapping(flat=(("user", ("instruction",)), ("assistant", ("output",)))),
    Mapping(flat=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Mapping(flat=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
)


def field_paths(value: object, at: str = "") -> set[str]:
    """Paths of all leaves; list elements share the path ``[]``."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{at}[]") for v in value)) or {f"{at}[]"}
    return {at}


def fingerprint(paths: frozenset[str] | set[str]) -> str:
    """Hash of a set of field paths."""
    return blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


_BY_FINGERPRINT = {fingerprint(m.paths()): m for m in LAYOUTS} | {
    fingerprint({f"{m.turns[0]}[]"}): m for m in LAYOUTS if m.turns}


_LARGEST_FIRST = sorted(LAYOUTS, key=lambda m: -len(m.paths()))


def _is_kept_in(mapping: Mapping, paths: set[str]) -> bool:
    """Whether the fields of a mapping are there, as values without fields of their own."""
    needed = mapping.paths()
    if mapping.turns and f"{mapping.turns[0]}[]" in paths:
        # An empty list of turns, or elements that aren't turns.
        return not any(p.startswith(f"{mapping.turns[0]}[]") for p in paths - {f"{mapping.turns[0]}[]"})
    return needed <= paths and not any(p.startswith((f"{n}.", f"{n}[")) for p in paths for n in needed)


def select_mapping(paths: set[str]) -> Mapping | None:
    """The mapping for a record with these field paths."""
    known = _BY_FINGERPRINT.get(fingerprint(paths))
    return known or next((m for m in _LARGEST_FIRST if _is_kept_in(m, paths)), None)


def _as_text(value: object) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value)


def canonical_turns(record: object) -> list[dict[str, str]] | None:
    """Turns of one record, or None if its layout is unknown."""
    mapping = select_mapping(field_paths(record)) if isinstance(record, dict) else None
    if mapping is None:
        return None
    if mapping.turns:
        name, role, text = mapping.turns
        if not isinstance(record.get(name), list) or not all(isinstance(t, dict) for t in record[name]):
            return None
        renamed = dict(mapping.roles)
        return [{"role": renamed.get(_as_text(t.get(role)), _as_text(t.get(role))), "text": _as_text(t.get(text))}
                for t in record[name]]
    return [{"role": role, "text": "\n\n".join(x for f in fields if (x := _as_text(record.get(f))) or len(fields) == 1)}
            for role, fields in mapping.flat]


def write_turns(turns: list[dict[str, str]], learned: str = "assistant") -> tuple[str, list[dict[str, int]]]:
    """The transcript, and the spans of the texts of the role to be learned."""
    out, spans, at = [], [], 0
    for turn in turns:
        role, text = (_ESCAPE.sub(r"<\\\1|", turn[k]) for k in ("role", "text"))
        role = role.replace("%", "%25").replace("\n", "%0A")
        head, tail = f"{START}{role}\n", f"{END}\n"
        if turn["role"] == learned:
            spans.append({"start": at + len(head), "end": at + len(head) + len(text)})
        out += [head, text, tail]
        at += len(head) + len(text) + len(tail)
    return "".join(out), spans


def _plain(text: str) -> str:
    return _UNESCAPE.sub(r"<\1|", text)


def read_turns(transcript: str) -> list[dict[str, str]]:
    """The turns of a transcript, as they were before escaping."""
    return [{"role": _plain(role.replace("%0A", "\n").replace("%25", "%")), "text": _plain(text)}
            for role, text in _TURN.findall(transcript)]


def format_records(records: DataFrame, column: str = "record") -> DataFrame:
    """``records`` with ``formatted`` and ``loss_spans`` in place of the JSON column."""
    at = records.columns.index(column)
    rest = [c for c in records.dtypes if c[0] != column]
    schema = ", ".join(f"`{c}` {t}" for c, t in rest) + ", formatted string, loss_spans array<struct<start:int,end:int>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            done = []
            for text in batch.column(at).to_pylist():
                try:
                    turns = canonical_turns(json.loads(text or ""))
                except ValueError:
                    turns = None
                done.append((None, None) if turns is None else write_turns(turns))
            kept = [c for i, c in enumerate(batch.columns) if i != at]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array([f for f, _ in done], pa.string()), pa.array([s for _, s in done], kind)],
                [*(c for c, _ in rest), "formatted", "loss_spans"])

    return records.mapInArrow(run, schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """``formatted`` with its ``turns``, and ``loss_text``: all text under the loss spans, unescaped."""
    at, spans_at = formatted.columns.index("formatted"), formatted.columns.index("loss_spans")
    schema = ", ".join(f"`{c}` {t}" for c, t in formatted.dtypes) + f", turns {TURNS}, loss_text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts, spans = batch.column(at).to_pylist(), batch.column(spans_at).to_pylist()
            turns = [None if t is None else read_turns(t) for t in texts]
            loss = [None if t is None else "".join(_plain(t[s["start"]:s["end"]]) for s in own) for t, own in zip(texts, spans)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(turns, kind), pa.array(loss, pa.string())],
                                             [*batch.schema.names, "turns", "loss_text"])

    return formatted.mapInArrow(run, schema)
