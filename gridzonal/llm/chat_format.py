"""Chat formatting: conversations rendered by a template, with the spans to learn from marked.

Templates use a small, closed language: ``{{ value }}``, ``{% for message in messages %}``,
``{% if %}``, ``{% elif %}``, ``{% else %}`` and ``{% generation %}``, each with its end tag; messages are gone through once. Values
are strings, numbers, fields of a message, ``loop.first``, ``loop.last`` and ``loop.index``, joined by
``~``, compared by ``==``, ``!=`` and ``in``, combined by ``and``, ``or`` and ``not``, and passed through
filters by ``|``. A template can't call anything or reach any attribute of a Python object.

A template is parsed into a tree, its constant parts are computed once, and the rest becomes
Python closures. They take messages as a stream, so a conversation may be longer than memory.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
# Strings that mark something to this template or to common models, and so may not appear in a text as they are.
CONTROLS = (TURN, END, "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
TEMPLATE = (
    "{% for message in messages %}" + TURN + "{{ message.role | header }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}" + END + "\n{% endfor %}"
)
# A formatted conversation is cut into parts of about this many characters.
PART_CHARS = 1 << 22

Piece = tuple[str, bool]
Scope = dict[str, Any]


def control_pattern(least: str) -> re.Pattern[str]:
    """The control strings, with ``least`` or more backslashes after the first character."""
    return re.compile("|".join(rf"(?<={re.escape(c[0])})\\{least}(?={re.escape(c[1:])})" for c in CONTROLS))


ESCAPED, PLAIN = control_pattern("+"), re.compile("|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in CONTROLS))


def escape(text: str) -> str:
    """Put one more backslash after the first character of each control string."""
    return PLAIN.sub(r"\\", ESCAPED.sub(lambda m: m[0] + "\\", text))


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return ESCAPED.sub(lambda m: m[0][1:], text)


def header(text: str) -> str:
    """As ``escape``, in one line."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def read_header(text: str) -> str:
    """The text that ``header`` was given."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "header": header, "trim": str.strip, "upper": str.upper, "lower": str.lower}

# Values are ("const", value), ("get", name, field...), or an operator with its operands.
TOKEN = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|([A-Za-z]\w*)|(==|!=|[~|().\[\]]))""")


class Values:
    """Parser of one value; later methods bind tighter."""

    def __init__(self, source: str) -> None:
        self.source, self.tokens, at = source, [], 0
        while source[at:].strip():
            if not (m := TOKEN.match(source, at)):
                raise ValueError(f"can't read {source[at:]!r} in the template")
            self.tokens.append((m.lastindex, m[m.lastindex]))
            at = m.end()

    def next_is(self, *texts: str) -> str | None:
        if self.tokens and self.tokens[0][0] > 2 and self.tokens[0][1] in texts:
            return self.tokens.pop(0)[1]
        return None

    def whole(self) -> tuple:
        value = self.either()
        if self.tokens:
            raise ValueError(f"{self.tokens[0][1]!r} is out of place in {self.source!r}")
        return value

    def either(self) -> tuple:
        value = self.both()
        while self.next_is("or"):
            value = folded("or", value, self.both())
        return value

    def both(self) -> tuple:
        value = self.negated()
        while self.next_is("and"):
            value = folded("and", value, self.negated())
        return value

    def negated(self) -> tuple:
        return folded("not", self.negated()) if self.next_is("not") else self.compared()

    def compared(self) -> tuple:
        value = self.joined()
        while sign := self.next_is("==", "!=", "in"):
            value = folded(sign, value, self.joined())
        return value

    def joined(self) -> tuple:
        value = self.filtered()
        while self.next_is("~"):
            value = folded("~", value, self.filtered())
        return value

    def filtered(self) -> tuple:
        value = self.single()
        while self.next_is("|"):
            name = self.tokens.pop(0)[1] if self.tokens else ""
            if name not in FILTERS:
                raise ValueError(f"no filter {name!r}; there are {', '.join(FILTERS)}")
            value = folded(f"|{name}", value)
        return value

    def single(self) -> tuple:
        if not self.tokens:
            raise ValueError(f"a value is missing in {self.source!r}")
        kind, text = self.tokens.pop(0)
        if kind == 1:
            return "const", re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), text[1:-1])
        if kind == 2:
            return "const", int(text)
        if text == "(":
            value = self.either()
            if not self.next_is(")"):
                raise ValueError(f"a bracket is open in {self.source!r}")
            return value
        if kind != 3:
            raise ValueError(f"{text!r} is out of place in {self.source!r}")
        path = [text]
        while sign := self.next_is(".", "["):
            kind, field = self.tokens.pop(0) if self.tokens else (0, "")
            if kind != (3 if sign == "." else 1) or sign == "[" and not self.next_is("]"):
                raise ValueError(f"a field's name is missing in {self.source!r}")
            path.append(field.strip("'\""))
        return "get", *path


OPERATORS: dict[str, Callable[..., Any]] = {
    "~": lambda a, b: f"{a}{b}", "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "in": lambda a, b: str(a) in str(b),
    "and": lambda a, b: a and b, "or": lambda a, b: a or b, "not": lambda a: not a,
    **{f"|{name}": (lambda f: lambda a: f(str(a)))(f) for name, f in FILTERS.items()},
}


def folded(operator: str, *operands: tuple) -> tuple:
    """The operator's tree, or its value if all operands are constant."""
    if all(o[0] == "const" for o in operands):
        return "const", OPERATORS[operator](*(o[1] for o in operands))
    return operator, *operands


def value_closure(tree: tuple) -> Callable[[Scope], Any]:
    kind, *rest = tree
    if kind == "const":
        return lambda scope: rest[0]
    if kind == "get":
        name, *fields = rest

        def get(scope: Scope) -> Any:
            value = scope[name]
            for field in fields:
                value = value[field]
            return value

        return get
    apply, operands = OPERATORS[kind], [value_closure(o) for o in rest]
    return lambda scope: apply(*(o(scope) for o in operands))


def parse(template: str) -> list[tuple]:
    """The tree of a template: text, value, for, if and generation nodes."""
    parts = re.split(r"(\{%.*?%\}|\{\{.*?\}\})", template, flags=re.S)
    root: list[tuple] = []
    held, open_, looped = root, [], False
    for part in filter(None, parts):
        if part.startswith("{{"):
            tree = Values(part[2:-2]).whole()
            held.append(("text", str(tree[1])) if tree[0] == "const" else ("value", tree))
        elif not part.startswith("{%"):
            held.append(("text", part))
        else:
            word, _, rest = part[2:-2].strip().partition(" ")
            if word == "for" and (m := re.fullmatch(r"\s*([a-z]\w*)\s+in\s+messages\s*", rest)):
                if looped:
                    raise ValueError("messages come as a stream, so a template can go through them only once")
                looped = True
                open_.append((word, held))
                held.append(("for", m[1], body := []))
            elif word == "if":
                open_.append((word, held))
                held.append(("if", branches := [(Values(rest).whole(), body := [])]))
            elif word in ("elif", "else") and open_ and open_[-1][0] == "if":
                branches.append((Values(rest).whole() if word == "elif" else ("const", True), body := []))
            elif word == "generation":
                open_.append((word, held))
                held.append(("generation", body := []))
            elif word.startswith("end") and open_ and open_[-1][0] == word[3:]:
                body = open_.pop()[1]
                branches = next((x[-1][1] for kind, x in reversed(open_) if kind == "if"), [])
            else:
                raise ValueError(f"{part!r} is out of place in the template")
            held = body
    if open_:
        raise ValueError(f"{open_[-1][0]!r} has no end in the template")
    return root


def body_closure(nodes: list[tuple], learn: bool = False) -> Callable[[Scope], Iterator[Piece]]:
    """A function that renders ``nodes`` piece by piece, each with whether it is to be learnt."""
    steps: list[Callable[[Scope], Iterator[Piece]]] = []
    for kind, group in itertools.groupby(nodes, key=lambda node: node[0]):
        for node in [("text", "".join(n[1] for n in group))] if kind == "text" else group:
            steps.append(node_closure(node, learn))

    def render(scope: Scope) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)

    return render


def node_closure(node: tuple, learn: bool) -> Callable[[Scope], Iterator[Piece]]:
    kind, *rest = node
    if kind == "text":
        return lambda scope: iter([(rest[0], learn)])
    if kind == "value":
        value = value_closure(rest[0])
        return lambda scope: iter([(str(value(scope)), learn)])
    if kind == "generation":
        return body_closure(rest[0], True)
    if kind == "if":
        branches = []
        for test, body in rest[0]:
            if test[0] != "const" or test[1]:
                branches.append((value_closure(test), body_closure(body, learn)))
            if test[0] == "const" and test[1]:
                break
        return lambda scope: next((body(scope) for test, body in branches if test(scope)), iter(()))
    name, render = rest[0], body_closure(rest[1], learn)

    def repeat(scope: Scope) -> Iterator[Piece]:
        messages = iter(scope["messages"])
        following = next(messages, None)
        for index in itertools.count(1):
            if following is None:
                return
            message, following = following, next(messages, None)
            yield from render(scope | {name: message, "loop": {"index": index, "first": index == 1, "last": following is None}})

    return repeat


def compile_template(template: str) -> Callable[[Iterable[dict[str, str]]], Iterator[Piece]]:
    """A function from messages to pieces of text, each with whether it is to be learnt."""
    render = body_closure(parse(template))
    return lambda messages: render({"messages": messages})


FORMATTED = pa.schema([
    ("conversation", pa.int64()), ("part", pa.int32()), ("text", pa.string()),
    ("learnt", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])


def streamed_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def batched(rows: Iterable[tuple], schema: pa.Schema, size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about ``PART_CHARS`` by ``size``."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total >= PART_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", *, template: str = TEMPLATE,
) -> DataFrame:
    """``conversation``, ``part``, ``text`` and ``learnt``: each conversation rendered by ``template``.

    ``learnt`` lists the stretches of the part, by character, that generation tags enclose. All
    but very long conversations have one part, 0. Turns are taken by number, null first, and equal
    numbers by role and text; repeated rows are turns like others. A null role or text is empty.
    """
    compile_template(template)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = compile_template(template)

        def parts() -> Iterator[tuple]:
            for key, rows in itertools.groupby(streamed_rows(batches), key=lambda row: row[0]):
                held, learnt, length, part = [], [], 0, 0
                for piece, learn in pieces({"role": row[2], "text": row[3]} for row in rows):
                    if length >= PART_CHARS:
                        yield key, part, "".join(held), learnt
                        held, learnt, length, part = [], [], 0, part + 1
                    if learn and piece:
                        learnt.append({"start": length, "end": length + len(piece)})
                    held.append(piece)
                    length += len(piece)
                yield key, part, "".join(held), learnt

        return batched(parts(), FORMATTED, lambda row: len(row[2]) + 100)

    rows = turns.select(
        F.col(conversation).cast("long").alias("conversation"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
    )
    rows = rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
    return rows.mapInArrow(render, "conversation long, part int, text string, learnt array<struct<start: long, end: long>>")


DIGESTS = pa.schema([
    ("conversation", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader of the default template's output finds: one row per conversation.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn, ``loss_sha256`` the
    text to learn from, both without escapes; ``loss_chars`` and ``formatted_chars`` count characters.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            for key, parts in itertools.groupby(streamed_rows(batches), key=lambda row: row[0]):
                turns, loss, rest = hashlib.sha256(), hashlib.sha256(), ""
                n_turns = loss_chars = formatted_chars = 0
                for _, _, text, learnt in parts:
                    formatted_chars += len(text)
                    for span in learnt:
                        found = unescape(text[span["start"] : span["end"]])
                        loss.update(found.encode())
                        loss_chars += len(found)
                    *whole, rest = (rest + text).split(END + "\n")
                    for turn in whole:
                        role, _, content = turn.removeprefix(TURN).partition("\n")
                        turns.update(f"{read_header(role)}\n{unescape(content)}\n".encode())
                        n_turns += 1
                yield key, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars

        return batched(conversations(), DIGESTS, lambda row: 500)

    rows = formatted.repartition("conversation").sortWithinPartitions("conversation", "part")
    kind = "conversation long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return rows.mapInArrow(read, kind)
