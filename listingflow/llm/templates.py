"""A small, closed template language for chat formats, compiled to Python closures.

A template is text with ``{{ expression }}`` and these statements::

    {% for name in expression %} ... {% endfor %}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}

``{%-`` and ``-%}`` take the white space beside them away. Expressions know strings, whole
numbers, ``true``, ``false``, names, ``a.b``, ``+``, ``==``, ``!=``, ``not``, ``and``, ``or``,
brackets and ``| filter``. Inside a loop, ``loop.first``, ``loop.last`` and ``loop.index``
(from 1) tell the place. ``a.b`` only looks up keys of mappings and nothing can be called,
so a template reaches no Python object but the values that it is given.

The source becomes a syntax tree, constant parts of the tree are worked out once, and
what is left becomes nested closures. They render lazily: a loop asks for the next
message only when the one before has been written.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

# What closures yield besides text: where generated text begins and ends, and
# where a turn of an outermost loop is complete.
BEGIN, END, TURN = object(), object(), object()

_PIECES = re.compile(r"((?:\s*\{%-|\{%)(?:(?!%\}).)*%\}(?:(?<=-%\})\s*)?|\{\{.*?\}\})", re.DOTALL)
_TOKENS = re.compile(r"""\s*("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|\d+|\w+|==|!=|[.+|()])""")
_WORDS = {"true": True, "false": False}
_RESERVED = {"and", "or", "not", "in"}


class TemplateError(ValueError):
    """The template can't be read."""


@dataclass
class Node:
    """A part of the syntax tree: its kind, a value (a constant, name or key) and its parts."""

    kind: str
    value: Any = None
    parts: tuple[Node, ...] = ()


class _Expression:
    """Reads one expression, the operators that bind least first."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.rstrip()
        while at < len(source):
            found = _TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"unexpected text: {source[at:]!r}")
            self.tokens.append(found[1])
            at = found.end()

    def read(self) -> Node:
        node = self._either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")
        return node

    def _take(self, *wanted: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and self.tokens[0] in wanted else None

    def _next(self) -> str:
        if not self.tokens:
            raise TemplateError("the expression ends too early")
        return self.tokens.pop(0)

    def _either(self) -> Node:
        node = self._both()
        while self._take("or"):
            node = Node("or", parts=(node, self._both()))
        return node

    def _both(self) -> Node:
        node = self._negated()
        while self._take("and"):
            node = Node("and", parts=(node, self._negated()))
        return node

    def _negated(self) -> Node:
        return Node("not", parts=(self._negated(),)) if self._take("not") else self._compared()

    def _compared(self) -> Node:
        node = self._sum()
        while operator := self._take("==", "!="):
            node = Node(operator, parts=(node, self._sum()))
        return node

    def _sum(self) -> Node:
        node = self._filtered()
        while self._take("+"):
            node = Node("+", parts=(node, self._filtered()))
        return node

    def _filtered(self) -> Node:
        node = self._value()
        while self._take("|"):
            node = Node("filter", self._next(), (node,))
        return node

    def _value(self) -> Node:
        token = self._next()
        if token == "(":
            node = self._either()
            if not self._take(")"):
                raise TemplateError("a bracket is not closed")
        elif token[0] in "\"'" or token.isdecimal():
            node = Node("constant", ast.literal_eval(token))
        elif token in _WORDS:
            node = Node("constant", _WORDS[token])
        elif token.isidentifier() and token not in _RESERVED:
            node = Node("name", token)
        else:
            raise TemplateError(f"unexpected {token!r}")
        while self._take("."):
            node = Node("key", self._next(), (node,))
        return node


def parse(source: str) -> Node:
    """The syntax tree of a template."""
    pieces = _PIECES.split(source)

    def block(*ends: str) -> tuple[Node, str]:
        """Everything up to a statement that starts with one of ``ends``, and that statement."""
        parts: list[Node] = []
        while pieces:
            piece = pieces.pop(0)
            if piece.startswith("{{"):
                parts.append(Node("write", parts=(_Expression(piece[2:-2]).read(),)))
            elif not _PIECES.fullmatch(piece):
                parts.append(Node("write", parts=(Node("constant", piece),)))
            else:
                statement = piece.strip()[2:-2].strip("-").strip()
                word = statement.partition(" ")[0]
                if word in ends:
                    return Node("block", parts=tuple(parts)), statement
                parts.append(compound(word, statement[len(word):]))
        if ends:
            raise TemplateError(f"{' or '.join(ends)} is missing")
        return Node("block", parts=tuple(parts)), ""

    def compound(word: str, rest: str) -> Node:
        if word == "for":
            name, found, many = rest.strip().partition(" in ")
            if not found or not name.strip().isidentifier():
                raise TemplateError(f"can't read the loop {rest.strip()!r}")
            return Node("for", name.strip(), (_Expression(many).read(), block("endfor")[0]))
        if word == "generation":
            return Node("generation", parts=(block("endgeneration")[0],))
        if word in ("if", "elif"):
            then, end = block("elif", "else", "endif")
            other = Node("block")
            if end.startswith("elif"):
                other = compound("elif", end[4:])
            elif end == "else":
                other = block("endif")[0]
            return Node("if", parts=(_Expression(rest).read(), then, other))
        raise TemplateError(f"unknown statement {word!r}")

    return block()[0]


_OPERATORS: dict[str, Callable[..., Any]] = {
    "+": lambda a, b: a + b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b,
    "not": lambda a: not a, "and": lambda a, b: a and b, "or": lambda a, b: a or b,
}


def fold(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Node:
    """The same tree with its constant parts worked out and neighbouring text joined."""
    parts = tuple(fold(part, filters) for part in node.parts)
    fixed = [part.value for part in parts if part.kind == "constant"]
    if node.kind == "filter" and node.value not in filters:
        raise TemplateError(f"unknown filter {node.value!r}")
    if node.kind in _OPERATORS and len(fixed) == len(parts):
        return Node("constant", _OPERATORS[node.kind](*fixed))
    if node.kind == "filter" and fixed:
        return Node("constant", filters[node.value](*fixed))
    if node.kind == "write" and fixed:
        return Node("text", str(fixed[0]))
    if node.kind == "if" and parts[0].kind == "constant":
        return parts[1] if parts[0].value else parts[2]
    if node.kind == "block":
        joined: list[Node] = []
        for part in (inner for part in parts for inner in (part.parts if part.kind == "block" else (part,))):
            if part.kind == "text" and joined and joined[-1].kind == "text":
                joined[-1] = Node("text", joined[-1].value + part.value)
            elif part.kind != "text" or part.value:
                joined.append(part)
        parts = tuple(joined)
    return Node(node.kind, node.value, parts)


def _value(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Callable[[dict], Any]:
    """A closure that works an expression out for the names in scope."""
    value, parts = node.value, [_value(part, filters) for part in node.parts]
    if node.kind == "constant":
        return lambda scope: value
    if node.kind == "name":
        def named(scope: dict) -> Any:
            if value not in scope:
                raise TemplateError(f"unknown name {value!r}")
            return scope[value]
        return named
    if node.kind == "key":
        def looked_up(scope: dict) -> Any:
            held = parts[0](scope)
            if not isinstance(held, dict) or value not in held:
                raise TemplateError(f"unknown key {value!r}")
            return held[value]
        return looked_up
    if node.kind == "filter":
        change = filters[value]
        return lambda scope: change(parts[0](scope))
    if node.kind == "and":
        return lambda scope: parts[0](scope) and parts[1](scope)
    if node.kind == "or":
        return lambda scope: parts[0](scope) or parts[1](scope)
    operator = _OPERATORS[node.kind]
    return lambda scope: operator(*[part(scope) for part in parts])


def _writer(node: Node, filters: Mapping[str, Callable[[str], str]], depth: int = 0) -> Callable[[dict], Iterator]:
    """A closure that yields the text and marks of a statement."""
    if node.kind == "text":
        return lambda scope: iter((node.value,))
    if node.kind == "write":
        value = _value(node.parts[0], filters)
        return lambda scope: iter((str(value(scope)),))
    if node.kind == "if":
        test = _value(node.parts[0], filters)
        then, other = (_writer(part, filters, depth) for part in node.parts[1:])
        return lambda scope: then(scope) if test(scope) else other(scope)
    if node.kind == "for":
        many, body, outermost = _value(node.parts[0], filters), _writer(node.parts[1], filters, depth + 1), not depth

        def loop(scope: dict) -> Iterator:
            rest, nothing = iter(many(scope)), object()
            item, index = next(rest, nothing), 1
            while item is not nothing:
                following = next(rest, nothing)
                place = {"first": index == 1, "last": following is nothing, "index": index}
                yield from body(scope | {node.value: item, "loop": place})
                if outermost:
                    yield TURN
                item, index = following, index + 1
        return loop
    parts = [_writer(part, filters, depth + (node.kind == "generation")) for part in node.parts]

    def block(scope: dict) -> Iterator:
        if node.kind == "generation":
            yield BEGIN
        for part in parts:
            yield from part(scope)
        if node.kind == "generation":
            yield END
    return block


def compile_template(source: str, filters: Mapping[str, Callable[[str], str]]) -> Callable[[dict], Iterator]:
    """A function that renders the template for given names, piece by piece.

    It yields text, ``BEGIN`` and ``END`` around generated text, and ``TURN`` after each
    turn of an outermost loop. Raises ``TemplateError`` for templates that can't be read.
    """
    return _writer(fold(parse(source), filters), filters)
