"""A small, sandboxed template language for formatting conversations.

Templates hold text, ``{{ expression }}``, ``{% for x in list %}``, ``{% if %}`` with
``{% elif %}`` and ``{% else %}``, and ``{% generation %}``, which marks what a model is
trained to write.  Expressions know names, fields (``message.role``), strings, integers,
``== != in + and or not``, parentheses and named filters; there are no calls and no
access to Python objects.

A template is parsed to a syntax tree, constant parts are computed once, and each
remaining node becomes a Python closure.  Rendering yields (text, is generated) chunks
and walks lists lazily, so a conversation need not fit in memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

Chunks = Iterator[tuple[str, bool]]
TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
SYMBOL = re.compile(r"\s*(?:(\d+)|'([^']*)'|\"([^\"]*)\"|([A-Za-z_]\w*)|(==|!=|[+.()|]))")
WORDS = {"and", "or", "not", "in"}


class TemplateError(ValueError):
    """The template cannot be parsed, or names something that it was not given."""


class Constant(NamedTuple):
    value: Any


class Name(NamedTuple):
    name: str


class Field(NamedTuple):
    of: Any
    name: str


class Apply(NamedTuple):
    """An operator or filter on its operands."""

    operation: str
    operands: tuple


class Text(NamedTuple):
    value: Any


class Loop(NamedTuple):
    name: str
    items: Any
    body: list


class Choice(NamedTuple):
    test: Any
    then: list
    otherwise: list


class Generation(NamedTuple):
    body: list


def escape(text: str) -> str:
    """Put a backslash into each ``<|``, so that no control string is left; one that is
    there already gets another, which makes this reversible."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_line(text: str) -> str:
    """``escape`` for a text that must stay on one line."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_line(text: str) -> str:
    """The text that ``escape_line`` was given."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


FILTERS: dict[str, Callable[[Any], Any]] = {
    "escape": escape, "escape_line": escape_line, "trim": str.strip, "upper": str.upper, "lower": str.lower, "length": len}
OPERATORS: dict[str, Callable[..., Any]] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "in": lambda a, b: a in b, "+": lambda a, b: a + b,
    "not": lambda a: not a}


class _Expression:
    """Recursive descent over the symbols of one expression."""

    def __init__(self, source: str):
        self.source, self.symbols, at = source, [], 0
        while at < len(source.rstrip()):
            m = SYMBOL.match(source, at)
            if not m:
                raise TemplateError(f"unexpected text in {source!r}")
            number, single, double, word, sign = m.groups()
            text = single if single is not None else double
            self.symbols.append(("value", int(number)) if number else ("value", text) if text is not None
                                else ("sign", word) if word in WORDS else ("name", word) if word else ("sign", sign))
            at = m.end()

    def take(self, *signs: str) -> str | None:
        if self.symbols and self.symbols[0][0] == "sign" and self.symbols[0][1] in signs:
            return self.symbols.pop(0)[1]
        return None

    def whole(self) -> Any:
        tree = self.either()
        if self.symbols:
            raise TemplateError(f"unexpected {self.symbols[0][1]!r} in {self.source!r}")
        return tree

    def either(self) -> Any:
        tree = self.both()
        while self.take("or"):
            tree = _fold(Apply("or", (tree, self.both())))
        return tree

    def both(self) -> Any:
        tree = self.negated()
        while self.take("and"):
            tree = _fold(Apply("and", (tree, self.negated())))
        return tree

    def negated(self) -> Any:
        return _fold(Apply("not", (self.negated(),))) if self.take("not") else self.compared()

    def compared(self) -> Any:
        tree = self.sum()
        while sign := self.take("==", "!=", "in"):
            tree = _fold(Apply(sign, (tree, self.sum())))
        return tree

    def sum(self) -> Any:
        tree = self.filtered()
        while self.take("+"):
            tree = _fold(Apply("+", (tree, self.filtered())))
        return tree

    def filtered(self) -> Any:
        tree = self.single()
        while self.take("|"):
            name = self.name()
            if name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            tree = _fold(Apply(name, (tree,)))
        return tree

    def name(self) -> str:
        if not self.symbols or self.symbols[0][0] != "name":
            raise TemplateError(f"a name is missing in {self.source!r}")
        return self.symbols.pop(0)[1]

    def single(self) -> Any:
        if self.take("("):
            tree = self.either()
            if not self.take(")"):
                raise TemplateError(f"')' is missing in {self.source!r}")
            return tree
        if self.symbols and self.symbols[0][0] == "value":
            return Constant(self.symbols.pop(0)[1])
        tree = Name(self.name())
        while self.take("."):
            tree = Field(tree, self.name())
        return tree


def _fold(tree: Apply) -> Any:
    """The value of an operation on constants, or the operation itself."""
    if all(isinstance(x, Constant) for x in tree.operands):
        return Constant(_expression(tree)({}))
    return tree


def _expression(tree: Any) -> Callable[[dict], Any]:
    """The closure that computes an expression from the names in scope."""
    if isinstance(tree, Constant):
        return lambda scope: tree.value
    if isinstance(tree, Name):
        def named(scope: dict) -> Any:
            if tree.name not in scope:
                raise TemplateError(f"nothing is named {tree.name!r}")
            return scope[tree.name]
        return named
    if isinstance(tree, Field):
        of = _expression(tree.of)

        def field(scope: dict) -> Any:
            value = of(scope)
            if not isinstance(value, dict) or tree.name not in value:
                raise TemplateError(f"no field {tree.name!r}")
            return value[tree.name]
        return field
    operands = [_expression(x) for x in tree.operands]
    if tree.operation in ("and", "or"):
        first, second = operands
        return (lambda scope: first(scope) and second(scope)) if tree.operation == "and" else (
            lambda scope: first(scope) or second(scope))
    apply = OPERATORS.get(tree.operation) or FILTERS[tree.operation]
    return lambda scope: apply(*(x(scope) for x in operands))


def parse(source: str) -> list:
    """The syntax tree of a template, with constant parts already computed."""
    parts, at = [], 0
    for m in TAG.finditer(source):
        parts += [("text", source[at : m.start()]), ("value", m[1]) if m[1] is not None else ("tag", m[2].strip())]
        at = m.end()
    parts.append(("text", source[at:]))
    tree, end = _block(parts, ())
    assert end is None
    return tree


def _block(parts: list[tuple[str, str]], until: tuple[str, ...]) -> tuple[list, str | None]:
    """Nodes up to a tag that begins with a word of ``until``, and that tag."""
    out: list = []

    def add(value: Any) -> None:
        """Append an output, joined to a constant text before it if both are constant."""
        if isinstance(value, Constant) and out and isinstance(out[-1], Text) and isinstance(out[-1].value, Constant):
            out[-1] = Text(Constant(str(out[-1].value.value) + str(value.value)))
        elif value != Constant(""):
            out.append(Text(value))

    while parts:
        kind, source = parts.pop(0)
        if kind != "tag":
            add(Constant(source) if kind == "text" else _Expression(source).whole())
            continue
        word, _, rest = source.partition(" ")
        if word in until:
            return out, source
        if word == "for" and (m := re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.DOTALL)):
            body, _ = _block(parts, ("endfor",))
            out.append(Loop(m[1], _Expression(m[2]).whole(), body))
        elif word == "generation":
            out.append(Generation(_block(parts, ("endgeneration",))[0]))
        elif word == "if":
            for node in _choice(parts, rest):
                if isinstance(node, Text):
                    add(node.value)
                else:
                    out.append(node)
        else:
            raise TemplateError(f"unexpected tag {source!r}")
    if until:
        raise TemplateError(f"{until[-1]!r} is missing")
    return out, None


def _choice(parts: list[tuple[str, str]], test: str) -> list:
    tree = _Expression(test).whole()
    then, end = _block(parts, ("elif", "else", "endif"))
    otherwise = []
    if end.startswith("elif"):
        otherwise = _choice(parts, end[4:])
    elif end == "else":
        otherwise, _ = _block(parts, ("endif",))
    if isinstance(tree, Constant):
        return then if tree.value else otherwise
    return [Choice(tree, then, otherwise)]


def _nodes(tree: list) -> Callable[[dict, bool], Chunks]:
    """The closure that renders a list of nodes one after another."""
    steps = [_node(x) for x in tree]

    def render(scope: dict, generated: bool) -> Chunks:
        for step in steps:
            yield from step(scope, generated)
    return render


def _node(node: Any) -> Callable[[dict, bool], Iterable[tuple[str, bool]]]:
    if isinstance(node, Text):
        if isinstance(node.value, Constant):
            text = str(node.value.value)
            return lambda scope, generated: ((text, generated),)
        value = _expression(node.value)
        return lambda scope, generated: ((str(value(scope)), generated),)
    if isinstance(node, Generation):
        inside = _nodes(node.body)
        return lambda scope, generated: inside(scope, True)
    if isinstance(node, Choice):
        test, then, otherwise = _expression(node.test), _nodes(node.then), _nodes(node.otherwise)
        return lambda scope, generated: (then if test(scope) else otherwise)(scope, generated)
    items, body = _expression(node.items), _nodes(node.body)

    def loop(scope: dict, generated: bool) -> Chunks:
        for item in items(scope):
            yield from body({**scope, node.name: item}, generated)
    return loop


def compile_template(source: str) -> Callable[..., Chunks]:
    """A function that renders the template with the names given as arguments."""
    render = _nodes(parse(source))
    return lambda **names: render(names, False)
