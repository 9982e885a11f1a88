"""Chat templates: a small sandboxed template language compiled to Python closures.

A template has text, ``{{ value }}`` and the tags ``{% for name in value %}``, ``{% if value %}`` with ``{% elif %}`` and
``{% else %}``, and ``{% generation %}``, which marks what a model shall learn to write; each block ends with
``{% end... %}``. Values are names, fields (``turn.role``), strings, numbers, ``==``, ``!=``, ``+``, ``and``, ``or``, ``not``, brackets and the filters ``trim``, ``upper``, ``lower`` and ``escape``.
There are no calls, no attributes of Python objects and no loops without an end.

Control strings of templates start with ``<|``. ``escape`` puts a backslash between the two
characters wherever a text has them, so that no text can pose as a control string, and ``unescape`` takes it out again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import Any

Context = dict[str, Any]
# A part of the output, and whether it is to be learned.
Part = tuple[str, bool]
Value = Callable[[Context], Any]
Renderer = Callable[[Context, bool], Iterator[Part]]

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKEN = re.compile(r"""\s*(?:(?P<string>"(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*')|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<mark>==|!=|[.+|()]))""")
_ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """A template that does not follow the language."""


class Constant:
    """A value that is known when the template is compiled."""

    def __init__(self, value: Any):
        self.value = value

    def __call__(self, _: Context) -> Any:
        return self.value


def escape(text: str) -> str:
    """``text`` without any ``<|``; ``unescape`` gives it back."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _text(value: Any) -> str:
    return "" if value is None else str(value)


FILTERS: dict[str, Callable[[str], str]] = {"trim": str.strip, "upper": str.upper, "lower": str.lower, "escape": escape}


class _Parser:
    """Recursive descent from the text of a template to closures; constant parts are folded on the way."""

    def __init__(self, source: str):
        self.parts = _TAG.split(source)
        self.at = 0
        self.tokens: list[tuple[str, str]] = []

    # Values

    def value(self, source: str) -> Value:
        self.tokens = []
        place, source = 0, source.strip()
        while place < len(source):
            if not (found := _TOKEN.match(source, place)):
                raise TemplateError(f"cannot read {source[place:]!r}")
            self.tokens.append((str(found.lastgroup), found[found.lastgroup or 0]))
            place = found.end()
        self.tokens.append(("end", ""))
        value = self._either()
        if self.tokens[0][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in {source!r}")
        return value

    def _next(self, *wanted: str) -> str:
        """The next token if it is one of ``wanted``, else nothing."""
        kind, token = self.tokens[0]
        if kind in ("mark", "name") and token in wanted:
            self.tokens.pop(0)
            return token
        return ""

    @staticmethod
    def _fold(result: Value, *inputs: Value) -> Value:
        return Constant(result({})) if all(isinstance(i, Constant) for i in inputs) else result

    def _either(self) -> Value:
        left = self._both()
        while self._next("or"):
            left = self._joined(left, self._both(), lambda a, b: a() or b())
        return left

    def _both(self) -> Value:
        left = self._not()
        while self._next("and"):
            left = self._joined(left, self._not(), lambda a, b: a() and b())
        return left

    def _not(self) -> Value:
        if self._next("not"):
            inner = self._not()
            return self._fold(lambda context: not inner(context), inner)
        left = self._sum()
        if sign := self._next("==", "!="):
            return self._joined(left, self._sum(), lambda a, b: (a() == b()) == (sign == "=="))
        return left

    def _sum(self) -> Value:
        left = self._filtered()
        while self._next("+"):
            left = self._joined(left, self._filtered(), lambda a, b: a() + b())
        return left

    def _joined(self, left: Value, right: Value, operator: Callable[[Callable[[], Any], Callable[[], Any]], Any]) -> Value:
        return self._fold(lambda context: operator(lambda: left(context), lambda: right(context)), left, right)

    def _filtered(self) -> Value:
        value = self._atom()
        while self._next("|"):
            name = self.tokens.pop(0)[1]
            if name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            value = self._through(FILTERS[name], value)
        return value

    def _through(self, change: Callable[[str], str], value: Value) -> Value:
        return self._fold(lambda context: change(_text(value(context))), value)

    def _atom(self) -> Value:
        if self._next("("):
            value = self._either()
            if not self._next(")"):
                raise TemplateError("a bracket is not closed")
            return value
        kind, token = self.tokens.pop(0)
        if kind == "string":
            return Constant(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), token[1:-1], flags=re.S))
        if kind == "number":
            return Constant(int(token))
        if kind != "name":
            raise TemplateError(f"a value is missing before {token!r}")
        path = [token]
        while self._next("."):
            path.append(self.tokens.pop(0)[1])

        def look_up(context: Context) -> Any:
            found: Any = context
            for name in path:
                found = found.get(name) if isinstance(found, dict) else None
            return found

        return look_up

    # Blocks

    def block(self, ends: tuple[str, ...] = ()) -> tuple[Renderer, str]:
        """Everything up to one of the tags ``ends``, and that tag."""
        steps: list[Renderer | str] = []
        while self.at < len(self.parts):
            part = self.parts[self.at]
            self.at += 1
            if part.startswith("{{"):
                value = self.value(part[2:-2])
                steps.append(_text(value({})) if isinstance(value, Constant) else self._shown(value))
            elif part.startswith("{%"):
                tag = part[2:-2].strip()
                word, _, rest = tag.partition(" ")
                if word in ends:
                    return self._sequence(steps), tag
                steps.append(self._tag(word, rest.strip()))
            else:
                steps.append(part)
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return self._sequence(steps), ""

    def _tag(self, word: str, rest: str) -> Renderer:
        if word == "generation":
            inner, _ = self.block(("endgeneration",))
            return lambda context, _: inner(context, True)
        if word == "for" and (found := re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)):
            name, values = found[1], self.value(found[2])
            inner, _ = self.block(("endfor",))

            def loop(context: Context, learned: bool) -> Iterator[Part]:
                for item in values(context) or ():
                    yield from inner(context | {name: item}, learned)

            return loop
        if word == "if":
            return self._choice(self.value(rest))
        raise TemplateError(f"no tag {word!r}")

    def _choice(self, test: Value) -> Renderer:
        then, tag = self.block(("elif", "else", "endif"))
        other: Renderer = self._sequence([])
        if tag.startswith("elif"):
            other = self._choice(self.value(tag[4:]))
        elif tag == "else":
            other, _ = self.block(("endif",))
        if isinstance(test, Constant):
            return then if test.value else other
        return lambda context, learned: (then if test(context) else other)(context, learned)

    @staticmethod
    def _shown(value: Value) -> Renderer:
        def show(context: Context, learned: bool) -> Iterator[Part]:
            yield _text(value(context)), learned

        return show

    @staticmethod
    def _sequence(steps: list[Renderer | str]) -> Renderer:
        joined: list[Renderer | str] = []
        for step in steps:
            if isinstance(step, str) and joined and isinstance(joined[-1], str):
                joined[-1] += step
            elif step != "":
                joined.append(step)

        def render(context: Context, learned: bool) -> Iterator[Part]:
            for step in joined:
                if isinstance(step, str):
                    yield step, learned
                else:
                    yield from step(context, learned)

        return render


def compile_template(source: str) -> Callable[[Context], Iterator[Part]]:
    """A function that renders ``source`` with a context, part by part: text, and whether it is to be learned."""
    render, _ = _Parser(source).block()
    return lambda context: (part for part in render(context, False) if part[0])
