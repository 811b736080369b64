"""Parser for chat templates, which use a small subset of the Jinja language.

    {{ expression }}    {# comment #}    {% set name = expression %}
    {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}
    {% for name in expression %} ... {% endfor %}
    {% generation %} ... {% endgeneration %}

A minus sign inside a delimiter strips the adjacent whitespace. Expressions support strings,
integers, ``true``, ``false``, ``none``, lists, names, ``a.b``, ``a[b]``, filters such as
``a | trim``, ``a if b else c``, and the operators in ``PRECEDENCE_LEVELS``.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

# Operators from lowest to highest precedence; only "not" is unary.
PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", "<=", ">", ">=", "in", "not in"),
    ("+", "-"),
    ("~",),
    ("%",),
)

_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_OPENING = re.compile(r"\{([{%#])(-?)")
_TOKEN = re.compile(
    rf"\s*(-?[%}}]\}}|{_STRING}|not\s+in\b|\w+|[=!<>]=|[-+~%<>=|.,()\[\]])", re.S
)
_LITERALS = {"true": True, "false": False, "none": None}
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature the sandbox does not support."""


@dataclass(frozen=True)
class Node:
    """A node of the syntax tree.

    Expressions are ``constant``, ``name``, ``apply`` (an operator or a filter) and ``choose``.
    Statements are ``block``, ``write``, ``choose``, ``set``, ``for`` and ``generation``.
    """

    kind: str
    value: Any = None
    children: tuple["Node", ...] = ()


def parse(source: str) -> Node:
    try:
        return _Parser(source).block(None)[0]
    except RecursionError:
        raise TemplateError("The template is nested too deeply") from None


def _tokenize(source: str) -> Iterator[str | Node]:
    """Yield literal text as constant nodes and the tokens of each tag as strings."""
    pos, strip_next = 0, False
    while True:
        opening = _OPENING.search(source, pos)
        text = source[pos : opening and opening.start()]
        text = text.lstrip() if strip_next else text
        yield Node("constant", text.rstrip() if opening and opening[2] else text)
        if not opening:
            return
        pos = opening.end()
        if opening[1] == "#":
            if (end := source.find("#}", pos)) < 0:
                raise TemplateError("A comment is not closed")
            pos, strip_next = end + 2, source[end - 1] == "-"
            continue
        token = "{" + opening[1]
        while not token.endswith("}"):
            yield "not in" if token.split() == ["not", "in"] else token
            if not (token_match := _TOKEN.match(source, pos)):
                raise TemplateError(
                    f"Cannot read {source[pos : pos + 20]!r} inside a tag"
                )
            pos, token = token_match.end(), token_match[1]
        strip_next = token[0] == "-"
        yield token.lstrip("-")


class _Parser:
    def __init__(self, source: str):
        self._ahead = [None, *reversed(list(_tokenize(source)))]

    def block(self, *end_tags: str | None) -> tuple[Node, str | None]:
        """Parse up to an end tag and return the block and that tag. None means end of input."""
        statements = []
        while True:
            token = self._take()
            if isinstance(token, Node):
                statements.append(Node("write", None, (token,)))
            elif token == "{{":
                statements.append(Node("write", None, (self._expression_before("}}"),)))
            elif (tag := token and self._take()) in end_tags:
                return Node("block", None, tuple(statements)), tag
            else:
                statements.append(self._statement(tag, end_tags[-1]))

    def _statement(self, tag: str | None, end_tag: str | None) -> Node:
        match tag:
            case "if":
                return self._conditional()
            case "set":
                return Node(
                    "set", self._name_before("="), (self._expression_before("%}"),)
                )
            case "for":
                name = self._name_before("in")
                items = self._expression_before("%}")
                return Node("for", name, (items, self._body("endfor")))
            case "generation":
                self._expect("%}")
                return Node("generation", None, (self._body("endgeneration"),))
        raise TemplateError(
            f"Unexpected tag {tag!r}" if tag else f"The template lacks {end_tag!r}"
        )

    def _conditional(self) -> Node:
        condition = self._expression_before("%}")
        then, tag = self.block("elif", "else", "endif")
        if tag == "elif":
            return Node("choose", None, (condition, then, self._conditional()))
        self._expect("%}")
        otherwise = self._body("endif") if tag == "else" else Node("block")
        return Node("choose", None, (condition, then, otherwise))

    def _body(self, end_tag: str) -> Node:
        body, _ = self.block(end_tag)
        self._expect("%}")
        return body

    def _expression_before(self, terminator: str) -> Node:
        expression = self._expression()
        self._expect(terminator)
        return expression

    def _expression(self) -> Node:
        value = self._operation(0)
        if not self._accept("if"):
            return value
        condition = self._operation(0)
        otherwise = self._expression() if self._accept("else") else Node("constant")
        return Node("choose", None, (condition, value, otherwise))

    def _operation(self, level: int) -> Node:
        if level == len(PRECEDENCE_LEVELS):
            return self._postfixed(self._atom())
        if PRECEDENCE_LEVELS[level] == ("not",):
            if self._accept("not"):
                return Node("apply", "not", (self._operation(level),))
            return self._operation(level + 1)
        left = self._operation(level + 1)
        while operator := self._accept(*PRECEDENCE_LEVELS[level]):
            right = self._operation(level + 1)
            branches = {"and": (right, left), "or": (left, right)}.get(operator)
            left = (
                Node("choose", None, (left, *branches))
                if branches
                else Node("apply", operator, (left, right))
            )
        return left

    def _postfixed(self, value: Node) -> Node:
        while op := self._accept(".", "[", "|"):
            if op == "|":
                name = self._name()
                arguments = self._list_before(")") if self._accept("(") else ()
                value = Node("apply", name, (value, *arguments))
            else:
                key = (
                    Node("constant", self._name())
                    if op == "."
                    else self._expression_before("]")
                )
                value = Node("apply", ".", (value, key))
        return value

    def _atom(self) -> Node:
        if self._accept("("):
            return self._expression_before(")")
        if self._accept("["):
            return Node("apply", "[]", self._list_before("]"))
        if self._accept("-"):
            return Node("apply", "-", (Node("constant", 0), self._atom()))
        token = self._ahead[-1]
        if token[0] in "'\"":
            text = re.sub(
                r"(?s)\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), self._take()[1:-1]
            )
            return Node("constant", text)
        if token.isdecimal():
            return Node("constant", int(self._take()))
        if token.lower() in _LITERALS:
            return Node("constant", _LITERALS[self._take().lower()])
        return Node("name", self._name())

    def _list_before(self, terminator: str) -> tuple[Node, ...]:
        items = []
        while not self._accept(terminator):
            if items:
                self._expect(",")
            items.append(self._expression())
        return tuple(items)

    def _name_before(self, terminator: str) -> str:
        name = self._name()
        self._expect(terminator)
        return name

    def _name(self) -> str:
        if not (token := self._take()).isidentifier():
            raise TemplateError(f"Expected a name but found {token!r}")
        return token

    def _expect(self, token: str) -> None:
        if not self._accept(token):
            raise TemplateError(f"Expected {token!r} but found {self._ahead[-1]!r}")

    def _accept(self, *tokens: str) -> str | None:
        return self._take() if self._ahead[-1] in tokens else None

    def _take(self) -> str | Node | None:
        return self._ahead.pop()
