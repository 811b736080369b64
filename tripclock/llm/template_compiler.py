"""Compile a chat template's syntax tree into Python closures.

The language is sandboxed by design: a template can only read the plain values passed to it, using
the functions in ``FUNCTIONS``. It has no access to Python attributes, arbitrary calls or ``eval``.
"""

import json
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

from tripclock.llm.template_syntax import Node, TemplateError


class Output:
    """Rendered text and the (start, end) code point offsets of its generation blocks."""

    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []


Closure = Callable[[dict[str, Any], Output], Any]


def as_text(value: Any) -> str:
    return "" if value is None else str(value)


def _get_item(container: Any, key: Any) -> Any:
    """Return an item from a dict, list or string, or None if it does not exist."""
    if isinstance(container, dict):
        return container.get(key)
    if isinstance(container, list | str) and isinstance(key, int):
        return container[key] if -len(container) <= key < len(container) else None
    return None


FUNCTIONS: Mapping[str, Callable] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not in": lambda item, container: item not in container,
    "not": operator.not_,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: as_text(left) + as_text(right),
    ".": _get_item,
    "[]": lambda *items: list(items),
    "default": lambda value, fallback: fallback if value is None else value,
    "length": len,
    "trim": lambda value: as_text(value).strip(),
    "lower": lambda value: as_text(value).lower(),
    "upper": lambda value: as_text(value).upper(),
    "capitalize": lambda value: as_text(value).capitalize(),
    "replace": lambda value, old, new: as_text(value).replace(old, new),
    "tojson": lambda value: json.dumps(value, ensure_ascii=False),
}


def walk(node: Node) -> Iterator[Node]:
    yield node
    for child in node.children:
        yield from walk(child)


def fold_constants(
    tree: Node, constants: Mapping[str, Any], functions: Mapping[str, Callable]
) -> Node:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent text."""
    for node in walk(tree):
        if node.kind == "apply" and node.value not in functions:
            raise TemplateError(f"There is no filter {node.value!r}")
        if node.kind in ("set", "for") and node.value in constants:
            raise TemplateError(f"{node.value!r} is a constant and cannot be assigned")

    def fold(node: Node) -> Node:
        if (
            node.kind == "choose"
            and (condition := fold(node.children[0])).kind == "constant"
        ):
            return fold(node.children[1 if condition.value else 2])
        children = tuple(map(fold, node.children))
        if node.kind == "name" and node.value in constants:
            return Node("constant", constants[node.value])
        if node.kind == "apply" and all(child.kind == "constant" for child in children):
            return Node(
                "constant", functions[node.value](*(child.value for child in children))
            )
        return Node(
            node.kind,
            node.value,
            _merge_adjacent_text(children) if node.kind == "block" else children,
        )

    return fold(tree)


def _merge_adjacent_text(statements: tuple[Node, ...]) -> tuple[Node, ...]:
    merged, text = [], ""
    flattened = (
        child
        for node in statements
        for child in (node.children if node.kind == "block" else [node])
    )
    for statement in (*flattened, None):
        if (
            statement
            and statement.kind == "write"
            and statement.children[0].kind == "constant"
        ):
            text += as_text(statement.children[0].value)
        else:
            merged += [
                text and Node("write", None, (Node("constant", text),)),
                statement,
            ]
            text = ""
    return tuple(filter(None, merged))


def compile_node(node: Node, functions: Mapping[str, Callable]) -> Closure:
    """Return a closure that takes a scope and an output, and evaluates or renders the node."""
    value = node.value
    children = [compile_node(child, functions) for child in node.children]
    match node.kind, children:
        case "constant", []:
            return lambda scope, out: value
        case "name", []:
            return lambda scope, out: scope.get(value)
        case "apply", _:
            function = functions[value]
            return lambda scope, out: function(
                *[child(scope, out) for child in children]
            )
        case "choose", [condition, then, otherwise]:
            return lambda scope, out: (then if condition(scope, out) else otherwise)(
                scope, out
            )
        case "set", [expression]:
            return lambda scope, out: scope.update({value: expression(scope, out)})
        case "for", [items_expression, body]:

            def render_loop(scope: dict, out: Output) -> None:
                items = items_expression(scope, out) or []
                run_loop(value, items, body, scope, out, first=0, length=len(items))

            return render_loop
        case "write", [expression]:

            def render_expression(scope: dict, out: Output) -> None:
                out.parts.append(text := as_text(expression(scope, out)))
                out.length += len(text)

            return render_expression
        case "generation", [body]:

            def render_generation(scope: dict, out: Output) -> None:
                start, span_index = out.length, len(out.spans)
                body(scope, out)
                out.spans[span_index:] = [(start, out.length)]

            return render_generation

    def render_block(scope: dict, out: Output) -> None:
        for child in children:
            child(scope, out)

    return render_block


def run_loop(
    name: str,
    items: Iterable,
    body: Closure,
    scope: dict,
    out: Output,
    first: int,
    length: int,
) -> None:
    """Run the loop body for each item, indexed from ``first``. Each iteration has its own scope."""
    for index, item in enumerate(items, start=first):
        loop_context = {
            "index0": index,
            "index": index + 1,
            "length": length,
            "first": index == 0,
            "last": index == length - 1,
        }
        body(scope | {name: item, "loop": loop_context}, out)
