"""Parse chat templates into a syntax tree.

A template is text with ``{{ expression }}``, ``{# comment #}`` and the blocks ``for name in ...``,
``if``/``elif``/``else`` and ``generation``, written in ``{% ... %}`` and closed by ``end<block>``.
A ``-`` inside a delimiter strips the whitespace outside it.

Expressions support Python literals, comparisons, ``and``, ``or``, ``not``, ``+``, ``-`` and ``%``,
lookups written ``a.b`` or ``a[b]``, and calls to ``FUNCTIONS``. All other syntax is rejected, and
lookups only read list and mapping items, so a template cannot access arbitrary Python objects.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any, NamedTuple, NoReturn

from learnflow.session import pickle_module_by_value

pickle_module_by_value(__name__)


class TemplateError(ValueError):
    """Raised when a template is malformed, uses unsupported syntax or rejects a conversation."""


class Constant(NamedTuple):
    value: Any


class Variable(NamedTuple):
    name: str


class Apply(NamedTuple):
    function: Callable
    arguments: tuple[Expression, ...]


class Conditional(NamedTuple):
    """A ``then if test else otherwise`` expression, also used to represent ``and`` and ``or``."""

    test: Expression
    then: Expression
    otherwise: Expression


class Output(NamedTuple):
    value: Expression


class If(NamedTuple):
    test: Expression
    then: Body
    otherwise: Body


class For(NamedTuple):
    name: str
    items: Expression
    body: Body


class Generation(NamedTuple):
    """Output that the model is trained to produce."""

    body: Body


Expression = Constant | Variable | Apply | Conditional
Statement = Output | If | For | Generation
Body = tuple[Statement, ...]


def _raise_template_error(reason: str) -> NoReturn:
    raise TemplateError(reason)


def _lookup(container: Any, key: Any) -> Any:
    if isinstance(container, list) and isinstance(key, int):
        return container[key] if -len(container) <= key < len(container) else None
    return container.get(key) if isinstance(container, dict) else None


FUNCTIONS = {
    "capitalize": str.capitalize,
    "length": len,
    "lower": str.lower,
    "raise_exception": _raise_template_error,
    "trim": str.strip,
    "upper": str.upper,
}

_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda a, b: int(a) % int(b),
    ast.USub: operator.neg,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda a, b: a in b,
    ast.NotIn: lambda a, b: a not in b,
}

_TAG_CONTENT_PATTERN = r"""((?:'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|[^'"])*?)"""
_TAG_PATTERN = re.compile(
    rf"(?:\s*\{{\{{-|\{{\{{){_TAG_CONTENT_PATTERN}(?:-\}}\}}\s*|\}}\}})"
    rf"|(?:\s*\{{%-|\{{%){_TAG_CONTENT_PATTERN}(?:-%\}}\s*|%\}})"
    r"|\{#.*?#\}",
    re.DOTALL,
)


def parse_template(source: str) -> Body:
    """Parse template source into a sequence of statements.

    Raises:
        TemplateError: If the template is malformed or uses unsupported syntax.
    """
    return _parse_body(_tokenize(source), None)[0]


def _tokenize(source: str) -> Iterator[Output | tuple[str, str]]:
    """Yield ``Output`` nodes for text and expressions, and (keyword, argument) for block tags."""
    parts = iter(_TAG_PATTERN.split(source))
    for text in parts:
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        yield Output(Constant(text))
        expression = next(parts, None)
        block = next(parts, None)
        if expression is not None:
            yield Output(_parse_expression(expression))
        elif block is not None:
            yield re.fullmatch(r"\s*(\w*)\s*(.*?)\s*", block, re.DOTALL).groups()


def _parse_body(
    tokens: Iterator, *end_tags: str | None
) -> tuple[Body, str | None, str]:
    """Parse up to one of ``end_tags`` and return the body with that tag's keyword and argument.

    An end tag of None matches the end of the source.
    """
    body: list[Statement] = []
    for token in tokens:
        match token:
            case Output():
                body.append(token)
            case keyword, argument if keyword in end_tags:
                return tuple(body), keyword, argument
            case "if", test:
                body.append(_parse_if(test, tokens))
            case "generation", "":
                body.append(Generation(_parse_body(tokens, "endgeneration")[0]))
            case "for", argument if loop := re.fullmatch(
                r"(\w+)\s+in\s(.+)", argument, re.DOTALL
            ):
                items = _parse_expression(loop[2])
                body.append(For(loop[1], items, _parse_body(tokens, "endfor")[0]))
            case _:
                raise TemplateError(f"unexpected tag: {' '.join(token)}")
    if None not in end_tags:
        raise TemplateError(f"{end_tags[-1]} is missing")
    return tuple(body), None, ""


def _parse_if(test: str, tokens: Iterator) -> If:
    then, end_tag, argument = _parse_body(tokens, "elif", "else", "endif")
    if end_tag == "elif":
        otherwise = (_parse_if(argument, tokens),)
    else:
        otherwise = _parse_body(tokens, "endif")[0] if end_tag == "else" else ()
    return If(_parse_expression(test), then, otherwise)


def _parse_expression(source: str) -> Expression:
    try:
        return _convert_ast_node(ast.parse(f"({source})", mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"cannot read {source.strip()!r}") from error


def _convert_ast_node(node: ast.expr) -> Expression:
    def make_apply(function: Callable, *arguments: ast.expr) -> Apply:
        return Apply(function, tuple(map(_convert_ast_node, arguments)))

    match node:
        case ast.Constant(str() | int() | None as value):
            return Constant(value)
        case ast.Name(name):
            return Variable(name)
        case ast.List(items):
            return make_apply(lambda *values: list(values), *items)
        case ast.Attribute(container, name) if not name.startswith("_"):
            return make_apply(_lookup, container, ast.Constant(name))
        case ast.Subscript(container, key):
            return make_apply(_lookup, container, key)
        case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
            return make_apply(FUNCTIONS[name], argument)
        case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
            return make_apply(_OPERATORS[type(op)], operand)
        case ast.BinOp(a, op, b) | ast.Compare(a, [op], [b]) if type(op) in _OPERATORS:
            return make_apply(_OPERATORS[type(op)], a, b)
        case ast.BoolOp(ast.And(), operands):
            return reduce(
                lambda acc, x: Conditional(x, acc, x),
                map(_convert_ast_node, reversed(operands)),
            )
        case ast.BoolOp(ast.Or(), operands):
            return reduce(
                lambda acc, x: Conditional(x, x, acc),
                map(_convert_ast_node, reversed(operands)),
            )
        case ast.IfExp(test, then, otherwise):
            return Conditional(*map(_convert_ast_node, (test, then, otherwise)))
    raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")
