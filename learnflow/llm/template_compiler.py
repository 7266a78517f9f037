"""Compile a template's syntax tree by folding constants and building closures for the rest.

Only literal template text is trusted. Values that depend on a conversation are escaped on output,
so a message cannot inject a control string.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

from learnflow.llm.template_syntax import (
    Apply,
    Body,
    Conditional,
    Constant,
    Expression,
    For,
    Generation,
    If,
    Output,
    Statement,
    TemplateError,
    Variable,
)
from learnflow.session import pickle_module_by_value

pickle_module_by_value(__name__)

Scope = Mapping[str, Any]

_ESCAPE_PATTERN = re.compile(r"\\(?:\\|([0-9a-f]+);)")


def make_escaper(controls: Sequence[str]) -> Callable[[str], str]:
    """Return a function that escapes backslashes and control strings, including overlapping ones.

    Backslashes are doubled. The first character of a control string is replaced with a backslash,
    its hexadecimal code point and ``;``.
    """
    patterns = (
        f"{re.escape(control[0])}(?={re.escape(control[1:])})" for control in controls
    )
    unsafe_pattern = re.compile("|".join([r"\\", *patterns]))

    def escape_match(match: re.Match) -> str:
        return "\\\\" if match[0] == "\\" else f"\\{ord(match[0]):x};"

    return lambda text: unsafe_pattern.sub(escape_match, text)


def unescape(text: str) -> str:
    """Reverse the escaping applied by any function from ``make_escaper``."""
    return _ESCAPE_PATTERN.sub(
        lambda match: chr(int(match[1], 16)) if match[1] else "\\", text
    )


class RenderBuffer:
    """Accumulates rendered output and its generation spans, measured in code points."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.spans: list[tuple[int, int]] = []
        self.length = 0

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


Renderer = Callable[[Scope, RenderBuffer], None]


def loop_state(index: int, length: int) -> dict[str, int]:
    """Return the value of the ``loop`` template variable for a zero-based index."""
    boundary_flags = {"first": index == 0, "last": index == length - 1}
    return {"index0": index, "index": index + 1, "length": length, **boundary_flags}


def fold_constants(body: Body, constants: Scope) -> Body:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literals."""
    folded: list[Statement] = []
    for statement in body:
        for simplified in _fold_statement(statement, constants):
            match folded[-1:], simplified:
                case [Output(Constant(left))], Output(Constant(right)):
                    folded[-1] = Output(Constant(left + right))
                case _:
                    folded.append(simplified)
    return tuple(folded)


def compile_body(
    body: Body, names: frozenset[str], escape: Callable[[str], str]
) -> Renderer:
    """Compile folded statements into a renderer that expects a scope defining ``names``.

    Raises:
        TemplateError: If the statements reference a variable that is not in ``names``.
    """
    renderers = [_compile_statement(statement, names, escape) for statement in body]

    def render(scope: Scope, out: RenderBuffer) -> None:
        for renderer in renderers:
            renderer(scope, out)

    return render


def _fold_statement(statement: Statement, constants: Scope) -> Iterator[Statement]:
    match statement:
        case Output(value):
            yield from _split_output(_fold_expression(value, constants))
        case If(test, then, otherwise):
            test = _fold_expression(test, constants)
            if isinstance(test, Constant):
                yield from fold_constants(then if test.value else otherwise, constants)
            else:
                yield If(
                    test,
                    fold_constants(then, constants),
                    fold_constants(otherwise, constants),
                )
        case For(name, items, body):
            unshadowed = {
                key: constants[key] for key in constants.keys() - {name, "loop"}
            }
            yield For(
                name,
                _fold_expression(items, constants),
                fold_constants(body, unshadowed),
            )
        case Generation(body):
            yield Generation(fold_constants(body, constants))


def _split_output(value: Expression) -> Iterator[Statement]:
    """Split an output expression into trusted literals and values that need escaping."""
    match value:
        case Constant(None | ""):
            return
        case Constant(literal):
            yield Output(Constant(str(literal)))
        case Apply(operator.add, operands) if _is_string_constant(value):
            for operand in operands:
                yield from _split_output(operand)
        case Conditional(test, then, otherwise):
            yield If(test, tuple(_split_output(then)), tuple(_split_output(otherwise)))
        case _:
            yield Output(value)


def _is_string_constant(value: Expression) -> bool:
    match value:
        case Apply(operator.add, operands):
            return any(map(_is_string_constant, operands))
        case Conditional(_, then, otherwise):
            return _is_string_constant(then) and _is_string_constant(otherwise)
    return isinstance(value, Constant) and isinstance(value.value, str)


def _fold_expression(expression: Expression, constants: Scope) -> Expression:
    match expression:
        case Variable(name) if name in constants:
            return Constant(constants[name])
        case Conditional():
            test, then, otherwise = (
                _fold_expression(child, constants) for child in expression
            )
            if isinstance(test, Constant):
                return then if test.value else otherwise
            return Conditional(test, then, otherwise)
        case Apply(function, arguments):
            folded = Apply(
                function, tuple(_fold_expression(a, constants) for a in arguments)
            )
            if not all(isinstance(argument, Constant) for argument in folded.arguments):
                return folded
            try:
                return Constant(
                    function(*(argument.value for argument in folded.arguments))
                )
            except (TemplateError, TypeError, ArithmeticError):
                # Defer the error to render time so only conversations reaching this branch fail.
                return folded
    return expression


def _compile_statement(
    statement: Statement, names: frozenset[str], escape: Callable[[str], str]
) -> Renderer:
    match statement:
        case Output(Constant(text)):
            return lambda scope, out: out.write(text)
        case Output(value):
            evaluate = _compile_expression(value, names)
            return lambda scope, out: out.write(escape(_as_text(evaluate(scope))))
        case If(test, then, otherwise):
            predicate = _compile_expression(test, names)
            render_then = compile_body(then, names, escape)
            render_else = compile_body(otherwise, names, escape)
            return lambda scope, out: (
                render_then if predicate(scope) else render_else
            )(scope, out)
        case For(name, items, body):
            render_body = compile_body(body, names | {name, "loop"}, escape)
            return _make_loop_renderer(
                name, _compile_expression(items, names), render_body
            )
        case Generation(body):
            return _make_generation_renderer(compile_body(body, names, escape))


def _make_loop_renderer(
    name: str, evaluate: Callable[[Scope], Any], body: Renderer
) -> Renderer:
    def render(scope: Scope, out: RenderBuffer) -> None:
        items = evaluate(scope) or []
        for index, item in enumerate(items):
            body({**scope, name: item, "loop": loop_state(index, len(items))}, out)

    return render


def _make_generation_renderer(body: Renderer) -> Renderer:
    def render(scope: Scope, out: RenderBuffer) -> None:
        start, n_prior_spans = out.length, len(out.spans)
        body(scope, out)
        out.spans[n_prior_spans:] = [(start, out.length)]

    return render


def _compile_expression(
    expression: Expression, names: frozenset[str]
) -> Callable[[Scope], Any]:
    match expression:
        case Constant(value):
            return lambda scope: value
        case Variable(name):
            if name not in names:
                raise TemplateError(f"{name} is not defined here")
            return operator.itemgetter(name)
        case Apply(function, arguments):
            evaluators = [
                _compile_expression(argument, names) for argument in arguments
            ]
            return lambda scope: function(*[evaluate(scope) for evaluate in evaluators])
        case Conditional():
            test, then, otherwise = (
                _compile_expression(child, names) for child in expression
            )
            return lambda scope: then(scope) if test(scope) else otherwise(scope)


def _as_text(value: Any) -> str:
    return "" if value is None else str(value)
