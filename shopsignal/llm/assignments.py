"""A small lexer for assignment syntax common to source code and configuration files.

It runs in linear time. Values are never expanded, because chained assignments can grow them exponentially.
Instead, each assignment records only its literal spans and the earlier assignments it references.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_NAME = r"[A-Za-z_][\w.-]*+"
_TYPE = r"(?:&?(?i:str|string|bytes|any)|(?:Final|Optional)(?:\[\w++\])?)\??"
# Matches `name = `, `name := `, `name => `, `"name": `, `table["name"] = `, `name[] = `, `name: str = `,
# `name string = `, `#define name `, `ENV name `, `<name>` or `call("name", `.
_TARGET = re.compile(
    rf"""(?<![\w.-])-{{0,2}}(?P<name>{_NAME})["']?(?:\[\w*+\]|\])?[ \t]*+
        (?::?[ \t]*+{_TYPE}[ \t]*+=(?!=)|:=|=>|=(?!=)|:(?!:|//))[ \t]*+
    | (?:\#define|^ENV)[ \t]++(?P<macro>\w++)[ \t]++
    | <(?P<tag>{_NAME})>(?=[^<\n]++</)
    | \(["'](?P<key>{_NAME})["'],\s*+(?=["'])""",
    re.VERBOSE | re.ASCII | re.MULTILINE,
)
# Matches the prefix of a parenthesized or next-line value. A next-line value must be a string or a single indented word.
_CONTINUATION = re.compile(
    r"""\(\s*+(?=["'])|\\?\r?\n(?:[ \t]*+(?=["'])|[ \t]++(?=[^\s:=]++=*+[ \t]*+\r?$))""",
    re.M,
)
# Matches a YAML block scalar: the header and all lines that share the first line's indentation.
_BLOCK_SCALAR = re.compile(
    r"[|>][+-]?[ \t]*+\r?\n(?P<lines>(?P<indent>[ \t]++).*+(?:\n(?P=indent).*+)*+)"
)
_BLOCK_LINE = re.compile(r"\S(?:.*\S)?")

_OPENING_QUOTE = re.compile(r"""[bfru]?("{3}|'{3}|["'`])""")
_STRING_BODY_BY_QUOTE = {
    quote: re.compile(rf"(?:\\.|[^\\\n{quote}])*+") for quote in "\"'`"
}
_STRING_BODY_BY_QUOTE |= {
    3 * quote: re.compile(rf"(?s:\\.|(?!{3 * quote})[^\\])*+") for quote in "\"'"
}
_UNQUOTED_CHAR = r"""[^\s"'`,;&<>(){}\[\]]"""
# `&` and `;` terminate an unquoted value only when they are trailing or followed by another `key=` pair.
_UNQUOTED_VALUE = re.compile(
    rf"(?P<word>(?:\$\{{[\w.-]++\}}|{_UNQUOTED_CHAR}|[&;](?={_UNQUOTED_CHAR})(?![\w .-]++=))++)(?P<call>[(\[])?",
    re.ASCII,
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+\s*+|\.\.?(?=[ \t"'$])[ \t]*+|(?=["']))"""
)
_CONCAT_OPERATOR_IN_PARENS = re.compile(r"""\s*+(?:\+\s*+|(?=["']))""")
_REFERENCE = re.compile(r"\$?\{([\w.-]++)\}|\$(\w++)|%\((\w++)\)s", re.ASCII)

Span = tuple[int, int]


class Assignment(NamedTuple):
    """A parsed assignment, with its literal ``spans`` and the indices of the assignments it references (``uses``)."""

    name: str
    quoted: bool
    spans: list[Span]
    uses: list[int]


class _Operand(NamedTuple):
    span: Span
    end: int
    quoted: bool = False
    call: bool = False


def parse_assignments(text: str) -> list[Assignment]:
    """Parse the constant assignments in a text, in source order.

    A value is one or more concatenated operands: strings, unquoted words and previously assigned names. Those
    names, and ``$name``, ``${name}``, ``{name}`` or ``%(name)s`` within an operand, resolve to their latest value.
    In ``name = getenv("KEY", "default")``, the default is assigned to the key, and the name references the key.
    """
    assignments: list[Assignment] = []
    symbol_table: dict[str, int] = {}
    scanned_until: dict[str, int] = {}
    position, pending_name = 0, None

    def record_assignment(assignment: Assignment) -> None:
        symbol_table.pop(assignment.name, None)
        if assignment.spans or assignment.uses:
            symbol_table[assignment.name] = len(assignments)
            assignments.append(assignment)

    while target := _TARGET.search(text, position):
        outer_name = (
            pending_name if target["key"] and target.start() == position else None
        )
        name = target[target.lastgroup]
        position = target.end()
        pending_name = None
        if prefix := _CONTINUATION.match(text, position):
            position = prefix.end()
        if _starts_new_assignment(text, position):
            continue
        parts, quoted = [], False
        for operand in _parse_operands(
            text, position, bool(prefix and prefix[0].startswith("(")), scanned_until
        ):
            position = operand.end
            quoted = quoted or operand.quoted
            if operand.call:
                pending_name = name
                break
            parts += _resolve_operand(text, operand, symbol_table)
        uses = [part for part in parts if isinstance(part, int)]
        record_assignment(
            Assignment(
                name, quoted, [part for part in parts if isinstance(part, tuple)], uses
            )
        )
        if outer_name and parts:
            record_assignment(Assignment(outer_name, False, [], [len(assignments) - 1]))
    return assignments


def _starts_new_assignment(text: str, position: int) -> bool:
    """Return whether a nested assignment starts at ``position``, as in ``note: key = 1`` or ``a = b = 1``."""
    is_quoted = text.startswith(('"', "'"), position)
    inner_target = _TARGET.match(text, position + is_quoted)
    if not inner_target or is_quoted and text[position] not in inner_target[0]:
        return False
    return bool(
        text[position - 1].isspace()
        and text[inner_target.end() : inner_target.end() + 1].strip()
    )


def _parse_operands(
    text: str, position: int, in_parentheses: bool, scanned_until: dict[str, int]
) -> Iterator[_Operand]:
    if position >= scanned_until.get("|", 0) and (
        block := _BLOCK_SCALAR.match(text, position)
    ):
        # The block may contain assignments, so parsing resumes at its start. Nested blocks are not rescanned.
        scanned_until["|"] = block.end()
        yield from (
            _Operand(line.span(), position, True)
            for line in _BLOCK_LINE.finditer(text, *block.span("lines"))
        )
        return
    while operand := _parse_operand(text, position, scanned_until):
        yield operand
        concat_match = (
            _CONCAT_OPERATOR_IN_PARENS if in_parentheses else _CONCAT_OPERATOR
        ).match(text, operand.end)
        if not concat_match:
            return
        position = concat_match.end()


def _parse_operand(
    text: str, position: int, scanned_until: dict[str, int]
) -> _Operand | None:
    """Parse the string or unquoted word at ``position``. ``scanned_until`` caches where unterminated strings end."""
    if quote_match := _OPENING_QUOTE.match(text, position):
        quote = quote_match[1]
        if position < scanned_until.get(quote, 0):
            return None
        body = _STRING_BODY_BY_QUOTE[quote].match(text, quote_match.end())
        if text.startswith(quote, body.end()):
            return _Operand(body.span(), body.end() + len(quote), quoted=True)
        scanned_until[quote] = body.end()
        return None
    unquoted = _UNQUOTED_VALUE.match(text, position)
    return unquoted and _Operand(
        unquoted.span("word"), unquoted.end("word"), call=bool(unquoted["call"])
    )


def _resolve_operand(
    text: str, operand: _Operand, symbol_table: dict[str, int]
) -> Iterator[int | Span]:
    """Split an operand into the indices of the assignments it references and the literal spans around them."""
    start, end = operand.span
    if not operand.quoted and text[start:end] in symbol_table:
        yield symbol_table[text[start:end]]
        return
    for reference in _REFERENCE.finditer(text, start, end):
        if reference[reference.lastindex] in symbol_table:
            if reference.start() > start:
                yield start, reference.start()
            yield symbol_table[reference[reference.lastindex]]
            start = reference.end()
    if end > start:
        yield start, end
