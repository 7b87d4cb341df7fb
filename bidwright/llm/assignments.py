"""Extract source code and configuration assignments from anywhere in a text.

One lenient lexer covers the syntax shared by Python, JavaScript, Go, shell, JSON, YAML, INI and
XML: a name, an operator and a value made of literals and previously assigned names.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

_NAME_PATTERN = r"[A-Za-z_]\w*+(?:[.-]\w++)*+"
_TARGET_PATTERN = re.compile(
    rf"""
      <(?P<element>{_NAME_PATTERN})>(?P<content>[^<>\s]++)</
    | (?<![\w.])(?<!\w-)(?P<name>{_NAME_PATTERN})(?:["']\]?)?[ \t]*+
      (?::[ \t]*+[A-Za-z_&][\w\[\]<>|?]*+[ \t]++(?==[^=]))?  # a type between name and operator
      (?P<operator>:=|=>|\+=|=(?!=)|:(?![:/]))
    """,
    re.VERBOSE | re.ASCII,
)
_TERM_PATTERN = re.compile(
    rf"""[ \t]*+(?:
      [bfruBFRU]{{0,2}}(?P<quote>\"\"\"|'''|["'`])
      (?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
    | \$\{{?(?P<variable>[A-Za-z_]\w*+)\}}?
    | (?P<bare>[^\s"'`,;(){{}}\[\]<>]++)(?P<call>[(\[])?
    )""",
    re.VERBOSE | re.ASCII,
)
_CONCAT_PATTERN = re.compile(r"""[ \t]*+(?:\+\s*+|\.[ \t]++(?=["'$])|(?=["'$]))""")
_INNER_VALUE_END_PATTERN = re.compile(r"[=:&\n]|\Z")
_STATEMENT_END_PATTERN = re.compile(r"[ \t]*+(?:[\r\n,;}]|[ \t]?#|\Z)")
_INTERPOLATION_PATTERN = re.compile(
    r"\$?\{([A-Za-z_][\w.]*+)\}|\$([A-Za-z_]\w*+)", re.ASCII
)


@dataclass(eq=False)
class Assignment:
    """An assigned name, the literal spans in its value and the earlier assignments it references."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list["Assignment"] = field(default_factory=list)
    is_quoted: bool = True


def find_assignments(text: str) -> Iterator[Assignment]:
    """Yield assignments in order, resolving each referenced name to its latest prior assignment."""
    bindings: dict[str, Assignment] = {}
    parsed_until = 0
    for target in _TARGET_PATTERN.finditer(text):
        assignment = Assignment(target["element"] or target["name"])
        if target["element"]:
            assignment.literals.append(target.span("content"))
        elif target.end() < parsed_until:
            # Nested in another value, such as a query string. Limit the scan, since reparsing the
            # whole outer value for each nested assignment would take quadratic time.
            end = _INNER_VALUE_END_PATTERN.search(text, target.end()).start()
            _parse_value(text, target, end, assignment, bindings)
        else:
            parsed_until = _parse_value(text, target, len(text), assignment, bindings)
        bindings[assignment.name] = assignment
        yield assignment


def _parse_value(
    text: str,
    target: re.Match,
    end: int,
    assignment: Assignment,
    bindings: dict[str, Assignment],
) -> int:
    """Add the terms that follow the target to `assignment` and return their end offset."""
    if target["operator"] == "+=" and assignment.name in bindings:
        assignment.sources.append(bindings[assignment.name])
    position = target.end()
    while term := _TERM_PATTERN.match(text, position, end):
        if term["call"]:
            return term.end()
        if term["quote"]:
            _parse_string(text, *term.span("string"), assignment, bindings)
        elif (name := term["variable"] or term["bare"]) in bindings:
            assignment.sources.append(bindings[name])
        elif term["bare"] and all(part in bindings for part in name.split("+")):
            assignment.sources += [bindings[part] for part in name.split("+")]
        elif term["bare"] and position == target.end():
            # Avoid matching prose, where several words follow a colon: an unquoted value must
            # directly follow `=` or end the statement.
            directly_follows_equals = (
                target["operator"] == "=" and term.start("bare") == position
            )
            if directly_follows_equals or _STATEMENT_END_PATTERN.match(
                text, term.end()
            ):
                assignment.literals.append(term.span("bare"))
                assignment.is_quoted = False
        if not (concat_match := _CONCAT_PATTERN.match(text, term.end())):
            return term.end()
        position = concat_match.end()
    return position


def _parse_string(
    text: str,
    start: int,
    end: int,
    assignment: Assignment,
    bindings: dict[str, Assignment],
) -> None:
    for placeholder in _INTERPOLATION_PATTERN.finditer(text, start, end):
        source = bindings.get(placeholder[1] or placeholder[2])
        if source or placeholder[1] or placeholder.span() == (start, end):
            assignment.literals += [(start, placeholder.start())] * (
                start < placeholder.start()
            )
            assignment.sources += filter(None, [source])
            start = placeholder.end()
    assignment.literals += [(start, end)] * (start < end)
