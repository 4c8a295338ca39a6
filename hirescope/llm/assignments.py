"""A lexer that finds assignments anywhere in source code and configuration files."""

import re
from dataclasses import dataclass, field

# Text that does not match this pattern cannot contain an assignment.
ASSIGNMENT_PREFILTER = r"""[:=]|</|\([ \t]*["']|#[ \t]*define"""

# name = , "name": , name: type = , ['name'] => , name := , name += , <name> , f("name", and #define
_TARGET = re.compile(
    r"""(?<![\w.-])-{0,2}(?P<name>[A-Za-z_][\w.-]*+)["']?\]?[ \t]*+
        (?::[ \t]*+[&A-Za-z]++\??[ \t]++(?==))?(?P<sign>:=|=>|\+=|=(?!=)|:(?!//))[ \t]*+
      | <(?P<tag>[A-Za-z_][\w.-]*+)>(?P<content>[^<>\s]++)(?=</)
      | (?<=\w)\([ \t]*+["'](?P<argument>[A-Za-z_][\w.-]*+)["'][ \t]*+,[ \t]*+
      | \#[ \t]*+define[ \t]++(?P<macro>[A-Za-z_]\w*+)[ \t]++""",
    re.VERBOSE,
)
# Only triple-quoted strings can span multiple lines.
_OPERAND = re.compile(
    r"""[bfru@]?(?P<quote>(?P<triple>"{3}|'{3})|["'`])
        (?P<quoted>(?:\\.|(?!(?P=quote))(?(triple)[\s\S]|.))*+)(?P=quote)
      | (?P<bare>(?:\$\{\w+\}|[^\s"'`,;&(){}\[\]<>])++)(?![(\[])""",
    re.VERBOSE,
)
# scheme://user:password@host
_URL_PASSWORD = re.compile(r"""://[^\s:/@"']*+:([^\s/@"']++)@""")
_CONCAT_OPERATOR = re.compile(r"[ \t]*+\+[ \t]*+|[ \t]++\.[ \t]++")
_INTERPOLATION = re.compile(r"\$?\{(\w+)\}|\$([A-Za-z_]\w*)")
_IDENTIFIER = re.compile(r"[A-Za-z_.]+|\$[A-Za-z_]\w*")


@dataclass(eq=False)
class Assignment:
    """A name with the literals and earlier assignments that make up its value.

    The value is summarised by its length and character set, and never built: a few lines that each
    double a constant could otherwise exhaust memory.
    """

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list["Assignment"] = field(default_factory=list)
    length: float = 0.0
    characters: set[str] = field(default_factory=set)

    def add_literal(self, text: str, start: int, end: int) -> None:
        """Append a span of ``text`` to the value."""
        if start < end:
            self.literals.append((start, end))
            self.length += end - start
            self.characters.update(text[start:end])

    def add_constant(self, source: "Assignment") -> None:
        """Append the value of an earlier assignment."""
        self.sources.append(source)
        self.length += source.length
        self.characters |= source.characters


def lex_assignments(text: str) -> list[Assignment]:
    """Return the assignments in ``text`` in order, resolving known names to their latest values.

    Also finds assignments nested in another value, such as a URL or a connection string. A
    ``name: x`` setting followed by ``value: y`` assigns ``y`` to ``x``. A call assigns its second
    argument to the name in its first, and a password in a URL is assigned to ``password``.
    """
    assignments: list[Assignment] = []
    constants: dict[str, Assignment] = {}
    outer_end = inner_end = 0
    pending_name = None
    for target in _TARGET.finditer(text):
        if target.start() < inner_end:
            continue
        name = target["name"] or target["tag"] or target["argument"] or target["macro"]
        assignment = Assignment(
            pending_name if pending_name and name.lower() == "value" else name
        )
        if target["sign"] == "+=" and name in constants:
            assignment.add_constant(constants[name])
        start = target.start("content") if target["tag"] else target.end()
        end = _read_value(text, start, assignment, constants)
        if (
            not assignment.length
            and _is_shell_variable(target)
            and text[start:end].isalpha()
        ):
            assignment.add_literal(text, start, end)
        if target.start() < outer_end:
            inner_end = end
        outer_end = max(outer_end, end)
        pending_name = (
            text[start:end].strip("\"'") if name.lower() in ("name", "key") else None
        )
        constants[assignment.name] = assignment
        assignments.append(assignment)
    for url in _URL_PASSWORD.finditer(text):
        assignments.append(Assignment("password"))
        _interpolate(text, *url.span(1), assignments[-1], constants)
    return assignments


def _is_shell_variable(target: re.Match) -> bool:
    """Check for shell-style ``NAME=``, where an unquoted word is a literal, not a variable."""
    return (
        bool(target["name"])
        and target["name"].isupper()
        and target[0] == f"{target['name']}="
    )


def _read_value(
    text: str, pos: int, assignment: Assignment, constants: dict[str, Assignment]
) -> int:
    """Parse concatenated operands into ``assignment`` and return their end offset."""
    while operand := _OPERAND.match(text, pos):
        unquoted = operand["bare"]
        if unquoted is None:
            _interpolate(text, *operand.span("quoted"), assignment, constants)
        elif unquoted.lstrip("$") in constants:
            assignment.add_constant(constants[unquoted.lstrip("$")])
        elif not _IDENTIFIER.fullmatch(unquoted):
            _interpolate(text, *operand.span("bare"), assignment, constants)
        concat_operator = _CONCAT_OPERATOR.match(text, operand.end())
        if not concat_operator:
            return operand.end()
        pos = concat_operator.end()
    return pos


def _interpolate(
    text: str,
    start: int,
    end: int,
    assignment: Assignment,
    constants: dict[str, Assignment],
) -> None:
    for reference in _INTERPOLATION.finditer(text, start, end):
        constant = constants.get(reference[1] or reference[2])
        # A dollar sign before an unknown word is more likely part of a password than a reference.
        if constant or reference[1]:
            assignment.add_literal(text, start, reference.start())
            start = reference.end()
        if constant:
            assignment.add_constant(constant)
    assignment.add_literal(text, start, end)
