"""Parse SPDX licence expressions with the shunting-yard algorithm and score how restrictive they are."""

import re
from collections.abc import Iterator

PUBLIC = 0.0
PERMISSIVE = 0.2
WEAK_COPYLEFT = 0.4
COPYLEFT = 0.6
UNKNOWN = 0.7
NON_COMMERCIAL = 0.8
PROPRIETARY = 1.0

# Licence families by restriction level. Labels are matched on their longest hyphen-delimited prefix.
_FAMILIES = {
    PUBLIC: ("0bsd", "cc0", "public-domain", "unlicense"),
    PERMISSIVE: (
        "apache",
        "bsd",
        "bsl",
        "cc-by",
        "isc",
        "mit",
        "odc-by",
        "python",
        "zlib",
    ),
    WEAK_COPYLEFT: ("cddl", "epl", "lgpl", "mpl"),
    COPYLEFT: ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"),
    NON_COMMERCIAL: ("cc-by-nc", "cc-by-nd"),
    PROPRIETARY: ("all-rights-reserved", "proprietary"),
}
_RESTRICTIONS = {
    family: level for level, families in _FAMILIES.items() for family in families
}
# Exceptions that allow other works to link to copyleft code.
_LINKING_EXCEPTIONS = (
    "autoconf-",
    "bison-",
    "classpath-",
    "font-",
    "gcc-",
    "linux-syscall-",
    "llvm-",
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9]+(?:[.:-][A-Za-z0-9]+)*\+?)")
_PROSE_CONJUNCTION = re.compile(
    rb"[ \t]+(?:and|or|with)[ \t]+([a-z]+)(?![.:-]?[A-Za-z0-9])"
)
_VERSION_SUFFIX = re.compile(r"(\.0)?(\+|-only|-or-later)?$")
_CREATIVE_COMMONS_VERSION = re.compile(r"^(cc0|cc(?:-[a-z]{2})+)-\d.*")


def tokens(text: bytes, position: int = 0) -> Iterator[str]:
    """Yield lowercase tokens from ``position`` until the end of the line or the first invalid character.

    Tokenization also stops at prose: a lowercase operator followed by a lowercase word that is not a known licence.
    """
    while match := _TOKEN.match(text, position):
        prose_match = _PROSE_CONJUNCTION.match(text, position)
        if prose_match and get_restriction_level(prose_match[1].decode()) == UNKNOWN:
            return
        yield match[1].decode().lower()
        position = match.end()


def to_postfix(infix: Iterator[str]) -> list[str]:
    """Convert infix tokens to postfix notation. Tokens after a complete expression are ignored."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in infix:
        if expects_operand:
            if (
                token in _PRECEDENCE
                or token == ")"
                or (token == "(" and operator_stack[-1:] == ["with"])
            ):
                raise ValueError(f"Expected a licence, not {token!r}")
            (operator_stack if token == "(" else output).append(token)
            expects_operand = token == "("
            continue
        if token not in _PRECEDENCE and token != ")":
            break
        while (
            operator_stack
            and operator_stack[-1] != "("
            and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE.get(token, 0)
        ):
            output.append(operator_stack.pop())
        if token != ")":
            operator_stack.append(token)
            expects_operand = True
        elif operator_stack:
            operator_stack.pop()
        else:
            break
    if expects_operand or "(" in operator_stack:
        raise ValueError("The expression is incomplete")
    return output + operator_stack[::-1]


def evaluate(postfix: list[str]) -> tuple[set[str], float]:
    """Evaluate a postfix expression and return its licence labels and restriction level.

    ``or`` takes the less restrictive operand and ``and`` the more restrictive one. ``with`` downgrades copyleft
    to weak copyleft when it names a linking exception.
    """
    labels, levels = set(), []
    for index, token in enumerate(postfix):
        if token == "with":
            if levels[-1] == COPYLEFT and postfix[index - 1].startswith(
                _LINKING_EXCEPTIONS
            ):
                levels[-1] = WEAK_COPYLEFT
        elif token in _PRECEDENCE:
            levels.append((min if token == "or" else max)(levels.pop(), levels.pop()))
        elif postfix[index + 1 : index + 2] != ["with"]:
            labels.add(label := normalize_licence_id(token))
            levels.append(get_restriction_level(label))
    return labels, levels[0]


def normalize_licence_id(identifier: str) -> str:
    """Normalize an SPDX id to the label used for its licence notice: ``gpl-3.0-or-later`` becomes ``gpl-3``."""
    return _VERSION_SUFFIX.sub("", _CREATIVE_COMMONS_VERSION.sub(r"\1", identifier))


def get_restriction_level(label: str) -> float:
    parts = label.split("-", 3)
    prefixes = ("-".join(parts[:count]) for count in (3, 2, 1))
    return next(
        (_RESTRICTIONS[prefix] for prefix in prefixes if prefix in _RESTRICTIONS),
        UNKNOWN,
    )
