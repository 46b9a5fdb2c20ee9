"""SPDX licence expressions, such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``.

The shunting-yard algorithm puts an expression in postfix order, in which a stack evaluates it to
the terms that a user of the text must accept.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

# License categories, from most to least restrictive. Unknown licenses are never assumed to be free.
TERMS = (
    "unknown",
    "restricted",
    "copyleft",
    "weak-copyleft",
    "permissive",
    "public-domain",
)
UNKNOWN, RESTRICTED, COPYLEFT, WEAK_COPYLEFT, PERMISSIVE, PUBLIC_DOMAIN = range(
    len(TERMS)
)

# Maps each license family (SPDX identifier without the version suffix) to its category.
FAMILIES = {
    "0bsd": PUBLIC_DOMAIN,
    "agpl": COPYLEFT,
    "apache": PERMISSIVE,
    "artistic": WEAK_COPYLEFT,
    "bsd": PERMISSIVE,
    "bsl": PERMISSIVE,
    "busl": RESTRICTED,
    "cc-by": PERMISSIVE,
    "cc-by-nc": RESTRICTED,
    "cc-by-nc-nd": RESTRICTED,
    "cc-by-nc-sa": RESTRICTED,
    "cc-by-nd": RESTRICTED,
    "cc-by-sa": COPYLEFT,
    "cc0": PUBLIC_DOMAIN,
    "cddl": WEAK_COPYLEFT,
    "epl": WEAK_COPYLEFT,
    "eupl": COPYLEFT,
    "gfdl": COPYLEFT,
    "gpl": COPYLEFT,
    "isc": PERMISSIVE,
    "lgpl": WEAK_COPYLEFT,
    "mit": PERMISSIVE,
    "mpl": WEAK_COPYLEFT,
    "other": UNKNOWN,
    "proprietary": RESTRICTED,
    "sspl": RESTRICTED,
    "unlicense": PUBLIC_DOMAIN,
    "zlib": PERMISSIVE,
}
# Exceptions that allow linking to copyleft works, without their version suffixes.
LINKING_EXCEPTIONS = {"classpath-exception", "gcc-exception", "linux-syscall-note"}

_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)")
_VERSION = re.compile(r"(-\d.*|\+)$")


class ParsedLicense(NamedTuple):
    """A normalized SPDX expression with its license families and effective terms."""

    expression: str
    families: frozenset[str]
    terms: int


def parse_expression(text: bytes, start: int = 0) -> ParsedLicense | None:
    """Parse and evaluate the expression at ``start``, returning None if missing or malformed.

    Parsing stops at the end of the line, or when a complete expression is followed by a
    non-operator such as a comment terminator. Operators are case-insensitive, with precedence
    WITH > AND > OR. OR offers a choice, so the less restrictive terms apply; AND requires both
    licenses, so the more restrictive terms apply.
    """
    try:
        tokens = list(_tokenize(text, start))
        families, terms = _evaluate(_to_postfix(tokens))
    except ValueError:
        return None
    return ParsedLicense(
        " ".join(tokens).replace("( ", "(").replace(" )", ")"), families, terms
    )


def _tokenize(text: bytes, pos: int) -> Iterator[str]:
    """Yield tokens starting at ``pos`` for as long as operands and operators alternate."""
    expects_operand, depth = True, 0
    while match := _TOKEN.match(text, pos):
        token, pos = match[1].decode(), match.end()
        is_operator = token.upper() in _PRECEDENCE
        depth += (token == "(") - (token == ")")
        if expects_operand == (is_operator or token == ")") or depth < 0:
            break
        expects_operand = is_operator or token == "("
        yield token.upper() if is_operator else token
    if expects_operand:
        raise ValueError("A licence is missing")


def _to_postfix(tokens: list[str]) -> list[str]:
    output, operator_stack = [], []
    for token in tokens:
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        else:
            output.append(token)
    if "(" in operator_stack:
        raise ValueError("A parenthesis is not closed")
    return output + operator_stack[::-1]


def _evaluate(postfix: list[str]) -> tuple[frozenset[str], int]:
    """Return the license families and effective terms of a postfix expression.

    Stack entries are (terms, unversioned identifier); the identifier is None for compound operands.
    """
    stack, families = [], []
    for token in postfix:
        if token not in _PRECEDENCE:
            base_id = _VERSION.sub("", token.lower())
            families.append(base_id if base_id in FAMILIES else "other")
            stack.append((FAMILIES[families[-1]], base_id))
            continue
        (right, exception), (left, license_id) = stack.pop(), stack.pop()
        if token != "WITH":
            terms = max(left, right) if token == "OR" else min(left, right)
        elif license_id and exception:
            families.pop()
            terms = (
                WEAK_COPYLEFT
                if left == COPYLEFT and exception in LINKING_EXCEPTIONS
                else left
            )
        else:
            raise ValueError("WITH joins one licence and one exception")
        stack.append((terms, None))
    return frozenset(families), stack[0][0]
