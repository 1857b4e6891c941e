"""Extract the literal substrings that a regular expression requires in order to match."""

import re
from collections.abc import Iterator

# Matches a group opener, an alternation, unquantified letters, or any other simple atom with its quantifiers.
_TOKEN = re.compile(
    r"\((?:\?:|\?<?[=!])?|\||(?:[a-z](?![?*+{]))+"
    r"|(?:[a-z0-9 .^$)]|\\[bdsw.]|\[[^\[\]\\]+\])(?:[?*+]|\{[0-9,]+\})*"
)


def required_words(regex: str) -> set[str]:
    """Return a set of lowercase (a-z) literals such that every match contains at least one of them.

    If no literal is required, or the regex uses unsupported syntax, the set includes the empty string, which is a
    substring of any text.
    """
    tokens = _TOKEN.findall(regex)
    return _parse_group(iter(tokens)) if "".join(tokens) == regex else {""}


def _parse_group(tokens: Iterator[str]) -> set[str]:
    """Parse to the end of a group. Each branch contributes the literal set whose shortest literal is longest."""
    branches = [[{""}]]
    for token in tokens:
        if token == ")":
            break
        if token.startswith(")"):
            return {""}
        if token == "|":
            branches.append([{""}])
        elif token.startswith("("):
            group_words = _parse_group(tokens)
            branches[-1].append(group_words if token in ("(", "(?:") else {""})
        elif token.isalpha():
            branches[-1].append({token})
    return set().union(
        *(max(branch, key=lambda words: sorted(map(len, words))) for branch in branches)
    )
