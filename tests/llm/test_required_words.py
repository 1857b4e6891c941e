"""Test required-word extraction from regular expressions against hand-written expectations."""

import pytest

from shopsignal.llm.required_words import required_words


@pytest.mark.parametrize(
    ("regex", "words"),
    [
        (r"\bgive credit\b", {"credit"}),
        ("give credit|share it", {"credit", "share"}),
        ("(?:lent|given (?:away|freely)) to", {"lent", "given"}),
        (r"(?<!nevermore )(?:entirely )?free (?:\w+ ){0,4}use", {"free"}),
        ("colou?rs", {"colo"}),
        ("free|[0-9]+", {"free", ""}),
        ("(?x)free # comment", {""}),
        ("[a[b]free]", {""}),
    ],
)
def test_extracts_only_words_required_for_a_match(regex, words):
    assert required_words(regex) == words
