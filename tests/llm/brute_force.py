"""Unoptimized pure-Python reference implementations of the operators."""

import math
import re
from collections import Counter
from itertools import combinations

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def find_repeated_byte_positions(texts, length):
    """Return each text's byte spans covered by ``length``-byte substrings that occur more than once in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    repeated_spans = []
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        repeated_spans.append([match.span() for match in re.finditer(b"\1+", mask)])
    return repeated_spans


def get_shingles(text):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def find_connected_components(edges, nodes):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def find_duplicate_components(texts):
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap)

    return find_connected_components(
        (
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ),
        shingles,
    )


def find_contained_items(texts, items):
    """Return (text, item) index pairs where an item-length window has weighted shingle Jaccard similarity >= 0.75."""
    doc_freq = Counter(word for item in items for word in set(item.split()))

    def sum_weights(ngrams):
        return sum(
            min(15, round(1 + math.log2(len(items) / doc_freq.get(word, 1))))
            for ngram in ngrams
            for word in ngram
        )

    def contains(text, item):
        words = text.split()
        length = len(item.split())
        item_shingles = get_shingles(item)
        windows = (
            get_shingles(" ".join(words[max(0, start) : start + length]))
            for start in range(5 - length, len(words))
        )
        return any(
            4 * sum_weights(window & item_shingles)
            >= 3 * sum_weights(window | item_shingles)
            for window in windows
        )

    shingles = {text: get_shingles(text) for text in texts + items}
    candidates = (
        (t, i)
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
        if shingles[text] & shingles[item]
    )
    return {(t, i) for t, i in candidates if contains(texts[t], items[i])}


def compute_text_metrics(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_boilerplate_lines(pages):
    """For each (text, host) pair, return the lines that appear in too many of that host's distinct texts."""

    def get_lines(text):
        return [
            line for line in (text or "").split("\n") if any(map(str.isalnum, line))
        ]

    def normalize(line):
        words = " ".join(re.findall(r"[^\W_]+", line.lower()))
        return re.sub(r"\d+", "0", words) if any(map(str.isalpha, line)) else words

    def is_frequent(line, host):
        count = doc_freq[normalize(line), host]
        return count > 20 or count >= 3 and count > 0.3 * docs_per_host[host]

    docs_per_host = Counter(host for text, host in set(pages) if get_lines(text))
    doc_freq = Counter(
        (line, host)
        for text, host in set(pages)
        for line in set(map(normalize, get_lines(text)))
    )
    return [
        [line for line in get_lines(text) if is_frequent(line, host)]
        for text, host in pages
    ]


def identifier_spans(text):
    def get_digits(match):
        return [int(digit) for digit in re.sub("[^0-9]", "", match[0])]

    def is_luhn_valid(digits):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    return _find_spans(
        text,
        email=(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ip=(
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: all(int(octet) <= 255 for octet in match[0].split(".")),
        ),
        card=(
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(get_digits(match)) <= 19
            and is_luhn_valid(get_digits(match)),
        ),
        phone=(
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(get_digits(match)) <= 15,
        ),
    )


def secret_shape_spans(text):
    return _find_spans(
        text,
        assign=(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            lambda match: len(match[2]) >= 6,
        ),
        access=("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        hex=("[0-9a-f]+", lambda match: len(match[0]) >= 24),
    )


def _find_spans(text, **detectors):
    spans = [
        (kind, *match.span())
        for kind, (regex, is_valid) in detectors.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
