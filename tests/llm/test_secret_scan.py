"""Test pattern-based and assignment-based secret detection. All credentials are synthetic test data."""

import random
import time

import pytest

from shopsignal.llm.secret_scan import scan_secrets, find_secret_literals
from tests.llm.brute_force import secret_shape_spans
from tests.llm.corpora import make_corpus


def find_secrets(text):
    return [text[start:end] for start, end, _, _ in find_secret_literals(text, 0.5)]


@pytest.mark.parametrize(
    "line",
    [
        "db_pass = 'Zx9!qT4#mL'",
        'self.clientSecret: str = "Zx9!qT4#mL"',
        'config["auth_token"] = "Zx9!qT4#mL";',
        '{"user": "me", "credentials": "Zx9!qT4#mL"}',
        "database:\n  password: Zx9!qT4#mL\n",
        "export SIGNING_KEY=Zx9!qT4#mL",
        "pwd := `Zx9!qT4#mL`",
        "'passphrase' => 'Zx9!qT4#mL',",
        '#define API_KEY "Zx9!qT4#mL"',
        "<password>Zx9!qT4#mL</password>",
        "run --db-password=Zx9!qT4#mL now",
        "Server=db;Pwd=Zx9!qT4#mL;Timeout=30",
        "Note: secret = Zx9!qT4#mL",
        'var dbPass string = "Zx9!qT4#mL"',
        'char db_pass[] = "Zx9!qT4#mL";',
        "FROM base\nENV DB_PASS Zx9!qT4#mL",
        'connect(os.getenv("DB_PASSWORD", "Zx9!qT4#mL"))',
        'password = os.getenv("X", "Zx9!qT4#mL")',
        "password: |-\n  Zx9!qT4#mL\nuser: me",
        "script: |\n  export DB_PASS=Zx9!qT4#mL\n  run",
        "password:\n  Zx9!qT4#mL\n",
        'password =\n    "Zx9!qT4#mL"',
        '"login":\n  "password": "Zx9!qT4#mL"',
        'secret = """Zx9!qT4#mL"""',
        "GET /?pwd=Zx9!qT4#mL&user=me",
    ],
)
def test_extracts_literal_from_each_assignment_syntax(line):
    assert find_secrets(line) == ["Zx9!qT4#mL"]


@pytest.mark.parametrize(
    ("program", "literals"),
    [
        (
            'a = "Zx9q"\nb = "T4mL"\nc = a + b\nunused = "K7vw22"\npassword = c',
            ["Zx9q", "T4mL"],
        ),
        ('PART=Zx9qT4\nTOKEN="${PART}mL"', ["Zx9qT4", "mL"]),
        ('a = "Old5tuff"\na = "N3wStuff"\nsecret = f"{a}"', ["N3wStuff"]),
        ('secret = (\n    "Zx9q"\n    "T4mL"\n)', ["Zx9q", "T4mL"]),
        ('a = "Old5tuff"\na = read()\nsecret = a', []),
        ('a = "Zx9qT4"\n' + "a = a + a\n" * 5000 + "secret = a", ["Zx9qT4"]),
    ],
)
def test_propagates_constants_to_sensitive_variables(program, literals):
    assert find_secrets(program) == literals


@pytest.mark.parametrize(
    "line",
    [
        'title = "Zx9!qT4#mL"',
        'password_file = "/etc/app/pass1"',
        'public_key = "Zx9!qT4#mL"',
        'tokenizer = "byte-pair-50k"',
        'password = os.environ["PASSWORD"]',
        "password = settings.db_password",
        'password = "${DB_PASSWORD}"',
        'api_key = "your-key-here"',
        'password = "********"',
        'if password == "Zx9!qT4#mL":',
        "The secret: patience.",
    ],
)
def test_ignores_lines_without_secrets(line):
    assert find_secrets(line) == []


def test_long_values_are_evaluated_without_truncation():
    value = "A" * 300 + "Zx9qT4mL"
    assert find_secrets(f'db_pass = "{value}"') == [value]
    assert find_secrets(f'a = "{value[:300]}"\ndb_pass = a + "{value[300:]}"') == [
        value[:300],
        value[300:],
    ]


@pytest.mark.parametrize(
    "piece", ['a=\\" ', "a=''' \\'", "a=x&", "a: |\n ", "<a>", "a=(", "a[b"]
)
def test_scans_long_unterminated_input_within_time_limit(piece):
    start = time.process_time()
    assert find_secrets(
        piece * (400_000 // len(piece)) + '\nsecret = "Zx9!qT4#mL"'
    ) == ["Zx9!qT4#mL"]
    assert time.process_time() - start < 15


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "ab",
        "x/y.",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
    ]
    texts = ["".join(rng.choices(fragments, k=length % 50)) for length in range(2000)]
    rows = scan_secrets(make_corpus(spark, [*texts, None])).collect()
    assert {span.kind for row in rows for span in row.spans} == {
        "assign",
        "access",
        "hex",
        "literal",
    }
    for row in rows:
        assert [
            span[:3] for span in row.spans if span.kind != "literal"
        ] == secret_shape_spans(row.text), row.text


def test_redacts_pattern_matches_and_propagated_literals(spark):
    row = scan_secrets(
        make_corpus(spark, [f'é x = "Zx9!qT4"; db_pass = x; token = "{"ab12" * 8}"'])
    ).first()
    assert row.redacted_text == 'é x = "[SECRET]"; db_pass = x; [ASSIGN]"'
    assert [literal.target for literal in row.literals] == ["db_pass", "token"]
    assert (
        scan_secrets(make_corpus(spark, ["use password=Zx9qT4&mL77 here"]))
        .first()
        .redacted_text
        == "use [ASSIGN] here"
    )
