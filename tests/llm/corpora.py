"""Small synthetic corpora for tests."""

import random

from pyspark.sql import functions as F

from shopsignal.llm.documents import DOCUMENTS_SCHEMA

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ka to mi ru sen ya ko shi na tsu".split(),
    "bb": "brü sch ein ung keit ver ß lich ach en".split(),
    "cc": "ло ви на ст ры же ком при ов ть".split(),
    "dd": "the ing er tion ou wh ble and st ly".split(),
    "ee": "ción ue rr ez ñ ado los que ga mente".split(),
    "ff": "eau è oi ment ç aux ré elle ier ou".split(),
    "gg": "αι το νο κα ος μέ πρ ει ση λα".split(),
    "hh": "zy cz sz ów prz nie ść ł rz ę".split(),
}


def generate_words(seed, num_words, language="dd"):
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed, num_words, language="dd"):
    return " ".join(generate_words(seed, num_words, language))


def replace_random_words(text, seed, num_words):
    """Replace ``num_words`` randomly chosen words with random tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_words):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_corpus(spark, rows):
    """Build a documents DataFrame from texts (assigned sequential IDs) or (doc_id, text, lang, source) tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    padded = [
        (*row, *("dd", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return spark.createDataFrame(padded, DOCUMENTS_SCHEMA).coalesce(2)


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


# Intermediate column names used internally by the operators.
INTERNAL_COLUMN_NAMES = (
    "text_hash",
    "matched_doc_id",
    "doc_id_",
    "result",
    "row",
    "place",
    "count",
    "size",
    "host",
    "node",
    "a.b",
)


def make_edge_case_corpus(spark):
    """Build a corpus with nulls, empty and very long texts, duplicate rows and IDs, and internal column names."""
    rows = [
        (None, None, None, None),
        (None, generate_text("nameless", 60), "dd", None),
        (1, None),
        (2, ""),
        (3, " \n\t", None),
        *[(4, generate_text("twin", 60))] * 2,
        (5, generate_text("first", 60, "aa"), "aa"),
        (5, generate_text("second", 60, "aa"), "aa"),
        (6, generate_text("long", 100_000) + " " + "z" * 100_000),
    ]
    return make_corpus(spark, rows).withColumns(
        {name: F.lit(name) for name in INTERNAL_COLUMN_NAMES}
    )
