"""Corpus table readers, and helpers that attach results to documents while preserving their other columns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from shopsignal.operators.joins import lookup_join
from shopsignal.sources.schemas import columns
from shopsignal.sources.tables import read_table
from shopsignal.workspace import materialize

DOCUMENTS_SCHEMA = columns(
    doc_id=LongType(),
    text=StringType(),
    lang=StringType(),
    source=StringType(),
    n_chars=LongType(),
)
LABELS_SCHEMA = columns(doc_id=LongType(), toxic=LongType())
BENCHMARK_SCHEMA = columns(item_id=LongType(), text=StringType())

# Composite key for documents in intermediate tables, since ids may be null or duplicated.
DOCUMENT_KEYS = ("doc_id", "text_hash")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the corpus: each text with its id, declared language, source and length."""
    return read_table(spark, source, "documents", DOCUMENTS_SCHEMA)


def read_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``toxic`` labels (0 or 1), which cover a subset of the documents."""
    return read_table(spark, source, "labels", LABELS_SCHEMA)


def read_benchmark(spark: SparkSession, source: str) -> DataFrame:
    """Read the evaluation items that must be excluded from the training data."""
    return read_table(spark, source, "benchmark", BENCHMARK_SCHEMA)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def select_with_keys(documents: DataFrame, *cols: Column | str) -> DataFrame:
    """Select the ``DOCUMENT_KEYS`` followed by the given columns."""
    return documents.select(
        *(expr.alias(name) for name, expr in _key_expressions().items()), *cols
    )


def join_on_document_keys(
    documents: DataFrame, lookup: DataFrame, how: str = "left", **extra_keys: Column
) -> DataFrame:
    """Join to a lookup table that is unique on ``DOCUMENT_KEYS``. Its non-key columns overwrite same-named columns."""
    join_keys = {**_key_expressions(), **extra_keys}
    key_aliases = {key: unique_column_name(key, documents, lookup) for key in join_keys}
    keyed_docs = documents.withColumns(
        {key_aliases[key]: expr for key, expr in join_keys.items()}
    )
    keyed_docs = keyed_docs.drop(
        *(name for name in lookup.columns if name not in join_keys)
    )
    return lookup_join(
        keyed_docs,
        lookup.withColumnsRenamed(key_aliases),
        list(key_aliases.values()),
        how,
    ).drop(*key_aliases.values())


def with_struct_fields(documents: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once per row and flatten its fields into columns, overwriting same-named columns."""
    temp_col = unique_column_name("result", documents)
    with_struct = documents.withColumn(temp_col, struct_expr)
    return with_struct.withColumns(
        {
            field: with_struct[temp_col][field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def find_duplicate_keys(documents: DataFrame) -> DataFrame:
    """Return the ``DOCUMENT_KEYS`` that occur in multiple rows, materialized so the planner knows the result is small."""
    return materialize(
        select_with_keys(documents)
        .groupBy(*DOCUMENT_KEYS)
        .count()
        .filter("count > 1")
        .drop("count")
    )


def deduplicate_documents(documents: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Keep one row per document, given the output of ``find_duplicate_keys``. A hash of all columns breaks ties."""
    if duplicate_keys.isEmpty():
        return documents
    row_number_col = unique_column_name("place", documents)
    key_window = Window.partitionBy(*_key_expressions().values()).orderBy(
        F.xxhash64(F.to_json(F.struct("*")))
    )
    ranked = join_on_document_keys(documents, duplicate_keys, "left_semi").withColumn(
        row_number_col, F.row_number().over(key_window)
    )
    return join_on_document_keys(documents, duplicate_keys, "left_anti").union(
        ranked.filter(F.col(row_number_col) == 1).drop(row_number_col)
    )


def unique_column_name(name: str, *tables: DataFrame) -> str:
    """Return a temporary column name that is not a substring of any column name in the given tables."""
    while any(name in column.lower() for table in tables for column in table.columns):
        name += "_"
    return name


def _key_expressions() -> dict[str, Column]:
    return dict(
        zip(
            DOCUMENT_KEYS,
            (F.col("doc_id").cast("long"), F.xxhash64(text_or_empty())),
            strict=True,
        )
    )
