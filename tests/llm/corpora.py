"""Synthetic text generators and edge-case inputs that every corpus operator must handle."""

import random
import re

import pyarrow.parquet as pq

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id",
    "size",
    "digest",
    "score",
    "label",
    "key",
    "version",
    "places",
    "kept",
    "spans",
)

SYLLABLES = {
    "aa": "ka lo mi nu ke ta".split(),
    "bb": "sch rü ben zu öf grä".split(),
    "cc": "да ни ко ль же ст".split(),
}


def words(seed, num_words, language="aa"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 5)))
        for _ in range(num_words)
    ]


def generate_text(seed, num_words, language="aa"):
    return " ".join(words(seed, num_words, language))


def tokenize(text):
    """Lowercase ASCII letters and split on ASCII whitespace, as the operators do."""
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def documents(spark, rows, partitions=3):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return with_conflicting_columns(
        create_df(spark, padded_rows, DOCUMENT_SCHEMA)
    ).repartition(partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'in the way' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def read_stored_rows(source, table_name, *columns):
    arrow_table = pq.read_table(f"{source}/{table_name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))
