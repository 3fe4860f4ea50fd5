"""Small test corpora. All text in this module is synthetic."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq

from jsonquay.session import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size score label document row node class component kept tokens chunk train first block lane"
    " name chance toxic statistics content n_words items starts level place lines key distances"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(seed, n_words, vocabulary_size=3000):
    """Generate ``n_words`` synthetic words, deterministically for a given seed."""
    rng = Random(seed)
    syllables = "ba ne ku ve pa gi fu he ja wo be na ze ga hu".split()
    word_ids = (int(vocabulary_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(syllables[n // 15**i % 15] for i in range(3)) for n in word_ids
    )


EDGE_CASE_DOCUMENTS = [
    (901, None, "a"),
    (902, "", None),
    (903, " \t\r\n\x0b\x0c", "a"),
    (904, "One", "b"),
    (905, "one", None),
    (906, "É é\u00a0x \x00 😀 İ K\x1fend.", "b"),
    (907, generate_text(907, 90_000), "a"),
    (908, "x" * 100_000 + " " + "é" * 333, "c"),
    (909, generate_text(909, 40), "a"),
    (909, generate_text(909, 40), "a"),
    (910, generate_text(910, 30), "b"),
    (910, generate_text(911, 30), "b"),
    (None, generate_text(912, 20), "b"),
    (None, None, None),
]


def create_test_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame of up to three partitions, with extra columns to test name collisions."""
    base_df = create_local_dataframe(spark, rows, schema)
    extra_columns = [
        f"'extra' AS `{name}`"
        for name in [*CONFLICTING_COLUMNS, "a.b"]
        if name not in base_df.columns
    ]
    return base_df.selectExpr("*", *extra_columns).coalesce(3)


def lowercase_ascii(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def read_sample_table(sample_dir, name):
    return pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


def read_sample_texts(sample_dir):
    return [
        (row["doc_id"], row["text"])
        for row in read_sample_table(sample_dir, "documents")
    ]


def held_out_accuracy(scores, sample_dir, label_column):
    true_labels = {
        row["doc_id"]: row[label_column]
        for row in read_sample_table(sample_dir, "labels")
    }
    eval_rows = [row for row in scores if row.held_out and row.doc_id in true_labels]
    return sum(row.predicted == true_labels[row.doc_id] for row in eval_rows) / len(
        eval_rows
    )
