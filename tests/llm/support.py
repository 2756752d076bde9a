"""Synthetic text, documents and helpers for the text operator tests."""

import random
from pathlib import Path

import duckdb

from risecast.sources.tables import create_small_df
from tests.support import physical_plan, collect_records

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa é ñu".split()
PYTHON_NODES = ("Python", "Pandas", "Arrow")


def random_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(seed, count):
    return " ".join(random_words(seed, count))


def edge_case_rows():
    """Return rows covering nulls, empty and very long texts, duplicates and an ID collision."""
    return [
        (9001, None, "a"),
        (9002, "", "a"),
        (9003, " \t\r\n\v\f ", None),
        (None, random_text("no id", 70), "b"),
        (None, None, None),
        (9004, random_text("twice", 70), "b"),
        (9004, random_text("twice", 70), "b"),
        (9004, random_text("same id", 70), "b"),
        (9005, random_text("long", 60_000), "c"),
        (9006, "x" * 5_000, "c"),
        (9007, "ÉCOLE İstanbul ΟΔΟΣ é a b \x1c\x00 😀😀 漢字", "c"),
    ]


def make_documents(spark, rows):
    """Create a multi-partition DataFrame from rows of ID, text and optional source."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return create_small_df(spark, padded_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df, *names):
    """Add columns that clash with an operator's output and temp columns, plus a dotted name."""
    extra_columns = [*names, "key", "_key", "_record", "count", "a.b"]
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in extra_columns])


def assert_extra_columns_preserved(rows):
    assert {
        row[name] for row in rows for name in ("key", "_key", "_record", "count", "a.b")
    } == {"mine"}


def assert_no_python_nodes(df):
    assert not [node for node in PYTHON_NODES if node in physical_plan(df)]


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in collect_records(df)}


def run_corpus_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "conversations"):
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table().to_pylist()


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, token_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, token_b in enumerate(b, 1):
            row.append(
                min(
                    prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (token_a != token_b)
                )
            )
    return row[-1]
