"""Tests that passage search limits peak disk usage without changing its results."""

from pathlib import Path

from risecast.llm import uncovered
from risecast.llm.substrings import remove_repeated_passages
from risecast.llm.tasks import map_batches
from risecast.sources.scratch import get_shared_dir
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    random_words,
    random_text,
)


def test_matches_common_lines_in_bounded_passes_and_deletes_temp_tables(
    spark, monkeypatch
):
    bodies = []
    for passage in (random_words(f"passage {i}", 60) for i in range(6)):
        # Synthetic documents: each half, then the full passage, then a copy with one word replaced.
        bodies += [
            passage[:30],
            passage[31:],
            passage,
            [*passage[:30], "typo", *passage[31:]],
        ]
    rows = [
        (
            doc_id,
            " ".join(
                [
                    random_text(f"before {doc_id}", 10),
                    *body,
                    random_text(f"after {doc_id}", 10),
                ]
            ),
        )
        for doc_id, body in enumerate(bodies)
    ]
    excerpt_counts = []

    def map_batches_spy(df, *args):
        if "cell" in df.columns:
            excerpt_counts.append(df.count())
        return map_batches(df, *args)

    monkeypatch.setattr(uncovered, "map_batches", map_batches_spy)
    monkeypatch.setattr(uncovered, "CORPORA_PER_PASS", 0)
    monkeypatch.setattr(uncovered, "MIN_WORDS_PER_PASS", 2000)
    shared_dir = Path(get_shared_dir(spark))
    existing_tables = set(shared_dir.glob("*/rows"))
    result = collect_by_doc_id(
        remove_repeated_passages(make_documents(spark, rows)).filter(
            "n_removed_words > 0"
        )
    )

    assert {
        doc_id: (row["removed_spans"], row["source_ids"])
        for doc_id, row in result.items()
    } == {
        copy_id: ([{"start": 10, "end": 70}], [copy_id - 1])
        for copy_id in range(3, len(rows), 4)
    }
    assert max(excerpt_counts) < sum(excerpt_counts)
    new_tables = {
        table.parent.name.rsplit("-", 1)[0]
        for table in set(shared_dir.glob("*/rows")) - existing_tables
    }
    expected_tables = ("word-codes", "chained", "uncovered", "passages")
    assert new_tables == {f"risecast-{name}" for name in expected_tables}
