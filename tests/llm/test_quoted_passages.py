"""Earlier partial quotes of a passage do not prevent matching an edited copy to its source."""

from risecast.llm.substrings import remove_repeated_passages
from risecast.llm.uncovered import TILE_ROWS
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    random_words,
    random_text,
)


def test_detects_edited_copy_among_thousands_of_partial_quotes(spark):
    passage = random_words("passage", 60)
    # Synthetic data: one word is replaced, and each half is quoted more than TILE_ROWS times.
    edited = [*passage[:30], "typo", *passage[31:]]
    quotes = [passage[:30], passage[31:]] * (TILE_ROWS // 2 + 100)
    bodies = [*quotes, passage, *quotes, edited]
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
    matched_docs = collect_by_doc_id(
        remove_repeated_passages(make_documents(spark, rows)).filter(
            "n_shared_words > 0"
        )
    )
    source_id, copy_id = len(quotes), len(bodies) - 1
    assert {doc_id: row["removed_spans"] for doc_id, row in matched_docs.items()} == {
        source_id: [],
        copy_id: [{"start": 10, "end": 70}],
    }
    assert matched_docs[copy_id]["source_ids"] == [source_id]
