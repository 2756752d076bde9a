"""End-to-end tests that the output shards reflect every corpus pipeline stage."""

from collections import Counter

import corpus_pipeline
from risecast.sources.tables import create_small_df
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_records

LEAKED_TEXT = random_text("benchmark", 30)


def write_corpus_dir(spark, data_dir, rows):
    docs_df = make_documents(spark, rows).selectExpr(
        "*", "CAST(length(text) AS BIGINT) AS n_chars"
    )
    conflicting_df = with_conflicting_columns(
        docs_df, "kept", "clean_text", "contaminated", "copies", "_own"
    )
    conflicting_df.write.parquet(str(data_dir / "documents.parquet"))
    items_df = create_small_df(spark, [(1, LEAKED_TEXT)], "item_id long, text string")
    items_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir), conflicting_df.columns


def test_end_to_end_with_edge_case_documents(spark, tmp_path):
    rows = [(n, f"Share this page\n{random_text(n, 2000)}", "a") for n in range(12)]
    rows += [(20, "too short", "a"), (21, random_text(3, 2000) + " more", "b")]
    rows += [
        (22, f"{random_text(22, 50)} {LEAKED_TEXT}", "b"),
        (23, random_text(23, 50), None),
        *edge_case_rows(),
    ]
    data_dir, columns = write_corpus_dir(spark, tmp_path, rows)
    sharded_df = corpus_pipeline.run(spark, data_dir)
    assert sharded_df.columns == [*columns, "size", "shard", "slot"]
    result = collect_records(sharded_df)

    # Of 84,260 words, b and the null source are capped at three epochs. Source a gets 5/6 of the
    # rest, which rounds to 35 documents. The other 1/6 is under half of c's one long document.
    copies = Counter(row["doc_id"] for row in result)
    assert sorted(copies.pop(doc_id) for doc_id in range(12)) == [2] + [3] * 11
    assert copies == {23: 3, None: 3, 9004: 6}
    assert {row["text"] for row in result if row["doc_id"] == 5} == {
        random_text(5, 2000)
    }
    assert all(row["n_chars"] == len(row["text"]) for row in result)
    assert len({(row["shard"], row["slot"]) for row in result}) == len(result)
    assert {
        row[name] for row in result for name in ("kept", "clean_text", "copies")
    } == {"mine"}
    assert_extra_columns_preserved(result)


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus_dir(spark, tmp_path, [])[0]
    ).isEmpty()
