"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from spendloom.llm.corpus import TABLE_SCHEMAS
from tests.llm.support import edge_case_rows, random_text


def write_input_tables(spark, data_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        df = spark.createDataFrame(tables.get(name, []), TABLE_SCHEMAS[name])
        df.coalesce(2).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_drops_toxic_duplicate_and_contaminated_documents_and_packs_the_rest(
    spark, tmp_path
):
    clean = {n: random_text(60, n) for n in range(100, 160)}
    # The insults are synthetic test data.
    toxic = {
        n: f"{random_text(9, n)} dimwit. {random_text(9, -n)} buffoon."
        for n in range(200, 230)
    }
    duplicates = {300: clean[100], 301: clean[101] + " more"}
    contaminated = {400: f"{random_text(30, 400)} {random_text(20, 'item')}"}
    rows = [
        *(clean | toxic | duplicates | contaminated).items(),
        *(row[:2] for row in edge_case_rows()),
    ]
    data_dir = write_input_tables(
        spark,
        tmp_path,
        documents=[(doc_id, text, None, "web", None) for doc_id, text in rows],
        labels=[(n, None, int(n in toxic)) for n in [*clean, *toxic] if n % 10],
        benchmark=[(1, random_text(20, "item"))],
    )
    sequences = (
        corpus_pipeline.run(spark, data_dir).select("doc_ids", "doc_offsets").collect()
    )
    packed_doc_counts = Counter(
        n for row in sequences for n, offset in zip(*row) if offset == 0
    )
    assert packed_doc_counts == Counter(
        [*clean, *(row[0] for row in set(edge_case_rows()))]
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(spark, tmp_path)).collect() == []
    )
