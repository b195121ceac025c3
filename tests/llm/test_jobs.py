"""Test that every corpus job handles empty tables and tables whose non-ID columns are all null."""

import pytest
from pyspark.sql.types import StructType

from matchlens.llm import jobs
from matchlens.llm.tables import SCHEMAS

JOBS = [
    jobs.word_piece_counts,
    jobs.exact_copies,
    jobs.packed_pieces,
    jobs.source_mix,
    jobs.token_file_index,
    jobs.nearest_embeddings,
    jobs.quality_scores,
    jobs.document_languages,
    jobs.near_copies,
]


@pytest.fixture(scope="module", params=[0, 2])
def blank_tables(request, spark, tmp_path_factory):
    """Write tables with only the ID populated, and return their directory and the row count per table."""
    data_dir = tmp_path_factory.mktemp("blank")
    for name, schema in SCHEMAS.items():
        nulls = [None] * (len(StructType.fromDDL(schema)) - 1)
        rows = [(row_id, *nulls) for row_id in range(request.param)]
        spark.createDataFrame(rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir), request.param


@pytest.mark.parametrize("job", JOBS)
def test_returns_one_row_per_document_and_no_embedding_neighbours(
    spark, blank_tables, job
):
    data_dir, num_rows = blank_tables
    assert len(job(spark, data_dir).collect()) == (
        0 if job is jobs.nearest_embeddings else num_rows
    )
