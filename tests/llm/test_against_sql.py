import duckdb
import pyarrow as pa
import pytest

from tests.support import assert_same_rows
from tickweave.llm.queries import near_duplicate_components, repeated_passage_removal
from tickweave.statements import load_statement


@pytest.mark.parametrize("query", [repeated_passage_removal, near_duplicate_components])
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{sample_dir}/documents.parquet')"
        )
        expected = pa.table(conn.sql(load_statement(query.__name__)))
    actual = query(spark, sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
