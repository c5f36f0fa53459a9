"""Tests that results are unchanged when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm.corpora import to_sorted_tuples, generate_text
from tillflow.llm.exact import exact_copies
from tillflow.llm.plans.queries import packed_pieces
from tillflow.llm.substrings import remove_repeats


@pytest.mark.parametrize("operator", [exact_copies, remove_repeats, packed_pieces])
def test_task_retries_do_not_affect_results(spark, configure, tmp_path, operator):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    failure_marker = tmp_path / "a-task-died"

    @F.pandas_udf("boolean")
    def fail_first_attempt(ids):
        if TaskContext.get().attemptNumber() == 0 and (ids % 50 == 45).any():
            failure_marker.touch()
            raise RuntimeError("staged loss of a task")
        return ids.notna()

    rows = [(n, generate_text(n % 7, 60)) for n in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert to_sorted_tuples(
        operator(docs.where(fail_first_attempt("doc_id")))
    ) == to_sorted_tuples(operator(docs))
    assert failure_marker.exists()
