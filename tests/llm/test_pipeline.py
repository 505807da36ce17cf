from collections import Counter

from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from logkiln.runtime import written_out
from tests.llm import corpora
from tests.llm.corpora import prose
from tests.support import bag


def stage_results(spark, docs, inject_fault=lambda docs: docs):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = written_out(stage(spark, inject_fault(docs), ""))
        results.append(docs)
    return results


def failing_once(docs):
    """Wrap ``docs`` so that every task reading it fails on its first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost executor, made up for the test")

    return docs.mapInArrow(fail_first_attempt, docs.schema)


def test_each_stage_processes_previous_output_despite_task_failures(spark):
    long = prose("long", 3_000)
    texts = [None, "1234 !?", prose(0), prose(0).upper(), long, f"{long} extra"]
    rows = corpora.make_documents([*texts, *map(prose, range(1, 95))])
    for row in rows[90:]:
        row["source"] = "books"
    docs = corpora.make_documents_df(spark, rows)

    *filtered, mixed, packed = stage_results(spark, docs, failing_once)

    dropped_ids = [
        sorted(set(range(100)) - {row.doc_id for row in stage_df.collect()})
        for stage_df in filtered
    ]
    assert dropped_ids == [[0, 1], [0, 1, 2], [0, 1, 2, 5]]
    assert bag(mixed).keys() <= bag(filtered[-1]).keys()
    assert mixed.filter("source = 'books'").count() > 15
    assert bag(packed.filter("start = 0"), "doc_id") == bag(mixed, "doc_id")


def test_schema_is_preserved_until_packing_on_dirty_input(spark, unruly):
    *stage_outputs, packed = stage_results(spark, unruly)
    assert all(docs.dtypes == unruly.dtypes for docs in stage_outputs)
    assert (
        bag(packed.filter("start = 0"), "doc_id")
        == bag(stage_outputs[-1], "doc_id")
        != Counter()
    )


def test_pipeline_produces_at_most_one_partial_sequence(spark, corpus_dir):
    sequences = (
        corpus_pipeline.run(spark, corpus_dir)
        .groupBy("sequence_id")
        .agg(F.sum("length"))
    )
    lengths = [length for _, length in sorted(sequences.collect())]
    assert set(lengths[:-1]) <= {4096} and bool(lengths) == bool(
        corpora.read(corpus_dir)
    )
