from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from afterclick.llm.runtime import Scratch
from tests.llm.corpora import documents, edge_case_rows, random_text, words_of

SCHEMA = "doc_id long, text string, source string, n_chars long"
TOXIC = range(200, 230)
COPIES = {300, 301}
LEAKED = {302}


def write_corpus(spark, data_dir, rows, labels, benchmark_items):
    rows = [
        (*row, (None, "a", "b", "c")[i % 4], len(row[1] or ""))
        for i, row in enumerate(rows)
    ]
    documents(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a corpus with clean and synthetic toxic texts, an exact and a near duplicate, a benchmark leak, and edge cases."""
    rng = Random(11)
    clean_texts = [random_text(rng, 100, 300) for _ in range(200)]
    benchmark_text = random_text(rng, 20, 300)
    toxic_texts = [
        " grumbler ".join(random_text(rng, 15, 300) for _ in range(4)) for _ in TOXIC
    ]
    injected_rows = [
        (300, clean_texts[0]),
        (301, f"{clean_texts[1]} more"),
        (302, random_text(rng, 90, 300) + benchmark_text),
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(225)]
    rows = [*enumerate(clean_texts + toxic_texts), *injected_rows, *edge_case_rows()]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, [(1, benchmark_text)]
    )


def test_each_stage_processes_previous_stage_output(spark, corpus):
    stage_dfs = [spark.read.parquet(f"{corpus}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(Scratch(spark).store(stage(spark, stage_dfs[-1], corpus)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert all(
        df.filter("score <> 'mine' OR spans <> 'mine'").isEmpty()
        for df in stage_dfs[:-1]
    )

    (
        raw_ids,
        non_toxic_ids,
        deduplicated_ids,
        decontaminated_ids,
        mixed_ids,
        written_ids,
    ) = ([row.doc_id for row in df.collect()] for df in stage_dfs)
    assert Counter(raw_ids) - Counter(non_toxic_ids) == Counter(TOXIC)
    assert Counter(non_toxic_ids) - Counter(deduplicated_ids) == Counter(
        [*COPIES, 9004, 9020]
    )
    assert Counter(deduplicated_ids) - Counter(decontaminated_ids) == Counter(LEAKED)
    assert set(mixed_ids) <= set(decontaminated_ids) and Counter(
        written_ids
    ) == Counter(mixed_ids)

    words_before_mix, words_after_mix = (
        sum(len(words_of(row.text)) for row in df.collect()) for df in stage_dfs[3:5]
    )
    assert (
        words_after_mix == pytest.approx(1.5 * words_before_mix, abs=1)
        and stage_dfs[4].filter("n_chars <> length(text)").isEmpty()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path, root):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], []), root
    ).isEmpty()
    assert spark.read.parquet(f"{root}/manifest").isEmpty()
