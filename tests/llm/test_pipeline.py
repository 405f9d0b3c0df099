"""End-to-end tests for the corpus pipeline. The toxic term is a made-up word."""

from collections import Counter
from pathlib import Path

import corpus_pipeline
from entloom.llm.tables import read_table
from entloom.runtime import materialize, get_shared_dir
from tests.llm.support import (
    make_document_rows,
    apply_random_edits,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support import rows_of


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    benchmark_item = generate_text(999, 25)
    clean = [*[generate_text(n, 100) for n in range(180)], None, ""]
    toxic = [
        f"{generate_text(n, 40)} zorx {generate_text(n + 500, 40)}"
        for n in range(200, 220)
    ]
    duplicates = [clean[0], clean[1].upper(), apply_random_edits(clean[2], 1, 1)]
    contaminated = [
        f"{generate_text(300, 3000)} {benchmark_item} {generate_text(301, 50)}"
    ]
    texts = clean + contaminated + duplicates + toxic
    rows = make_document_rows(
        texts, sources=[("a", "b", None)[n % 3] for n in range(len(texts))]
    )
    labels = [(n, 1, int(text in toxic)) for n, text in enumerate(texts[:-5])]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(0, benchmark_item)]
    )

    input_df = current_df = read_table(spark, data_dir, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == input_df.dtypes
        current_df = materialize(stage(spark, current_df, data_dir))
        stage_outputs[name] = rows_of(current_df)

    assert stage_outputs["toxicity"] == rows[: len(clean + contaminated + duplicates)]
    assert stage_outputs["near_duplicates"] == rows[: len(clean + contaminated)]
    assert stage_outputs["decontamination"] == rows[: len(clean)]
    words_by_source = Counter(
        source
        for _, text, _, source, _ in stage_outputs["mixing"]
        for _ in split_words(text)
    )
    assert words_by_source == {"a": 3000, "b": 6000, None: 9000}
    assert [row[:-2] for row in stage_outputs["sharding"]] == stage_outputs["mixing"]
    shard_sizes = Counter(row[-2] for row in stage_outputs["sharding"])
    assert [row[-2:] for row in stage_outputs["sharding"]] == [
        (shard, slot) for shard in range(24) for slot in range(shard_sizes[shard])
    ]


def test_empty_corpus_returns_no_rows_and_materializes_one_table_per_stage(
    spark, tmp_path
):
    shared_dir = Path(get_shared_dir(spark))
    existing_steps = set(shared_dir.glob("step-*"))
    result = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert len(set(shared_dir.glob("step-*")) - existing_steps) == len(
        corpus_pipeline.STAGES
    )
    assert (
        result.columns
        == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
        and result.count() == 0
    )
