from collections import Counter
from random import Random

import corpus_pipeline
from tests.llm.support import documents, random_words
from tests.support import create_df


def test_pipeline_applies_each_stage_to_previous_stage_output(spark, tmp_path):
    rng = Random(17)
    clean_texts = [" ".join(random_words(rng, 120)) for _ in range(60)]
    # The symbol-heavy texts are synthetic, deliberately corrupted prose.
    low_quality_texts = ["### ".join(random_words(rng, 120)) for _ in range(20)]
    texts = [
        *clean_texts,
        *low_quality_texts,
        clean_texts[0],
        f"{clean_texts[1]} postscript",
        None,
        "",
    ]
    docs_df = documents(
        spark, [(doc_id, text, "ab"[doc_id % 2]) for doc_id, text in enumerate(texts)]
    )
    labels = [(doc_id, int(doc_id < 60), 0) for doc_id in range(20, 72)]
    benchmark_items = [
        (doc_id, " ".join(clean_texts[doc_id].split()[30:45])) for doc_id in (2, 3)
    ]
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    create_df(spark, benchmark_items, "item_id BIGINT, text STRING").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    rows = result_df.collect()
    assert result_df.columns == [*docs_df.columns, "region", "rack", "shard", "slot"]
    eligible_ids = set(range(60)) - {2, 3}
    assert (
        {doc_id for doc_id in eligible_ids if doc_id % 2}
        <= {row.doc_id for row in rows}
        <= eligible_ids
    )
    assert Counter(row.source for row in rows) == {"a": 19, "b": 39}
    assert (
        all(row.text == texts[row.doc_id] for row in rows)
        and len({(row.shard, row.slot) for row in rows}) == 58
    )
