"""The documents and the email address in these tests are synthetic."""

import struct

import corpus_pipeline
from hazeline.llm.packing import assemble_sequences
from hazeline.llm.plans import packed_layout
from hazeline.session import materialize
from tests.llm.support import make_documents, random_text
from tests.support import values


def test_each_stage_applies_only_its_own_transformation(spark, sample_dir):
    clean, duplicate, pii_prefix, low_quality = (
        " ".join(random_text(seed, 60)) for seed in range(4)
    )
    long_text = " ".join(random_text(4, 30_000))
    texts = {
        1: clean,
        2: None,
        3: "over and over " * 30,
        4: low_quality.replace(" ", "$$$ "),
        5: duplicate,
        6: duplicate,
        7: f"{duplicate} and more",
        8: f"{pii_prefix} kim@mail.example",
        9: long_text,
    }
    ids = [*texts, 1]
    docs = make_documents(
        spark, [texts[n] for n in ids], doc_id=ids, source=[None] * len(ids)
    )
    colliding_columns = [
        f"'own' AS {name}" for name in ("kept", "score", "spans", "others", "count")
    ]
    docs = docs.selectExpr("*", "BIGINT(length(text)) AS n_chars", *colliding_columns)

    ids_by_stage = [
        [1, 1, 4, 5, 6, 7, 8, 9],
        [1, 1, 5, 6, 7, 8, 9],
        [1, 5, 8, 9],
        [1, 5, 8, 9],
    ]
    input_dtypes = docs.dtypes
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES[:-1], ids_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, sample_dir))
        assert (values(docs, "doc_id"), docs.dtypes) == (expected_ids, input_dtypes)
    texts[8] = f"{pii_prefix} [EMAIL]"
    assert values(docs) == [
        (n, texts[n], None, len(texts[n]), *["own"] * 5) for n in ids_by_stage[-1]
    ]
    segments_df = corpus_pipeline.pack_sequences(spark, docs, sample_dir)
    assert values(segments_df.filter("start = 0"), "doc_id") == ids_by_stage[-1]


def test_assembles_sequences_from_packing_output_only(spark, sample_dir, byte_bpe):
    texts = [
        " ".join(random_text(seed, n_words))
        for seed, n_words in enumerate([20, 150, 170, 900])
    ]
    docs = make_documents(spark, texts)
    segments_df = materialize(corpus_pipeline.pack_sequences(spark, docs, sample_dir))
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(segments_df).collect()
    }
    token_ids = [[] for _ in texts]
    for segment in segments_df.orderBy("start").collect():
        sequence = sequences[segment.sequence_id]
        token_ids[segment.doc_id] += struct.unpack_from(
            f"<{segment.length}I", sequence, 4 * segment.offset
        )
    assert token_ids == [[*byte_bpe.encode(text).ids, 0] for text in texts]
    assert values(segments_df.drop("ids")) == values(packed_layout(docs))


def test_pipeline_handles_empty_input(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{sample_dir}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_dedup_keeps_one_row_for_id_with_duplicate_and_unique_text(spark, sample_dir):
    duplicate, unique = (" ".join(random_text(seed, 40)) for seed in range(2))
    docs = make_documents(
        spark, [duplicate, duplicate, unique, duplicate], doc_id=[1, 2, 2, 3]
    )
    assert values(
        corpus_pipeline.drop_near_duplicates(spark, docs, sample_dir), "doc_id"
    ) == [1, 2]
