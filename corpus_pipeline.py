"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All
but the last preserve the columns of `docs` and update `n_chars` whenever they modify the text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, struct, when

from hazeline.functions.sql_text import identifier
from hazeline.llm.classifier import score_quality
from hazeline.llm.jaccard import near_duplicate_components
from hazeline.llm.line_rules import apply_quality_rules
from hazeline.llm.linking import broadcast_if_small
from hazeline.llm.packing import tokenize_into_pieces, place_pieces
from hazeline.llm.pii import redact_personal_data
from hazeline.llm.plans import BYTE_BPE, quality_model, read_table
from hazeline.llm.vocabularies import tokenizer_path
from hazeline.operators.joins import lookup_join
from hazeline.session import (
    IterationCheckpoint,
    materialize,
    eager_shuffle_cleanup,
    scratch_scope,
)


def pass_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Strip per-source boilerplate lines; drop null, short, repetitive or heavily stripped docs."""
    evaluated = apply_quality_rules(
        _nest_metadata(docs).withColumn("source", col("others.source"))
    )
    return _unnest_metadata(evaluated.filter("kept"), docs, "clean_text")


def pass_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with a quality score below 0.5. Null text is scored as an empty string.

    The model is trained on the original labelled documents in `data_dir`, including the
    low-quality ones that earlier stages have since filtered out.
    """
    scored = score_quality(_nest_metadata(docs), quality_model(spark, data_dir))
    return _unnest_metadata(scored.filter("predicted = 1"), docs, "text")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    A document with no words forms its own cluster, and rows sharing an id are deduplicated. The
    lookup holds only ids with rows to drop, so no text is shuffled while it can be broadcast.
    """
    by_doc_id = near_duplicate_components(docs).groupBy("doc_id")
    id_stats = by_doc_id.agg(
        expr("bool_or(doc_id <=> component_id) AS leads"), expr("count(*) AS n")
    )
    duplicate_ids = materialize(id_stats.filter("NOT leads OR n > 1").drop("n"))
    unique_docs = lookup_join(
        docs, broadcast_if_small(duplicate_ids), ["doc_id"], "left_anti"
    )
    if duplicate_ids.filter("leads").isEmpty():
        return unique_docs
    repeated_id_docs = lookup_join(
        docs, duplicate_ids.filter("leads"), ["doc_id"], "left_semi"
    )
    return unique_docs.union(repeated_id_docs.dropDuplicates(["doc_id"]))


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type. Keep all rows; those without PII are unchanged."""
    return _unnest_metadata(
        redact_personal_data(_nest_metadata(docs)), docs, "redacted"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences, one row per piece. Null text is treated as empty.

    Each piece includes its token `ids`, so `assemble_sequences` needs no other input.
    """
    packed = place_pieces(tokenize_into_pieces(docs, tokenizer_path(BYTE_BPE)))
    return packed.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", pass_quality_rules),
    ("quality_classifier", pass_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, checkpointing each result as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        with eager_shuffle_cleanup(spark), scratch_scope():
            docs = checkpoint.store(stage(spark, docs, data_dir))
    return docs


def _nest_metadata(docs: DataFrame) -> DataFrame:
    """Nest all columns except `text` in a struct so that operators cannot overwrite them."""
    metadata = struct(*map(identifier, docs.drop("text").columns))
    return docs.select("text", metadata.alias("others"))


def _unnest_metadata(
    nested_df: DataFrame, original_df: DataFrame, new_text_col: str
) -> DataFrame:
    changed = col(new_text_col) != col("text")
    columns = {name: col("others")[name] for name in original_df.columns}
    columns["text"] = when(changed, col(new_text_col)).otherwise(col("text"))
    if "n_chars" in columns:
        columns["n_chars"] = when(changed, length(new_text_col)).otherwise(
            columns["n_chars"]
        )
    return nested_df.select(*(column.alias(name) for name, column in columns.items()))
