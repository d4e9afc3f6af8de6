"""Query plans that take `(spark, data_dir)` and apply an operator to its full input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, length, sha2, size, transform

from hazeline.llm.chat import format_chats
from hazeline.llm.classifier import QualityModel, fit_quality_model, score_quality
from hazeline.llm.extraction import extract_main_text
from hazeline.llm.jaccard import near_duplicate_components
from hazeline.llm.line_rules import apply_quality_rules
from hazeline.llm.packing import pack_layout
from hazeline.llm.pii import find_personal_data
from hazeline.llm.pii_patterns import PATTERNS
from hazeline.llm.sentence_pieces import round_trip_pieces
from hazeline.llm.token_counts import count_section_tokens, line_sections
from hazeline.llm.vector_search import nearest_neighbours
from hazeline.llm.vocabularies import tokenizer_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_BPE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet corpus table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, dropping any contained in a longer conversation."""
    chats = format_chats(read_table(spark, data_dir, "conversations"))
    return chats.withColumn(
        "loss_spans", _serialise_records(col("loss_spans"), "start", "end")
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its IDs and decoded text."""
    return round_trip_pieces(
        _texts(spark, data_dir), tokenizer_path(PIECE_MODEL)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier, holding out one third of the labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(_texts(spark, data_dir), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out of training."""
    scored_df = score_quality(_texts(spark, data_dir), quality_model(spark, data_dir))
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per line, tokenizing each document once as a whole."""
    docs = _texts(spark, data_dir)
    return count_section_tokens(docs, line_sections(), tokenizer_path(BYTE_BPE)).drop(
        "text"
    )


def packed_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token ID checksum."""
    return pack_layout(docs.select("doc_id", "text"), tokenizer_path(BYTE_BPE))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents packed into 1024-token sequences."""
    return packed_layout(_texts(spark, data_dir))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each `vec_id` divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, treating `source` as the host."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return apply_quality_rules(docs).drop("source", "text", "clean_text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a hash of the regex-matched spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(
            _serialise_records(filter_spans(*PATTERNS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _serialise_records(col("spans"), "kind", "start", "end").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_components(_texts(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and add its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def _serialise_records(records: Column, *fields: str) -> Column:
    """Serialise an array of structs as comma-separated records of colon-separated fields."""
    serialised = transform(
        records, lambda record: concat_ws(":", *(record[name] for name in fields))
    )
    return concat_ws(",", serialised)
