"""Report queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scopeline.llm.corpus import in_fold
from scopeline.llm.decontamination import find_overlaps
from scopeline.llm.exact_dedup import exact_duplicate_groups
from scopeline.llm.language_id import identify_languages, learn_languages
from scopeline.llm.lm_scoring import score_documents
from scopeline.llm.near_dedup import near_duplicate_groups
from scopeline.llm.packing import pack_sequences
from scopeline.llm.quality import fit_quality_model, score_quality
from scopeline.llm.secret_scan import PATTERN_KINDS, find_secrets
from scopeline.llm.token_counts import count_tokens
from scopeline.llm.vocabularies import TokenizerFile

PACKING_TOKENIZER, END_ID = "byte_bpe_50k.json", 0
COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the maximum id as kept."""
    groups = exact_duplicate_groups(read_corpus(spark, data_dir))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, marking the minimum id as kept."""
    return near_duplicate_groups(read_corpus(spark, data_dir)).drop("text_hash")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the pattern matches, plus a list of all spans.

    An assignment's span runs from its keyword to the end of its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_corpus(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def sequence_manifest(sequences: DataFrame, *extra_columns: str) -> DataFrame:
    """Return sequence metadata with a checksum of the token ids. Each sequence is one chunk, so its offset is 0."""
    checksum = F.crc32("ids").alias("ids_crc32")
    offset = F.lit(0).cast("long").alias("offset")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        *extra_columns,
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences with power-of-two lengths of up to 1,024 tokens."""
    sequences = pack_sequences(
        read_corpus(spark, data_dir), TokenizerFile.read(PACKING_TOKENIZER), END_ID
    )
    return sequence_manifest(sequences, "bucket")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability under language models trained on 90% of the corpus."""
    return score_documents(read_corpus(spark, data_dir), held_out=in_fold(10, 0))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    counts = count_tokens(
        read_corpus(spark, data_dir), TokenizerFile.read(COUNTING_TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap a benchmark passage, and the benchmark items matched."""
    return find_overlaps(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained only on heuristic labels."""
    docs = read_corpus(spark, data_dir)
    return score_quality(docs, fit_quality_model(docs))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, learn_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
