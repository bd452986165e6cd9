"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Its result is checkpointed to Parquet and read back for the next stage, so losing an executor
requires recomputing at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from scopeline.llm.decontamination import drop_contaminated
from scopeline.llm.exact_dedup import drop_exact_duplicates
from scopeline.llm.language_id import filter_by_language, learn_languages
from scopeline.llm.near_dedup import drop_near_duplicates
from scopeline.llm.packing import pack_sequences
from scopeline.llm.queries import (
    END_ID,
    PACKING_TOKENIZER,
    read_corpus,
    sequence_manifest,
)
from scopeline.llm.vocabularies import TokenizerFile
from scopeline.scratch import scratch_folder, scratch_scope
from scopeline.session import build_session
from scopeline.sources.versions import VersionedFolder, publish, read_published


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the ``lang`` column.

    If no row has a language label, no language can be identified and all rows are dropped.
    """
    return filter_by_language(docs, learn_languages(docs))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the highest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the row with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into sequences with power-of-two lengths and return them with their token ids."""
    return sequence_manifest(
        pack_sequences(docs, TokenizerFile.read(PACKING_TOKENIZER), END_ID),
        "bucket",
        "ids",
    )


STAGES = [
    ("language_id", known_languages),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table produces no sequences.

    Each stage's output is published under the stage name in ``output_dir``, which defaults to a new
    scratch directory. Rerunning with the same directory resumes after the last published stage.
    """
    output_dir = output_dir or scratch_folder(spark, "corpus")
    df = read_corpus(spark, sf_dir)
    for stage_name, stage in STAGES:
        stage_dir = f"{output_dir}/{stage_name}"
        if VersionedFolder(spark, stage_dir).current() is None:
            with scratch_scope(spark):
                publish(stage(spark, df, sf_dir), stage_dir)
        df = read_published(spark, stage_dir)
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
