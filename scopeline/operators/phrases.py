"""Dictionary-free phrase (collocation) extraction and boilerplate removal for a text corpus."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scopeline.functions.words import is_word, tokenize_with_punctuation
from scopeline.operators.joins import lookup_join
from scopeline.scratch import materialize

# Stop words allowed between a reporting verb and the phrase it introduces.
_LEAD_INS = ("a", "an", "the", "to", "that")
_SENTENCE_ENDS = (".", "!", "?", "\n")


def _extract_content_words(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Return the words that are not stop words, each with the ``next`` one in its clause, if any."""
    word = F.col("word")
    window = Window.partitionBy(key_col).orderBy("place")
    is_stop_word = word.isin(StopWordsRemover.loadDefaultStopWords("english"))
    boundaries = {
        "sentence": word.isin(*_SENTENCE_ENDS),
        "clause": ~is_word("word"),
        "stretch": ~is_word("word") | (is_stop_word & ~word.isin(*_LEAD_INS)),
    }
    tokens = df.select(
        key_col,
        F.posexplode(tokenize_with_punctuation(text_col)).alias("place", "word"),
    )
    segmented = tokens.withColumns(
        {
            name: F.count_if(condition).over(window)
            for name, condition in boundaries.items()
        }
    )
    return segmented.filter(is_word("word") & ~is_stop_word).withColumns(
        {
            "next": F.when(
                F.lead("clause").over(window) == F.col("clause"),
                F.lead(word).over(window),
            ).otherwise(""),
            "runs_on": F.lead("stretch").over(window) == F.col("stretch"),
        }
    )


def extract_phrase_mentions(
    df: DataFrame,
    key_col: str,
    text_col: str,
    cohesion: float = 0.3,
    min_count: int = 3,
) -> DataFrame:
    """Split each text into phrases. Each row has ``key_col``, the ``phrase``, and its ``sentence`` and ``clause``.

    Stop words are removed. Two adjacent words belong to one phrase if their bigram occurs at least
    ``min_count`` times and accounts for at least a ``cohesion`` share of the rarer word's occurrences.
    If a phrase starts a clause and is directly followed by another, ``introduces`` holds the latter.
    """
    words = materialize(_extract_content_words(df, key_col, text_col))
    bigram_counts = words.groupBy("word", "next").agg(F.count("*").alias("together"))
    word_counts = bigram_counts.groupBy("word").agg(F.sum("together").alias("uses"))
    frequent_bigrams = lookup_join(
        bigram_counts.filter(F.col("together") >= min_count), word_counts, ["word"]
    )
    collocations = (
        lookup_join(frequent_bigrams, word_counts.toDF("next", "next_uses"), ["next"])
        .filter(F.col("together") >= cohesion * F.least("uses", "next_uses"))
        .select("word", "next", F.lit(True).alias("bound"))
    )

    preceding_window = (
        Window.partitionBy(key_col)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    phrase_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "word")))["word"], " "
    )
    phrases = (
        lookup_join(words, collocations, ["word", "next"], "left")
        .withColumn("number", F.count_if(F.isnull("bound")).over(preceding_window))
        .groupBy(key_col, "sentence", "clause", "number")
        .agg(phrase_text.alias("phrase"), F.max_by("runs_on", "place").alias("runs_on"))
    )
    phrase_window = Window.partitionBy(key_col).orderBy("number")
    begins_clause = ~F.lag("clause").over(phrase_window).eqNullSafe(F.col("clause"))
    introduced_phrase = F.when(
        begins_clause & F.col("runs_on"), F.lead("phrase").over(phrase_window)
    )
    return phrases.select(
        key_col, "phrase", "sentence", "clause", introduced_phrase.alias("introduces")
    )


def remove_boilerplate(
    mentions: DataFrame, key_col: str, min_ratio: float = 0.8, min_distinct: int = 3
) -> DataFrame:
    """Remove boilerplate openers and asides from the materialized output of ``extract_phrase_mentions``.

    An opener, like "auditors note", introduces another phrase in at least ``min_ratio`` of its mentions,
    and introduces at least ``min_distinct`` different phrases. An aside, like "cost unknown", has at least
    ``min_ratio`` of its mentions in a sentence that contains an opener, but in a different clause.
    """
    pair_counts = mentions.groupBy("phrase", "introduces").count()
    intro_ratio = F.sum(
        F.when(F.col("introduces").isNotNull(), F.col("count"))
    ) / F.sum("count")
    is_opener = (
        (intro_ratio >= min_ratio) & (F.count("introduces") >= min_distinct)
    ).alias("opener")
    flagged = lookup_join(
        mentions, pair_counts.groupBy("phrase").agg(is_opener), ["phrase"]
    )

    def has_opener(segment_col: str) -> Column:
        return F.max("opener").over(Window.partitionBy(key_col, segment_col))

    is_boilerplate = F.col("opener") | (has_opener("sentence") & ~has_opener("clause"))
    indicators = flagged.repartition(key_col).select(
        "phrase", is_boilerplate.cast("int").alias("frames")
    )
    boilerplate = (
        indicators.groupBy("phrase")
        .agg(F.avg("frames").alias("frames"))
        .filter(F.col("frames") >= min_ratio)
    )
    return lookup_join(mentions, boilerplate.select("phrase"), ["phrase"], "left_anti")
