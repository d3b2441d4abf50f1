"""Word statistics of job-vacancy snippets from saved job-search responses.

Each response holds an array of vacancy items; an item's text is its
requirement snippet followed by its responsibility snippet.  Texts are
cleaned by removing highlight tags and a list of fragments (in order, as
plain substrings), split into maximal runs of Unicode letters and digits,
lower-cased, and tokens shorter than two characters are dropped.

Tokenising is one JVM expression per text; counting is a grouped
aggregation with partial aggregation, and the top-k uses Spark's bounded
take-ordered operator, so no text or count table passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.sources.tables import read_table

# Substrings removed from every text before tokenising, in this order.
REMOVED_FRAGMENTS = ("<highlighttext>", "</highlighttext>", "данных", "и", "Знане", "в", "с",
                     "опыт", "для", "таттк", "облат")
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"
MIN_TOKEN_LENGTH = 2
CLOUD_SIZE = 200


def vacancy_text(feeds: DataFrame) -> DataFrame:
    """One row per (response_id, position) item: id, name and requirement + responsibility text."""
    items = feeds.select("response_id", F.posexplode("items").alias("position", "item"))
    snippet = F.col("item.snippet")
    return items.select("response_id", F.col("position").cast("int"),
                        F.col("item.id").alias("item_id"), F.col("item.name").alias("name"),
                        F.concat(snippet["requirement"], snippet["responsibility"]).alias("text"))


def clean_text(text: Column, fragments=REMOVED_FRAGMENTS) -> Column:
    for frag in fragments:
        text = F.replace(text, F.lit(frag), F.lit(""))
    return text


def tokens_of(text: Column) -> Column:
    """Array of cleaned, lower-cased tokens of at least two characters, in text order."""
    raw = F.regexp_extract_all(clean_text(text), F.lit(TOKEN_PATTERN), 0)
    return F.filter(F.transform(raw, lambda t: F.lower(t)), lambda t: F.length(t) >= MIN_TOKEN_LENGTH)


def vacancy_tokens(feeds: DataFrame) -> DataFrame:
    """One row per kept token: response_id, position, token_no, token."""
    texts = vacancy_text(feeds).where(F.col("text").isNotNull())
    return texts.select("response_id", "position",
                        F.posexplode(tokens_of(F.col("text"))).alias("token_no", "token")) \
                .withColumn("token_no", F.col("token_no").cast("int"))


def word_counts(feeds: DataFrame) -> DataFrame:
    """Occurrences and number of responses of every token."""
    return (vacancy_tokens(feeds).groupBy(F.col("token").alias("word"))
            .agg(F.count("*").alias("n"), F.count_distinct("response_id").alias("responses")))


def top_words(counts: DataFrame, k: int = CLOUD_SIZE) -> DataFrame:
    """The ``k`` most frequent words (ties by word) with weight = n / greatest n and rank."""
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    # at most k rows: the window below is bounded by k
    w = Window.orderBy(F.desc("n"), F.asc("word"))
    return top.select("word", "n", (F.col("n") / F.max("n").over(Window.partitionBy())).alias("weight"),
                      F.row_number().over(w).cast("int").alias("rank"))


def vacancy_word_cloud(feeds: DataFrame, k: int = CLOUD_SIZE) -> DataFrame:
    return top_words(word_counts(feeds), k)


def approx_top_words(feeds: DataFrame, k: int = CLOUD_SIZE, tracked: int = 10_000) -> DataFrame:
    """About the ``k`` most frequent words from one sketch that tracks at most ``tracked`` words.

    Counts are off by less than 3.5 / ``tracked`` of all tokens.
    """
    top = vacancy_tokens(feeds).agg(F.expr(f"approx_top_k(token, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("word"), F.col("count").alias("n_approx"))


def english_lemmas(counts: DataFrame) -> DataFrame:
    """(word, lemma) for every counted word.

    An English plural is reduced to its singular when the singular itself
    occurs in the corpus: '-ies' to '-y', then '-es' and '-s' removed
    ('-ss' words are kept); the corpus vocabulary is the dictionary.
    Other words are their own lemma.
    """
    vocab = counts.select(F.col("word").alias("cand"))
    w = F.col("word")
    english = w.rlike("^[a-z]+$")
    rules = [
        (english & w.endswith("ies"), F.concat(F.expr("substring(word, 1, length(word) - 3)"), F.lit("y"))),
        (english & w.endswith("es"), F.expr("substring(word, 1, length(word) - 2)")),
        (english & w.endswith("s") & ~w.endswith("ss"), F.expr("substring(word, 1, length(word) - 1)")),
    ]
    cands = counts.select("word", F.explode(F.array(*[
        F.struct(F.lit(i).alias("rule"), F.when(cond, form).alias("cand")) for i, (cond, form) in enumerate(rules)
    ])).alias("c")).select("word", "c.rule", "c.cand").where(F.col("cand").isNotNull())
    matched = cands.join(vocab, "cand", "left_semi")
    best = matched.groupBy("word").agg(F.min_by("cand", "rule").alias("lemma"))
    return counts.select("word").join(best, "word", "left") \
                 .select("word", F.coalesce("lemma", "word").alias("lemma"))


def word_frequency_lemmatized(feeds: DataFrame, k: int = CLOUD_SIZE, lemmas: DataFrame | None = None) -> DataFrame:
    """Word-cloud weights after merging the forms of a word.

    ``lemmas`` is a dictionary (word, lemma) with one row per word; words it
    lacks stay as they are.  Without one, English plurals are merged.
    """
    counts = word_counts(feeds)
    lemmas = english_lemmas(counts) if lemmas is None else lemmas
    merged = (counts.join(lemmas, "word", "left").groupBy(F.coalesce("lemma", "word").alias("word"))
              .agg(F.sum("n").alias("n")))
    return top_words(merged, k)


# ---- entry points over a folder of tables ---------------------------------

def _feeds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vacancy_feeds")


def vacancy_text_job(spark: SparkSession, root: str) -> DataFrame:
    return vacancy_text(_feeds(spark, root))


def vacancy_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    return vacancy_tokens(_feeds(spark, root))


def word_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return word_counts(_feeds(spark, root))


def vacancy_word_cloud_job(spark: SparkSession, root: str) -> DataFrame:
    return vacancy_word_cloud(_feeds(spark, root))


def approx_top_words_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_words(_feeds(spark, root))


def word_frequency_lemmatized_job(spark: SparkSession, root: str) -> DataFrame:
    return word_frequency_lemmatized(_feeds(spark, root))
