"""Benchmark questions in training documents, also with other numbers, names or units.

Both sides are reduced to templates: a number, a capitalised word and a unit
after a number each become a placeholder of their type.  Windows of five
template words, joined by hash, only say where to look; a second set of windows
over the words in lower case finds copies in other letter case.  There the question is
laid beside the document word by word, so that a changed word costs no more
than itself.  Where the words differ in more than a few places, the values
behind the placeholders must correspond: one value of the question, one value
of the document.  Questions too short for such windows, or made of numbers and
names throughout, are sought with their own words instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.llm.groups import read_table, stored

WORD = r"[0-9]+(?:[.,:][0-9]+)*|[%€$£]|\p{L}+"
NUMBER, NAME, UNIT = "#", "@", "~"
UNITS = ("%", "€", "$", "£", "kg", "g", "mg", "t", "lb", "oz", "km", "m", "cm", "mm", "mi", "ft", "l", "ml", "h", "min", "s",
         "ms", "hours", "minutes", "seconds", "days", "weeks", "months", "years", "euros", "dollars", "pounds", "metres",
         "meters", "miles", "feet", "inches", "litres", "liters", "grams", "kilograms", "kilometres", "kilometers")


def words_of(text: str) -> Column:
    return F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0))


def lowered(words: str) -> Column:
    return F.transform(words, F.lower)


def template(words: str, lower: bool = False) -> Column:
    """Placeholder or word for each word, read in lower case if asked; units count only right after a number."""
    def number(x: Column) -> Column:
        return (x >= "0") & (x < ":")

    def one(x: Column, i: Column) -> Column:
        x = F.lower(x) if lower else x
        unit = x.isin(*UNITS) & (i > 0) & number(F.get(F.col(words), i - 1))
        return F.when(number(x), NUMBER).when(x != F.lower(x), NAME).when(unit, UNIT).otherwise(x)

    return F.transform(words, one)


def templates(words: str) -> list[Column]:
    """Templates ``parts`` of the words as they are, and ``lower_parts`` of the words in lower case, which has no names."""
    return [template(words).alias("parts"), template(words, lower=True).alias("lower_parts")]


def windows(parts: str, size: int) -> Column:
    """Place and hash of each run of ``size`` template words."""
    count = F.size(parts) - size + 1
    return F.when(count > 0, F.transform(F.sequence(F.lit(1), count), lambda i: F.struct(
        (i - 1).alias("at"), F.xxhash64(F.slice(parts, i, size)).alias("window")))).otherwise(F.array())


def benchmark_windows(items: DataFrame, size: int) -> DataFrame:
    """Windows (item, n_words, item_at, window) in which words outnumber placeholders."""
    def of(parts: str) -> DataFrame:
        literal = F.filter(F.slice(parts, F.col("item_at") + 1, size), lambda x: ~x.isin(NUMBER, NAME, UNIT))
        return (items.select("item", parts, F.inline(windows(parts, size)).alias("item_at", "window"))
                .where(F.size(literal) > size // 2).select("item", F.size(parts).alias("n_words"), "item_at", "window"))

    return of("parts").union(of("lower_parts")).distinct()


def literal_windows(items: DataFrame, size: int) -> DataFrame:
    """Windows (item, n_words, item_at, window) of the items' own words in lower case."""
    return items.select("item", F.size("item_words").alias("n_words"),
                        F.inline(windows("item_words", size)).alias("item_at", "window"))


def common_runs(places: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Per document, item and occurrence, the ``runs`` (shift, first, last) of item words that also stand in the document.

    ``shift`` is the place in the document minus the place in the item.  Runs
    whose shifts follow each other within ``size`` words are one occurrence.
    Where there are several, all runs together count as one more, for an item
    that is scattered over the text.
    """
    along = Window.partitionBy("doc_id", "item", "shift").orderBy("item_at")
    by_shift = Window.partitionBy("doc_id", "item").orderBy("shift")
    apart = F.coalesce(F.col("shift") - F.lag("shift").over(by_shift) > size, F.lit(False))
    runs = (places.join(wanted, "window")
            .select("doc_id", "item", "n_words", (F.col("at") - F.col("item_at")).alias("shift"), "item_at").distinct()
            .withColumn("run", F.col("item_at") - F.row_number().over(along))
            .groupBy("doc_id", "item", "n_words", "shift", "run")
            .agg(F.min("item_at").alias("first"), (F.max("item_at") + size - 1).alias("last"))
            .withColumn("apart", apart.cast("int")).withColumn("occurrence", F.sum("apart").over(by_shift)))
    each = (runs.groupBy("doc_id", "item", "n_words", "occurrence")
            .agg(F.collect_list(F.struct("shift", "first", "last")).alias("runs"))
            .groupBy("doc_id", "item", "n_words").agg(F.collect_list("runs").alias("each")))
    scattered = F.when(F.size("each") > 1, F.array(F.flatten("each"))).otherwise(F.slice("each", 1, 0))
    return each.select("doc_id", "item", "n_words", F.explode(F.concat("each", scattered)).alias("runs"))


def possible(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """All documents whose id is among ``ids``, and few others, found without moving a text.

    Hashed ids set one of 2 ** 25 bits, 64 to a row, so at most half a million rows are broadcast.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 25))
    bit = "shiftleft(1L, cast(place % 64 as int))"
    set_ = (ids.select(place.alias("place")).groupBy(F.expr("place div 64").alias("slot"))
            .agg(F.bit_or(F.expr(bit)).alias("bits")))
    return (documents.withColumn("place", place).withColumn("slot", F.expr("place div 64"))
            .join(F.broadcast(set_), "slot").where(F.expr(f"bits & {bit} <> 0")).select(documents.columns))


def beside(documents: DataFrame, likely: DataFrame) -> DataFrame:
    """Cut the words around each of the ``likely`` places out of the documents, and count shifts from there."""
    def cut(x: Column) -> Column:
        # one word more in front: it tells whether the first one is a unit
        start = F.greatest(F.array_min(x["runs"]["shift"]) - 1, F.lit(0))
        end = F.array_max(x["runs"]["shift"]) + x["n_words"]
        runs = F.transform(x["runs"], lambda r: F.struct((r["shift"] - start).alias("shift"), r["first"], r["last"]))
        return F.struct(x["item"], runs.alias("runs"), F.slice("words", start + 1, end - start).alias("doc_words"))

    places = likely.groupBy("doc_id").agg(F.collect_list(F.struct("item", "n_words", "runs")).alias("places"))
    documents = possible(documents.select("doc_id", "text"), likely)
    return (documents.join(places, "doc_id").select("doc_id", "places", words_of("text").alias("words"))
            .select("doc_id", F.explode(F.transform("places", cut)).alias("place")).select("doc_id", "place.*")
            .withColumn("doc_parts", template("doc_words")))


def word_pairs() -> Column:
    """For each item word, the document word at the shift of the nearest run, of the longest one where several are near."""
    def one(item: Column, i: Column) -> Column:
        nearest = F.array_min(F.transform("runs", lambda r: F.struct(
            F.greatest(r["first"] - i, i - r["last"], F.lit(0)), r["first"] - r["last"], r["shift"].alias("shift"))))
        at = i + nearest["shift"]
        return F.struct(F.lower(item).alias("item"), F.get("parts", i).alias("kind"),
                        F.lower(F.get("doc_words", at)).alias("doc"), F.get("doc_parts", at).alias("doc_kind"))

    return F.transform("item_words", one)


def enough(same: Column, share: float, least: int, long: int) -> Column:
    """Whether the flags ``same`` of an item's words are set for ``share`` of them, or for half of them or ``long`` in a row."""
    runs = F.split(F.array_join(F.transform(same, lambda x: F.when(x, "x").otherwise(" ")), ""), " ")
    longest = F.array_max(F.transform(runs, F.length))
    return ((F.size(F.filter(same, lambda x: x)) >= share * F.size(same))
            | (longest >= F.greatest(F.lit(least), F.least(F.floor(F.size(same) / 2), F.lit(long)))))


def find_leaks(documents: DataFrame, benchmark: DataFrame, size: int = 5, share: float = 0.8, least: int = 8,
               long: int = 50, shortest: int = 3) -> DataFrame:
    """Pairs (doc_id, item_id) of documents that hold a benchmark text, with ``found``, the share of its words found.

    A document holds an item if ``share`` of the item's words stand in it in
    their order, in any letter case, or an unbroken run of half the item (``least`` words or more)
    or of ``long`` words.  Placeholders count as found with any value of their
    type if at least ``share`` of the values correspond to one value each
    within one occurrence of the item.  Items of fewer than ``size`` words, and
    those that are numbers and names throughout, are found with their own values only.
    Texts of fewer than ``shortest`` words (also null) neither match nor are
    found; rows without an id are left out.  Of several texts with one item_id,
    each is searched, and the best one counts.  Other columns are ignored.
    """
    texts = (benchmark.where("item_id is not null").select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
             .select("item_id", F.xxhash64("item_id", "text").alias("item"), words_of("text").alias("item_words"))
             .select("*", *templates("item_words")))
    wanted = stored(benchmark_windows(texts, size), "benchmark-windows")  # its size is known when the join is planned
    bare = texts.join(wanted, "item", "left_anti").select("item_id", "item", lowered("item_words").alias("item_words"))
    items = stored(texts.join(wanted, "item", "left_semi").select("item_id", "item", "item_words", "parts")
                   .union(bare.select("*", "item_words")), "benchmark-items")
    documents = documents.where("doc_id is not null")
    words = documents.select("doc_id", words_of("text").alias("words"))
    places = (words.select("doc_id", *templates("words"))
              .select("doc_id", F.inline(F.concat(windows("parts", size), windows("lower_parts", size)))))
    runs = common_runs(places, wanted, size)
    literal = stored(literal_windows(bare, shortest), "literal-windows")
    if not literal.isEmpty():
        places = words.select("doc_id", lowered("words").alias("words")).select("doc_id", F.inline(windows("words", shortest)))
        runs = runs.union(common_runs(places, literal, shortest))
    likely = stored(runs, "likely-leaks")

    pairs = beside(documents, likely).join(items, "item").select("doc_id", "item_id", word_pairs().alias("pairs"))
    equal = F.transform("pairs", lambda x: F.coalesce(x["item"] == x["doc"], F.lit(False)))
    alike = F.transform("pairs", lambda x: F.coalesce((x["item"] == x["doc"]) | (x["kind"] == x["doc_kind"]), F.lit(False)))
    slots = F.array_distinct(F.transform(
        F.filter("pairs", lambda x: x["kind"].isin(NUMBER, NAME, UNIT) & (x["kind"] == x["doc_kind"])),
        lambda x: F.struct(x["item"], x["doc"])))
    judged = (pairs.select("doc_id", "item_id", equal.alias("equal"), alike.alias("alike"), slots.alias("slots"))
              .withColumn("leaked", enough(F.col("equal"), share, least, long) | (
                  enough(F.col("alike"), share, least, long)
                  & (F.size(F.array_distinct("slots.item")) >= share * F.size("slots")))))
    found = F.size(F.filter("alike", lambda x: x)) / F.size("alike")
    return (judged.groupBy("doc_id", "item_id").agg(F.max(F.when(F.col("leaked"), found)).alias("found"))
            .where("found is not null"))


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold texts of the benchmark."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
