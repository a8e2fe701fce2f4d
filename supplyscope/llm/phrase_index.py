"""Find benchmark texts in training documents with a positional inverted index.

A posting says that a term stands at a place of a document. Every task writes the
postings of its documents as one segment, sorted by term, so the list of a term
is a run of neighbouring rows. Phrases are then found from the lists alone:

1. The terms of each phrase are ranked by the length of their lists.
2. The rarest list, moved back by the term's place in the phrase, gives the places
   where the phrase could start. The second list, moved likewise, leaves few others
   than true ones.
3. These are intersected with the lists of all other terms.

An index made for given phrases holds the lists of their terms only. Any other
phrase needs an index of all terms.

A word is a run of characters other than ASCII signs, white space and control
characters; A-Z are folded. Terms are 64-bit hashes of words. Each document also has an end
mark: a posting of the empty term behind its last word, which carries its id.

Defined cases: null and empty texts have no words and match nothing. Documents and items
may repeat ids or have none; each document has a result of its own, items with one id
count once, and items without id mark words but aren't listed. Items without words
are ignored. Extra columns are ignored. Empty tables give empty results or none contaminated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.operators.joins import join_dimension
from supplyscope.session import new_work_dir

SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WINDOW = 10


def words_of(text: str) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATOR), "")


def term_of(word: Column) -> Column:
    """Hash of a word with A-Z folded; the general ``lower`` would fold other letters too."""
    ascii_only = F.octet_length(word) == F.length(word)
    return F.xxhash64(F.when(ascii_only, F.lower(word)).otherwise(F.translate(word, UPPER, LOWER)))


def end_mark() -> Column:
    return term_of(F.lit(""))


def windows_of(items: DataFrame, length: int = WINDOW) -> DataFrame:
    """``item_id``, ``phrase`` (hash of the terms) and ``terms`` of each run of ``length`` words.

    An item of fewer words is one phrase.
    """
    terms = items.select("item_id", F.transform(words_of("text"), term_of).alias("all")).filter(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - length + 1))
    return (terms.select("item_id", "all", F.explode(starts).alias("start"))
            .select("item_id", F.slice("all", F.col("start"), F.lit(length)).alias("terms"))
            .select("item_id", F.xxhash64("terms").alias("phrase"), "terms").distinct())


def build_index(docs: DataFrame, path: str, phrases: DataFrame | None = None) -> DataFrame:
    """Write the postings ``doc``, ``at``, ``term`` of all documents, or only of the terms of ``phrases``.

    ``doc`` numbers the rows of ``docs``; ``doc_id`` stands at the end mark, whose
    place is the number of words.
    """
    words = (docs.select(F.monotonically_increasing_id().alias("doc"), "doc_id",
                         F.array_append(words_of("text"), "").alias("words"))
             .select("doc", "doc_id", F.posexplode("words").alias("at", "word")))
    postings = words.select("doc", "at", term_of(F.col("word")).alias("term"),
                            F.when(F.col("word") == "", F.col("doc_id")).alias("doc_id"))
    if phrases is not None:
        end = docs.sparkSession.range(1).select(end_mark().alias("term"))
        wanted = phrases.select(F.explode("terms").alias("term")).unionByName(end).distinct()
        wanted.write.parquet(f"{path}/terms")
        wanted = docs.sparkSession.read.parquet(f"{path}/terms")
        postings = join_dimension(postings, wanted, "term", wanted.count(), "left_semi")
    postings.sortWithinPartitions("term", "doc", "at").write.parquet(f"{path}/postings")
    return docs.sparkSession.read.schema(postings.schema).parquet(f"{path}/postings")


def documents_of(index: DataFrame) -> DataFrame:
    """``doc``, ``doc_id``, ``n_words`` of every document."""
    return index.filter(F.col("term") == end_mark()).select("doc", "doc_id", F.col("at").alias("n_words"))


def by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrase`` and its ``slots`` (list length, term, offset), rarest first, if each term occurs at all."""
    lists = index.groupBy("term").agg(F.count(F.lit(1)).alias("postings"))
    slots = phrases.select("phrase", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "term")).distinct()
    return (slots.join(lists, "term").groupBy("phrase", "size")
            .agg(F.sort_array(F.collect_list(F.struct("postings", "term", "offset"))).alias("slots"))
            .filter(F.size("slots") == F.col("size")).drop("size"))


def rarest_places(index: DataFrame, ranked: DataFrame) -> DataFrame:
    """``doc``, ``phrase``, ``at``, ``offset``: the postings of each phrase's rarest term."""
    first = ranked.select("phrase", F.col("slots")[0]["term"].alias("term"), F.col("slots")[0]["offset"].alias("offset"))
    return join_dimension(index.select("doc", "at", "term"), first, "term", ranked.count(), "inner").drop("term")


def phrase_matches(index: DataFrame, phrases: DataFrame, path: str) -> DataFrame:
    """``doc``, ``phrase``, ``start``, ``size`` wherever the terms of a phrase follow each other.

    ``path`` takes the tables between the steps.
    """
    spark = index.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.schema(table.schema).parquet(f"{path}/{name}")

    ranked = stored(by_rarity(index, phrases), "ranked")
    places = (rarest_places(index, ranked).select("doc", "phrase", (F.col("at") - F.col("offset")).alias("start"))
              .filter("start >= 0"))
    # A phrase of one word meets its only list again.
    second = ranked.select("phrase", F.col("slots")[F.least(F.lit(1), F.size("slots") - 1)].alias("slot"))
    lists = join_dimension(index.select("doc", "at", "term"), second.select("slot.term").distinct(), "term",
                           ranked.count(), "left_semi")
    places = stored(places.join(second, "phrase")
                    .select("doc", "phrase", "start", (F.col("start") + F.col("slot.offset")).alias("at"), "slot.term")
                    .join(lists, ["doc", "at", "term"]).select("doc", "phrase", "start"), "places")
    needed = (places.join(ranked, "phrase")
              .select("doc", "phrase", "start", F.size("slots").alias("size"), F.explode("slots").alias("slot"))
              .select("doc", "phrase", "start", "size", (F.col("start") + F.col("slot.offset")).alias("at"), "slot.term"))
    # Overlapping phrases need the same postings.
    single = stored(needed.select("doc", "at", "term").distinct(), "needed")
    present = stored(join_dimension(index.select("doc", "at", "term"), single, ["doc", "at", "term"],
                                    single.count(), "inner"), "present")
    return (needed.join(present, ["doc", "at", "term"]).groupBy("doc", "phrase", "start", "size")
            .agg(F.count(F.lit(1)).alias("_found")).filter("_found = size").drop("_found"))


def proximity_matches(index: DataFrame, phrases: DataFrame, reach: int) -> DataFrame:
    """``doc``, ``phrase``, ``at``: places of the rarest term with all others at most ``reach`` words away."""
    ranked = by_rarity(index, phrases).checkpoint()
    terms = ranked.select("phrase", F.array_distinct(F.transform("slots", lambda s: s["term"])).alias("terms"))
    cell = F.floor(F.col("at") / reach)
    near = (rarest_places(index, ranked).select("doc", "phrase", "at").distinct().join(terms, "phrase")
            .select("doc", "phrase", F.col("at").alias("centre"), F.size("terms").alias("size"),
                    F.explode("terms").alias("term"), F.sequence(cell - 1, cell + 1).alias("cells"))
            .withColumn("cell", F.explode("cells")).drop("cells"))
    return (near.join(index.select("doc", "at", "term", cell.alias("cell")), ["doc", "term", "cell"])
            .filter(F.abs(F.col("at") - F.col("centre")) <= reach)
            .groupBy("doc", "phrase", "centre", "size").agg(F.countDistinct("term").alias("_found"))
            .filter("_found = size").select("doc", "phrase", F.col("centre").alias("at")))


def contamination(docs: DataFrame, items: DataFrame, length: int = WINDOW, path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, ``items`` (sorted ids as text) for each document.

    A word is hit if it lies in any run of ``length`` words that an item shares.
    """
    path = path or new_work_dir(docs.sparkSession, "phrase_index")
    windows = windows_of(items, length)
    phrases = windows.select("phrase", "terms").distinct()
    index = build_index(docs, path, phrases)
    matches = phrase_matches(index, phrases, path)
    matches.write.parquet(f"{path}/matches")
    matches = docs.sparkSession.read.schema(matches.schema).parquet(f"{path}/matches")
    hit = (matches.select("doc", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("at"))
           .distinct().groupBy("doc").agg(F.count(F.lit(1)).alias("n_hit")))
    found = (matches.select("doc", "phrase").distinct().join(windows.select("phrase", "item_id"), "phrase")
             .groupBy("doc").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    return (documents_of(index).join(hit, "doc", "left").join(found, "doc", "left")
            .select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in benchmark items, and a digest of these items' ids."""
    found = contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
