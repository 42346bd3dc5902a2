"""Ready-made jobs over a folder of tables: one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from . import (language_id, language_model, lines, mixing, packing, periodic_runs, simhash, substrings,
               vector_forest, vector_search, whitening)


def held_out(divisor: int, remainder: int):
    """Whether a document belongs to the part that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor == remainder


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    documents = read_table(spark, folder, "documents").withColumn("held_out", held_out(4, 2))
    model = language_id.fit_languages(documents.where(~F.col("held_out")))
    found = documents.select("doc_id", "held_out", language_id.identify_language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", simhash.hex_digits("fingerprint").alias("fingerprint"), "component_id")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a curriculum over all sources takes of every document, in the order of training.

    Documents that the mix leaves out come last.
    """
    plan = mixing.plan_mix(read_table(spark, folder, "documents"))
    return (plan.withColumn("position", F.try_element_at("positions", F.lit(1)))
            .orderBy(F.asc_nulls_last("position"), "doc_id"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every tokenised document in sequences of at most 2,048 tokens."""
    documents = read_table(spark, folder, "documents")
    pieces = documents.select("doc_id", F.explode(packing.token_pieces("text")).alias("p")).select(
        "doc_id", "p.piece", "p.start", "p.length", F.crc32("p.ids").alias("ids_crc32"))
    return packing.pack(pieces, packing.group_count(documents))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with words: the class of lines that it repeats or nearly repeats, and its earliest match."""
    return lines.line_classes(read_table(spark, folder, "documents"))


def documents_without_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of every document after removing passages of 50 words known from earlier ones."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    left = documents.join(substrings.copied_spans(documents), "doc_id", "left").select(
        "doc_id", substrings.without_spans("text", "spans").alias("left"))
    return left.select("doc_id", "left.n_words", "left.n_removed", F.sha2("left.text", 256).alias("kept_sha256"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Count, greatest and digest of the periodic runs of every document, and a digest of its text with each run's first period only.

    The greatest run has the most repetitions; of equal ones the earliest
    counts, then the shortest period.  ``documents`` has doc_id and text.
    """
    found = documents.select("doc_id", "text", periodic_runs.periodic_runs("text").alias("runs"))
    left = substrings.without_spans("text", periodic_runs.repeated_spans("runs"))
    found = found.select("doc_id", "runs", left["text"].alias("kept"))

    def greater(best, run):
        # Both sides of length / period > length / period, multiplied out.
        new, old = run["length"] * best["period"], best["length"] * run["period"]
        tie = (new == old) & ((run["start"] < best["start"]) | ((run["start"] == best["start"]) & (run["period"] < best["period"])))
        return F.when((new > old) | tie, run).otherwise(best)

    best = F.aggregate("runs", F.get("runs", F.lit(0)), greater)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    ordered = F.array_sort("runs", lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(
        a["period"] - b["period"]).cast("int"))
    found = found.withColumn("runs", ordered).withColumn("best", best)
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
                        F.sha2("kept", 256).alias("collapsed_sha256"))


def sound_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """vec_id and embedding, as doubles, of every row whose vector holds finite numbers only."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (read_table(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & sound)
            .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")))


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 16) -> DataFrame:
    """Every embedding, rounded down to 1/64, projected on the table's leading principal components.

    One row per vector and component, with the component's share of the
    variance and the vector's exact squared distance from the mean, times the
    number of distinct vectors squared.
    """
    vectors = whitening.even_lengths(sound_embeddings(spark, folder), "embedding").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x * 64) + 1000000).alias("values"))
    model = whitening.fit_whitening(vectors, components)
    sums = F.array(*[F.lit(int(s)).cast("long") for s in model.sums]).cast("array<long>")
    apart = F.zip_with("values", sums, lambda x, s: x * model.count - s)
    explained = F.array(*[F.lit(float(v)) for v in model.values / (model.trace or 1)]).cast("array<double>")
    rows = vectors.select("vec_id", F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: total + x * x).alias("deviation"),
                          F.posexplode(whitening.whitened("values", model)).alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
                       "whitened", F.get(explained, F.col("place")).alias("explained"),
                       F.lit(model.identity_error).alias("identity_error"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every 20th embedding, the 20 nearest others found, by inner product."""
    vectors = whitening.even_lengths(sound_embeddings(spark, folder), "embedding").select("vec_id", F.col("embedding").alias("values"))
    vectors = vectors.where(F.exists("values", lambda x: x != 0))
    return vector_forest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding, the five others with the largest inner product after rounding to 1/256.

    Vectors that are null or hold a null or non-finite component take no part.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (read_table(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & sound)
               .select("vec_id", F.transform("embedding", lambda x: F.rint(F.floor(x.cast("double") * 256).cast("double")))
                       .alias("values")))
    return vector_search.top_products(vectors, vectors.where("vec_id % 50 = 0"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a trigram model of four fifths of them."""
    documents = read_table(spark, folder, "documents").withColumn("held_out", held_out(5, 1))
    model = language_model.train(documents.where(~F.col("held_out")), order=3)
    found = documents.select("doc_id", "held_out", language_model.score("text", model).alias("found"))
    return found.select("doc_id", "held_out", "found.n_tokens", "found.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                        "found.base_score", "found.score")
