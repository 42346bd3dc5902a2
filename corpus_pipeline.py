"""Turn raw documents into packed training sequences.

Five stages run one after the other.  Each reads what the one before it wrote,
and all but the last return documents in their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwatch.llm import language_id, lines, mixing, packing, simhash
from shipwatch.session import new_work_dir
from shipwatch.tables import read_table

# Pieces packed together in one task; each carries up to 8 KB of token ids, so a group stays below 32 MB.
WIDE_GROUP_ROWS = 4096
# Bytes handed to a Python worker at a time; its working arrays take several times as much.
BATCH_BYTES = 2 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label every document with its language; drop texts without letters or mostly in no language of the labels.

    A text in several known languages stays, with the most frequent one.
    Where no document has a label, nothing can be learned, and all texts with
    letters stay as they are.
    """
    model = language_id.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct(*docs.columns).alias("document"), language_id.identify_language("text", model).alias("found"))
    kept = found.where((F.col("found.lang") != language_id.UNDETERMINED) & (F.col("found.known") >= 0.5))
    return kept.select(F.col("document").withField("lang", F.col("found.lang")).alias("document")).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat or nearly repeat an earlier line; n_chars follows the text."""
    kept = lines.remove_lines(docs, lines.repeated_lines(docs))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_first_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates, and one of rows equal in doc_id and text."""
    groups = simhash.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    rows = docs.join(groups, "doc_id", "left_anti").select(F.struct(*docs.columns).alias("document"), F.xxhash64("doc_id", "text").alias("row_id"))
    repeated = (docs.groupBy(F.xxhash64("doc_id", "text").alias("row_id")).agg(F.count("*").alias("rows")).where("rows > 1")
                .select("row_id"))
    single = rows.join(repeated, "row_id", "left_anti").select("document")
    return single.union(rows.join(repeated, "row_id", "left_semi").dropDuplicates(["row_id"]).select("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents to meet the sources' target weights, in training order."""
    mixed = mixing.mix_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and place its pieces in sequences of at most 2,048 tokens.

    One row per piece, with its token ids as little-endian unsigned 32-bit
    numbers.  Training takes the sequences by sequence_id, which follows the
    order of the documents in the files of the mix.
    """
    placed = packing.with_file_places(docs.select("doc_id", "text"))
    pieces = placed.select("doc_id", "place", F.explode(packing.token_pieces("text")).alias("p")).select("doc_id", "place", "p.*")
    return packing.pack_in_order(pieces, packing.group_count(docs, WIDE_GROUP_ROWS), WIDE_GROUP_ROWS)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_first_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result stays under the checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    root = new_work_dir(spark, "corpus-pipeline")
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        for number, (_, stage) in enumerate(STAGES, 1):
            path = f"{root}/{number}.parquet"
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return docs
