"""Exact deduplication of texts as a stateful stream.

Texts are equal when they are the same without their blanks.  A stream of arrivals feeds a
keyed state that never expires and lives on disk (RocksDB), so it may outgrow memory and can
be carried on by later runs.  For each digest the state keeps only the best row so far (its
length and identifier, and the locator by which its content is found again) and the number of
rows.  A digest seen before is a hit, and a hit counts only after the full texts have been
compared.  All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.texts import broadcast_if_small, text_of
from encore.session import scratch_folder

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BLANKS = (" ", "\t", "\n", "\x0b", "\x0c", "\r")
# Most members of repeated groups whose locators and digests (about 150 bytes each) are
# broadcast to pick their texts; beyond it the texts are found by a shuffled join.
BROADCAST_ROWS = 200_000


def without_blanks(text: Column) -> Column:
    """The text without space and the characters 0x09 to 0x0D."""
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank))
    return text


def located(docs: DataFrame) -> tuple[DataFrame, Column, Column]:
    """``docs`` as read from files, and columns that locate each row: a hash of the path of its
    file, and its position in the file.  Rows that come from elsewhere are stored first."""
    try:
        place = docs.metadataColumn("_metadata")
    except AnalysisException:
        path = scratch_folder(docs.sparkSession, "documents")
        docs.write.parquet(path)
        docs = docs.sparkSession.read.parquet(path)
        place = docs.metadataColumn("_metadata")
    return docs, F.xxhash64(place["file_path"]).alias("_file"), place["row_index"].alias("_row")


def digest_state(arrivals: DataFrame, folder: str, state: str) -> DataFrame:
    """Stream the arrivals stored in ``folder`` through the state kept in ``state``.

    Returns what the state then holds: digest, best (n_chars, minus_id, _file, _row) and
    group_size.  A later call with the same folders adds only files that are new.
    """
    spark = arrivals.sparkSession
    session = spark.newSession()
    for key in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(key, spark.conf.get(key))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Many small stores: without this each reserves megabytes of disk that it never fills.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    # All stores of an executor share this much memory; the rest of the state stays on disk.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", "100")
    groups = (session.readStream.schema(arrivals.schema).parquet(folder).groupBy("digest")
              .agg(F.max(F.struct("n_chars", "minus_id", "_file", "_row")).alias("best"),
                   F.count(F.lit(1)).alias("group_size")))
    query = (groups.writeStream.format("noop").outputMode("update")
             .option("checkpointLocation", state).trigger(availableNow=True).start())
    query.awaitTermination()
    held = spark.read.format("statestore").load(state)
    value = [f"value.`{name}`" for name in held.schema["value"].dataType.names]
    return held.select("key.digest", F.col(value[0]).alias("best"),
                       F.col(value[1]).alias("group_size"))


def best_of(rows: DataFrame, *keys: str) -> DataFrame:
    """The same summary as the state's, for rows grouped by ``keys``."""
    return rows.groupBy(*keys).agg(
        F.max(F.struct("n_chars", "minus_id", "_file", "_row")).alias("best"),
        F.count(F.lit(1)).alias("group_size"))


def group_copies(docs: DataFrame, digest: Callable[[Column], Column] = lambda t: F.sha2(t, 256)
                 ) -> DataFrame:
    """For each row of ``docs`` the row of its group of equal texts that stays.

    Returns _file, _row, doc_id, digest, keep_id, group_size and kept, one row for each input
    row.  The longest text stays, in code points and with its blanks; then the smallest doc_id,
    NULL last; then, of rows that repeat an id, one.  NULL counts as the empty text.  Only the
    columns doc_id and text are read.
    """
    spark = docs.sparkSession
    work = scratch_folder(spark, "copies")
    docs, file, row = located(docs)
    texts = docs.select(docs["doc_id"], text_of(docs).alias("text"), file, row)
    (texts.select("doc_id", (-F.col("doc_id")).alias("minus_id"), "_file", "_row",
                  F.char_length("text").alias("n_chars"),
                  digest(without_blanks(F.col("text"))).alias("digest"))
     .write.parquet(f"{work}/arrivals"))
    arrivals = spark.read.parquet(f"{work}/arrivals")
    state = digest_state(arrivals, f"{work}/arrivals", f"{work}/state")
    arrivals.join(state, "digest").write.parquet(f"{work}/groups")
    groups = spark.read.parquet(f"{work}/groups")

    # Full texts are compared only where a digest repeats.
    hits = groups.where(F.col("group_size") > 1)
    places = hits.select("_file", "_row", "digest", "best", "n_chars", "minus_id", "doc_id")
    contents = (texts.select("_file", "_row", "text")
                .join(broadcast_if_small(places, BROADCAST_ROWS), ["_file", "_row"])
                .withColumn("text", without_blanks(F.col("text"))))
    stays = (F.col("_file") == F.col("best._file")) & (F.col("_row") == F.col("best._row"))
    first = contents.where(stays).select("digest", F.col("text").alias("first_text"))
    differing = (contents.where(~stays).join(first, "digest")
                 .where(F.col("text") != F.col("first_text")).select("digest").distinct())
    differing.write.parquet(f"{work}/differing")
    differing = spark.read.parquet(f"{work}/differing")
    if not differing.isEmpty():
        # Different texts share these digests: their groups are made by the texts themselves.
        rows = contents.drop("best").join(differing, "digest")
        regrouped = rows.join(best_of(rows, "digest", "text"), ["digest", "text"])
        groups = (groups.join(differing, "digest", "left_anti")
                  .unionByName(regrouped.select(groups.columns)))
    return groups.select("_file", "_row", "doc_id", "digest",
                         (-F.col("best.minus_id")).alias("keep_id"), "group_size",
                         stays.alias("kept"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns unchanged."""
    docs, file, row = located(docs)
    path = scratch_folder(docs.sparkSession, "dropped-copies")
    group_copies(docs).where(~F.col("kept")).select("_file", "_row").write.parquet(path)
    dropped = broadcast_if_small(docs.sparkSession.read.parquet(path), BROADCAST_ROWS)
    return (docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("document"), file, row)
            .join(dropped, ["_file", "_row"], "left_anti").select("document.*"))


def copy_report(docs: DataFrame) -> DataFrame:
    """Per document the one that stays in its place, and how many share its text."""
    return group_copies(docs).select("doc_id", "keep_id", "group_size", "kept",
                                     F.col("digest").alias("text_sha256"))
