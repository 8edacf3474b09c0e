"""Exact deduplication with durable streaming state.

Every text is normalised (each run of ASCII white space becomes one space) and
fingerprinted with SHA-256.  A stream aggregates the fingerprints into keyed
state held on disk by RocksDB: per digest the smallest document id, the file that
holds it and the number of copies.  The state never expires, so a copy is recognised
however long after the first one it arrives.  A digest seen more than once is only a
*hit*: the full texts behind it are compared before anything is called a copy.

Defined results: a null text counts as empty; empty texts are copies of each
other; of equal texts the smallest id stays and a null id loses to any other; an
empty table gives an empty result.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.lookups import split_by_key
from sieve.session import scratch_path, written

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each partition's store would otherwise reserve several megabytes of disk at once.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Single spaces already are what a run becomes, so only other runs are replaced.
WIDE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text compared: null as empty, each run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WIDE_SPACE, " ")


def seen_digests(fingerprints_path: str, spark: SparkSession) -> DataFrame:
    """Feed a folder of fingerprints through the keyed state; (digest, first, copies) of each digest met."""
    stream = (
        spark.readStream.schema("digest string, id bigint, location string")
        .parquet(fingerprints_path)
        .groupBy("digest")
        .agg(
            F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "location")).alias("first"),
            F.count("*").alias("copies"),
        )
    )
    updates = f"{fingerprints_path}-state"

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch={batch_id}")

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(keep)
            .option("checkpointLocation", f"{fingerprints_path}-progress")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    # A digest met in several batches has one row for each; the last has the most copies.
    return (
        spark.read.schema("digest string, first struct<unnamed: boolean, id: bigint, location: string>, copies bigint")
        .parquet(f"{updates}/batch=*")
        .groupBy("digest")
        .agg(F.min("first").alias("first"), F.max("copies").alias("copies"))
    )


def fingerprinted(documents: DataFrame, id_column: str, text_column: str, root: str) -> tuple[DataFrame, DataFrame]:
    """The written fingerprints of all documents, and the digests that occur more than once."""
    spark = documents.sparkSession
    path = f"{root}/incoming"
    documents.select(
        F.sha2(normalised(F.col(text_column)), 256).alias("digest"),
        F.col(id_column).cast("bigint").alias("id"),
        F.input_file_name().alias("location"),
    ).write.parquet(path)
    repeated = seen_digests(path, spark).where("copies > 1").select("digest", "first", "copies")
    return spark.read.schema("digest string, id bigint, location string").parquet(path), repeated


def exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: (id, keep_id, group_size, kept, text_sha256)."""
    spark = documents.sparkSession
    prints, repeated = fingerprinted(documents, id_column, text_column, scratch_path(spark, "exact-dedup"))
    digests = written(repeated.select("digest"), "repeated-digests")
    single = prints.join(digests, "digest", "left_anti").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), "digest"
    )
    # Texts are large, so those without a copy are left out, by their ids, before the shuffle.
    suspects = prints.join(digests, "digest", "left_semi").select("id")
    rows = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    doubtful, _ = split_by_key(rows, F.col("id"), suspects)
    hits = doubtful.select("id", normalised(F.col("text")).alias("body"))
    # As a digest that can't be null, it isn't computed for all documents only to check that.
    hits = hits.withColumn("digest", F.coalesce(F.sha2("body", 256), F.lit(""))).join(digests, "digest", "left_semi")
    # Grouping by the text itself is the byte check; copies collapse before the shuffle.
    groups = hits.groupBy("digest", "body").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    copies = hits.join(groups, ["digest", "body"]).select("id", "keep_id", "group_size", "digest")
    return single.unionByName(copies).select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def distinct_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with one row for each distinct text, all columns (of any type) unchanged.

    Only documents whose id comes with a repeated digest are looked at again; the others stay where they are.
    """
    spark = documents.sparkSession
    prints, repeated = fingerprinted(documents, id_column, text_column, scratch_path(spark, "exact-dedup"))
    digests = written(repeated.select("digest"), "repeated-digests")
    suspects = prints.join(digests.hint("merge"), "digest", "left_semi").select("id")
    doubtful, others = split_by_key(documents, F.col(id_column).cast("bigint"), suspects)
    rows = doubtful.select(
        F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id")).alias("name"),
        F.struct("*").alias("row"),
        normalised(F.col(text_column)).alias("body"),
    ).withColumn("digest", F.sha2("body", 256))
    single = rows.join(digests.hint("merge"), "digest", "left_anti").select("row.*")
    copies = rows.join(digests.hint("merge"), "digest", "left_semi").groupBy("digest", "body").agg(F.min_by("row", "name").alias("row"))
    return others.unionByName(single).unionByName(copies.select("row.*"))


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another one's text exactly, and which one of each group stays."""
    return exact_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
