"""Exact deduplication with keyed state that outlives a run.

A stream of (id, digest, size) records updates one state entry for each
distinct text: the id that stays, how many rows had the text, and the file that
holds it first.  The state is kept on disk by RocksDB, never expires and
survives restarts, so a later run in the same folder continues where the last
one ended.  An equal digest is only a hit: the full texts of every hit are
compared, those of earlier runs by way of the file in the state, and texts that
differ under one digest become groups of their own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm.tables import read_table
from orderscope.operators.staging import checkpoint_root, stage

#: Keep the state on disk.  Each of many small stores would otherwise reserve
#: megabytes of disk ahead of its data.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def text_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def update_groups(records: DataFrame, folder: str) -> DataFrame:
    """Feed a stream of (id, digest, size) into the state under ``folder`` and
    return digest, size, keep_id, group_size and place, the first file with the
    text, for every text seen so far.  The records come straight from files.

    Runs until all input that is there now has been read.  Each micro-batch
    writes the entries that it changed; ids and counts only grow, so the
    largest of each is the latest.
    """
    spark = records.sparkSession
    placed = records.select("id", "digest", "size", F.col("_metadata.file_path").alias("place"))
    groups = placed.groupBy("digest", "size").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"), F.min("place").alias("place")
    )

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/changes/batch={batch}")

    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        groups.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/state").trigger(
            availableNow=True
        ).foreachBatch(write).start().awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    changes = spark.read.schema(groups.schema).parquet(f"{folder}/changes")
    return changes.groupBy("digest", "size").agg(
        F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"), F.min("place").alias("place")
    )


def keep_texts(rows: DataFrame, folder: str) -> None:
    """Write the texts of a run, unless it is repeated and they are there."""
    spark = rows.sparkSession
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    if not done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        rows.write.parquet(folder, compression="zstd")


def group_copies(
    docs: DataFrame, digest=text_digest, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None, run: int = 0
) -> DataFrame:
    """``id``, ``digest``, ``keep_id``, ``group_size``, ``shared`` and ``seen``
    for every row.

    Rows are equal if their texts are, byte for byte; a null text counts as
    empty.  The row with the largest id stays (null only if all ids are).
    ``shared`` is the text where different ones have the same digest and size,
    else null.  An empty table gives no rows.

    With a ``folder``, the documents are also compared with those of earlier
    runs there: ids and sizes of groups cover all runs, and ``seen`` tells
    whether an earlier run had the text.  Runs are numbered upwards; the last
    one may be repeated with its number and the same documents.
    """
    spark = docs.sparkSession
    folder = folder or f"{checkpoint_root(spark)}/exact-dedup-{uuid.uuid4().hex}"
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), digest(text).alias("digest"), F.octet_length(text).alias("size"), text.alias("text"))
    # file names sort by run, so the first file with a text is of its first run
    own_texts = f"{folder}/texts/run={run:010d}"
    keep_texts(rows, own_texts)
    full = spark.read.schema(rows.schema).parquet(own_texts)
    records = full.drop("text")
    arriving = spark.readStream.schema(rows.schema).option("maxFileAge", "36500d").parquet(f"{folder}/texts/*")
    groups = stage(update_groups(arriving, folder), "text-groups")
    earlier = F.regexp_extract("place", r"/run=(\d+)/[^/]*$", 1).cast("bigint") < run

    key = ["digest", "size"]
    hits = groups.where("group_size > 1").select(*key)
    members = records.join(hits, key).select(F.col("id").alias("member"), F.col("digest").alias("hit")).distinct()
    texts = full.join(members, F.col("id").eqNullSafe(F.col("member")) & (F.col("digest") == F.col("hit")), "left_semi")
    everything = spark.read.schema(rows.schema).parquet(f"{folder}/texts/*")
    if run:
        known = groups.where(earlier).join(records, key, "left_semi")
        # no more names than there are files
        files = [row.place for row in known.select("place").distinct().collect()]
        stored = everything.where(F.col("_metadata.file_path").isin(files))
        texts = texts.unionByName(stored.join(known, key, "left_semi"))
    # Each task keeps its least and greatest text of a digest, so thousands of
    # copies send two texts each; all are equal if these two are.
    compared = texts.groupBy(*key).agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
    compared.where("least != greatest").select(*key).write.mode("append").parquet(f"{folder}/collisions")
    collided = spark.read.schema(hits.schema).parquet(f"{folder}/collisions").distinct()

    found = records.join(groups, key).withColumn("shared", F.lit(None).cast("string"))
    if not collided.isEmpty():
        apart = everything.select("*", F.col("_metadata.file_path").alias("place")).join(collided, key, "left_semi")
        own = apart.groupBy(*key, "text").agg(
            F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"), F.min("place").alias("place")
        )
        split = full.join(own, [*key, "text"])
        found = found.join(collided, key, "left_anti").unionByName(split.withColumnRenamed("text", "shared"))
    return found.select("id", "digest", "keep_id", "group_size", "shared", earlier.alias("seen"))


def drop_copies(
    docs: DataFrame, digest=text_digest, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None, run: int = 0
) -> DataFrame:
    """The rows of ``docs`` that stay, one for each different text that no
    earlier run in ``folder`` had.

    Ids may be repeated or null: a row is known by its id and its text, and of
    rows with both in common any one stays."""
    groups = group_copies(docs, digest, id_col, text_col, folder, run).where("group_size > 1")
    key = [F.col("id"), F.col("digest"), F.col("shared")]
    copies = groups.groupBy(*key).agg(
        F.first("keep_id").alias("keep_id"), F.first("seen").alias("seen"), F.count(F.lit(1)).alias("times")
    )
    stays = F.col("id").eqNullSafe(F.col("keep_id")) & ~F.col("seen")
    copies = stage(copies.where(~stays | (F.col("times") > 1)).select(*key, stays.alias("stays")), "text-copies")

    text = F.coalesce(F.col(f"doc.{text_col}"), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"))
    same = (
        F.col(f"doc.{id_col}").eqNullSafe(F.col("id"))
        & (digest(text) == F.col("digest"))
        & (F.col("shared").isNull() | (F.col("shared") == text))
    )
    kept = rows.join(copies, same, "left_anti")
    repeated = copies.where("stays")
    if not repeated.isEmpty():
        again = rows.join(repeated, same, "left_semi")
        kept = kept.unionByName(again.groupBy(text.alias("text")).agg(F.first("doc").alias("doc")).select("doc"))
    return kept.select("doc.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the document that stays in its place."""
    groups = group_copies(read_table(spark, folder, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
