from pyspark.sql import functions as F

from ringledger.llm.fixity import audit, hash_records, pack_pages


def pages(spark, n=3000):
    return spark.range(n).select(F.col("id").alias("page_id"), F.lit("http://x").alias("url"), F.repeat(F.col("id").cast("string"), 100).alias("html"))


def test_damage_is_located(spark):
    records = pack_pages(pages(spark))
    page = F.col("page_id")
    # made-up damage: one record changed, one unreadable, one only in the replica
    replica = records.withColumn("record", F.when(page == 17, F.lit(b"?")).when(page != 1500, F.col("record")))
    original = records.withColumn("record", F.when(page != 2999, F.col("record")))
    where = {(r["archive"], r["offset"]): r["page_id"] for r in hash_records(records).collect()}
    found = {(where[r["archive"], r["offset"]], r["status"]) for r in audit(original, replica).collect()}
    assert found == {(17, "changed"), (1500, "missing"), (2999, "added")}


def test_equal_replicas_and_empty_ones(spark):
    records = pack_pages(pages(spark, 50))
    assert audit(records, records).count() == 0
    assert audit(records.limit(0), records.limit(0)).count() == 0
    assert audit(records, records.limit(0)).count() == 50


def test_offsets_follow_record_lengths(spark):
    records = pack_pages(spark.createDataFrame([(1, None, None), (2, "u", "é"), (None, "u", "h"), (None, "u", "h")], "page_id long, url string, html string"))
    rows = hash_records(records).orderBy("archive", "offset").collect()
    assert [r["archive"] for r in rows] == [-1, -1, 0, 0]
    assert rows[1]["offset"] == rows[0]["size"] and rows[3]["offset"] == rows[2]["size"]
    assert b"Content-Length: 2\r\n" in bytes(records.filter("page_id = 2").first()["record"])
