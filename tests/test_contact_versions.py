"""The contact dimension built from a stored table and written in full."""

from pyspark.sql import functions as F

from registry_lake.plans.marts import dim_contacts_from_contacts


def test_every_version_is_written_and_numbered(spark, tmp_path):
    # Made-up contacts: 3,000 people, one of them with a twentieth of all rows.
    n = 120_000
    person = F.when(F.col("id") % 20 == 0, 0).otherwise(F.col("id") % 3000)
    spark.range(n).select(
        F.concat(F.lit("person "), person).alias("contact_name"),
        F.concat(F.lit("title "), F.xxhash64("id", F.lit(1)) % 50).alias("contact_title"),
        F.lit("555-0100").alias("phone_number"), F.lit(None).cast("string").alias("phone_extension"),
        F.lit("primary_contact").alias("contact_type"), F.col("id").alias("ce_id"), F.concat(F.lit("X"), "id").alias("id_340b"),
        F.timestamp_seconds(1_700_000_000 + F.pmod(F.xxhash64("id", F.lit(2)), F.lit(500)) * 3600).cast("timestamp_ntz").alias("_loaded_at"),
        F.lit("2025-03-09").cast("timestamp_ntz").alias("dbt_loaded_at"),
    ).repartition(40).write.parquet(f"{tmp_path}/contacts")
    contacts = spark.read.parquet(f"{tmp_path}/contacts")
    dim_contacts_from_contacts(contacts).write.parquet(f"{tmp_path}/dimension")
    written = spark.read.parquet(f"{tmp_path}/dimension")

    detail = ["contact_name", "contact_title", "phone_number", "phone_extension", "_loaded_at"]
    assert written.count() == contacts.select(*detail).distinct().count()
    people = written.groupBy("contact_key").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("version_sequence").alias("numbers"),
        F.min("version_sequence").alias("first"), F.max("version_sequence").alias("last"), F.count_if("is_current").alias("current"),
    )
    assert people.count() == 2850 + 1
    assert people.filter("first <> 1 or last <> n or numbers <> n or current <> 1").count() == 0
