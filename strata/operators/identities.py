"""Customers registered under several numbers, recognised by email and name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.components import connected_components
from strata.session import new_work_dir

#: Names this many edits apart, or fewer, are one name.
EDITS = 2
PIECES = EDITS + 1


def _piece(name: Column, length: Column, number: int, shift: int = 0) -> Column:
    """What `name` holds where a name of `length` characters has its piece of this number."""
    start = F.floor(length * number / PIECES).cast("int")
    size = F.floor(length * (number + 1) / PIECES).cast("int") - start
    fits = (length >= 0) & (start + shift >= 0) & (start + shift + size <= F.char_length(name))
    return F.when(fits, F.struct(length.alias("length"), F.lit(number).alias("number"),
                                 F.substr(name, start + shift + 1, size).alias("piece")))


def near_names(names: DataFrame) -> DataFrame:
    """Links (a, b) between the ids of names with one email and at most `EDITS` edits between them.

    Takes columns id, email and name. Two edits leave one of three pieces of a
    name whole, and move it by two characters at most. So each name is cut in
    three, and looked up among names of its length and up to two characters
    less; only names that share a piece and the email are compared.
    """
    name, length = F.col("name"), F.char_length("name")
    cut = F.array(*(_piece(name, length, n) for n in range(PIECES)))
    looked_up = F.array_compact(F.array_distinct(F.array(*(
        _piece(name, length - less, n, shift) for less in range(EDITS + 1) for n in range(PIECES)
        for shift in range(-EDITS, EDITS + 1)))))
    shorter = names.select("email", F.col("id").alias("a"), name.alias("name_a"), F.inline(cut))
    longer = names.select("email", F.col("id").alias("b"), name.alias("name_b"), F.inline(looked_up))
    return (shorter.join(longer, ["email", "length", "number", "piece"])
            .where((F.col("a") != F.col("b")) & (F.levenshtein("name_a", "name_b", EDITS) >= 0))
            .select("a", "b"))


def merge_identities(spark: SparkSession, customers: DataFrame) -> DataFrame:
    """customer_id and person_id, the least customer_id of the same person.

    Takes one row per customer_id with customer_name and email. Customers with
    equal emails and nearly equal names, letter case aside, are one person, and
    so are all whom such links connect. Who lacks an email or a name is linked
    to nobody.
    """
    folder = new_work_dir(spark, "identities")
    (customers.select("customer_id", "email", F.lower("customer_name").alias("name"))
     .write.parquet(f"{folder}/customers"))
    customers = spark.read.parquet(f"{folder}/customers")
    known = F.col("email").isNotNull() & F.col("name").isNotNull()
    names = customers.where(known).groupBy("email", "name").agg(F.min("customer_id").alias("id"))
    shared = names.groupBy("email").agg(F.count(F.lit(1)).alias("names")).where("names > 1")
    people = connected_components(spark, near_names(names.join(shared, "email", "left_semi")))
    found = (names.join(people, F.col("id") == F.col("node"), "left")
             .select("email", "name", F.coalesce("component", "id").alias("person_id")))
    return (customers.where(known).join(found, ["email", "name"]).select("customer_id", "person_id")
            .unionByName(customers.where(~known).select("customer_id", F.col("customer_id").alias("person_id"))))
