"""People behind customer ids: the same person registered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions import fold
from cairn.operators.components import connected_components


def _key(name: str) -> Column:
    """The text for comparison; empty text is NULL, which equals nothing."""
    return F.nullif(fold(F.col(name)), F.lit(""))


def _links_to_least(rows: DataFrame, *keys: str) -> DataFrame:
    """Each id with the smallest id that has the same keys: one link a row, however large the group."""
    least = rows.groupBy(*keys).agg(F.min("cst_id").alias("least"))
    return rows.join(least, list(keys)).select("cst_id", "least").where("cst_id <> least")


def resolve_customer_identities(silver_customers: DataFrame, silver_erp: DataFrame) -> DataFrame:
    """One row per customer id with its person and how many ids that person has.

    Ids belong to one person when they share a customer number, or first name,
    last name and a birth date, directly or through other ids.  The person is
    named by the smallest of the ids.  Missing values link nothing.
    """
    people = silver_customers.select("cst_id", _key("cst_key").alias("number"), _key("cst_firstname").alias("first"),
                                     _key("cst_lastname").alias("last"))
    born = silver_erp.select(_key("cid").alias("number"), "bdate").distinct()
    named = people.join(born, "number").dropna().select("cst_id", "first", "last", "bdate")
    links = _links_to_least(people.select("cst_id", "number"), "number").union(
        _links_to_least(named, "first", "last", "bdate"))
    persons = (people.join(connected_components(links), F.col("cst_id") == F.col("node"), "left")
               .select("cst_id", F.coalesce("component", "cst_id").cast("int").alias("person_id")))
    sizes = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("person_ids"))
    return persons.join(sizes, "person_id").select("cst_id", "person_id", "person_ids")
