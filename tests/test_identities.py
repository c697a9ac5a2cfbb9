"""People behind customer ids, on made-up customers."""

import datetime as dt
import random

from cairn.operators.components import connected_components
from cairn.operators.identities import resolve_customer_identities

CUSTOMERS = "cst_id int, cst_key string, cst_firstname string, cst_lastname string"


def test_links_chain_over_numbers_names_and_births(spark):
    day, other = dt.date(1980, 2, 3), dt.date(1981, 2, 3)
    customers = spark.createDataFrame([
        (9, "CU1", "Ána", "Ruiz"), (4, "cu1", "Eva", "Lund"), (7, "CU2", "EVA", "lund"), (5, "CU3", "ÁNA", "RUIZ"),
        (1, "CU4", "Ana", "Ruiz"), (2, "CU5", "Eva", "Lund"),
        (11, None, "Eva", "Lund"), (12, "", "Eva", "Lund"), (13, "CU6", "", "Lund"), (14, "CU7", "", "Lund"),
        (15, "CU8", None, "Lund"), (16, "CU9", "Eva", "Lund")], CUSTOMERS)
    erp = spark.createDataFrame([
        ("CU1", day), ("CU1", day), ("CU1", other), ("CU2", other), ("cu3", day), ("CU4", day), ("CU5", dt.date(1990, 1, 1)),
        ("", day), (None, day), ("CU6", day), ("CU7", day), ("CU8", day), ("CU9", None)], "cid string, bdate date")
    got = {r.cst_id: (r.person_id, r.person_ids) for r in resolve_customer_identities(customers, erp).collect()}
    one = {i: (4, 4) for i in (4, 5, 7, 9)}
    assert got == one | {i: (i, 1) for i in (1, 2, 11, 12, 13, 14, 15, 16)}


def test_no_customers(spark):
    customers, erp = spark.createDataFrame([], CUSTOMERS), spark.createDataFrame([], "cid string, bdate date")
    assert resolve_customer_identities(customers, erp).collect() == []


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(1)
    names = rng.sample(range(10_000), 400)
    chain, star = names[:150], names[150:300]
    links = [*zip(chain, chain[1:]), *((star[0], s) for s in star[1:]), (names[300], names[300]), (names[301], None)]
    rng.shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links + links[:9], "a long, b long")).collect()}
    assert got == {n: min(group) for group in (chain, star) for n in group if n != min(group)}
