"""Duplicate people planted in the test tables, with typing errors made up here."""

import random

from pyspark.sql import functions as F

from tenant_exports.plans.duplicates import EQUAL, FIELDS, MISSING, NEAR, _level, _neighbours, probable_duplicate_candidates
from tenant_exports.sources.tables import Tables
from tests.oracle import data_root
from tests.recruitment import two_tenants


def mistyped(pick, text):
    """One letter left out, doubled, or swapped with the next."""
    if not text or len(text) < 3:
        return text
    at = pick.randrange(1, len(text) - 1)
    return pick.choice([text[:at] + text[at + 1:], text[:at] + text[at] + text[at:], text[:at] + text[at + 1] + text[at] + text[at + 2:]])


def test_planted_duplicates_are_found(spark):
    pick, tables = random.Random(4), Tables(spark, data_root("sf0.01"))
    people = tables["candidate"].where("last_name != '' AND first_name != ''").orderBy(F.xxhash64("id")).limit(150).collect()
    planted = []
    for person in people:
        copy = person.asDict() | {"id": 10**12 + person.id}
        for column in pick.sample(["first_name", "last_name", "phone2", "email"], 2):
            copy[column] = mistyped(pick, copy[column])
        if pick.random() < 0.3:
            copy[pick.choice(["email", "phone2", "date_of_birth"])] = None
        planted.append(tuple(copy.values()))
    candidates = tables["candidate"].unionByName(spark.createDataFrame(planted, tables["candidate"].schema))
    found = probable_duplicate_candidates(candidates, tables["common_location"]).collect()
    right = {(r.candidate_id, r.duplicate_id) for r in found} & {(p.id, 10**12 + p.id) for p in people}
    assert len(right) >= 0.9 * len(people)
    assert len(right) >= 0.95 * len(found)


def test_no_duplicates_among_different_people(spark):
    tables = two_tenants(spark)
    assert probable_duplicate_candidates(tables["candidate"], tables["common_location"]).isEmpty()
    assert probable_duplicate_candidates(tables["candidate"].limit(0), tables["common_location"]).isEmpty()


def test_records_are_compared_where_they_are_sorted(spark):
    """Pairs far outnumber records, so fetching both records of each pair would move most of the data."""
    people = spark.createDataFrame([("t", 2, 1, "ann", "lee", "a@x.example"), ("t", 1, 2, "anne", "lee", "a@x.example"), ("u", 3, 1, "ann", "lee", "a@x.example")],
                                   "tenant string, id long, copies long, first_name string, last_name string, email string")
    people = people.withColumns({name: F.lit(None).cast("string") for name in FIELDS if name not in people.columns})
    pairs = _neighbours(people, F.col("email"))
    assert "join" not in pairs._jdf.queryExecution().optimizedPlan().toString().lower()
    (pair,) = pairs.select("tenant", "low", "high", "copies", *(_level(name).alias(name) for name in FIELDS)).collect()
    assert pair.asDict() == {"tenant": "t", "low": 1, "high": 2, "copies": 2, "first_name": NEAR, "last_name": EQUAL, "email": EQUAL,
                             "date_of_birth": MISSING, "phone": MISSING, "post_code": MISSING}
