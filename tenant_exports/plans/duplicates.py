"""Candidate records of one tenant that are probably one person, in spite of typing errors.

Records are sorted by several keys, and each is compared with its next
neighbours only, so the work grows with the number of records.  How much an
equal, a nearly equal or a different value says is learned from the records
themselves, without labelled pairs: random pairs show how often values agree
by chance, and expectation maximisation finds how often they agree within the
pairs that stand out (the Fellegi-Sunter model).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenant_exports.functions.text import email_key, phone_key, strip_blanks
from tenant_exports.session import run_folder

# Neighbours each record is compared with, per sort key.
NEIGHBOURS = 5
# Edits that still count as nearly equal.
NEAR_EDITS = {"first_name": 1, "last_name": 1, "date_of_birth": 1, "phone": 1, "email": 2, "post_code": 1}
FIELDS = tuple(NEAR_EDITS)
# How often one person's two records hold an equal, a nearly equal and a different value, before anything is learned.
EXPECTED = (0.8, 0.15, 0.05)
# Matching pairs' worth of trust in EXPECTED, so that a table with few duplicates doesn't teach nonsense.
EXPECTED_PAIRS = 10.0
EQUAL, NEAR, DIFFERENT, MISSING = range(4)
NO_BIRTH_DATE = "1900-01-01"


def comparable_people(candidate: DataFrame, common_location: DataFrame) -> DataFrame:
    """tenant, id and the compared fields in a uniform spelling; NULL where nothing usable is stored."""
    plain = lambda text: F.nullif(F.lower(strip_blanks(text)), F.lit(""))
    codes = common_location.select("tenant", F.col("id").alias("current_location_id"),
                                   F.nullif(F.upper(F.regexp_replace("post_code", r"\s", "")), F.lit("")).alias("post_code"))
    return candidate.join(codes, ["tenant", "current_location_id"], "left").select(
        "tenant", "id", plain(F.col("first_name")).alias("first_name"), plain(F.col("last_name")).alias("last_name"),
        F.nullif(F.col("date_of_birth").cast("string"), F.lit(NO_BIRTH_DATE)).alias("date_of_birth"),
        F.right(phone_key(F.col("phone2")), F.lit(9)).alias("phone"), email_key(F.col("email")).alias("email"), "post_code")


def _agreement(one: Column, other: Column, name: str) -> Column:
    one, other = one[name], other[name]
    return (F.when(one.isNull() | other.isNull(), MISSING).when(one == other, EQUAL)
            .when(F.levenshtein(one, other, NEAR_EDITS[name]) >= 0, NEAR).otherwise(DIFFERENT))


def _level(name: str) -> Column:
    """The agreement level of one field in ``levels``, which holds two bits per field."""
    return F.shiftright("levels", 2 * FIELDS.index(name)).bitwiseAND(3)


def _neighbours(people: DataFrame, key: Column) -> DataFrame:
    """Records that stand close together when sorted by ``key``: tenant, low and high id, levels and copies.

    The sorted records carry their fields and are compared where they meet, so no pair has to fetch them later.
    """
    # Neighbours nearly always share the first characters, which keep a large tenant from being sorted in one task.
    start = F.left(key, F.lit(2))
    following = Window.partitionBy("tenant", start).orderBy(key, "id").rowsBetween(1, NEIGHBOURS)
    record = F.struct("id", "copies", *FIELDS)
    pairs = people.where(key.isNotNull()).repartition("tenant", start).select(
        "tenant", record.alias("one"), F.collect_list(record).over(following).alias("others")).select("tenant", "one", F.explode("others").alias("other"))
    one, other = F.col("one"), F.col("other")
    levels = sum((_agreement(one, other, name) * 4**at for at, name in enumerate(FIELDS)), F.lit(0))
    return pairs.select("tenant", F.least(one["id"], other["id"]).alias("low"), F.greatest(one["id"], other["id"]).alias("high"),
                        levels.alias("levels"), (one["copies"] * other["copies"]).alias("copies"))


def _patterns(compared: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The combinations of levels (at most 4 to the power of the fields) and how many pairs show each."""
    rows = compared.groupBy("levels").agg(F.sum("copies").alias("pairs")).select(*map(_level, FIELDS), "pairs").collect()
    table = np.array([tuple(row) for row in rows], np.int64).reshape(len(rows), len(FIELDS) + 1)
    return table[:, :-1], table[:, -1].astype(float)


def _level_shares(levels: np.ndarray, pairs: np.ndarray, expected: np.ndarray, trust: float) -> np.ndarray:
    """Per field the shares of equal, nearly equal and different values among the pairs that have both."""
    counts = np.array([[pairs[levels[:, field] == level].sum() for level in (EQUAL, NEAR, DIFFERENT)] for field in range(len(FIELDS))])
    counts = counts + trust * expected
    return counts / counts.sum(axis=1, keepdims=True)


def learn_weights(random_pairs: DataFrame, close_pairs: DataFrame, rounds: int = 50) -> tuple[np.ndarray, float]:
    """The weight of each field's levels in bits, and the weight that any pair starts with."""
    uniform, expected = np.full((len(FIELDS), 3), 1 / 3), np.tile(EXPECTED, (len(FIELDS), 1))
    chance = _level_shares(*_patterns(random_pairs), uniform, 1.0)
    levels, pairs = _patterns(close_pairs)
    same, prior = expected, 0.01
    for _ in range(rounds):
        weights = np.hstack([np.log2(same / chance), np.zeros((len(FIELDS), 1))])  # a missing value says nothing
        start = math.log2(prior / (1 - prior))
        score = start + weights[np.arange(len(FIELDS)), levels].sum(axis=1)
        matching = pairs / (1 + np.exp2(-np.clip(score, -500, 500)))
        same = _level_shares(levels, matching, expected, EXPECTED_PAIRS)
        prior = min(max((matching.sum() + 0.01) / (pairs.sum() + 1), 1e-9), 0.5)
    return weights, start


def probable_duplicate_candidates(candidate: DataFrame, common_location: DataFrame, least_probability: float = 0.9) -> DataFrame:
    """Pairs of records that belong to one person with at least ``least_probability``.

    Returns tenant, candidate_id, duplicate_id (the larger id), probability and
    the fields that agree or nearly agree.  Of many records of one person each
    is paired with its neighbours, so all of them hang together.
    """
    spark = candidate.sparkSession
    path = run_folder(spark, "duplicate-search")
    comparable_people(candidate, common_location).where("tenant IS NOT NULL AND id IS NOT NULL").write.parquet(f"{path}/people")
    people = spark.read.parquet(f"{path}/people")
    # A record stored more than once counts, and is reported, once per copy.
    people.groupBy("tenant", "id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").write.parquet(f"{path}/repeated")
    people = people.join(spark.read.parquet(f"{path}/repeated"), ["tenant", "id"], "left").fillna(1, "copies")
    name = lambda *columns: F.concat(*columns)
    keys = [F.col("email"), F.col("phone"), F.reverse("phone"), name("last_name", "first_name"), name("first_name", "last_name"),
            name("date_of_birth", "last_name"), name(F.soundex("last_name"), "date_of_birth"), name("post_code", "first_name")]
    close = _neighbours(people, keys[0])
    for key in keys[1:]:
        close = close.unionByName(_neighbours(people, key))
    # Sorted ids take about half the space.
    close.distinct().sortWithinPartitions("tenant", "low", "high").write.option("compression", "zstd").parquet(f"{path}/pairs")
    compared = spark.read.parquet(f"{path}/pairs")
    by_chance = _neighbours(people, F.sha2(F.col("id").cast("string"), 256))
    weights, start = learn_weights(by_chance, compared)

    score = F.lit(start)
    for field, levels in zip(FIELDS, weights.tolist()):
        score = score + F.get(F.array(*map(F.lit, levels)), _level(field))
    agreeing = F.array_compact(F.array(*(F.when(_level(field) <= NEAR, F.lit(field)) for field in FIELDS)))
    found = compared.withColumn("probability", 1 / (1 + F.pow(F.lit(2.0), -score))).where(F.col("probability") >= least_probability)
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "tenant", F.col("low").alias("candidate_id"), F.col("high").alias("duplicate_id"), "probability", agreeing.alias("agreeing"))
