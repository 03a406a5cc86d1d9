"""Person and place jobs: typed records, the four padded joins and repeated person ids.

Person lines are ``id,name`` and place lines ``id,place``. A line is valid with at least two
fields and an id that is a valid INT (optional sign and ASCII digits, no white space). Names
and places are kept exactly as written. Each valid line is one record, so repeated ids
multiply join rows.

Joins write ``id name place`` lines; a missing partner is the text ``NULL``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import joined_text
from tidemark.operators import padded_join, parse_delimited
from tidemark.sinks import write_lines, write_typed_and_quarantine
from tidemark.sources import read_feed


def parse_person_lines(lines: DataFrame) -> DataFrame:
    """``seq, line, id, name, valid`` for every person line."""
    return parse_delimited(lines, [("id", "int"), ("name", "string")])


def parse_place_lines(lines: DataFrame) -> DataFrame:
    """``seq, line, id, place, valid`` for every place line."""
    return parse_delimited(lines, [("id", "int"), ("place", "string")])


def person_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid person lines as (seq, id, name)."""
    return parse_person_lines(read_feed(spark, data_dir, "person_lines")).where("valid").select("seq", "id", "name")


def place_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid place lines as (seq, id, place)."""
    return parse_place_lines(read_feed(spark, data_dir, "place_lines")).where("valid").select("seq", "id", "place")


def persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return person_typed_records(spark, data_dir).select("id", "name")


def places(spark: SparkSession, data_dir: str) -> DataFrame:
    return place_typed_records(spark, data_dir).select("id", "place")


def person_place_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a person record and a place record with the same id."""
    return padded_join(persons(spark, data_dir), places(spark, data_dir), "id", "inner")


def person_place_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person with each of their places, or place ``NULL`` when they have none."""
    return padded_join(persons(spark, data_dir), places(spark, data_dir), "id", "left")


def person_place_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place record with its person's name, or name ``NULL`` when no person has the id."""
    return padded_join(persons(spark, data_dir), places(spark, data_dir), "id", "right")


def person_place_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches plus unmatched records of both sides, padded with ``NULL``."""
    return padded_join(persons(spark, data_dir), places(spark, data_dir), "id", "full")


def person_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person ids carried by two or more valid lines, with the line count and distinct names."""
    return (
        persons(spark, data_dir)
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("name").alias("names"))
        .where(F.col("lines") >= 2)
    )


def run_people_jobs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write typed tables (with quarantine) and the four joins as ``id name place`` lines."""
    write_typed_and_quarantine(
        parse_person_lines(read_feed(spark, data_dir, "person_lines")), F.col("valid"), ["seq", "id", "name"],
        f"{out_dir}/persons",
    )
    write_typed_and_quarantine(
        parse_place_lines(read_feed(spark, data_dir, "place_lines")), F.col("valid"), ["seq", "id", "place"],
        f"{out_dir}/places",
    )
    for how, job in (
        ("inner", person_place_inner_join),
        ("left", person_place_left_join),
        ("right", person_place_right_join),
        ("full", person_place_full_join),
    ):
        # The right join output is not forced into one file: it grows with the place feed.
        write_lines(job(spark, data_dir), joined_text("id", "name", "place"), f"{out_dir}/join_{how}",
                    single_file=how != "right")


# DuckDB SQL over the feed tables that states each job's result; the tests compare the jobs with it.

_PEOPLE = """
WITH pf AS (SELECT seq, string_split(line, ',') AS a FROM person_lines),
person AS (
  SELECT seq, TRY_CAST(a[1] AS INTEGER) AS id, a[2] AS name FROM pf
  WHERE len(a) >= 2 AND regexp_full_match(a[1], '[+-]?[0-9]+') AND TRY_CAST(a[1] AS INTEGER) IS NOT NULL
),
lf AS (SELECT seq, string_split(line, ',') AS a FROM place_lines),
place AS (
  SELECT seq, TRY_CAST(a[1] AS INTEGER) AS id, a[2] AS place FROM lf
  WHERE len(a) >= 2 AND regexp_full_match(a[1], '[+-]?[0-9]+') AND TRY_CAST(a[1] AS INTEGER) IS NOT NULL
)
"""

PERSON_TYPED_RECORDS_SQL = _PEOPLE + "SELECT seq, id, name FROM person"

PLACE_TYPED_RECORDS_SQL = _PEOPLE + "SELECT seq, id, place FROM place"

PERSON_PLACE_INNER_JOIN_SQL = _PEOPLE + """
SELECT p.id, p.name, l.place FROM person p JOIN place l ON p.id = l.id
"""

PERSON_PLACE_LEFT_JOIN_SQL = _PEOPLE + """
SELECT p.id, p.name, CASE WHEN l.id IS NULL THEN 'NULL' ELSE l.place END AS place
FROM person p LEFT JOIN place l ON p.id = l.id
"""

PERSON_PLACE_RIGHT_JOIN_SQL = _PEOPLE + """
SELECT l.id, CASE WHEN p.id IS NULL THEN 'NULL' ELSE p.name END AS name, l.place
FROM person p RIGHT JOIN place l ON p.id = l.id
"""

PERSON_PLACE_FULL_JOIN_SQL = _PEOPLE + """
SELECT coalesce(p.id, l.id) AS id,
       CASE WHEN p.id IS NULL THEN 'NULL' ELSE p.name END AS name,
       CASE WHEN l.id IS NULL THEN 'NULL' ELSE l.place END AS place
FROM person p FULL JOIN place l ON p.id = l.id
"""

PERSON_DUPLICATE_IDS_SQL = _PEOPLE + """
SELECT id, COUNT(*) AS lines, COUNT(DISTINCT name) AS names FROM person GROUP BY id HAVING COUNT(*) >= 2
"""
