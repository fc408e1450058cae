"""Person summaries, creation blocks and the files the sinks write, checked to the byte."""

import csv
import io
import os
import tempfile

from pyspark.sql import functions as F

from concordat.functions.text import sql_double_quoted, sql_string
from concordat.plans import persons
from concordat.plans.register import update_statement

OFFICE_SCHEMA = ("id long, person_id string, name string, role_group_en string, role_group_fq_id string, "
                 "institution string, diocese string, date_begin string, date_end string, date_sort_key long")


def offices(spark, data):
    return spark.createDataFrame(data, OFFICE_SCHEMA)


def test_person_block_lines(spark):
    rows = spark.createDataFrame([
        ("W1", "Hans", "* 1400, Domherr", None, "g1", None, None, None, ["Q648226", "Q648236"]),
    ], "person_id string, label string, dde string, den string, gsn string, gnd_id string, "
       "wikidata_id string, wikipedia string, groups array<string>")
    lines = persons.block_lines(rows).collect()[0].lines
    assert lines == [
        "CREATE",
        'LAST\tLde\t"Hans"', 'LAST\tLen\t"Hans"', 'LAST\tLfr\t"Hans"', 'LAST\tLes\t"Hans"',
        'LAST\tDde\t"* 1400, Domherr"',
        "LAST\tP2\tQ7", "LAST\tP131\tQ153178", "LAST\tP154\tQ18",
        'LAST\tP601\t"W1"', 'LAST\tP472\t"g1"',
        "LAST\tP165\tQ648226", "LAST\tP165\tQ648236",
    ]


def test_sql_literals_escaped(spark):
    df = spark.createDataFrame([("a'b", 'c"d', 500123, "001-00001-001\n")],
                               "new string, wiag string, person_id long, gsn string")
    r = df.select(
        sql_string("new").alias("s"), sql_double_quoted("wiag").alias("d"),
        update_statement("wiag", F.col("new"), F.col("person_id"), F.col("gsn")).alias("u"),
    ).collect()[0]
    assert r.s == "'a''b'" and r.d == '"c""d"'
    assert r.u == "UPDATE persons SET wiag = 'a''b' WHERE id = 500123; -- id: 001-00001-001"
