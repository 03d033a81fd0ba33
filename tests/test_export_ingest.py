"""The submission CSV reads back to the same rows; curated ingest keeps every distinct row."""

import uuid

from recordweave.plans.extract import student_extract_of
from recordweave.session import shared_folder
from recordweave.sources import ingest
from recordweave.sources.export import read_extract, write_extract
from recordweave.sources.schemas import SCHEMAS
from tests.builders import People
from tests.oracle import compare, duck_connection


def test_csv_round_trip_with_awkward_text(spark):
    p = People().person(1).person(2)
    # Made-up addresses with commas, quotes, a line break and surrounding spaces.
    p.add("addresses", pidm=1, atyp_code="PR", seqno=1, street_line1=' 1 "Main", St ', street_line2="Apt\n4",
          city="Sán José", from_date=None, activity_date=None)
    p.add("addresses", pidm=2, atyp_code="PR", seqno=1, street_line1="x,y", zip="00501", from_date=None,
          activity_date=None)
    df = student_extract_of(p.tables(spark))
    path = f"{shared_folder(spark)}/tests/csv-{uuid.uuid4().hex}"
    write_extract(df, path)
    back = read_extract(spark, path)
    assert back.columns == df.columns
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_ingest_counts_and_tables(spark, odd):
    target = f"{shared_folder(spark)}/tests/curated-{uuid.uuid4().hex}"
    counts = ingest.ingest(spark, odd, target)
    compare(counts, duck_connection(odd), ingest.SOURCE_INGEST_SQL)
    # A rerun replaces each curated table whole.
    ingest.ingest(spark, odd, target, tables=["emails"])
    for name in ("emails", "person_bio", "student_terms"):
        curated = ingest.curated_table(spark, name, target)
        source = spark.read.schema(SCHEMAS[name]).parquet(f"{odd}/{name}.parquet")
        assert curated.exceptAll(source.distinct()).count() == 0
        assert source.distinct().exceptAll(curated).count() == 0
