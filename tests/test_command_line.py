"""A submission set up on the command line: other institution, members and study IDs."""

from recordweave.__main__ import main


def test_extract_with_own_settings(spark, sf0001, tmp_path):
    names = spark.read.parquet(f"{sf0001}/person_names.parquet").filter("change_ind IS NULL")
    first, second = (r.pidm for r in names.select("pidm").distinct().orderBy("pidm").limit(2).collect())
    (tmp_path / "members.csv").write_text(f"pidm\n{first}\n{second}\n")
    (tmp_path / "ids.csv").write_text(f"pidm,study_id\n{second},00000042\n")
    out = str(tmp_path / "extract")
    assert main(["student_extract", sf0001, "--out", out, "--institution", "222222", "--campus-domain", "@none.example",
                 "--cohort", str(tmp_path / "members.csv"), "--study-ids", str(tmp_path / "ids.csv")]) == 0
    rows = spark.read.parquet(out).select("StudentID", "StudyID", "InstituteID", "CAMPUSEMAILADDRESS").orderBy("StudentID").collect()
    assert [tuple(r) for r in rows] == [(first, None, 222222, None), (second, "00000042", 222222, None)]


def test_changes_since_a_kept_delivery(sf0001, spark, tmp_path):
    kept, changes = str(tmp_path / "deliveries"), str(tmp_path / "changes")
    assert main(["study_delivery", sf0001, "--deliveries", kept, "--date", "2017-03-22"]) == 0
    assert main(["extract_change_feed", sf0001, "--deliveries", kept, "--out", changes]) == 0
    held = spark.read.parquet(f"{kept}/held").filter("reason <> 'no_name'").count()
    assert [r.change for r in spark.read.parquet(changes).collect()] == ["insert"] * held
