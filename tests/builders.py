"""Small hand-built source tables for rule tests.  All names, numbers and addresses are made up."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from recordweave.sources.schemas import SCHEMAS
from recordweave.sources.tables import SourceTables

T0 = dt.datetime(2015, 1, 1)


class People:
    """Collects rows per table; each ``add`` fills unspecified columns with NULL."""

    def __init__(self):
        self.rows = defaultdict(list)

    def add(self, table: str, **values):
        fields = SCHEMAS[table].fieldNames()
        unknown = set(values) - set(fields)
        assert not unknown, unknown
        self.rows[table].append(tuple(values.get(f) for f in fields))
        return self

    def person(self, pidm: int, in_cohort: bool = True, study_id: str | None = "00000001",
               bio: bool = False, **bio_values):
        self.add("person_names", pidm=pidm, id=f"@{pidm}", last_name=f"Last{pidm}", first_name=f"First{pidm}",
                 entity_ind="P", activity_date=T0)
        if in_cohort:
            self.add("study_cohort", pidm=pidm, study_id=study_id, selection="S", added_at=T0)
        if bio or bio_values:
            self.add("person_bio", pidm=pidm, activity_date=T0, **bio_values)
        return self

    def tables(self, spark) -> SourceTables:
        frames = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in self.rows.items()}
        return SourceTables.from_frames(spark, frames)


def race_code_book(p: People, described=("0", "1", "2", "3", "4", "5", "6")):
    names = {"0": "Unknown", "1": "American Indian", "2": "Asian", "3": "Black", "4": "Native Hawaiian",
             "5": "White", "6": "International"}
    for code, desc in names.items():
        p.add("code_book", code_type="RACE", code=code, description=desc if code in described else None,
              activity_date=T0)
    return p
