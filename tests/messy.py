"""Generate small source tables with many dirty values. All names and emails are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta

from peerbench.rules import DOMAINS
from peerbench.sources.schemas import EVENT_FIELDS

BLANKS = [None, "", " ", "\t\xa0"]


def make_messy_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all eight source tables, with duplicates, all-null rows and orphaned foreign keys."""
    generator = _MessyDataGenerator(random.Random(seed))
    tables = {
        "raw_learners": generator.table(generator.learner, 110),
        "raw_curricular_experiences": generator.table(generator.session, 30),
        "raw_competency_crosswalk": generator.table(generator.link, 45),
        "raw_assessment_events": generator.table(generator.event, 2500),
        "assessment_corrections": generator.changes(
            lambda: (generator.rarely(0.2), *generator.event()), 400
        ),
        "roster_updates": generator.changes(lambda: generator.learner(ids=90), 50),
        "assessment_uploads": generator.uploads(40),
    }
    mailed = [generator.edited_by_hand(upload) for upload in generator.uploads(40)]
    duplicates = [
        (100 + upload_id, *rest)
        for upload_id, *rest in tables["assessment_uploads"][:5]
    ]
    return tables | {"mailed_uploads": mailed + duplicates}


class _MessyDataGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng

    def rarely(self, probability=0.1):
        return self.chance.random() < probability

    def mostly(self, default, *edge_cases):
        return self.chance.choice([*edge_cases, *BLANKS]) if self.rarely() else default

    def table(self, make_row, n_rows):
        records = [make_row() for _ in range(n_rows)]
        return (
            records
            + self.chance.choices(records, k=n_rows // 10)
            + [(None,) * len(records[0])] * 2
        )

    def changes(self, make_row, n_rows):
        timestamps = [datetime(2025, 1, day, 12) for day in range(1, 4)]
        records = [
            (change_id, self.chance.choice(timestamps), *make_row())
            for change_id in range(n_rows)
        ]
        return records + self.chance.choices(records, k=n_rows // 10)

    def learner_id(self, ids=80):
        n = self.chance.randrange(ids)
        id_variants = [f"LR{n:04d}", f"{n}", f"lr-{n}", f" LR{n:07d}\xa0"]
        return self.mostly(
            self.chance.choice(id_variants), f"LR{n:04d}x", f"GX{n}", "-", "LR12345"
        )

    def session_id(self):
        n = self.chance.randrange(22)
        return self.mostly(f"S{n}", f" s{n}\n", f"S-{n}", f"S0{n}")

    def learner(self, ids=70):
        year = self.chance.choice([2026, 2026, 2027, 2031])
        return (
            self.learner_id(ids),
            self.mostly("Ada", " ADA", 'Zoë "Z"'),
            self.mostly(self.chance.choice(["Okoro", "Ek, Jr."]), "Łuk"),
            self.mostly(f"Class of {year}", f"{year}-{year + 1}", "1999", "undecided"),
            self.mostly(
                self.chance.choice(["2022", "2023", "9999", "1900"]), " 9999", "2022.0"
            ),
            self.mostly(
                f"p{self.chance.randrange(90)}@example.org", "none", " P1@Example.org"
            ),
            self.mostly("Active", "On leave", "active", "Active ", "Accepted"),
        )

    def session(self):
        return (
            self.session_id(),
            self.mostly(
                self.chance.choice(["Fluids", 'A "case",\r\ncontinued', "Éthique"])
            ),
            self.mostly(self.chance.choice("AB")),
            self.mostly(self.chance.choice(["2024-09-01", "2024-10-01"]), " 2024-9-1 "),
            self.mostly(self.chance.choice(["Lab", "lab"])),
        )

    def link(self):
        labels = [*DOMAINS[:4], " kp ", "patient\xa0 care", "Elective", "elective"]
        return self.session_id(), self.mostly(self.chance.choice(labels))

    def event(self):
        day = date(2024, 7, 25) + timedelta(self.chance.randrange(350))
        date_variants = [
            day.isoformat(),
            f"{day.month}/{day.day}/{day.year}",
            day.strftime(" %m/%d/%y"),
        ]
        score = self.chance.choice([str(self.chance.randint(6, 22))] * 9 + ["P", " f "])
        return (
            self.mostly(f"EV{self.chance.randrange(self.chance.choice([100, 9000]))}"),
            self.learner_id(),
            self.session_id(),
            self.mostly("Quiz", " QUIZ", "Viva,\nwith notes"),
            self.mostly(
                score, "-1", "NaN", "7,5", "1e1", ".5", "5.", "1e999", "888", "1d", "-0"
            ),
            self.mostly(self.chance.choice(["20", "20.0", "25"]), "0", "-5", "n/a"),
            self.mostly(
                self.chance.choice(date_variants),
                "2/30/2025",
                "3/4/69",
                "3/4/68",
                "0001-01-01",
            ),
        )

    def uploads(self, n_files):
        contents = [self.file() for _ in range(n_files)]
        contents += self.chance.choices(contents, k=n_files // 5)
        return [
            (
                upload_id,
                datetime(2025, 1, self.chance.randint(1, 2)),
                "marks.csv",
                content,
            )
            for upload_id, content in enumerate(contents)
        ]

    def edited_by_hand(self, upload):
        """Insert stray characters into the upload, which may deliberately break its CSV quoting."""
        *metadata, content = upload
        offset = self.chance.randint(0, len(content))
        noise = self.chance.choice(
            ['"', '4"', "\r", "\n", ",", "\n  \n", '\n""\r\n', "\\"]
        )
        return (*metadata, content[:offset] + noise + content[offset:])

    def file(self):
        header = self.chance.sample([*EVENT_FIELDS, "remark"], 8)
        if self.rarely(0.2):
            header[0] = self.chance.choice(["Score", "score"])
        records = [header]
        for _ in range(self.chance.randrange(6)):
            values = dict(
                zip(EVENT_FIELDS, self.event()), remark='said "late",\r\n\r\ntwice'
            )
            record = [values.get(name) for name in header]
            records += [record[: self.chance.choice([8, 8, 8, 5])]] + [
                []
            ] * self.rarely()
        buffer = io.StringIO()
        quoting = self.chance.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_ending = self.chance.choice(["\n", "\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(
            records
        )
        content = "\N{BOM}" * self.rarely(0.3) + buffer.getvalue() * (not self.rarely())
        return content.removesuffix(line_ending) if self.rarely(0.3) else content
