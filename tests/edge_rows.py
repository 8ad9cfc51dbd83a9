"""Two small hand-written deliveries covering each case of the merge rules.

All rows are made up for the tests. Spaces are significant. Batch 2 revises
batch 1: A1 gets an equal version (ignored), A2 a newer one that moves it to
another month, A3 a newer one that clears its resolution date, A4 a NULL
version (ignored), A5 an older one (ignored), and A6 is new.
"""

from __future__ import annotations

BATCH_1 = [
    ("A1", "london", "Theft", "18-24", "male", "white", "15/01/2024", "", "", "15/01/2024 09:00"),
    (" A1 ", "LONDON", "Theft", "18-24", "MALE", "white", "15/01/2024", "20/01/2024", "Convicted", "20/01/2024 10:00"),
    ("A1", "london", "Fraud", "18-24", "male", "white", "15/01/2024", "", "", ""),
    ("A2", "north west", " Fraud ", " ", "", "asian", "31/03/2024", "", "", "31/03/2024 08:00"),
    ("A3", "North_West", "theft", "25-34", "non-binary", "black", "01/02/2024", "29/02/2024", "Acquitted", ""),
    ("A4", " ", "", "35-44", "female", "white", "31/02/2024", "10/01/2024", "Dismissed", "01/03/2024 12:00"),
    ("A5", "yorkshire", "Theft", "18-24", "male", "white", "05/02/2024", "", "", "05/02/2024 12:00"),
]

BATCH_2 = [
    ("A1", "london", "Theft", "18-24", "male", "white", "15/01/2024", "", "Appealed", "20/01/2024 10:00"),
    ("A2", "north west", "Fraud", "25-34", "female", "mixed", "02/02/2024", "05/03/2024", "Convicted", "02/04/2024 08:00"),
    ("A3", "North_West", "theft", "25-34", "non-binary", "black", "01/02/2024", "", "", "01/01/2024 00:00"),
    ("A4", "london", "Theft", "35-44", "female", "white", "01/02/2024", "", "", ""),
    ("A5", "london", "Theft", "18-24", "male", "white", "05/02/2024", "", "Convicted", "04/02/2024 12:00"),
    ("A6", "south east", "Arson", "18-24", "male", "white", "08/01/2024", "", "", "06/03/2024 09:00"),
]

FEED_SCHEMA = ("case_id string, region string, offence_type string, age_group string, gender string, "
               "ethnicity string, charge_date string, resolution_date string, outcome string, "
               "source_modified_ts string, batch_id int, folder string, file_name string, line_no bigint")


def feed(spark, batches):
    """The deliveries as feed rows; empty fields are NULL, as a CSV reader gives them."""
    rows = []
    for b, batch in batches:
        for i, r in enumerate(batch):
            values = tuple(None if v == "" else v for v in r)
            rows.append((*values, b, "London", f"London_{b:02d}_000.csv", i + 2))
    return spark.createDataFrame(rows, FEED_SCHEMA)
