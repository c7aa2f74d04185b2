"""A small invented event (all rows made up for the tests) with hand-derived results."""

from pyspark.sql import SparkSession

from fieldtally.sources.tables import Inputs, with_row_order

NY, ME, MD, NC = "EBIRD_ATL_NY", "EBIRD_ATL_ME", "EBIRD_ATL_MD_DC", "EBIRD_ATL_NC"

OBSERVATIONS = [
    # obs_id, sub_id, user_id, proj_id, block, primary_com_name, breeding_code, category_code,
    # duration_hrs, nocturnal, all_obs_reported
    (1, "S01", "u1", NY, "NY1", "Bobolink", "FY", "C4", 1.0, 0, 1),
    (1, "S01", "u1", NY, "NY1", "Bobolink", "FY", "C4", 1.0, 0, 1),
    (3, "S01", "u1", NY, "NY1", "American Robin", "FR", "C4", 1.0, 0, 1),
    (4, "S02", "u1", NY, "oNY2", "Barn Owl", "S1", "C2", 0.83, 1, 1),
    (5, "S03", "u2", NY, "NY3", "Henslow's Sparrow", "NE", "C4", 0.5, 0, 1),
    (6, "S03", "u2", NY, "NY3", "Eastern Bluebird", "NY", "C4", 0.5, 0, 1),
    (7, "S04", "u2", NY, "NY1", "Bobolink", "FL", "C4", 2.0, 1, 0),
    (8, "S05", "u3", ME, "oME1", "Bobolink", "FL", "C4", 1.5, 1, 0),
    (9, "S06", "u4", ME, "ME2", "Barred Owl", None, None, None, 1, 1),
    (10, "S07", "u4", ME, "ME2", "Osprey", "FO", "C1", 1.0, 0, 1),
    (11, "S07", "u4", ME, "ME2", "Blue Jay", "PO", "C3", 1.0, 0, 1),
    (12, "S08", "u5", MD, "MD1", "Black Rail", "NB", "C4", 2.0, 1, 1),
    (13, "S08", "u5", MD, "MD1", "Bobolink", "CM", "C4", 2.0, 1, 1),
    (14, "S09", "u6", NC, "NC1", "Bobolink", "ZZ", "C4", 0.82, 0, 1),
    (15, "S10", "u6", NC, "NC1", "Barn Owl", "OS", "C2", 0.25, 1, 1),
]
OBS_SCHEMA = ("obs_id bigint, sub_id string, user_id string, proj_id string, block string, "
              "primary_com_name string, breeding_code string, category_code string, "
              "duration_hrs double, nocturnal int, all_obs_reported int")

CHECKLISTS = [
    ("S01", "u1", NY, "NY1", 1.0, 0, 1),
    ("S02", "u1", NY, "oNY2", 0.83, 1, 1),
    ("S06", "u4", ME, "ME2", None, 1, 1),
    ("S11", "u7", NC, "NC1", 1.0, 1, 1),
]
CL_SCHEMA = ("sub_id string, user_id string, proj_id string, block string, duration_hrs double, "
             "nocturnal int, all_obs_reported int")

BLOCK_EFFORT = [("NY1", 20.0), ("NY3", 5.0), ("oME1", 0.0), ("MD1", 20.5), ("NC1", 3.0), ("XX9", 7.0)]

PRIORITY_BLOCKS = [
    ("NY1", "New York", "yes"), ("NY1", "New York", "yes"), ("oNY2", "New York", "yes"),
    ("NY3", "New York", "no"), ("ME1", "Maine", "yes"), ("ME2", "Maine", "yes"),
    ("MD1", "Maryland-DC", "yes"), ("MD2", "Maryland-DC", "yes"),
    ("NC1", "North Carolina", "yes"), ("NC2", "North Carolina", "yes"),
]

PARTICIPANTS = [
    ("P1", "p1@example.org", "u1", NY, "3/1/2020 7:05", "6/26/2021 22:00"),
    ("P2", "p2@example.org", "u2", NY, "6/25/2021 18:00", "6/27/2021 23:59"),
    ("P2", "p2@example.org", "u2", ME, "6/26/2021 8:00", "6/26/2021 8:00"),
    ("P3", "p3@example.org", "u3", ME, "6/25/2021 17:59", "6/26/2021 23:00"),
    ("P4", "p4@example.org", "u4", ME, "6/26/2021 9:00", "6/28/2021 0:00"),
    ("P5", "p5@example.org", "u5", MD, "unknown", "6/26/2021 23:00"),
    ("P7", "p7@example.org", "u7", NC, "6/26/2021 23:10", "6/26/2021 23:10"),
]

CODE_MAP = [("NY", "NY"), ("NE", "NE"), ("FS", "FS"), ("FY", "FR"), ("CF", "FY"), ("FL", "FL"),
            ("ON", "ON"), ("UN", "UN"), ("DD", "DD"), ("NB", "NB"), ("CN", "CM"), ("PE", "BP"),
            ("B", "DN"), ("A", "AB"), ("T", "T7"), ("N", "VS"), ("C", "CC"), ("P", "PO"),
            ("M", "SM"), ("S7", "S7"), ("S", "S1"), ("H", "OS"), ("F", "FO")]


def _ordered(spark: SparkSession, rows, schema: str):
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], schema + ", _pos bigint")
    return with_row_order(df, "_pos")


def fixture_inputs(spark: SparkSession, priority_blocks=PRIORITY_BLOCKS) -> Inputs:
    return Inputs(
        observations=spark.createDataFrame(OBSERVATIONS, OBS_SCHEMA),
        checklists=_ordered(spark, CHECKLISTS, CL_SCHEMA),
        block_effort=_ordered(spark, BLOCK_EFFORT, "block string, block_effort double"),
        participants=spark.createDataFrame(
            PARTICIPANTS, "name string, email string, user_id string, project_code string, "
                          "first_list string, latest_list string"),
        priority_blocks=_ordered(spark, priority_blocks, "atlas_block string, state string, priority string"),
        priority_species=spark.createDataFrame([("Black Rail",)], "common_name string"),
        code_map=spark.createDataFrame(CODE_MAP, "PUBLIC string, INTERNAL string"),
    )
