"""Column layouts of the raw delivery tables, the typed tables and the panel.

Raw delivery files are bound by position, never by header name: a delivery may
carry different header labels, but position ``i`` always means the same cell.
The names below are the labels this library gives each position.
"""

from __future__ import annotations

# Cases file: position -> column label (positions 0-13).
CASE_RAW_COLUMNS = [
    "key",
    "offence",
    "year",
    "recorded",
    "per_100k",
    "attempted",
    "attempted_pct",
    "weapon_threatened",
    "weapon_used",
    "clearance_pct",
    "cleared",
    "area_id",
    "released_at",
    "source_file",
]

# Suspects file: position -> column label (positions 0-30).
SUSPECT_RAW_COLUMNS = [
    "key",
    "offence",
    "year",
    "suspects",
    "age_under_6",
    "age_6_8",
    "age_8_10",
    "age_10_12",
    "age_12_14",
    "children_total",
    "children_pct",
    "age_14_16",
    "age_16_18",
    "juveniles_total",
    "juveniles_pct",
    "age_18_21",
    "young_adults_total",
    "young_adults_pct",
    "adults_total",
    "age_21_23",
    "age_23_25",
    "age_21_25_total",
    "age_21_25_pct",
    "age_25_30",
    "age_30_40",
    "age_40_50",
    "age_50_60",
    "age_60_plus",
    "area_id",
    "released_at",
    "source_file",
]

# The 15 age bands of the suspects file, youngest first (positions 4-8, 11, 12,
# 15, 19, 20, 23-27).
BANDS = [
    "age_under_6",
    "age_6_8",
    "age_8_10",
    "age_10_12",
    "age_12_14",
    "age_14_16",
    "age_16_18",
    "age_18_21",
    "age_21_23",
    "age_23_25",
    "age_25_30",
    "age_30_40",
    "age_40_50",
    "age_50_60",
    "age_60_plus",
]

# Count cells checked on a cases row, in file order.
CASE_COUNT_COLUMNS = ["year", "recorded", "attempted"]
# Count cells checked on a suspects row, in file order.
SUSPECT_COUNT_COLUMNS = ["year", "suspects"] + BANDS

TYPED_CASE_COLUMNS = [
    "area_id",
    "key",
    "label",
    "year",
    "cases",
    "attempts",
    "clearance_rate",
    "released_at",
]

TYPED_SUSPECT_COLUMNS = ["area_id", "key", "label", "year", "suspects"] + BANDS + ["released_at"]

# Measures carried by the cases side and the suspects side of a panel row.
CASE_MEASURES = ["cases", "attempts", "clearance_rate"]
SUSPECT_MEASURES = ["suspects"] + BANDS

# One panel row: a series (area_id, key), a year and the 19 measures.
PANEL_COLUMNS = ["area_id", "key", "year"] + CASE_MEASURES + SUSPECT_MEASURES

# Count measures that a trend can be drawn for (the clearance rate is a rate).
TREND_MEASURES = ["cases", "attempts", "suspects"] + BANDS

# Field names of one observation in exported JSON snapshots, paired with the
# panel column each one maps to.
OBSERVATION_FIELDS = [
    ("year", "year"),
    ("cases", "cases"),
    ("attempts", "attempts"),
    ("clearanceRate", "clearance_rate"),
    ("suspects", "suspects"),
    ("sUnder6", "age_under_6"),
    ("s6to8", "age_6_8"),
    ("s8to10", "age_8_10"),
    ("s10to12", "age_10_12"),
    ("s12to14", "age_12_14"),
    ("s14to16", "age_14_16"),
    ("s16to18", "age_16_18"),
    ("s18to21", "age_18_21"),
    ("s21to23", "age_21_23"),
    ("s23to25", "age_23_25"),
    ("s25to30", "age_25_30"),
    ("s30to40", "age_30_40"),
    ("s40to50", "age_40_50"),
    ("s50to60", "age_50_60"),
    ("s60plus", "age_60_plus"),
]

# Key of the all-offences total row.
ALL_OFFENCES_KEY = "------"
# Series name given to the mean curve.
MEAN_CURVE_KEY = "averages"
