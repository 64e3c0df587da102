"""Clinical presets: chart item to concept mappings, plausible value ranges and diagnosis history codes."""

from __future__ import annotations

from typing import NamedTuple

HOURS = 48
MIN_STAY_DAYS = 1.0
SPLITS = ("train", "validation", "test")

# Common ICD-9 diagnoses, in the order of their flags in the history features.
HISTORY_CODES = tuple(
    "4019 4280 42731 41401 5849 25000 2724 51881 5990 53081 2720 2859 486 "
    "2449 2851 2762 496 99592 5070 389 5859 40390 311 2875 3051".split()
)

# Chart item IDs for each clinical concept.
CONCEPT_ITEMS = {
    "HEART_RATE": "211 220045",
    "SBP": "6 51 6701 225309 220050 442 224167 227243 455 480 482 484 220179",
    "DBP_Line": "8508 8505",
    "DBP": "8440 227242 224643 8441 8364 8555 8368 225310 220051 220180",
    "MBP": "456 224322 224 443 6702 52 225312 220052 220181",
    "TEMP": "676 223762 678 223761",
    "RR": "7884 618 220210 619 224688 614 224689 615 224690",
    "SPO2": "646 220277 223769 223770",
    "Albumin": (
        "3066 1521 46564 227456 45403 42832 44203 772 3727 30181 "
        "44952 220574 226981 226982 30008 220864 30009 220862 220861 220863"
    ),
    "BUN": "227000 227001 1162 5876 225624 781 3737 8220",
    "INR": "1530 227467",
    "Platelets": "828 225170 30006 30105",
    "Lactate": "818 1531 225668",
    "Ca": "44441 44855 1522 227525",
    "Creatinine": "1525 220615 791 3750 227005 226752",
    "pH": "6003 1673",
    "PCO2": "3784 778 220235 3774 226062 227036",
    "HCO3": "812 46362 44166 227443 226759 225165",
    "Glucose": (
        "1529 807 1455 2338 225664 1812 811 227015 3816 228388 "
        "226537 227976 227977 227978 227979 3744 3745 3447 220621"
    ),
    "Na": "1536 837 3803 227052 228389 228390 220645 226534",
    "K": "1535 41956 44711 226772 829 3792 227464 226535 220640",
    "AG": "3732 227073",
    "BANDS": "3734 795 3738 225638",
    "WBC": "3834 1127 861 4200 1542 220546",
    "PTT": "825 3796 1533 227466 220562",
    "PT": "1286 824 227465 220560",
    "Hb": "814 220228 1165 3759",
    "Ht": "813 3761 226540 220545",
    "Cl": "228385 228386 220602 226536 1523 3747 788",
    "Bilirubin": "4948 225651 225690",
}


class Limits(NamedTuple):
    """Plausible range for a reading. ``None`` means unbounded, and closed bounds are inclusive."""

    lo: float | None = None
    hi: float | None = None
    lo_closed: bool = False
    hi_closed: bool = False


def _at_most(hi: float) -> Limits:
    return Limits(hi=hi, hi_closed=True)


# Plausible range of raw readings for each concept. Unlisted concepts are unbounded.
CONCEPT_LIMITS = {
    "HEART_RATE": Limits(0, 300),
    "SBP": Limits(0, 400),
    "DBP_Line": Limits(lo=0),
    "DBP": Limits(0, 300),
    "MBP": Limits(0, 300),
    "TEMP": Limits(10, 50, lo_closed=True, hi_closed=True),
    "RR": Limits(hi=70),
    "SPO2": Limits(0, 100, hi_closed=True),
    "Albumin": _at_most(10),
    "BUN": _at_most(300),
    "INR": _at_most(50),
    "Platelets": _at_most(10000),
    "Lactate": _at_most(50),
    "Creatinine": _at_most(150),
    "HCO3": _at_most(10000),
    "Glucose": Limits(0, 10000, hi_closed=True),
    "Na": _at_most(200),
    "K": _at_most(30),
    "AG": _at_most(10000),
    "BANDS": Limits(0, 100, lo_closed=True, hi_closed=True),
    "WBC": _at_most(1000),
    "PTT": _at_most(150),
    "PT": _at_most(150),
    "Hb": _at_most(50),
    "Ht": _at_most(100),
    "Cl": _at_most(10000),
}

# Temperature items charted in Fahrenheit: item IDs, plausible range, and the offset and factor to convert to Celsius.
FAHRENHEIT_ITEMS = ("678", "223761")
FAHRENHEIT_LIMITS = Limits(70, 120)
FAHRENHEIT_TO_CELSIUS = (-32.0, 5 / 9)

# Concepts for which the legacy preset skips range validation.
LEGACY_UNCHECKED_CONCEPTS = (
    "HEART_RATE",
    "SBP",
    "DBP",
    "MBP",
    "TEMP",
    "SPO2",
    "HCO3",
    "BANDS",
    "Hb",
)


def item_rule_rows() -> list[tuple]:
    """Return the presets above as rows of the ``item_rules`` table."""
    rows = []
    for concept, item_ids in CONCEPT_ITEMS.items():
        for item_id in item_ids.split():
            if item_id in FAHRENHEIT_ITEMS:
                rows.append(
                    (item_id, concept, *FAHRENHEIT_LIMITS, *FAHRENHEIT_TO_CELSIUS)
                )
            else:
                rows.append(
                    (item_id, concept, *CONCEPT_LIMITS.get(concept, Limits()), 0.0, 1.0)
                )
    return rows
