"""Synthetic test data for four patients, small enough to compute the expected results by hand."""

ADMISSIONS = """
SUBJECT_ID,HADM_ID,ADMITTIME,INSURANCE,MARITAL_STATUS,ETHNICITY,HOSPITAL_EXPIRE_FLAG,FOLDER
1,100,2150-01-01 00:00:00,Private,MARRIED,WHITE,0,train
1,101,2151-01-01 00:00:00,Medicare,MARRIED,WHITE,1,train
2,200,2150-01-01 00:00:00,Medicare,,ASIAN,0,validation
3,300,2150-01-01 00:00:00,Medicaid,SINGLE,WHITE,0,test
4,400,2150-01-01 00:00:00,Medicare,SINGLE,ASIAN,1,test
"""

ICUSTAYS = """
HADM_ID,LOS
100,2.5
101,1.0
101,3.0
200,1.0
300,0.9
300,0.9
400,NaN
400,
"""

CHARTEVENTS = """
ROW_ID,HADM_ID,ITEMID,CHARTTIME,VALUENUM,NOTE
1,100,211,2149-12-31 23:30:00,50,hour -1
2,100,211,2149-12-31 23:31:00,60,hour 0 although before the admission
3,100,220045,2150-01-01 00:29:59,80,hour 0 under another item id
4,100,211,2150-01-01 02:30:00,100,hour 3
5,100,211,2150-01-02 23:30:00,200,hour 48 only moves the quantiles
6,100,211,2150-01-03 00:30:00,90,hour 49
7,100,678,2150-01-01 02:00:00,104,Fahrenheit
8,101,676,2151-01-01 01:00:00,36,two qualifying stays
9,101,211,2151-01-01 05:00:00,120,filled both ways
10,101,211,2151-01-01 06:00:00,300,on an open limit
11,200,211,2150-01-01 10:00:00,130,a stay of exactly one day
12,200,211,2150-01-01 11:00:00,,no value
13,200,211,2150-01-01 12:00:00,abc,not a number
14,200,618,2150-01-01 01:00:00,70,on an open limit
15,200,814,2150-01-01 01:00:00,51,above a closed limit
16,200,999999,2150-01-01 01:00:00,1,unmapped item
17,300,211,2150-01-01 01:00:00,75,short stays
18,400,211,2150-01-01 01:00:00,75,stays of unknown length
19,999,211,2150-01-01 01:00:00,75,unknown admission
20,100,211,,75,no time
"""

PATIENTS = """
SUBJECT_ID,DOB,GENDER
1,2100-01-01 00:00:00,F
2,2079-06-01 00:00:00,M
3,2125-01-01 00:00:00,F
4,1850-01-01 00:00:00,M
"""

DIAGNOSES = """
SUBJECT_ID,HADM_ID,ICD9_CODE
1,100,4019
1,100,E8790
1,101,4011
1,101,E8798
2,200,0389
2,200,V3000
3,300,4280
3,300,
4,400,4019
"""

MEDICATIONS = """
SUBJECT_ID,HADM_ID,DRG_CODE
2,200,127
2,200,127
2,200,401
4,400,999
"""

LAB = """
SUBJECT_ID,HADM_ID,ITEMID
2,200,50868
2,,50868
4,400,50868
"""

MORTALITY = """
SUBJECT_ID,MORTALITY
1,1
2,0
3,0
"""

HOURLY_FILES = {
    "ADMISSIONS.csv": ADMISSIONS,
    "ICUSTAYS.csv": ICUSTAYS,
    "CHARTEVENTS.csv": CHARTEVENTS,
    "PATIENTS.csv": PATIENTS,
    "DIAGNOSES_ICD.csv": DIAGNOSES,
}

VISIT_FILES = {
    "ADMISSIONS.csv": ADMISSIONS,
    "DIAGNOSES_ICD.csv": DIAGNOSES,
    "MEDICATIONS.csv": MEDICATIONS,
    "LAB.csv": LAB,
    "MORTALITY.csv": MORTALITY,
}


def filter_files_by_patients(*subject_ids: int) -> dict[str, str]:
    """Return the visit CSV files filtered to the given patients, keeping the headers."""
    line_prefixes = ("SUBJECT_ID,", *(f"{subject_id}," for subject_id in subject_ids))
    return {
        name: "".join(
            line
            for line in text.splitlines(keepends=True)
            if line.startswith(line_prefixes)
        )
        for name, text in VISIT_FILES.items()
    }
