import math
from datetime import datetime

from tests.support import collect_sorted_rows
from vitalgrid.operators import demographics, history
from vitalgrid.plans import admissions
from vitalgrid.plans.features import FeatureState, SourceFeatures
from vitalgrid.sources.outputs import VersionedOutput
from vitalgrid.sources.small_tables import create_small_table
from vitalgrid.sources.tables import SourceFolder

EXPECTED_FEATURES = {
    100: [8, 7, 1, 4],
    101: [9, 7, 1, 3],
    200: [10, 0, 6, 3],
    300: [11, 7, 5, 2],
    400: [10, 0, 5, 3],
}


def test_history_includes_only_strictly_earlier_admissions(spark, any_size):
    first, second, third = (datetime(2200 + year, 1, 1) for year in (1, 2, 3))
    admission_rows = [
        (10, 1, first),
        (11, 1, first),
        (12, 1, second),
        (13, 1, third),
        (14, 1, None),
        (20, 2, third),
    ]
    diagnosis_rows = [
        (1, 10, "a"),
        (1, 10, "a"),
        (1, 12, "b"),
        (1, 13, "c"),
        (1, 14, "c"),
        (1, 99, "c"),
        (1, 10, "c "),
    ]
    diagnosis_rows += [(1, 10, None), (2, 10, "b")]
    flags_df = history.history_flags(
        create_small_table(
            spark, diagnosis_rows, "subject_id bigint, hadm_id bigint, icd9_code string"
        ),
        create_small_table(
            spark,
            admission_rows,
            "hadm_id bigint, subject_id bigint, admittime timestamp_ntz",
        ),
        codes=("a", "b", "c"),
    )
    no_history = [0, 0, 0]
    assert dict(collect_sorted_rows(flags_df)) == {
        10: no_history,
        11: no_history,
        12: [1, 0, 0],
        13: [1, 1, 0],
        14: no_history,
        20: [0, 1, 0],
    }


def test_age_on_boundary_is_assigned_to_upper_group(spark, ward_dir):
    assert collect_sorted_rows(
        admissions.admission_age_groups(spark, ward_dir), "age", "age_group"
    ) == [
        (25, "young"),
        (50, "normal"),
        (51, "old"),
        (71, "very-old"),
        (300, "very-old"),
    ]


def test_saved_state_reproduces_features(spark, ward_dir, tmp_path):
    assert (
        dict(collect_sorted_rows(admissions.static_features(spark, ward_dir, tmp_path)))
        == EXPECTED_FEATURES
    )
    state = FeatureState.load(
        spark, VersionedOutput(spark, tmp_path / "demographic_state").current().path
    )
    assert state.age_cuts == [25, 50, 51, 71]
    assert (
        dict(
            collect_sorted_rows(
                state.encoded_demographics(
                    SourceFeatures(SourceFolder(spark, ward_dir))
                )
            )
        )
        == EXPECTED_FEATURES
    )


def test_encoding_treats_null_as_category_and_keeps_rows_with_unseen_values(spark):
    ddl = "hadm_id bigint, age_group string, ethnicity string, marital_status string, insurance string"
    df = create_small_table(
        spark,
        [(1, None, "OTHER", "other", "OTHER"), (2, "old", None, "OTHER ", "other")],
        ddl,
    )
    dictionary_df = demographics.fit_dictionary(df.where("hadm_id = 1"))
    assert collect_sorted_rows(dictionary_df) == [
        (0, None, ["age_group"]),
        (1, "OTHER", ["ethnicity", "insurance"]),
        (2, "other", ["marital_status"]),
    ]
    assert dict(
        collect_sorted_rows(demographics.encode_demographics(df, dictionary_df))
    ) == {1: [0, 1, 2, 1], 2: [-1, 0, -1, 2]}


def test_approx_age_boundaries_are_within_rank_tolerance(spark, data_dir):
    rows = admissions.approx_age_groups(spark, str(data_dir / "sf0.1")).collect()
    ages = sorted(row.age for row in rows if row.age is not None)
    (boundaries,) = {tuple(row.cuts) for row in rows}
    rank_tolerance = math.ceil(len(ages) / 1000) + 1
    assert len(boundaries) == 4
    for quintile, boundary in enumerate(boundaries, 1):
        exact_index = math.ceil(quintile * len(ages) / 5) - 1
        assert (
            boundary
            in ages[exact_index - rank_tolerance : exact_index + rank_tolerance + 1]
        )
    for row in rows:
        expected = (
            None
            if row.age is None
            else demographics.AGE_GROUPS[
                sum(boundary <= row.age for boundary in boundaries)
            ]
        )
        assert row.age_group == expected
