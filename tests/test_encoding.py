from __future__ import annotations

import pytest

from panelrisk.operators.encoding import Vocabulary
from panelrisk.spec import PanelSpec
from tests.settings import session_settings

SCHEMA = "b_1 double, b_38 double, d_63 string"


@pytest.fixture(scope="module")
def statements(spark):
    return spark.createDataFrame(
        [(1.0, 10.0, "kd"), (2.0, 2.0, "KD"), (3.0, -1.0, ""), (4.0, None, None)],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def vocabulary(statements):
    return Vocabulary.fit(statements, PanelSpec.of(statements.schema))


def test_sorts_codes_numerically_and_drops_first_level(vocabulary):
    assert vocabulary.dummies == ["b_38_2_0", "b_38_10_0", "d_63_KD", "d_63_kd"]


def test_levels_differing_only_in_case_get_distinct_columns(statements, vocabulary):
    encoded = vocabulary.one_hot(statements)
    assert encoded.columns[:3] == ["b_1", "b_38_2_0", "b_38_10_0"]
    assert len({name.lower() for name in encoded.columns}) == 5
    assert sorted(map(tuple, encoded.collect())) == [
        (1, 0, 1, 0, 1),
        (2, 1, 0, 1, 0),
        (3, 0, 0, 0, 0),
        (4, 0, 0, 0, 0),
    ]


def test_unseen_level_is_flagged_and_not_encoded(spark, vocabulary):
    new_df = spark.createDataFrame([(1.0, 7.0, "KD")], SCHEMA)
    assert new_df.select(
        vocabulary.dummies_held(), vocabulary.unseen_columns()
    ).first() == (["d_63_KD"], ["b_38"])


def test_vocabulary_save_load_round_trip(spark, vocabulary, tmp_path):
    vocabulary.save(spark, str(tmp_path))
    assert Vocabulary.load(spark, str(tmp_path)) == vocabulary


def test_fit_raises_when_max_levels_is_exceeded(statements):
    with session_settings(statements.sparkSession, {"spark.panelrisk.maxLevels": "5"}):
        with pytest.raises(ValueError, match="more than 5 category levels"):
            Vocabulary.fit(statements, PanelSpec.of(statements.schema))
