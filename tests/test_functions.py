import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlens.functions import draws, scores
from matchlens.functions.csv_text import decimal_or_null, split_cells
from matchlens.functions.json_text import is_json_object, set_key
from matchlens.functions.student import two_sided_p_value
from matchlens.functions.values import count_below, is_active, is_complete, is_squad


def apply_to_values(spark, ddl, column_fn, values):
    """Apply a column function to each value or tuple of values and collect the results."""
    df = spark.createDataFrame(
        [value if isinstance(value, tuple) else (value,) for value in values], ddl
    )
    return [row[0] for row in df.select(column_fn(*map(F.col, df.columns))).collect()]


def test_score_rounding_matches_numpy(spark):
    ratios = [
        numerator / denominator
        for denominator in range(1, 51)
        for numerator in range(denominator + 1)
    ]
    assert apply_to_values(spark, "x double", scores.round_score, ratios) == list(
        np.round(ratios, 2)
    )


def test_probability_of_one_half_is_flagged_but_not_positive(spark):
    probabilities = [0.49, 0.5, 0.69, 0.7, None]
    assert apply_to_values(spark, "x double", scores.is_positive, probabilities) == [
        False,
        False,
        True,
        True,
        None,
    ]
    assert apply_to_values(spark, "x double", scores.is_flagged, probabilities) == [
        False,
        True,
        True,
        True,
        None,
    ]
    tiers = apply_to_values(spark, "x double", scores.risk_tier, probabilities)
    assert tiers == ["normal", "suspect", "suspect", "certain", None]


def test_percent_labels_round_half_up(spark):
    labels = apply_to_values(
        spark, "x double", scores.percent_label, [50.0, 6.25, 15.625, 0.0, 100.0, None]
    )
    assert labels == ["50.00%", "6.25%", "15.63%", "0.00%", "100.00%", None]


def test_is_active_requires_damage_and_four_minutes_survived(spark):
    cases = [
        (0.0, 900),
        (0.1, 239),
        (0.1, 240),
        (math.nan, 900),
        (None, 900),
        (5.0, None),
    ]
    assert apply_to_values(spark, "damage double, seconds long", is_active, cases) == [
        False,
        False,
        True,
        False,
        False,
        False,
    ]


def test_is_squad_requires_exact_mode_match(spark):
    modes = ["squad", "squad-fpp", "duo", "Squad", "event-squad", None]
    assert apply_to_values(spark, "x string", is_squad, modes) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_is_complete_rejects_null_nan_and_disallowed_zeros(spark):
    values = [None, math.nan, 0.0, 1.0, math.inf]
    assert apply_to_values(spark, "x double", lambda _: is_complete(["x"]), values) == [
        False,
        False,
        True,
        True,
        True,
    ]
    assert apply_to_values(
        spark, "x double", lambda _: is_complete(["x"], ["x"]), values
    ) == [False, False, False, True, True]


@pytest.mark.parametrize("side", ["left", "right"])
def test_binary_search_matches_numpy(spark, side):
    sorted_values = [1, 2, 2, 2, 5, 7, 7, 9]
    probes = list(range(11))
    actual = apply_to_values(
        spark,
        "x int",
        lambda x: count_below(F.lit(sorted_values), x, 8, inclusive=side == "right"),
        probes,
    )
    assert actual == list(np.searchsorted(sorted_values, probes, side))


def test_is_json_object_accepts_only_a_single_well_formed_object(spark):
    valid = ["{}", ' {"a": [1, {"b": "}"}]}\r\n']
    # Synthetic test inputs, deliberately invalid.
    invalid = [None, "", "null", "[{}]", "3", '"x"', '{"a": 1', '{"a": 1,}']
    invalid += [
        '{"a": tru}',
        '{"a": [1,}',
        "{} x",
        "{}{}",
        "{}, {}",
        '{}, "b": 1',
        "{}]",
    ]
    invalid += [
        '{"included":[]}],"x":[1',
        '{"included":[]}],"closed":true}',
        '{"participants":[{}]}],"x":[',
    ]
    invalid += [
        '{}],"value":[{}',
        '{}]},"items":{"value":[{}',
        '{}],"items":[]}}',
        '{}],"x":1,"y":[',
    ]
    actual = apply_to_values(
        spark, "x string", lambda _: is_json_object("x"), valid + invalid
    )
    assert actual == [True] * 2 + [False] * len(invalid)


def test_set_key_preserves_other_fields(spark):
    documents = [
        '{"a": 1.50, "é": {"run": null}} \n',
        '{"run": {"old": 1}, "a": [null, "x"], "b": null}',
    ]
    run_metadata = F.struct(F.lit('q"').alias("mode"))
    added, replaced = apply_to_values(
        spark, "x string", lambda text: set_key(text, "run", run_metadata), documents
    )
    assert added == '{"a": 1.50, "é": {"run": null},"run":{"mode":"q\\""}}'
    assert json.loads(replaced) == {"a": [None, "x"], "b": None, "run": {"mode": 'q"'}}
    assert replaced.count('"run"') == 1


def test_split_cells_handles_quoted_empty_and_long_fields(spark):
    long_field = 'x""' * 50_000
    lines = ["a,,b,", '"a,b","say ""hi""",""', f'"{long_field}",1']
    fields = apply_to_values(spark, "x string", split_cells, lines)
    assert fields == [["a", "", "b", ""], ["a,b", 'say "hi"', ""], ['x"' * 50_000, "1"]]


def test_decimal_or_null_parses_only_plain_decimals(spark):
    fields = [
        "3.0",
        "-1e2",
        "+7",
        "",
        "NaN",
        "Infinity",
        "1d",
        " 4",
        "1,204",
        "0x10",
        None,
    ]
    assert (
        apply_to_values(spark, "x string", decimal_or_null, fields)
        == [3.0, -100.0, 7.0] + [None] * 8
    )


def test_student_t_p_value_matches_closed_forms(spark):
    closed_forms = {
        1.0: lambda t: 1 - 2 * math.atan(t) / math.pi,
        2.0: lambda t: 1 - t / math.sqrt(2 + t * t),
        4.0: lambda t: 1 - t * (t * t + 6) / (t * t + 4) ** 1.5,
        1e12: lambda t: math.erfc(t / math.sqrt(2)),
    }
    cases = [(t, dof) for dof in closed_forms for t in (0.0, 0.3, -2.0, 5.0, 400.0)]
    p_values = apply_to_values(
        spark, "t double, degrees double", two_sided_p_value, [*cases, (None, None)]
    )
    assert p_values[:-1] == pytest.approx(
        [closed_forms[dof](abs(t)) for t, dof in cases], abs=1e-9
    )
    assert p_values[-1] is None


def test_student_t_p_value_with_fractional_degrees_of_freedom(spark):
    def compute_p_value_numerically(t: float, dof: float) -> float:
        grid = np.linspace(0, t, 200_001)
        normalizer = math.exp(
            math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
        ) / math.sqrt(dof * math.pi)
        return 1 - 2 * normalizer * np.trapezoid(
            (1 + grid**2 / dof) ** (-(dof + 1) / 2), grid
        )

    cases = [
        (t, dof) for dof in (1.01, 1.5, 4.4118, 61.3, 3500.5) for t in (0.7, 3.1177)
    ]
    p_values = apply_to_values(
        spark, "t double, degrees double", two_sided_p_value, cases
    )
    assert p_values == pytest.approx(
        [compute_p_value_numerically(*case) for case in cases], abs=1e-8
    )


@pytest.mark.parametrize("mean", [0.05, 18.7, 5000.0, 3e7])
def test_poisson_draws_have_expected_mean_and_variance(spark, mean):
    draw_col = draws.poisson(mean, ["id"], "test", 1).alias("draw")
    sample_mean, sample_variance = (
        spark.range(40_000)
        .select(draw_col)
        .agg(F.avg("draw"), F.var_samp("draw"))
        .first()
    )
    assert sample_mean == pytest.approx(mean, abs=4 * math.sqrt(mean / 40_000))
    assert sample_variance == pytest.approx(mean, rel=0.1)


def test_draws_with_different_salts_and_seeds_are_independent(spark):
    columns = [
        draws.uniform(["id"], "a", 1),
        draws.uniform(["id"], "b", 1),
        draws.uniform(["id"], "a", 2),
    ]
    values = np.array(spark.range(20_000).select(*columns).collect())
    assert 0 <= values.min() and values.max() < 1
    assert np.abs(np.corrcoef(values.T) - np.eye(3)).max() < 0.03
