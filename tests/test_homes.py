import numpy as np
import pandas as pd
import pytest

from quarry.operators.profile import correlation_matrix
from quarry.plans import homes
from tests.sql_compare import assert_matches_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_correlation_matrix_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(homes.house_correlation_matrix(spark, data_dir), homes.HOUSE_CORRELATION_MATRIX_SQL, data_dir)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_resales_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(homes.home_resales(spark, data_dir), homes.HOME_RESALES_SQL, data_dir)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_shared_view_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(homes.shared_view_query(spark, data_dir), homes.SHARED_VIEW_QUERY_SQL, data_dir)


def test_correlation_matrix_symmetric_with_unit_diagonal(spark, sf001):
    r = {(x.col_a, x.col_b): x.r for x in homes.house_correlation_matrix(spark, sf001).collect()}
    assert len(r) == 49
    for (a, b), v in r.items():
        assert v == r[(b, a)]
        if a == b:
            assert v == 1.0


def test_basic_weights_equal_least_squares(spark, sf001):
    pdf = spark.read.parquet(f"{sf001}/homes.parquet").toPandas()
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(float) for c in homes.BASIC_FEATURES])
    expected, *_ = np.linalg.lstsq(x, pdf["price"].to_numpy(float), rcond=None)
    got = {r.term: r.weight for r in homes.house_price_basic(spark, sf001).collect()}
    names = ["intercept", *homes.BASIC_FEATURES]
    for name, want in zip(names, expected):
        assert got[name] == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_tuned_laws(spark, sf001):
    row = homes.house_price_tuned(spark, sf001).first()
    total = spark.read.parquet(f"{sf001}/homes.parquet").count()
    assert row.train_rows + row.test_rows == total
    assert 0.18 * total <= row.test_rows <= 0.22 * total
    assert row.reg_param in (0.01, 0.1, 0.5) and row.elastic_net_param in (0.0, 0.5, 1.0)
    assert row.test_r2 > 0


def test_random_column_repeats_and_bounds(spark, sf001):
    a = homes.random_column(spark, sf001).collect()
    b = homes.random_column(spark, sf001).collect()
    assert [r.r for r in a] == [r.r for r in b]
    values = np.array([r.r for r in a])
    assert values.min() >= 0 and values.max() < 1 and abs(values.mean() - 0.5) < 0.05


def test_random_column_does_not_depend_on_file_splits(spark, sf001):
    values = []
    for size in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        values.append(sorted(map(tuple, homes.random_column(spark, sf001).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert values[0] == values[1]
    assert sorted(map(tuple, homes.random_column(spark, sf001, seed=1).collect())) != values[0]


def test_named_weights_reproduce_the_model(spark, sf001):
    """Predictions made from the named weights have the model's own hold-out error and R2."""
    weights = {r.term: r.weight for r in homes.house_price_weights(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/homes.parquet").toPandas()
    predicted = weights["intercept"] + sum(rows[c] * weights[c] for c in homes.TUNED_NUMERIC)
    for column in homes.TUNED_CATEGORICAL:
        predicted += [weights.get(f"{column}={value}", 0.0) for value in rows[column]]
    report = homes.house_price_tuned(spark, sf001).first()
    total = report.train_rmse ** 2 * report.train_rows + report.test_rmse ** 2 * report.test_rows
    assert ((rows.price - predicted) ** 2).sum() == pytest.approx(total, rel=1e-6)


def test_wide_correlation_matrix(spark):
    """A hundred columns, some with missing values, far from zero, or constant, against pandas."""
    random = np.random.default_rng(6)
    mixed = random.standard_normal((400, 100)) @ random.standard_normal((100, 100)) + 1e6
    frame = pd.DataFrame(mixed, columns=[f"x.{k}" for k in range(100)]).mask(random.random((400, 100)) < 0.1)
    frame["x.7"], frame["x.8"] = 0.1, np.nan
    rows = spark.createDataFrame(frame).replace(float("nan"), None).repartition(7)
    got = {(r.col_a, r.col_b): r.r for r in correlation_matrix(rows, rows.columns).collect()}
    expected = frame.corr()
    assert len(got) == 100 * 100
    for (a, b), r in got.items():
        assert r == got[b, a] and (r is None) == bool(np.isnan(expected.loc[a, b]))
        assert r is None or r == pytest.approx(expected.loc[a, b], abs=1e-9)
