from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quarry.ml import metrics
from quarry.operators import profile
from quarry.operators.clean import apply_fills, fit_fills
from quarry.operators.profile import exact_quantiles
from quarry.operators.relational import merge_by_key
from quarry.plans import loans
from quarry.sources import keyed
from quarry.sources.schemas import LOAN_HISTORY
from tests.sql_compare import assert_matches_sql

SQL_JOBS = [
    (loans.loan_repayment_plan, loans.LOAN_REPAYMENT_PLAN_SQL),
    (loans.loan_features, loans.LOAN_FEATURES_SQL),
    (loans.loan_flags, loans.LOAN_FLAGS_SQL),
    (loans.loan_upsert, loans.LOAN_UPSERT_SQL),
    (loans.loan_history_clean, loans.LOAN_HISTORY_CLEAN_SQL),
    (loans.loan_fill_max, loans.LOAN_FILL_MAX_SQL),
    (loans.loan_fill_mode, loans.LOAN_FILL_MODE_SQL),
    (loans.loan_fill_strings, loans.LOAN_FILL_STRINGS_SQL),
    (loans.loans_missing_credit, loans.LOANS_MISSING_CREDIT_SQL),
    (loans.loan_null_counts, loans.LOAN_NULL_COUNTS_SQL),
    (loans.loan_describe, loans.LOAN_DESCRIBE_SQL),
    (loans.loan_value_counts, loans.LOAN_VALUE_COUNTS_SQL),
    (loans.loan_category_index, loans.LOAN_CATEGORY_INDEX_SQL),
    (loans.loan_top_category, loans.LOAN_TOP_CATEGORY_SQL),
    (loans.loan_amount_correlation, loans.LOAN_AMOUNT_CORRELATION_SQL),
    (loans.loan_quantiles, loans.LOAN_QUANTILES_SQL),
    (loans.loan_area_term_grid, loans.LOAN_AREA_TERM_GRID_SQL),
    (loans.rule_confusion_matrix, loans.RULE_CONFUSION_MATRIX_SQL),
    (loans.rule_rates_by_label, loans.RULE_RATES_BY_LABEL_SQL),
    (loans.rule_accuracy_recall, loans.RULE_ACCURACY_RECALL_SQL),
    (loans.rule_auc, loans.RULE_AUC_SQL),
    (loans.rule_weighted_f1, loans.RULE_WEIGHTED_F1_SQL),
    (loans.amount_rule_regression_metrics, loans.AMOUNT_RULE_REGRESSION_METRICS_SQL),
    (loans.area_silhouette, loans.AREA_SILHOUETTE_SQL),
    (loans.area_cluster_sse, loans.AREA_CLUSTER_SSE_SQL),
    (loans.loan_one_hot, loans.LOAN_ONE_HOT_SQL),
    (loans.request_history_match, loans.REQUEST_HISTORY_MATCH_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_loan_jobs_match_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_exact_quantile_is_smallest_value_covering_share(spark):
    import math
    import random
    rng = random.Random(7)
    for n in list(range(1, 25)) + [97, 100, 1000]:
        values = [rng.randint(0, 50) for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in values], "x int")
        got = {r.p: r.value for r in exact_quantiles(df, ["x"], [0.1, 0.5, 0.7, 0.99]).collect()}
        ordered = sorted(values)
        for p, v in got.items():
            k = math.ceil(round(p * n, 9))
            assert v == ordered[max(k, 1) - 1], (n, p)


@pytest.mark.parametrize("kind", ["double", "int", "decimal(20,3)"])
def test_quantiles_stay_exact_when_few_values_fit(spark, monkeypatch, kind):
    """Distinct numbers, heavy ones, missing ones and quantiles at the edge of a heavy value, picked from 20 values at most."""
    import numpy as np

    monkeypatch.setattr(profile, "VALUES_AT_ONCE", 20)
    monkeypatch.setattr(profile, "SKETCH_ACCURACY", 50)
    random = np.random.default_rng(3)
    values = np.concatenate([random.normal(0, 1e6, 3000).round(3), np.full(1500, 7.0), np.full(500, -2.0)])
    df = spark.createDataFrame([(float(v), None) for v in values] + [(None, None)] * 99, "x double, none double").select(
        F.col("x").cast(kind), F.col("none").cast(kind)).repartition(5)
    ordered = sorted(r.x for r in df.where("x IS NOT NULL").collect())
    edges = [ordered.index(7) / 5000, (ordered.index(7) + 1) / 5000, (ordered.index(7) + 1500) / 5000]
    shares = [0.0001, 0.07, 0.5, 0.7, 0.9999, 1.0, *edges]
    searches = profile._narrow(df, [profile._QuantileSearch(df, "x", p) for p in shares])
    assert all(search.value is not None or search.rows <= 20 for search in searches)
    got = {(r.column, r.p): r.value for r in exact_quantiles(df, ["x", "none"], shares).collect()}
    for p in shares:
        assert got["x", p] == ordered[int(np.ceil(round(p * 5000, 6))) - 1] and got["none", p] is None


def test_fill_greatest_is_by_value_not_frequency(spark):
    df = spark.createDataFrame([("0",), ("0",), ("0",), ("3+",), (None,)], "Dependents string")
    fills = fit_fills(df, greatest=["Dependents"], mode=[])
    assert fills == {"Dependents": "3+"}
    mode = fit_fills(df, mode=["Dependents"])
    assert mode == {"Dependents": "0"}
    filled = apply_fills(df, fills).collect()
    assert [r.Dependents for r in filled].count("3+") == 2


def test_fill_mean_is_not_truncated(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    out = apply_fills(df, fit_fills(df, mean=["x"])).collect()
    assert sorted(r.x for r in out) == [1.0, 1.5, 2.0]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x string")
    assert apply_fills(df, fit_fills(df, greatest=["x"])).where("x is null").count() == 2


def test_merge_by_key_right_wins(spark):
    left = spark.createDataFrame([(401, "a"), (404, "b"), (808, "c")], "k int, v string")
    right = spark.createDataFrame([(801, "x"), (802, "y"), (803, "z"), (808, "w")], "k int, v string")
    got = {r.k: r.v for r in merge_by_key(left, right, ["k"]).collect()}
    assert got == {401: "a", 404: "b", 801: "x", 802: "y", 803: "z", 808: "w"}


def _files(spark, table):
    """All files below the table's folder, whether it reads them or not."""
    root = next(r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect() if r.key == "root")
    return {str(path) for path in Path(root.removeprefix("file:")).rglob("*.parquet")}


def test_upsert_replaces_the_master_and_a_rerun_writes_nothing(spark, sf001):
    first = sorted(map(tuple, loans.loan_upsert(spark, sf001, master="master_a").collect()), key=repr)
    assert len({r[0] for r in first}) == len(first)
    assert sorted(map(tuple, spark.table("master_a").collect()), key=repr) == first
    before = _files(spark, "master_a")
    assert before
    assert sorted(map(tuple, loans.loan_upsert(spark, sf001, master="master_a").collect()), key=repr) == first
    assert _files(spark, "master_a") == before


def test_keyed_split_share_and_stability(spark, sf001):
    a = loans.keyed_split(spark, sf001)
    b = loans.keyed_split(spark, sf001).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    share = a.where("split = 'test'").count() / a.count()
    assert 0.18 <= share <= 0.22


def test_one_hot_last_category_is_all_zero(spark, sf001):
    rows = loans.loan_one_hot(spark, sf001).select("area_index", "area_vector").distinct().collect()
    k = len(rows)
    for r in rows:
        assert len(r.area_vector) == k - 1
        expected = [1.0 if i == r.area_index else 0.0 for i in range(k - 1)]
        assert list(r.area_vector) == expected


def test_quantiles_approx_rank_error(spark, sf001):
    df = spark.read.parquet(f"{sf001}/loan_history.parquet").where("ApplicantIncome is not null")
    values = sorted(r[0] for r in df.select("ApplicantIncome").collect())
    n = len(values)
    import math
    for r in loans.loan_quantiles_approx(spark, sf001).collect():
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.001 * n)


def test_metrics_against_hand_counts(spark):
    pred = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 1), (1, 1)], "label int, prediction int")
    summary = metrics.binary_summary(pred).first()
    assert summary.accuracy == pytest.approx(0.6)
    assert summary.positive_likelihood == pytest.approx(2 / 3)
    assert summary.precision == pytest.approx(2 / 3)
    f1 = metrics.weighted_f1(pred).first().weighted_f1
    assert f1 == pytest.approx((3 * (2 / 3) + 2 * 0.5) / 5)


def test_auc_ties_count_half(spark):
    pred = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.9), (0, 0.1)], "label int, score double")
    assert metrics.area_under_roc(pred).first().auc == pytest.approx((1 + 1 + 0.5 + 1) / 4)


def test_auc_matches_pair_count_on_many_scores(spark):
    import random
    rng = random.Random(3)
    rows = [(rng.randint(0, 1), round(rng.random(), 3)) for _ in range(3000)]
    pred = spark.createDataFrame(rows, "label int, score double")
    pos = [s for l, s in rows if l == 1]
    neg = sorted(s for l, s in rows if l == 0)
    import bisect
    wins = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p))
               for p in pos)
    assert metrics.area_under_roc(pred, buckets=20).first().auc == pytest.approx(wins / (len(pos) * len(neg)))
    assert metrics.area_under_roc(pred.where("label = 1")).first().auc is None


def test_constant_columns_give_null_correlation(spark):
    from quarry.operators.profile import correlation_matrix, target_correlation
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, 7.0)], "y double, c double, x double")
    got = {r.feature: r.abs_r for r in target_correlation(df, "y", ["c", "x"]).collect()}
    assert got["c"] is None and 0.9 < got["x"] <= 1.0
    matrix = {(r.col_a, r.col_b): r.r for r in correlation_matrix(df, ["y", "c"]).collect()}
    assert matrix[("c", "c")] is None and matrix[("y", "c")] is None and matrix[("y", "y")] == 1.0


def test_pairwise_correlation_skips_rows_with_nulls(spark):
    from quarry.operators.profile import target_correlation
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, None), (None, 9.0), (4.0, 4.0)], "y double, x double")
    assert target_correlation(df, "y", ["x"]).first().abs_r == pytest.approx(1.0)


def test_tree_search_has_sixteen_distinct_settings():
    from pyspark.ml.regression import DecisionTreeRegressor
    from quarry.ml.models import grid
    tree = DecisionTreeRegressor()
    settings = grid(tree, maxDepth=[5, 10, 15, 20], maxBins=[2, 5, 10, 15])
    assert len({tuple(sorted((p.name, v) for p, v in s.items())) for s in settings}) == len(settings) == 16


def test_approx_quantiles_without_values(spark):
    from quarry.operators.profile import approx_quantiles
    df = spark.createDataFrame([(None,), (None,)], "x int")
    rows = approx_quantiles(df, "x", [0.5, 0.9]).collect()
    assert [(r.p, r.value) for r in rows] == [(0.5, None), (0.9, None)]


def test_upsert_after_a_failed_merge(spark, sf001, monkeypatch):
    """The old master stays readable, and the next merge passes over the half-written buckets."""
    merge = keyed.merge_by_key
    broken = lambda *a: merge(*a).withColumn("Gender", F.raise_error(F.lit("disk full")).cast("string"))
    monkeypatch.setattr(keyed, "merge_by_key", broken)
    with pytest.raises(Exception, match="disk full"):
        loans.loan_upsert(spark, sf001, master="master_b")
    history = spark.read.parquet(f"{sf001}/loan_history.parquet")
    assert spark.table("master_b").count() == history.select("Loan_ID").distinct().count()
    monkeypatch.setattr(keyed, "merge_by_key", merge)
    merged = loans.loan_upsert(spark, sf001, master="master_b")
    assert merged.count() == merged.select("Loan_ID").distinct().count() > history.select("Loan_ID").distinct().count()


def test_match_keeps_both_sides(spark, sf001):
    rows = loans.request_history_match(spark, sf001).collect()
    profiles = {tuple(r[1:7]): r.past_applications for r in rows}
    assert sum(profiles.values()) == spark.read.parquet(f"{sf001}/loan_history.parquet").select("Loan_ID").distinct().count()


def test_csv_comes_back_exactly(spark, tmp_path):
    """Texts written for this test: nulls, empty text, quotes, commas, spaces and line breaks."""
    texts = [None, "", " a ", 'say "hi", now', "two\nlines", "é\\", "NULL", '"']
    rows = spark.createDataFrame([(t, t, t, "3+", t, t, 1, None, 3, 4, 0, t, None) for t in texts], LOAN_HISTORY)
    for part in range(2):
        rows.coalesce(1).write.csv(str(tmp_path / "csv"), header=True, escape='"', mode="append",
                                   ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    got = loans.loan_csv_load(spark, str(tmp_path / "csv"))
    assert got.dtypes == rows.dtypes
    assert sorted(map(repr, got.collect())) == sorted(map(repr, rows.collect() * 2))
