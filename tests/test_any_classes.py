"""Tests for classification targets with an arbitrary number of classes."""

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)
from touchline.ml.label_index import LabelIndex, LabelIndexer
from touchline.operators.class_metrics import class_report
from touchline.plans.other_targets import CLASS_PREDICTIONS_TABLE, evaluate_any_classes
from touchline.plans.other_targets_sql import build_class_scores_sql
from touchline.sources.tables import read_table


def test_four_class_report_matches_hand_computed_metrics(spark):
    rows = [
        ("a", "a", {"a": 0.6, "b": 0.4}),
        ("a", "b", {"a": 0.3, "b": 0.7, "never": 0.1}),
        ("b", "b", {"b": 0.7, "a": 0.3}),
        ("c", "d", {"d": 1.0, "a": -1.0}),
        ("a", "a", {}),
    ]
    scored_df = create_df(
        spark, "label string, prediction string, scores map<string, double>", rows
    )

    report = sorted(
        class_report(scored_df.selectExpr("1 AS run", "*"), ["run"])
        .drop("run")
        .collect()
    )

    overall_metrics = [3 / 5, (4 / 5 + 2 / 3) / 4, (4.5 / 6 + 3.5 / 4 + 1 / 2) / 3]
    assert list(map(list, report)) == [
        pytest.approx(["a", 3, 2, 1, 2 / 3, 4 / 5, 4.5 / 6, *overall_metrics]),
        pytest.approx(["b", 1, 2, 1 / 2, 1, 2 / 3, 3.5 / 4, *overall_metrics]),
        pytest.approx(["c", 1, 0, 0, 0, 0, 1 / 2, *overall_metrics]),
        pytest.approx(["d", 0, 1, 0, 0, 0, None, *overall_metrics]),
    ]


def test_label_indexer_sorts_numerically_and_encodes_unseen_labels_as_zeros(
    spark, tmp_path
):
    train_df = create_df(spark, "target int", [(10,), (2,), (None,), (-1,), (2,)])
    LabelIndexer().fit(train_df).save(f"{tmp_path}/index")

    test_df = create_df(spark, "target int", [(10,), (7,), (None,)])
    seen_row, unseen_row, null_row = (
        LabelIndex.load(f"{tmp_path}/index").transform(test_df).collect()
    )

    assert seen_row == (10, 2, {"-1": 0, "2": 0, "10": 1})
    assert unseen_row[1:] == null_row[1:] == (None, {"-1": 0, "2": 0, "10": 0})
    with pytest.raises(ValueError, match="more than 2 classes"):
        LabelIndexer(maxClasses=2).fit(train_df)


def test_ties_pick_lowest_class_and_unseen_teams_use_global_distribution(
    spark, tmp_path
):
    rows = [
        ("2010/2011", 1, 10),
        ("2010/2011", 1, 2),
        ("2010/2011", 2, 10),
        ("1999/2000", 1, 7),
    ]
    rows += [("2014/2015", 1, 2), ("2014/2015", 3, 5), ("2014/2015", 3, None)]
    columns = ("id", "season", "home_team_api_id", "home_team_goal")
    matches = [
        dict(zip(columns, (match_id, *match))) for match_id, match in enumerate(rows)
    ]

    evaluate_any_classes(
        spark, write_tables(tmp_path, league_matches=matches), str(tmp_path)
    )

    predictions = (
        read_table(spark, str(tmp_path), CLASS_PREDICTIONS_TABLE)
        .orderBy("id")
        .collect()
    )
    assert predictions == [
        (4, "val", "2", "2", {"2": 1 / 2, "10": 1 / 2}, {"2": 1, "5": 0, "10": 0}),
        (5, "val", "5", "10", {"2": 1 / 3, "10": 2 / 3}, {"2": 0, "5": 1, "10": 0}),
    ]
    for subset in (matches[3:], []):
        source_dir = write_tables(tmp_path / str(len(subset)), league_matches=subset)
        assert (
            collect_sorted_tuples(evaluate_any_classes(spark, source_dir), "class_name")
            == []
        )


@pytest.mark.parametrize("target", ["stage", "season"])
def test_high_cardinality_and_string_targets_match_sql(spark, tiny_dir, target):
    report_df = evaluate_any_classes(spark, tiny_dir, target=target)

    assert_same_rows(report_df, run_sql(build_class_scores_sql(target), tiny_dir))
