"""Tests for the intermediate data a campaign writes to disk. All rules and invoice lines are synthetic."""

from unittest import mock

import pytest

from tests.comparing import assert_rows_equal
from tests.samples import SMALL_SHOP, create_lines_df
from tests.stopping import Stopped
from tillmark.operators import recommendations
from tillmark.plans import campaigns
from tillmark.runtime import create_local_df


def test_remaining_rules_are_aggregated_without_sort(spark, capsys):
    rules_df = create_local_df(
        spark,
        [
            ("A", "X", 0.25, 2),
            ("B", "X", 0.5, 2),
            ("B", "Y", 0.125, 3),
            ("C", "X", 0.5, 2),
        ],
        "antecedent string, consequent string, confidence double, strength int",
    )
    customer_items_df = create_local_df(
        spark,
        [(1, "A", 3, 0.2), (1, "B", 3, 0.2)],
        "customer_id long, stock_code string, reach int, floor double",
    )
    candidates_df = recommendations._score_remaining_rules(
        customer_items_df, rules_df, 1
    )
    candidates_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert_rows_equal(
        recommendations._with_antecedents(candidates_df, customer_items_df, rules_df),
        [(1, "X", 0.5, "B")],
    )


def test_campaign_prunes_unused_columns_from_scratch_table(spark, tmp_path):
    create_lines_df(spark, SMALL_SHOP).write.parquet(str(tmp_path / "lines"))
    with mock.patch.object(
        campaigns, "scratch_table", side_effect=Stopped
    ) as mock_scratch_table, pytest.raises(Stopped):
        campaigns.run_campaign(
            spark, str(tmp_path / "lines"), str(tmp_path / "campaign")
        )
    assert not {"description", "country", "unit_price"} & set(
        mock_scratch_table.call_args.args[0].columns
    )
